"""Set similarity join with grouped prefix filtering, over ``node``, ``size`` and ``shingles``.

When shingles are sorted by ascending global frequency, two similar sets must share a shingle in
their prefixes. Sets with the same prefix and size get the same result from the prefix, size and
position filters, so they are collapsed into a group. Candidate group pairs are filtered first, then
expanded into member pairs and verified.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    bit_count,
    col,
    collect_list,
    count,
    explode,
    expr,
    floor,
    least,
    lit,
    max_by,
    posexplode,
    sort_array,
    struct,
    when,
    xxhash64,
)

from slotlake.llm.components import connected_components
from slotlake.llm.frames import Store, scratch_tables
from slotlake.operators.joins import salted_join

# Width, in 64-bit words, of the bitmap that prunes most pairs before the full sets are joined.
PARITY_WORDS = 16


@dataclass(frozen=True)
class Similarity:
    """Jaccard threshold: sets match if their overlap is at least ``percent`` of their union."""

    percent: int

    def __post_init__(self):
        if not 0 < self.percent <= 100:
            raise ValueError("percent must be above 0 and at most 100")

    def spare(self, size: Column) -> Column:
        """Return the maximum number of a set's shingles that a matching set can be missing."""
        return floor(size * (100 - self.percent) / 100)

    def reached(self, overlap: Column, size: Column, other_size: Column) -> Column:
        return 100 * overlap >= self.percent * (size + other_size - overlap)


def group_by_prefix(sets: DataFrame, similarity: Similarity, store: Store) -> DataFrame:
    """Return ``node``, ``size``, ``prefix`` and ``group`` for each set that could have a match.

    Shingles unique to one set sort first and can never match. They count towards the prefix length
    but are omitted from ``prefix``, so near-duplicates with different small edits share a group.
    The ``sketch`` column holds the set's size, its number of unique shingles (``own``), and a
    parity bitmap in which each shared shingle flips one bit.
    """
    occurrences = sets.select("node", "size", explode("shingles").alias("shingle"))
    with scratch_tables(sets.sparkSession) as temp_store:
        shared_shingles = temp_store(
            occurrences.groupBy("shingle").count().filter("count > 1")
        )
        # Pack the log-scaled frequency and then the fingerprint into a single sort key.
        token = expr(
            "shiftleft(bigint(3 * log2(count)), 56) | shiftrightunsigned(shingle, 8)"
        )
        word = f"pmod(shingle >> 6, {PARITY_WORDS})"
        bit = "1L << int(shingle & 63)"
        parity = (
            expr(f"bit_xor(IF({word} = {n}, {bit}, 0))") for n in range(PARITY_WORDS)
        )
        tokenized = (
            occurrences.join(shared_shingles, "shingle")
            .groupBy("node", "size")
            .agg(
                sort_array(collect_list(token)).alias("tokens"),
                array(*parity).alias("parity"),
            )
        )
        n_unique = col("size") - F.size("tokens")
        prefix_length = similarity.spare(col("size")) + 1 - n_unique
        prefixes = tokenized.filter(prefix_length > 0).select(
            "node",
            "size",
            F.slice("tokens", 1, prefix_length.cast("int")).alias("prefix"),
            struct("size", n_unique.alias("own"), "parity").alias("sketch"),
        )
        return store(prefixes.withColumn("group", xxhash64("size", "prefix")))


def find_similar_pairs(
    sets: DataFrame, similarity: Similarity, store: Store
) -> DataFrame:
    """Return each matching pair once, as ``node``, ``other`` and their ``jaccard`` similarity."""
    members = group_by_prefix(sets, similarity, store)
    unassigned = members.withColumn("root", lit(None).cast("bigint"))
    return _verified(_unresolved_pairs(unassigned, similarity, store), sets, similarity)


def linked_components(
    sets: DataFrame, similarity: Similarity, store: Store
) -> DataFrame:
    """Return the similarity graph's components (``node``, ``root``) without listing every edge.

    A cluster of n near-duplicates has O(n^2) edges, but only O(n) are needed to connect it. Each
    group is first compared only with its tokens' leaders, which connects such clusters in linear
    work. All candidate pairs that still span two components are then verified, so the components
    are exact.
    """
    members = group_by_prefix(sets, similarity, store)
    edges = _verified(_leader_pairs(members, similarity, store), sets, similarity)
    roots = connected_components(edges.select("node", "other").hint("rebalance"), store)

    assignments = roots.unionByName(
        roots.select(col("root").alias("node"), "root").distinct()
    )
    pairs = _unresolved_pairs(
        store(members.join(assignments, "node", "left")), similarity, store
    )
    cross_edges = store(_verified(pairs, sets, similarity).select("node", "other"))
    if cross_edges.isEmpty():
        return roots
    return connected_components(roots.union(cross_edges).hint("rebalance"), store)


def _build_postings(groups: DataFrame, similarity: Similarity) -> DataFrame:
    """Return one row per group and prefix ``token``; ``rest`` counts shingles from it onward."""
    suffix_length = col("size") - similarity.spare(col("size")) - 1
    return (
        groups.withColumn("shared", suffix_length + F.size("prefix"))
        .select("*", posexplode("prefix").alias("place", "token"))
        .withColumn("rest", col("shared") - col("place"))
        .drop("prefix", "place")
    )


def _passes_size_and_position_filter(similarity: Similarity) -> Column:
    """Return the size and position filter for a posting and an ``other`` with the same token.

    Two sets have no overlap before their first common token, so a true match passes at that token.
    """
    max_overlap = least("rest", "other.rest")
    return similarity.reached(max_overlap, col("size"), col("other.size"))


def _passes_sketch_filter(similarity: Similarity) -> Column:
    """Filter on a lower bound of the symmetric difference: unique shingles plus differing bits."""
    left = col("sketch")
    right = col("other_sketch")
    diff_bits = (
        left["parity"][i].bitwiseXOR(right["parity"][i]) for i in range(PARITY_WORDS)
    )
    min_distance = sum(map(bit_count, diff_bits), left["own"] + right["own"])
    max_overlap = (left["size"] + right["size"] - min_distance) / 2
    return similarity.reached(max_overlap, left["size"], right["size"])


def _leader_pairs(
    members: DataFrame, similarity: Similarity, store: Store
) -> DataFrame:
    """Pair each set with its tokens' leaders, the sets with the lowest share of unique shingles."""
    groups = members.groupBy("group", "size", "prefix").agg(F.min("node").alias("node"))
    postings = store(_build_postings(groups, similarity))
    sort_key = struct(
        (col("size") / col("shared")).alias("own"), "node", "size", "rest"
    )
    leaders = store(postings.groupBy("token").agg(F.min(sort_key).alias("other")))
    candidates = (
        postings.join(leaders, "token")
        .filter(_passes_size_and_position_filter(similarity))
        .select("group", col("other.node").alias("other"))
        .distinct()
    )
    pairs = salted_join(
        members.select("group", "node"), candidates, ["group"], ["node"], "inner"
    )
    return pairs.filter("node != other").select("node", "other")


def _unresolved_pairs(
    members: DataFrame, similarity: Similarity, store: Store
) -> DataFrame:
    """Return all candidate pairs except those already known to share a ``root``.

    A cell is the subset of a group with the same root, which may be null. For each token, cells
    with the most frequent root are excluded from the probe side of the join. This avoids
    self-joining a large component.
    """
    members = members.withColumn("cell", struct("group", "root"))
    cells = members.select("cell", "root", "size", "prefix").distinct()
    postings = store(_build_postings(cells, similarity))
    root_stats = postings.groupBy("token", "root").agg(
        count("*").alias("count"), F.min("size").alias("smallest")
    )
    unresolved_tokens = store(
        root_stats.groupBy("token")
        .agg(
            max_by("root", when(col("root").isNotNull(), col("count"))).alias(
                "commonest"
            ),
            count("*").alias("roots"),
            F.min("smallest").alias("smallest"),
        )
        .filter("roots > 1 OR commonest IS NULL")
    )
    can_match = similarity.reached(col("rest"), col("size"), col("smallest"))
    postings = postings.join(unresolved_tokens, "token").filter(can_match)
    probes = postings.filter("root IS NULL OR root != commonest").select(
        "token", struct("cell", "root", "size", "rest").alias("other")
    )
    cell_pairs = (
        salted_join(postings, probes, ["token"], ["cell"], "inner")
        .filter(
            _passes_size_and_position_filter(similarity)
            & expr("(root = other.root) IS NOT TRUE")
        )
        .selectExpr(
            "least(cell, other.cell) AS cell",
            "greatest(cell, other.cell) AS other_cell",
        )
        .distinct()
    )
    nodes = members.select("cell", "node", "sketch")
    other_nodes = nodes.toDF("other_cell", "other", "other_sketch")
    node_cell_pairs = salted_join(nodes, cell_pairs, ["cell"], ["node"], "inner")
    return (
        salted_join(node_cell_pairs, other_nodes, ["other_cell"], ["node"], "inner")
        .filter(
            expr("cell != other_cell OR node < other")
            & _passes_sketch_filter(similarity)
        )
        .select("node", "other")
    )


def _verified(pairs: DataFrame, sets: DataFrame, similarity: Similarity) -> DataFrame:
    other_sets = sets.selectExpr(
        "node AS other", "size AS other_size", "shingles AS other_shingles"
    )
    overlap = F.size(array_intersect("shingles", "other_shingles")).cast("bigint")
    size = col("size")
    other_size = col("other_size")
    return (
        pairs.join(sets, "node")
        .join(other_sets, "other")
        .filter(similarity.reached(overlap, size, other_size))
        .select(
            "node", "other", (overlap / (size + other_size - overlap)).alias("jaccard")
        )
    )
