"""Near-duplicate detection using an exact Jaccard similarity self-join on word shingles.

Texts are lowercased (A to Z only) and split on ASCII whitespace. Each document is represented by
its set of ``width``-word shingles; a shorter text forms a single shingle. A text that is null or
has no words has an empty set and never matches, not even another empty set.

Documents with identical sets are deduplicated, those with too many unique shingles to reach the
threshold are pruned, and the rest go through the grouped prefix join in ``prefix_groups``.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    isnull,
    lit,
    monotonically_increasing_id,
    sha2,
    struct,
    unhex,
)

from slotlake.llm.frames import (
    Store,
    unique_column_name,
    scratch_tables,
    text_or_empty,
    with_struct_fields,
)
from slotlake.llm.prefix_groups import Similarity, find_similar_pairs, linked_components
from slotlake.llm.shingles import shingle_set
from slotlake.operators.joins import salted_join
from slotlake.session import materialize

SHINGLE_WORDS = 5
LINK_PERCENT = 80


def with_components(
    docs: DataFrame, width: int = SHINGLE_WORDS, percent: int = LINK_PERCENT
) -> DataFrame:
    """Add ``n_shingles`` and ``component_id``, the smallest id in the row's connected component.

    The similarity threshold ``percent`` is inclusive. Each input row is returned exactly once.
    Rows are matched by text only, even if they share an id. Rows with a null id connect components
    like any other row, and ``component_id`` is null if the component has no non-null id. Empty
    input produces empty output.
    """
    key_col = unique_column_name(docs, "key")
    result_col = unique_column_name(docs, "found")
    components = _assign_components(docs, width, Similarity(percent)).select(
        col("key").alias(key_col),
        struct("n_shingles", "component_id").alias(result_col),
    )
    joined_df = docs.withColumn(key_col, _row_key()).join(components, key_col)
    return with_struct_fields(joined_df, col(result_col)).drop(key_col, result_col)


def drop_near_duplicates(
    docs: DataFrame, width: int = SHINGLE_WORDS, percent: int = LINK_PERCENT
) -> DataFrame:
    """Keep the row with the smallest id (nulls last) in each component, unchanged.

    Rows with the same id and text are deduplicated using the other columns as a tiebreaker.
    """
    tiebreak_cols = [
        f"`{name.replace('`', '``')}`" for name in docs.columns if name != "text"
    ]
    packed_df = docs.select(
        struct("*").alias("row"),
        _row_key().alias("key"),
        struct(*tiebreak_cols).cast("string").alias("tie"),
    )
    retained_keys = (
        _assign_components(docs, width, Similarity(percent))
        .filter("stays")
        .select("key")
    )
    row_number = F.row_number().over(Window.partitionBy("key").orderBy("tie"))
    deduped_df = (
        packed_df.join(retained_keys, "key", "left_semi")
        .withColumn("place", row_number)
        .filter("place = 1")
    )
    return deduped_df.select("row.*")


def similar_pairs(
    docs: DataFrame, width: int = SHINGLE_WORDS, percent: int = LINK_PERCENT
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct shingle sets, and a mapping from documents to sets.

    The first DataFrame has ``doc_id``, ``other_id`` and ``jaccard``, with each set identified by
    its smallest document id. The second maps every row's ``doc_id`` to that ``representative_id``.
    The pair count is quadratic in the size of a near-duplicate cluster; :func:`with_components`
    avoids that cost.
    """
    similarity = Similarity(percent)
    with scratch_tables(docs.sparkSession) as checkpoint:
        doc_nodes, shingle_sets = _build_distinct_sets(
            docs, width, similarity, checkpoint
        )
        representatives = doc_nodes.groupBy("node").agg(F.min("doc_id").alias("id"))
        pairs = (
            find_similar_pairs(shingle_sets, similarity, checkpoint)
            .join(checkpoint(representatives), "node")
            .join(checkpoint(representatives.toDF("other", "other_id")), "other")
            .selectExpr(
                "least(id, other_id) doc_id",
                "greatest(id, other_id) other_id",
                "jaccard",
            )
        )
        members = salted_join(doc_nodes, representatives, ["node"], ["key"]).selectExpr(
            "doc_id", "id representative_id"
        )
        return materialize(pairs), materialize(members)


def _row_key() -> Column:
    """Hash ``doc_id`` and ``text`` into a row key that tolerates null or duplicate ids."""
    id_and_text = concat_ws(
        ":", coalesce(col("doc_id").cast("string"), lit("")), text_or_empty()
    )
    return unhex(sha2(id_and_text, 256))


def _build_distinct_sets(
    docs: DataFrame, width: int, similarity: Similarity, checkpoint: Store
):
    """Return each row's ``key``, ``doc_id``, ``size`` and ``node``, and the candidate shingle sets.

    A node represents all rows with the same set. A set cannot match if it has more unique shingles
    (found in no other row) than the similarity threshold allows. Counting them over a fraction of
    the hash range equal to 1.5 times that allowance is enough to prune most sets. All other sets
    remain candidates, so there are no false negatives.
    """
    keyed_df = docs.select(_row_key().alias("key"), "doc_id", "text")
    sample_fraction = 1.5 * (100 - similarity.percent) / 100
    with scratch_tables(docs.sparkSession) as temp_checkpoint:
        sketched_df = with_struct_fields(
            keyed_df, shingle_set(width, sample_fraction)
        ).drop("text")
        sketches = temp_checkpoint(
            sketched_df.withColumn("row", monotonically_increasing_id())
        )
        duplicate_sets = temp_checkpoint(
            sketches.filter("size > 0")
            .groupBy("digest")
            .agg(F.min("row").alias("node"), count("*").alias("copies"))
            .filter("copies > 1")
        )
        doc_nodes = checkpoint(
            sketches.join(duplicate_sets, "digest", "left").selectExpr(
                "key", "doc_id", "size", "row", "coalesce(node, row) AS node"
            )
        )
        unique_shingle_counts = (
            sketches.select("row", explode("shingles").alias("shingle"))
            .groupBy("shingle")
            .agg(F.min("row").alias("row"), count("*").alias("holders"))
            .filter("holders = 1")
            .groupBy("row")
            .agg(count("*").alias("own"))
        )
        candidates = checkpoint(
            doc_nodes.filter("row = node AND size > 0")
            .join(unique_shingle_counts, "row", "left")
            .filter(coalesce("own", lit(0)) <= similarity.spare(col("size")))
            .select("key", "node")
        )
    candidate_docs = (
        keyed_df.join(candidates, "key")
        .select("key", "node", "text")
        .dropDuplicates(["key"])
    )
    return doc_nodes, checkpoint(
        with_struct_fields(candidate_docs, shingle_set(width)).select(
            "node", "size", "shingles"
        )
    )


def _assign_components(
    docs: DataFrame, width: int, similarity: Similarity
) -> DataFrame:
    """Return ``n_shingles``, ``component_id`` and the keep flag ``stays`` for each row ``key``."""
    with scratch_tables(docs.sparkSession) as checkpoint:
        doc_nodes, shingle_sets = _build_distinct_sets(
            docs, width, similarity, checkpoint
        )
        roots = linked_components(shingle_sets, similarity, checkpoint)
        doc_roots = checkpoint(
            doc_nodes.join(roots, "node", "left").selectExpr(
                "key", "doc_id", "size", "coalesce(root, node) AS root"
            )
        )
        min_doc = F.min(struct(isnull("doc_id").alias("nameless"), "doc_id", "key"))
        representatives = checkpoint(
            doc_roots.groupBy("root")
            .agg(min_doc.alias("first"), count("*").alias("rows"))
            .filter("rows > 1")
        )
        components = doc_roots.join(representatives, "root", "left").selectExpr(
            "key",
            "size AS n_shingles",
            "coalesce(first.doc_id, doc_id) AS component_id",
            "first IS NULL OR key = first.key AS stays",
        )
        return materialize(components.distinct())
