"""Mix sources to target weights by capped water-filling, using only the DataFrame API.

The sampling plan is computed from ids and sizes, reduced to one row per source, and joined back to
the documents. This scales to a few very large sources as well as to millions of sources.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    count_if,
    explode,
    floor,
    greatest,
    least,
    lit,
    regexp_count,
    struct,
    try_divide,
    when,
    xxhash64,
)

from slotlake.llm.frames import (
    unique_column_name,
    scratch_tables,
    text_or_empty,
    with_struct_fields,
)
from slotlake.operators.joins import broadcast_or_salted_join
from slotlake.operators.scans import with_row_number, with_running_aggregate
from slotlake.session import materialize

# Adds a ``weight`` column to a DataFrame with one row per ``source`` and its ``source_size``.
Weigher = Callable[[DataFrame], DataFrame]

# The ``draw`` hash spans 2^64 values, so each source's running sum is split into 4,096 buckets.
_DRAW_BUCKET_WIDTH = 2**52


def fixed_weights(weights: Mapping[str | None, float], default: float = 0.0) -> Weigher:
    """Return a weigher that looks up weights by source name; the key None matches null sources."""

    def add_weights(sources: DataFrame) -> DataFrame:
        cases = (when(col("source").eqNullSafe(name), w) for name, w in weights.items())
        return sources.withColumn("weight", coalesce(*cases, lit(default)))

    return add_weights


def cyclic_weights(weights: Sequence[float]) -> Weigher:
    """Return a weigher that assigns weights round-robin, in source code point order, nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        ranked = with_row_number(sources, [asc_nulls_last("source")], "rank")
        index = ((col("rank") - 1) % len(weights)).cast("int")
        return ranked.withColumn("weight", lit(list(weights))[index]).drop("rank")

    return add_weights


def word_count() -> Column:
    """Count the words in ``text``, split on ASCII whitespace. Null text counts as 0."""
    return regexp_count(text_or_empty(), lit(r"\S+")).cast("bigint")


def water_fill(
    sources: DataFrame, max_epochs: float, budget: float | None = None
) -> DataFrame:
    """Add a ``target`` column that allocates ``budget`` by ``weight``, up to each source's cap.

    The cap is ``max_epochs`` times ``source_size``. The excess from capped sources is redistributed
    until no source exceeds its cap. The budget defaults to the sum of all sizes; any budget beyond
    the combined caps is left unallocated. Null and negative weights are treated as 0.
    """
    weight = greatest(col("weight").cast("double"), lit(0.0))
    cap = col("source_size") * float(max_epochs)
    if budget is None:
        budget = sources.agg(F.sum("source_size")).first()[0] or 0
    level, prev_n_capped = 0.0, -1
    while True:
        is_capped = weight * level > cap
        n_capped, capped_size, uncapped_weight = sources.agg(
            count_if(is_capped),
            F.sum(when(is_capped, col("source_size"))),
            F.sum(when(~is_capped, weight)),
        ).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            return sources.withColumn("target", least(cap, weight * level))
        prev_n_capped = n_capped
        level = max(level, (budget - max_epochs * (capped_size or 0)) / uncapped_weight)


def plan_mix(
    docs: DataFrame,
    weigher: Weigher,
    max_epochs: float = 3,
    budget: float | None = None,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Add ``size``, ``source_size``, ``target`` and ``repeats`` (the row's count in the mix).

    Each source is repeated for as many full epochs as fit its target (see :func:`water_fill`). The
    remainder is sampled as whole documents in a seeded order, so the total is within half a
    document of the target. ``size`` defaults to :func:`word_count`; null and negative sizes are
    treated as 0.

    Null is treated as a regular source. Sources of size 0 are not sampled. Rows with the same id
    and text are sampled together as one document. Empty input returns no rows. The result depends
    on the seed but not on the partitioning.
    """
    size = word_count() if size is None else greatest(size.cast("bigint"), lit(0))
    source = struct(col("source").cast("string").alias("source"))
    key_col, draw_col, quota_col = (
        unique_column_name(docs, name) for name in ("key", "draw", "quota")
    )
    # Wrapping the source in a struct makes the join key null-safe.
    keyed_docs = docs.withColumns(
        {"size": size, key_col: source, draw_col: xxhash64(lit(seed), "doc_id", "text")}
    )

    with scratch_tables(docs.sparkSession) as store:
        doc_sizes = keyed_docs.groupBy(
            col(key_col).alias("key"), col(draw_col).alias("draw")
        )
        doc_sizes = store(doc_sizes.agg(F.sum("size").alias("size")))
        sources = store(
            doc_sizes.groupBy("key", "key.source").agg(
                F.sum("size").alias("source_size")
            )
        )
        targets = water_fill(store(weigher(sources)), max_epochs, budget)
        quotas = materialize(
            _compute_quotas(doc_sizes, targets).toDF(key_col, quota_col)
        )

    quota = col(quota_col)
    in_partial_epoch = coalesce(col(draw_col) <= quota["last_draw"], lit(False))
    plan = struct(
        quota["source_size"].alias("source_size"),
        quota["target"].alias("target"),
        (quota["epochs"] + in_partial_epoch.cast("int")).alias("repeats"),
    )
    with_quotas = broadcast_or_salted_join(keyed_docs, quotas, [key_col], [draw_col])
    return with_struct_fields(with_quotas, plan).drop(key_col, draw_col, quota_col)


def mix_sources(
    docs: DataFrame,
    weigher: Weigher,
    max_epochs: float = 3,
    budget: float | None = None,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Return each row unchanged, repeated the number of times given by :func:`plan_mix`."""
    size = word_count() if size is None else size
    packed = docs.select(
        struct("*").alias("row"), "doc_id", "text", "source", size.alias("size")
    )
    planned = plan_mix(packed, weigher, max_epochs, budget, col("size"), seed)
    return planned.select("row", explode(array_repeat(lit(0), "repeats"))).select(
        "row.*"
    )


def _compute_quotas(doc_sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Compute each source's number of full epochs and the ``draw`` cutoff for its partial epoch."""
    epochs = coalesce(floor(try_divide("target", "source_size")), lit(0)).cast("int")
    targets = targets.withColumn("epochs", epochs)
    remainders = targets.selectExpr(
        "key", "target - epochs * source_size AS rest"
    ).filter("rest > 0")
    running_totals = with_running_aggregate(
        doc_sizes,
        F.sum,
        col("size"),
        "before",
        group=["key"],
        position="draw",
        stretch=_DRAW_BUCKET_WIDTH,
    )
    cutoffs = (
        broadcast_or_salted_join(running_totals, remainders, ["key"], ["draw"], "inner")
        .filter("coalesce(before, 0) + size / 2 < rest")
        .groupBy("key")
        .agg(F.max("draw").alias("last_draw"))
    )
    return targets.join(cutoffs, "key", "left").select(
        "key", struct("source_size", "target", "epochs", "last_draw")
    )
