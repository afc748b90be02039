"""Feed health reports: outages, arrival lag and ranges made stale by late-arriving data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lit, struct, unix_seconds

from slotlake.columns import FEED, NETWORK, SLOT_KEY, SLOT_TIME, UPDATED
from slotlake.models.catalog import CATALOG, model_named
from slotlake.models.model import Model, get_source_tables
from slotlake.operators.grouping import union_by_name
from slotlake.operators.intervals import TABLE_KEY, join_points_to_ranges
from slotlake.operators.joins import salted_join
from slotlake.operators.percentiles import compute_exact_percentiles
from slotlake.operators.scans import with_running_aggregate
from slotlake.quality.input_times import get_last_input_times
from slotlake.scope import BY_SLOT_TIME
from slotlake.session import materialize
from slotlake.sources.reader import Sources
from slotlake.sources.schemas import FEED_TABLES, PROGRESS_LEDGER

FEED_KEY = (NETWORK, FEED)
SLOT_TABLES = tuple(table for table in FEED_TABLES if table.axis == BY_SLOT_TIME)
RANGED_TABLES = tuple(name for name, model in CATALOG.items() if model.table.axis)


def find_outages(df: DataFrame, min_slots: int) -> DataFrame:
    """Find gaps in each feed during which other feeds reported at least ``min_slots`` slots.

    Only slots reported by some feed are ranked, so a period with no data from any feed does not
    count as an outage. An ongoing outage has a null ``first_slot_after``.
    """
    feed_slots_df = materialize(
        df.selectExpr(*FEED_KEY, "slot", "-slot AS back").distinct()
    )
    slots_df = feed_slots_df.select(*SLOT_KEY, "back").distinct()
    slot_ranks_df = with_running_aggregate(
        slots_df, F.sum, lit(1), "later", group=[NETWORK], position="back"
    )
    ranked_df = salted_join(
        feed_slots_df,
        slot_ranks_df.drop("back").fillna(0, ["later"]),
        SLOT_KEY,
        [FEED],
        salts=2,
    )
    with_next_slot_df = with_running_aggregate(
        ranked_df,
        F.min,
        struct("slot", "later"),
        "next",
        group=FEED_KEY,
        position="back",
    )
    return with_next_slot_df.selectExpr(
        *FEED_KEY,
        "slot AS last_slot_before",
        "next.slot AS first_slot_after",
        "later - coalesce(next.later + 1, 0) AS silent_slots",
    ).filter(col("silent_slots") >= min_slots)


def find_stale_ranges(
    sources: Sources, ledger_df: DataFrame, models: Sequence[Model]
) -> DataFrame:
    """Find ledger ranges with input rows that arrived after the range was processed."""
    return (
        join_points_to_ranges(get_last_input_times(sources, models), ledger_df)
        .filter(col("arrived") > col(UPDATED))
        .groupBy(
            *TABLE_KEY,
            "start_position",
            "interval_size",
            col(UPDATED).alias("processed"),
        )
        .agg(
            F.max("arrived").alias("last_arrival"),
            count_distinct("position").alias("stale_positions"),
        )
    )


def report_feed_outages(
    spark: SparkSession, source_dir: str, min_slots: int = 1
) -> DataFrame:
    """Report periods when a feed had no data while other feeds on the same network did.

    Settled ranges consider only a feed's first and last positions. Rows missing during an outage
    are still treated as events that never happened, so results there are unreliable. A feed that
    has stopped or lags behind the others has an open-ended outage.
    """
    return find_outages(_read_slot_tables(Sources(spark, source_dir)), min_slots)


def report_feed_arrival_lag(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report exact percentiles of each feed's lag from slot start to ingestion, in seconds.

    These indicate how long a table must wait before a slot can be considered complete.
    """
    lag = unix_seconds(UPDATED) - unix_seconds(SLOT_TIME)
    lag_df = _read_slot_tables(Sources(spark, source_dir)).withColumn("lag", lag)
    percentiles = {
        "p50_seconds": 50,
        "p95_seconds": 95,
        "p99_seconds": 99,
        "max_seconds": 100,
    }
    return compute_exact_percentiles(lag_df, FEED_KEY, "lag", percentiles)


def report_stale_ledger_ranges(
    spark: SparkSession, source_dir: str, tables: Sequence[str] = RANGED_TABLES
) -> DataFrame:
    """Report processed ranges in an earlier deployment's ledger that late data has made stale.

    A late row also invalidates other slots that depend on it: those that vote for its block,
    contain the block it bids for, or were waiting for finality.
    """
    models = [model_named(name) for name in tables]
    if snapshots := [model.name for model in models if not model.table.axis]:
        raise ValueError(f"{snapshots} are snapshots and have no ranges")
    sources = Sources(spark, source_dir).open(
        PROGRESS_LEDGER, *get_source_tables(*models)
    )
    ledger_df = sources.table(PROGRESS_LEDGER).filter(col("table_name").isin(*tables))
    return find_stale_ranges(sources, ledger_df, models)


def _read_slot_tables(sources: Sources) -> DataFrame:
    sources.open(*SLOT_TABLES)
    columns = (*FEED_KEY, "slot", SLOT_TIME, UPDATED)
    return union_by_name(
        *(sources.table(table).select(*columns) for table in SLOT_TABLES)
    )
