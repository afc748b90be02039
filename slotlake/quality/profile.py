"""Feed profiling: row counts, position bounds and duplicates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit

from slotlake.columns import FEED, NETWORK, UPDATED
from slotlake.functions.digests import digest
from slotlake.operators.grouping import union_by_name, compute_num_partitions
from slotlake.sources.reader import Sources
from slotlake.sources.schemas import FEED_TABLES, SourceTable

# Each task holds its distinct rows in memory, at about 200 bytes per row.
ROWS_PER_TASK = 400_000


def compute_row_hashes(df: DataFrame, table: SourceTable) -> DataFrame:
    """Return each row's feed, position and a 128-bit content hash that excludes the version.

    Comparing hashes shuffles 16 bytes per row instead of a kilobyte. Rows are only compared
    within the same feed and position, which keeps the collision probability below 1e-20.
    """
    content_cols = [
        name for name in table.columns if name not in (NETWORK, FEED, UPDATED)
    ]
    return df.select(
        lit(table.name).alias("table_name"),
        NETWORK,
        FEED,
        col(table.counter).alias("position"),
        *(digest(content_cols, seed).alias(f"digest_{seed}") for seed in (0, 1)),
    )


def profile_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return total and distinct row counts and position bounds per table, network and feed.

    Rows that differ only in ingestion time count as one distinct row.
    """
    sources = Sources(spark, source_dir).open(*FEED_TABLES)
    hashes_df = union_by_name(
        *(compute_row_hashes(sources.table(table), table) for table in FEED_TABLES)
    )
    # Nearly all rows are distinct, so map-side aggregation would only waste memory.
    return (
        hashes_df.repartition(
            compute_num_partitions(hashes_df, ROWS_PER_TASK), "digest_0"
        )
        .groupBy("table_name", NETWORK, FEED)
        .agg(
            count("*").alias("row_count"),
            count_distinct("position", "digest_0", "digest_1").alias("distinct_rows"),
            F.min("position").alias("min_position"),
            F.max("position").alias("max_position"),
        )
    )
