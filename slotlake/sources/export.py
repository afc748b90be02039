"""Export a range of one network's source data for sharing or testing."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from slotlake.columns import FEED, SLOT_TIME, UPDATED
from slotlake.operators.grouping import union_by_name
from slotlake.scope import Axis, Bound, Scope
from slotlake.session import run_in_parallel, make_scratch_path
from slotlake.sources.reader import Sources
from slotlake.sources.schemas import SourceTable, get_feed_table
from slotlake.storage.dataset import Dataset, PartitionLayout
from slotlake.storage.files import Folder

SIGHTING_TABLES = (
    "attestation_sightings",
    "block_sightings",
    "blob_sidecars",
    "relay_traces",
)


def export_table(
    sources: Sources, table: SourceTable, column: str, scope: Scope, output: Folder
) -> DataFrame:
    """Overwrite ``<output>/<table>/dataset=<feed>`` with the rows in scope and read them back.

    A separate partition column is used so that every file retains the table's full schema.
    """
    dtype = table.columns.get(column)
    if dtype not in ("timestamp", "bigint"):
        raise ValueError(f"{table.name} has no time or integer column {column!r}")
    df = sources.table(table).filter(
        scope.predicate(Axis(column, is_time=dtype == "timestamp"))
    )
    dataset = Dataset(
        output / table.name,
        {"dataset": "string", **table.columns},
        PartitionLayout(split_by=("dataset",), few_folders=True),
    )
    dataset.replace_all(df.withColumn("dataset", col(FEED)))
    return dataset.read().drop("dataset")


def export_source_range(
    spark: SparkSession,
    source_dir: str,
    *,
    tables: Sequence[str] = SIGHTING_TABLES,
    network: str = "mainnet",
    column: str = SLOT_TIME,
    start: Bound = "2024-02-15 23:59:43",
    end: Bound = "2025-01-01 00:00:07",
    output_dir: str | None = None,
) -> DataFrame:
    """Export one network's rows with ``column`` from ``start`` to ``end``, partitioned by feed.

    A rerun overwrites the previous export of the same tables. Returns a summary of the exported
    data per table, feed and slot; tables without slots have one row per feed.
    """
    sources = Sources(spark, source_dir)
    scope = Scope.of(start, end, [network])
    output = Folder(spark, output_dir or make_scratch_path(spark, "export"))

    def export(name: str) -> DataFrame:
        exported_df = export_table(sources, get_feed_table(name), column, scope, output)
        missing_slot_cols = {
            c: lit(None) for c in ("slot", SLOT_TIME) if c not in exported_df.columns
        }
        labelled_df = exported_df.withColumns(
            {"table_name": lit(name), **missing_slot_cols}
        )
        return labelled_df.select("table_name", FEED, "slot", SLOT_TIME, UPDATED)

    return (
        union_by_name(*run_in_parallel(spark, export, tables))
        .groupBy("table_name", FEED, "slot")
        .agg(
            F.min(SLOT_TIME).alias(SLOT_TIME),
            count("*").alias("row_count"),
            F.max(UPDATED).alias("last_updated"),
        )
    )
