"""Ingest raw Parquet files into the warehouse's source tables, partitioned by feed."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit

from slotlake.columns import FEED, NETWORK, UPDATED, to_ddl
from slotlake.operators.grouping import union_by_name
from slotlake.session import run_in_parallel
from slotlake.sources.footers import SourceError, get_input_files, require_columns
from slotlake.sources.reader import Sources, WarehouseSources
from slotlake.sources.schemas import FEED_TABLES, SourceTable
from slotlake.storage.files import escape_glob
from slotlake.storage.warehouse import Warehouse


def read_validated(spark: SparkSession, table: SourceTable, *paths: str) -> DataFrame:
    """Read files with the table's schema, failing if any file has missing or unknown columns.

    Spark rejects type mismatches itself, but would silently drop unknown columns and read missing
    ones as nulls.
    """
    file_columns = spark.read.option("mergeSchema", "true").parquet(*paths).columns
    if unknown := [name for name in file_columns if name not in table.columns]:
        raise SourceError(f"files for {table.name} add {unknown}")
    df = spark.read.schema(to_ddl(table.columns)).parquet(*paths)
    require_columns(spark, table, get_input_files(df))
    return df


def ingest(
    stored: WarehouseSources,
    table: SourceTable,
    *paths: str,
    network: str | None = None,
) -> None:
    """Append the files' rows to the warehouse table, overriding their network if one is given.

    Nothing is appended unless every file passes schema validation.
    """
    df = read_validated(stored.spark, table, *paths)
    if network is not None:
        df = df.withColumn(NETWORK, lit(network))
    stored.dataset(table).add(df)


def ingest_tables(
    raw: Sources,
    warehouse: Warehouse,
    tables: Iterable[SourceTable],
    network: str | None = None,
) -> WarehouseSources:
    """Ingest entire source tables in parallel."""
    stored = WarehouseSources(raw, warehouse)

    def ingest_table(table: SourceTable) -> None:
        ingest(stored, table, escape_glob(raw.location(table).path), network=network)

    run_in_parallel(raw.spark, ingest_table, tables)
    return stored


def ingest_sources(
    spark: SparkSession,
    source_dir: str,
    *,
    warehouse_dir: str | None = None,
    network: str | None = "mainnet",
) -> DataFrame:
    """Append all feeds to the warehouse and return summary statistics of the stored tables.

    The network column is overwritten with ``network``, so data captured on any network can be used
    for the network under test. Pass ``None`` to keep the original values.
    """
    raw = Sources(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    stored = ingest_tables(raw, warehouse, FEED_TABLES, network)
    table_dfs = [
        stored.table(table).select(
            lit(table.name).alias("table_name"),
            FEED,
            NETWORK,
            col(table.counter).alias("position"),
            UPDATED,
        )
        for table in FEED_TABLES
    ]
    return (
        union_by_name(*table_dfs)
        .groupBy("table_name", FEED, NETWORK)
        .agg(
            count("*").alias("row_count"),
            F.min("position").alias("min_position"),
            F.max("position").alias("max_position"),
            count_distinct("position").alias("position_count"),
            F.max(UPDATED).alias("last_updated"),
        )
    )
