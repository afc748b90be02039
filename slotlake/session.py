"""Spark session settings, shared scratch storage and concurrent job execution."""

import atexit
import functools
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from slotlake.columns import Columns, to_ddl
from slotlake.storage.files import Folder, escape_glob

Item = TypeVar("Item")
Result = TypeVar("Result")

CONCURRENT_JOBS = 8

STARTUP_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Refreshing all tables generates and reuses far more classes than the default limit of 100.
    "spark.sql.codegen.cache.maxEntries": "4000",
}

# Parquet has no usable min/max statistics for legacy INT96, so time filters could not skip data.
TIMESTAMP_PUSHDOWN_SETTINGS = {
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"
}

# Streams cache small micro-batches, which would otherwise use one task per shuffle partition.
CACHE_COALESCE_SETTINGS = {
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"
}

# Telemetry compresses about 100x, so file size is a poor estimate of in-memory size. Broadcast a
# join side only after adaptive query execution has measured it.
ADAPTIVE_BROADCAST_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "32m",
}

# At that compression ratio, even small inputs in local mode benefit from using all cores.
SMALL_PARTITION_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "4m",
    "spark.sql.files.openCostInBytes": "512k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4m",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
}

# Clusters also need small partitions: the default 128 MB expands to gigabytes to sort per task.
SCAN_PARTITION_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "4m",
    "spark.sql.files.openCostInBytes": "128k",
}
SHUFFLE_PARTITION_SETTINGS = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m"}


def create_session(
    master: str | None = None, settings: dict | None = None
) -> SparkSession:
    """Create or reuse a session. If ``master`` is omitted, ``spark-submit`` determines it."""
    builder = SparkSession.builder.appName("slotlake")
    if master:
        builder = builder.master(master)
    spark = builder.config(map=STARTUP_SETTINGS | (settings or {})).getOrCreate()
    apply_defaults(spark)
    return spark


def apply_defaults(spark: SparkSession) -> None:
    """Apply the project's SQL defaults without overriding explicit session settings."""
    local_settings = SMALL_PARTITION_SETTINGS if _is_local(spark) else {}
    _set_if_unset(
        spark,
        TIMESTAMP_PUSHDOWN_SETTINGS,
        CACHE_COALESCE_SETTINGS,
        ADAPTIVE_BROADCAST_SETTINGS,
        local_settings,
    )


def limit_partition_sizes(spark: SparkSession) -> None:
    """Limit scan and shuffle partition sizes to fit in task memory, unless already configured."""
    _set_if_unset(spark, SCAN_PARTITION_SETTINGS, SHUFFLE_PARTITION_SETTINGS)


def _set_if_unset(spark: SparkSession, *groups: dict[str, str]) -> None:
    for settings in groups:
        if all(spark.conf.get(name, None) is None for name in settings):
            for name, value in settings.items():
                spark.conf.set(name, value)


def get_shared_folder(spark: SparkSession) -> Folder:
    """Return the shared checkpoint directory, falling back to a temporary one in local mode."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not checkpoint_dir and not _is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return Folder(spark, checkpoint_dir or _get_local_folder())


def make_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared folder, for use when no output path is given."""
    return (get_shared_folder(spark) / f"slotlake-{label}-{uuid.uuid4().hex}").path


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


@functools.cache
def _get_local_folder() -> str:
    folder = tempfile.mkdtemp(prefix="slotlake-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder


def materialize(df: DataFrame) -> DataFrame:
    """Truncate lineage via shared Parquet files that survive executor loss but not Spark shutdown."""
    spark = df.sparkSession
    folder = get_shared_folder(spark).session_folder(df.write.parquet)
    return spark.read.schema(df.schema).parquet(escape_glob(folder.path))


@contextmanager
def scratch_table(df: DataFrame) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but delete the files when the context exits."""
    with get_shared_folder(df.sparkSession).working_folder() as folder:
        df.write.parquet(folder.path)
        yield df.sparkSession.read.schema(df.schema).parquet(escape_glob(folder.path))


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df`` until the context exits. Lineage is kept, so lost partitions are recomputed."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def create_literal_df(
    spark: SparkSession, rows: Sequence[Sequence], columns: Columns
) -> DataFrame:
    """Create a small DataFrame of settings or metadata without using a Python worker."""
    if not rows:
        null_exprs = [
            f"CAST(NULL AS {dtype}) AS `{name}`" for name, dtype in columns.items()
        ]
        return spark.range(1).selectExpr(*null_exprs).limit(0)
    values = dict(zip(columns, map(list, zip(*rows))))
    return spark.createDataFrame(pa.table(values), to_ddl(columns))


def run_in_parallel(
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Iterable[Item],
    after: Callable[[Item], Iterable[Item]] = lambda item: (),
) -> list[Result]:
    """Apply ``func`` to each item in a thread pool so that the Spark jobs run concurrently.

    ``after`` returns the earlier items that an item depends on. On failure, pending calls are
    cancelled and the exception is raised once the running calls have finished.
    """
    futures: dict[Item, Future] = {}

    def run(item: Item, dependencies: list[Future]) -> Result:
        for future in dependencies:
            future.result()
        return func(item)

    pool = ThreadPoolExecutor(CONCURRENT_JOBS)
    try:
        for item in items:
            dependencies = [
                futures[upstream] for upstream in after(item) if upstream in futures
            ]
            futures[item] = pool.submit(
                inheritable_thread_target(spark)(run), item, dependencies
            )
        return [future.result() for future in futures.values()]
    finally:
        pool.shutdown(cancel_futures=True)
