"""Shared Spark helpers for the corpus operators: input tables, columns and scratch tables."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from itertools import count

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from slotlake.llm.words import iter_text_batches
from slotlake.session import apply_defaults, get_shared_folder
from slotlake.storage.files import Folder, escape_glob

Store = Callable[[DataFrame], DataFrame]

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet file or directory ``<name>.parquet``."""
    apply_defaults(spark)
    return spark.read.parquet(escape_glob(f"{folder}/{name}.parquet"))


def has_table(spark: SparkSession, folder: str, name: str) -> bool:
    return (Folder(spark, folder) / f"{name}.parquet").exists()


def use_small_arrow_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to 8 MB unless the session already sets a limit.

    Each batch is copied several times outside the executor heap, and workers retain that memory.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, "8m")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def text_bytes() -> Column:
    return text_or_empty().cast("binary")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    name = f"_{name}"
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add a struct's fields as top-level columns, replacing any columns with the same names."""
    name = unique_column_name(df, "fields")
    df = df.withColumn(name, struct)
    fields = df.schema[name].dataType.names
    return df.withColumns({field: col(name)[field] for field in fields}).drop(name)


def map_text_batches(
    func: Callable[..., Mapping], schema_ddl: str, *extra_cols: Column
) -> Column:
    """Apply ``func`` to ``text`` in small batches, returning a struct matching ``schema_ddl``.

    ``func`` receives a list of UTF-8 texts, followed by an Arrow array for each of ``extra_cols``.
    It returns a mapping from field name to values.
    """
    use_small_arrow_batches(SparkSession.active())
    schema = StructType.fromDDL(schema_ddl)
    arrow_fields = list(to_arrow_type(schema))

    def apply(*columns: pa.Array) -> pa.Array:
        results = []
        for offset, texts in iter_text_batches(columns[0]):
            values = func(
                texts, *(column.slice(offset, len(texts)) for column in columns[1:])
            )
            arrays = [
                pa.array(values[field.name], field.type) for field in arrow_fields
            ]
            results.append(pa.StructArray.from_arrays(arrays, fields=arrow_fields))
        return pa.concat_arrays(results)

    # Mark the UDF nondeterministic, or Spark inlines it into downstream filters and runs it twice.
    return arrow_udf(apply, schema).asNondeterministic()(text_bytes(), *extra_cols)


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Store]:
    """Yield a checkpoint function that truncates lineage by writing a table to the shared folder.

    The tables survive executor loss and are deleted when the context exits. Stages upstream of a
    checkpoint are never recomputed, so their shuffle files are cleaned up immediately.
    """
    table_ids = count()
    previous_cleanup = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    with get_shared_folder(spark).working_folder() as folder:

        def checkpoint(df: DataFrame) -> DataFrame:
            path = (folder / str(next(table_ids))).path
            df.write.parquet(path)
            return spark.read.schema(df.schema).parquet(escape_glob(path))

        spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
        try:
            yield checkpoint
        finally:
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_cleanup)
