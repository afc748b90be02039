"""Detect Parquet files with missing columns, which Spark would silently read as nulls."""

from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from slotlake.columns import Columns, to_ddl
from slotlake.sources.schemas import SourceTable
from slotlake.storage.files import escape_glob

# One sentinel per type, outside the range of real data so min/max statistics can rule it out.
_SENTINEL_VALUES = {
    "bigint": "-9223372036854775807L",
    "decimal": "-999999999999999999BD",
    "double": "-1E308",
    "string": "'\\U0010FFFF'",
    "timestamp": "TIMESTAMP '1901-01-01 00:00:00Z'",
    "array<bigint>": "ARRAY(-9223372036854775807L)",
}


class SourceError(ValueError):
    """Raised when a source table is missing or its columns do not match the declared schema."""


def get_input_files(df: DataFrame) -> list[str]:
    """Return the DataFrame's input files as glob-escaped paths that Spark readers accept."""
    return [escape_glob(unquote(uri)) for uri in df.inputFiles()]


def require_columns(
    spark: SparkSession, table: SourceTable, files: Sequence[str]
) -> None:
    """Raise :class:`SourceError` if any file is missing a non-partition column."""
    data_columns = {
        name: data_type
        for name, data_type in table.columns.items()
        if not all(f"/{name}=" in file for file in files)
    }
    for file in (
        _find_suspect_files(spark, data_columns, files) if len(files) > 1 else files
    ):
        file_columns = spark.read.parquet(file).columns
        if missing := [name for name in data_columns if name not in file_columns]:
            raise SourceError(
                f"source table {table.name} lacks columns {missing}: "
                f"{file} lacks the column {missing[0]}"
            )


def _find_suspect_files(
    spark: SparkSession, columns: Columns, files: Sequence[str]
) -> list[str]:
    """Find files that may be missing a column, using a distributed scan.

    Each column defaults to a sentinel value that appears when a file lacks that column. The
    sentinel filter is pushed down, so complete files are skipped based on their footer statistics.
    Only array columns, which do not support predicate pushdown, are actually read.
    """
    sentinels = {
        name: _SENTINEL_VALUES[dtype.split("(")[0]] for name, dtype in columns.items()
    }
    schema = StructType.fromDDL(to_ddl(columns))
    for field in schema:
        field.metadata = {"EXISTS_DEFAULT": sentinels[field.name]}
    df = spark.read.schema(schema).parquet(*files)
    array_cols = [name for name, dtype in columns.items() if dtype.startswith("array")]
    uris = set()
    for names in filter(
        None, ([name for name in sentinels if name not in array_cols], array_cols)
    ):
        matched_df = df.filter(
            " OR ".join(f"{name} = {sentinels[name]}" for name in names)
        )
        uris.update(
            uri
            for (uri,) in matched_df.select("_metadata.file_path").distinct().collect()
        )
    return [escape_glob(unquote(uri)) for uri in sorted(uris)]
