"""A partitioned Parquet dataset with a declared schema.

Data is stored as plain Parquet with Hive-style partitioning, readable by any engine. Concurrent
writers are not supported.
"""

from collections import defaultdict
from collections.abc import Collection, Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    count,
    lit,
    spark_partition_id,
    xxhash64,
)

from slotlake.columns import NETWORK, Columns, to_ddl
from slotlake.functions.clock import floor_to
from slotlake.scope import FULL_SCOPE, Axis, Range, Scope
from slotlake.session import create_literal_df
from slotlake.storage.files import Folder, escape_glob

PERIOD = "period"

# Splitting a shuffle bucket splits every table partition in it, so collisions should be rare.
_MIN_BUCKETS = 2000

_SMALL_FILE_BYTES = 4 * 1024 * 1024
_MIN_ROWS_PER_FILE = 20_000
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_STAGED = "_staged"
_READY = "_READY"
_PUBLISHED = "_PUBLISHED"
_ADDING, _ADDED = "_ADDING.", "_added"


@dataclass(frozen=True)
class PartitionLayout:
    """A dataset's partitioning scheme and the sort order within its files.

    Data is partitioned by the string columns in ``split_by`` and then, if ``axis`` is set, by
    ``period``: the row's position rounded down to a multiple of ``period_size``.

    Writes shuffle by the partition columns, since every task would otherwise write a small file to
    every partition. Set ``few_folders`` to skip the shuffle where that cannot happen. With
    ``often_in_order``, writes check the data distribution first and only shuffle unclustered input.
    """

    split_by: tuple[str, ...] = (NETWORK,)
    axis: Axis | None = None
    period_size: int = 1
    sort_by: tuple[str, ...] = ()
    few_folders: bool = False
    often_in_order: bool = False

    @property
    def folder_columns(self) -> tuple[str, ...]:
        return (*self.split_by, PERIOD) if self.axis else self.split_by


@dataclass(frozen=True)
class Partition:
    """A leaf partition folder, such as ``meta_network_name=mainnet/period=1735689600``."""

    path: str

    @property
    def values(self) -> dict[str, str]:
        pairs = (segment.split("=", 1) for segment in self.path.split("/"))
        return {
            key: "" if value == _HIVE_DEFAULT_PARTITION else unquote(value)
            for key, value in pairs
        }


class Dataset:
    """A Parquet dataset that supports reads, appends and partition overwrites."""

    def __init__(self, folder: Folder, columns: Columns, layout: PartitionLayout):
        self.folder = folder
        self.columns = columns
        self.layout = layout
        self.spark = folder.spark

    def partitions(self, scope: Scope = FULL_SCOPE) -> list[Partition]:
        """List the existing partitions that overlap the scope."""
        return self._overlapping(
            map(Partition, self.folder.find(self._partition_pattern())), scope
        )

    def partitions_touched_by(self, df: DataFrame) -> list[Partition]:
        """List the existing partitions that at least one row of ``df`` belongs to."""
        key_rows = (
            self._with_period(df)
            .select(*self.layout.folder_columns)
            .distinct()
            .collect()
        )
        affected_keys = {tuple(map(str, row)) for row in key_rows}
        return [
            part
            for part in self.partitions()
            if tuple(part.values.values()) in affected_keys
        ]

    def fragmented(
        self, partitions: Iterable[Partition], max_files: int
    ) -> list[Partition]:
        """Return partitions with more than ``max_files`` files and a small average file size."""
        sizes = {part: (self.folder / part.path).size() for part in partitions}
        return [
            part
            for part, (file_count, total_bytes) in sizes.items()
            if file_count > max_files and total_bytes < file_count * _SMALL_FILE_BYTES
        ]

    def read(self, scope: Scope = FULL_SCOPE) -> DataFrame:
        """Read the rows in the scope. A narrow scope prunes partitions before listing files."""
        existing = self.partitions()
        selected = self._overlapping(existing, scope)
        read_from_root = 2 * len(selected) > len(existing)
        df = (
            self._load([self.folder])
            if read_from_root
            else self.read_partitions(selected)
        )
        return (
            df if scope == FULL_SCOPE else df.filter(scope.predicate(self.layout.axis))
        )

    def read_partitions(self, partitions: Collection[Partition]) -> DataFrame:
        return self._load([self.folder / partition.path for partition in partitions])

    def stream(self, **options: str) -> DataFrame:
        """Stream all existing rows and any that are appended later."""
        self.folder.create()
        reader = self.spark.readStream.options(**options).schema(self._stored_schema())
        return self._restore(reader.parquet(self.folder.path))

    def append(self, df: DataFrame) -> None:
        self.recover()
        self._writer(self._gathered(df)).mode("append").parquet(self.folder.path)

    def add(self, df: DataFrame, idempotency_key: str = "") -> None:
        """Append ``df`` as an all-or-nothing write, at most once per ``idempotency_key`` if given.

        Rows are written once to a staging folder, and the files are then moved into place.
        """
        self.recover()
        if idempotency_key and self.was_added(idempotency_key):
            return
        with (self.folder / _STAGED).working_folder() as staging_folder:
            Dataset(staging_folder, self.columns, self.layout).append(df)
            staging_folder.mark(_ADDING + idempotency_key)
            self._move_in(staging_folder, idempotency_key)

    def was_added(self, idempotency_key: str) -> bool:
        return (self.folder / _ADDED / idempotency_key).exists()

    def inside(self, partitions: Collection[Partition]) -> Column:
        """Build a predicate matching rows whose network and position fall in the partitions."""
        periods = defaultdict(list)
        for partition_range in map(self._range_of, partitions):
            periods[partition_range.network].append(partition_range.start)
        period = floor_to(self.layout.axis.position(), self.layout.period_size)
        filters = (
            (F.col(NETWORK) == net) & period.isin(starts)
            for net, starts in periods.items()
        )
        return reduce(or_, filters, lit(False))

    def replace(self, df: DataFrame, partitions: Collection[Partition]) -> None:
        """Overwrite ``partitions`` with ``df``, creating new partitions as needed.

        ``df`` may read from the partitions being overwritten. It is written to a staging folder
        first, so an interruption loses no data: :meth:`recover` completes the write. Call
        :meth:`recover` before listing or reading the partitions to overwrite.
        """
        if not partitions:
            self._overwrite(self._gathered(df))
            return
        with (self.folder / _STAGED).working_folder() as staging_folder:
            staged = Dataset(staging_folder, self.columns, self.layout)
            staged.append(df)
            staging_folder.mark(_READY)
            self._publish(staged)
            for partition in set(partitions) - set(staged.partitions()):
                self._write_no_rows(partition)

    def replace_all(self, df: DataFrame) -> None:
        """Overwrite the entire dataset with ``df``."""
        self.recover()
        self.replace(df, self.partitions())

    def recover(self) -> None:
        """Complete any overwrite or append that was interrupted after its data was staged."""
        for path in (self.folder / _STAGED).find(f"*/{{{_READY},{_ADDING}*}}"):
            name, marker = path.split("/")
            if marker == _READY:
                self._publish(
                    Dataset(self.folder / _STAGED / name, self.columns, self.layout)
                )
            else:
                self._move_in(
                    self.folder / _STAGED / name, marker.removeprefix(_ADDING)
                )

    def _move_in(self, staging_folder: Folder, idempotency_key: str) -> None:
        for file in staging_folder.find(f"{self._partition_pattern()}/*.parquet"):
            staging_folder.hand_over(file, self.folder)
        if idempotency_key:
            (self.folder / _ADDED).mark(idempotency_key)
        staging_folder.change_mark(_ADDING + idempotency_key, _PUBLISHED)

    def _partition_pattern(self) -> str:
        return "/".join(f"{name}=*" for name in self.layout.folder_columns)

    def _publish(self, staged: "Dataset") -> None:
        self._overwrite(self._with_period(staged.read()))
        staged.folder.change_mark(_READY, _PUBLISHED)

    def _overwrite(self, df: DataFrame) -> None:
        writer = self._writer(df).option("partitionOverwriteMode", "dynamic")
        writer.mode("overwrite").parquet(self.folder.path)

    def _write_no_rows(self, partition: Partition) -> None:
        """Truncate a partition, since dynamic overwrite skips partitions that receive no rows."""
        empty_df = create_literal_df(self.spark, [], self.columns).drop(
            *self.layout.split_by
        )
        empty_df.write.mode("overwrite").parquet((self.folder / partition.path).path)

    def _gathered(self, df: DataFrame) -> DataFrame:
        """Cast to the schema and rebalance by partition if needed; AQE splits large partitions."""
        casts = [
            f"CAST(`{name}` AS {dtype}) AS `{name}`"
            for name, dtype in self.columns.items()
        ]
        cast_df = self._with_period(df.selectExpr(*casts))
        if (
            self.layout.few_folders
            or self.layout.often_in_order
            and self._makes_few_files(cast_df)
        ):
            return cast_df
        shuffle_partitions = int(
            df.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        buckets = (
            max(shuffle_partitions, _MIN_BUCKETS)
            if self.layout.axis
            else shuffle_partitions
        )
        return cast_df.hint("rebalance", buckets, *self.layout.folder_columns)

    def _makes_few_files(self, df: DataFrame) -> bool:
        """Return whether ``df`` can be written without a shuffle.

        This holds if it would produce about two files per partition, or reasonably large files.
        """
        partition_hash = xxhash64(*self.layout.folder_columns).alias("folder")
        keys_df = df.select(spark_partition_id().alias("task"), partition_hash)
        aggs = count("*"), approx_count_distinct("folder"), F.sum("count")
        n_files, n_partitions, n_rows = (
            keys_df.groupBy("task", "folder").count().agg(*aggs).first()
        )
        return n_files <= 2 * n_partitions + (n_rows or 0) // _MIN_ROWS_PER_FILE

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        partition_cols = self.layout.folder_columns
        sorted_df = df.sortWithinPartitions(*partition_cols, *self.layout.sort_by)
        return sorted_df.write.partitionBy(*partition_cols).option(
            "compression", "zstd"
        )

    def _with_period(self, df: DataFrame) -> DataFrame:
        axis = self.layout.axis
        period_size = self.layout.period_size
        return (
            df.withColumn(PERIOD, floor_to(axis.position(), period_size))
            if axis
            else df
        )

    def _overlapping(
        self, partitions: Iterable[Partition], scope: Scope
    ) -> list[Partition]:
        return [part for part in partitions if scope.meeting(self._range_of(part))]

    def _range_of(self, partition: Partition) -> Range:
        values = partition.values
        if not self.layout.axis:
            return Range(values.get(NETWORK))
        start = int(values[PERIOD])
        return Range(values.get(NETWORK), start, start + self.layout.period_size - 1)

    def _stored_schema(self) -> str:
        """Return the schema DDL with partition columns last.

        A stream that starts on an empty folder needs the columns in this order.
        """
        partition_cols = self.layout.folder_columns
        data_cols = {
            col: dtype
            for col, dtype in self.columns.items()
            if col not in partition_cols
        }
        return to_ddl(
            data_cols | {col: self.columns.get(col, "bigint") for col in partition_cols}
        )

    def _load(self, folders: Sequence[Folder]) -> DataFrame:
        if not folders:
            return create_literal_df(self.spark, [], self.columns)
        reader = self.spark.read.schema(self._stored_schema()).option(
            "basePath", self.folder.path
        )
        return self._restore(
            reader.parquet(*(escape_glob(folder.path) for folder in folders))
        )

    def _restore(self, df: DataFrame) -> DataFrame:
        """Restore the declared column order and the empty strings that partitioning made null."""
        split_by = self.layout.split_by
        return df.selectExpr(
            *(
                f"coalesce({c}, '') AS {c}" if c in split_by else f"`{c}`"
                for c in self.columns
            )
        )
