"""The three types of derived table and their write semantics.

* A **slot table** is a time series. A write overwrites a range, so reruns never create duplicates.
* A **snapshot** is fully recomputed. A write overwrites all rows for a network.
* An **accumulated table** aggregates ranges, in any order, into one row per key.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from datetime import datetime, timezone
from functools import partial
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, lit, struct

from slotlake.columns import NETWORK, SLOT_KEY, UPDATED, Columns
from slotlake.functions.clock import DAY, HOUR
from slotlake.operators.grouping import repartition_by_slot, first_row
from slotlake.operators.joins import merge_duplicates, broadcast_or_salted_join
from slotlake.scope import BY_BLOCK_NUMBER, BY_SLOT_TIME, FULL_SCOPE, Axis, Scope
from slotlake.session import cached, scratch_table
from slotlake.storage.dataset import Dataset, PartitionLayout, Partition
from slotlake.storage.files import Folder

# Partition periods for tables with about 30,000, 1,000 and 10 rows per slot, respectively.
# They limit the data that a small refresh must rewrite to a few million rows.
HOURLY, DAILY, MONTHLY = HOUR, DAY, 30 * DAY

# Maximum range size by partition period. An interrupted build loses at most one range per table.
RANGE_DAYS = {HOURLY: 30, DAILY: 90, MONTHLY: 180}


@dataclass(frozen=True, eq=False)
class Table(ABC):
    """A table definition: its name, its schema excluding the network column, and its unique key."""

    name: str
    fields: Columns
    unique_by: tuple[str, ...] = ()

    axis: ClassVar[Axis | None] = None

    @property
    def range_days(self) -> int:
        """Days of input processed per build job. For block ranges, a day counts as 86,400 blocks."""
        return RANGE_DAYS[HOURLY]

    @property
    def columns(self) -> dict[str, str]:
        return {NETWORK: "string", **self.fields}

    @property
    def key(self) -> tuple[str, ...]:
        return (NETWORK, *self.unique_by)

    @abstractmethod
    def open(self, folder: Folder) -> "Store":
        """Return the store for this table in ``folder``, which may not exist yet."""


@dataclass(frozen=True, eq=False)
class SlotTable(Table):
    """A time series table in which ``unique_by`` identifies a row within a slot.

    Set ``in_slot_ranges`` if each task computes one slot range, so that writes avoid a shuffle.
    """

    period: int = MONTHLY
    in_slot_ranges: bool = False

    axis: ClassVar[Axis] = BY_SLOT_TIME

    @property
    def range_days(self) -> int:
        return RANGE_DAYS[self.period]

    @property
    def key(self) -> tuple[str, ...]:
        return (*SLOT_KEY, *self.unique_by)

    def open(self, folder: Folder) -> "SlotStore":
        layout = PartitionLayout(
            axis=self.axis,
            period_size=self.period,
            sort_by=self.key[1:],
            few_folders=self.in_slot_ranges,
        )
        return SlotStore(
            self, Dataset(folder, self.columns | {UPDATED: "timestamp"}, layout)
        )


@dataclass(frozen=True, eq=False)
class Snapshot(Table):
    """A fully recomputed table. With ``keep_if_empty``, networks with no new rows keep their data.

    A running forward fill refreshes it once the chain has advanced by ``cadence`` seconds.
    """

    keep_if_empty: bool = False
    cadence: int = DAY

    def open(self, folder: Folder) -> "SnapshotStore":
        layout = PartitionLayout(sort_by=self.unique_by)
        return SnapshotStore(
            self, Dataset(folder, self.columns | {UPDATED: "timestamp"}, layout)
        )


@dataclass(frozen=True, eq=False, kw_only=True)
class AccumulatedTable(Table):
    """An incrementally aggregated table.

    ``fold`` reduces rows to one per key and must be insensitive to row order and duplicates.
    ``tie_breakers`` are stored for use by ``fold`` but are not part of the declared schema.
    """

    fold: Callable[[DataFrame], DataFrame]
    tie_breakers: Columns = field(default_factory=dict)

    axis: ClassVar[Axis] = BY_BLOCK_NUMBER

    def open(self, folder: Folder) -> "AccumulatedStore":
        columns = {"layer": "string", **self.columns, **self.tie_breakers}
        layout = PartitionLayout(
            split_by=("layer", NETWORK), sort_by=self.unique_by, few_folders=True
        )
        return AccumulatedStore(self, Dataset(folder, columns, layout))


class SlotSummary(AccumulatedTable):
    """An accumulated table whose input ranges are defined by slot time."""

    axis: ClassVar[Axis] = BY_SLOT_TIME


def add_run_timestamp(df: DataFrame, run_at: datetime | None = None) -> DataFrame:
    """Add the run timestamp column, defaulting to the current time."""
    return df.withColumn(UPDATED, lit(run_at or datetime.now(timezone.utc)))


class Store(ABC):
    """Reads and writes a table through its underlying dataset."""

    def __init__(self, table: Table, dataset: Dataset):
        self.table = table
        self.dataset = dataset

    def read(self, scope: Scope = FULL_SCOPE) -> DataFrame:
        """Return one row per key within the scope, including all stored columns."""
        return self.read_keys(lambda df: df, scope)

    def read_keys(
        self, key_filter: Callable[[DataFrame], DataFrame], scope: Scope
    ) -> DataFrame:
        """Like :meth:`read`, but return only the rows whose keys pass ``key_filter``."""
        return key_filter(self.dataset.read(scope))

    def read_all(self, scope: Scope = FULL_SCOPE) -> DataFrame:
        """Like :meth:`read`, but intended for full scans rather than key lookups."""
        return self.read(scope)

    @abstractmethod
    def write(
        self, df: DataFrame, scope: Scope = FULL_SCOPE, run_at: datetime | None = None
    ):
        """Write the rows computed for the scope."""


class SlotStore(Store):
    """Appends new rows as new files and rewrites partitions only for updates or compaction."""

    table: SlotTable

    MAX_SMALL_FILES = 64

    def write(
        self, df: DataFrame, scope: Scope = FULL_SCOPE, run_at: datetime | None = None
    ):
        """Overwrite the scope, preserving the rows outside it and their run timestamps."""
        self.dataset.recover()
        in_scope = scope.predicate(BY_SLOT_TIME)
        df = add_run_timestamp(df.select(*self.table.columns).filter(in_scope), run_at)
        if partitions := self.dataset.partitions(scope):
            existing_df = self.dataset.read_partitions(partitions)
            is_new = existing_df.filter(in_scope).isEmpty()
            if is_new and not self.dataset.fragmented(partitions, self.MAX_SMALL_FILES):
                self.dataset.add(df)
                return
            unchanged_df = existing_df.filter(~in_scope)
            df = df.unionByName(
                repartition_by_slot(unchanged_df)
                if self.table.in_slot_ranges
                else unchanged_df
            )
        self.dataset.replace(df, partitions)

    def replace_slots(self, df: DataFrame, run_at: datetime | None = None) -> None:
        """Overwrite only the slots present in ``df``, which need not be contiguous."""

        def overwrite_slots(updates_df: DataFrame, partitions: list[Partition]) -> None:
            existing_df = self.dataset.read_partitions(partitions)
            slots_df = updates_df.select(*SLOT_KEY).distinct()
            unchanged_df = broadcast_or_salted_join(
                existing_df, slots_df, SLOT_KEY, self.table.key, "left_anti"
            )
            self.dataset.replace(unchanged_df.unionByName(updates_df), partitions)

        self._merge(df, overwrite_slots, run_at)

    def keep_lowest(self, df: DataFrame, order_by: Sequence[str]) -> None:
        """Upsert rows, replacing an existing row only if the new one sorts lower by ``order_by``.

        Discarded rows cause no writes, and new keys can be appended without a partition rewrite.
        """
        key = list(self.table.key)
        sort_key = struct(*order_by)

        def upsert(updates_df: DataFrame, partitions: list[Partition]) -> None:
            existing_df = self.dataset.read_partitions(partitions).select(
                *key, sort_key.alias("rival")
            )
            existing_df = broadcast_or_salted_join(
                existing_df, updates_df.select(*key), key, key, "left_semi"
            )
            joined_df = updates_df.join(existing_df, key, "left")
            with scratch_table(
                joined_df.filter(isnull("rival") | (sort_key < col("rival")))
            ) as upserts_df:
                updated_partitions = self.dataset.partitions_touched_by(
                    upserts_df.filter(isnotnull("rival"))
                )
                to_rewrite = {
                    *updated_partitions,
                    *self.dataset.fragmented(partitions, self.MAX_SMALL_FILES),
                }
                upserts_df, needs_rewrite = upserts_df.drop(
                    "rival"
                ), self.dataset.inside(to_rewrite)
                if to_rewrite:
                    combined_df = self.dataset.read_partitions(to_rewrite).unionByName(
                        upserts_df.filter(needs_rewrite)
                    )
                    self.dataset.replace(
                        first_row(combined_df, key, order_by), to_rewrite
                    )
                self.dataset.add(upserts_df.filter(~needs_rewrite))

        self._merge(df, upsert)

    def _merge(
        self,
        df: DataFrame,
        merge_fn: Callable[[DataFrame, list[Partition]], None],
        run_at: datetime | None = None,
    ) -> None:
        """Call ``merge_fn`` with the timestamped rows and the existing partitions they affect."""
        self.dataset.recover()
        updates_df = add_run_timestamp(df.select(*self.table.columns), run_at)
        if not self.dataset.partitions():
            self.dataset.replace(updates_df, [])
            return
        with cached(updates_df):
            merge_fn(updates_df, self.dataset.partitions_touched_by(updates_df))


class SnapshotStore(Store):
    """Keeps the previous snapshot readable until the new one has been computed."""

    table: Snapshot

    def write(
        self, df: DataFrame, scope: Scope = FULL_SCOPE, run_at: datetime | None = None
    ):
        """Overwrite the networks in the scope, removing their previous snapshot rows."""
        self.dataset.recover()
        stale_partitions = (
            [] if self.table.keep_if_empty else self.dataset.partitions(scope)
        )
        self.dataset.replace(add_run_timestamp(df, run_at), stale_partitions)


class AccumulatedStore(Store):
    """A merge-on-read store for accumulated tables.

    Keys are never deleted, so rewriting the table for every range would get increasingly expensive.
    The first write creates the ``base`` layer, later writes append to the ``delta`` layer, and
    reads merge the two. The delta is compacted into the base past a size or file count threshold.
    """

    table: AccumulatedTable

    MAX_DELTA_FILES = 512
    SMALL_DELTA_BYTES = 128 * 1024 * 1024

    def read_keys(
        self, key_filter: Callable[[DataFrame], DataFrame], scope: Scope
    ) -> DataFrame:
        """Filter before merging the layers, so that only the selected keys are shuffled."""
        return self._read(scope, key_filter, self.table.fold)

    def read_all(self, scope: Scope = FULL_SCOPE) -> DataFrame:
        """Read all keys, aggregating only those with more than one stored row."""
        fold = partial(merge_duplicates, key=self.table.key, fold=self.table.fold)
        return self._read(scope, lambda df: df, fold)

    def write(
        self, df: DataFrame, scope: Scope = FULL_SCOPE, run_at: datetime | None = None
    ):
        """Append rows that are already unique by key. Only compaction rewrites existing rows."""
        self.dataset.recover()
        if not self.dataset.partitions():
            # Use replace, since an append would also commit files left by a killed attempt.
            self.dataset.replace(df.withColumn("layer", lit("base")), [])
            return
        self.dataset.append(df.withColumn("layer", lit("delta")))
        if self._delta_has_grown():
            self.compact()

    def compact(self) -> None:
        """Merge the delta layer into the base layer, leaving one stored row per key."""
        self.dataset.recover()
        compacted_df = self.read().withColumn("layer", lit("base"))
        self.dataset.replace(compacted_df, self.dataset.partitions())

    def _read(self, scope: Scope, key_filter: Callable, fold: Callable) -> DataFrame:
        partitions = self.dataset.partitions(scope)
        df = key_filter(self.dataset.read_partitions(partitions).drop("layer"))
        delta_partitions = [
            partition
            for partition in partitions
            if partition.values["layer"] == "delta"
        ]
        has_delta_rows = (
            delta_partitions
            and not self.dataset.read_partitions(delta_partitions).isEmpty()
        )
        return fold(df) if has_delta_rows else df

    def _delta_has_grown(self) -> bool:
        delta_files, delta_size = (self.dataset.folder / "layer=delta").size()
        base_files, base_size = (self.dataset.folder / "layer=base").size()
        too_many_files = delta_files > max(self.MAX_DELTA_FILES, base_files)
        return too_many_files or delta_size > max(
            self.SMALL_DELTA_BYTES, base_size // 2
        )
