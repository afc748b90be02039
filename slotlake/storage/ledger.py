"""Progress ledger that tracks which ranges of each warehouse table have been written."""

from collections import defaultdict
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from slotlake.columns import NETWORK, UPDATED, subset
from slotlake.operators.intervals import merge_overlapping_ranges
from slotlake.scope import Range, Scope
from slotlake.session import create_literal_df
from slotlake.storage.dataset import Dataset, PartitionLayout
from slotlake.storage.files import Folder
from slotlake.storage.tables import add_run_timestamp

LEDGER_COLUMNS = {
    NETWORK: "string",
    "table_name": "string",
    "start_position": "bigint",
    "interval_size": "bigint",
    UPDATED: "timestamp",
}


class Ledger:
    """Stores one row per network, table and inclusive range. Ranges sharing a boundary are merged."""

    def __init__(self, folder: Folder):
        layout = PartitionLayout(
            split_by=("table_name",), sort_by=(NETWORK, "start_position")
        )
        self.dataset = Dataset(folder, LEDGER_COLUMNS, layout)

    def read(self) -> DataFrame:
        return self.dataset.read()

    def record(
        self, table_name: str, completed: Scope, *, covered: Scope | None = None
    ) -> None:
        """Mark ranges as completed. Call this only after their rows have been written.

        A new row supersedes an older row with the same start position. To keep coverage from
        shrinking, each range is extended to the end of the contiguous completed range containing
        it. Pass the table's current coverage as ``covered`` if it is already known. Each table
        appends to its own directory, so tables can be built concurrently.
        """
        if not completed:
            return
        new_coverage = completed | (
            self.coverage()[table_name] if covered is None else covered
        )
        entries_df = create_literal_df(
            self.dataset.spark,
            [
                (
                    span.network,
                    span.start,
                    new_coverage.meeting(span)[0].end - span.start,
                )
                for span in completed
            ],
            subset(LEDGER_COLUMNS, NETWORK, "start_position", "interval_size"),
        )
        add_run_timestamp(entries_df).coalesce(1).write.mode("append").parquet(
            self._folder_of(table_name).path
        )

    def knows(self, table_name: str) -> bool:
        return bool(self._folder_of(table_name).find("*.parquet"))

    def coverage(self) -> Mapping[str, Scope]:
        """Return the completed ranges, keyed by table name.

        Ranges are merged in Spark first, so the driver collects only one row per contiguous range.
        """
        self.dataset.recover()
        ranges_by_table = defaultdict(list)
        if self.dataset.partitions():
            end = col("start_position") + col("interval_size")
            merged_df = merge_overlapping_ranges(self.read()).select(
                "table_name", NETWORK, "start_position", end
            )
            for table_name, *span in merged_df.collect():
                ranges_by_table[table_name].append(Range(*span))
        return defaultdict(
            Scope, {name: Scope(spans) for name, spans in ranges_by_table.items()}
        )

    def consolidate(self) -> None:
        """Compact the ledger to one row per contiguous range without changing its coverage."""
        self.dataset.recover()
        self.dataset.replace_all(
            add_run_timestamp(merge_overlapping_ranges(self.read()))
        )

    def _folder_of(self, table_name: str) -> Folder:
        return self.dataset.folder / f"table_name={table_name}"
