"""Batch and streaming readers that load source tables with their declared schemas."""

import hashlib
import logging
from collections import defaultdict
from collections.abc import Callable
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from slotlake.columns import FEED, NETWORK, SLOT_KEY, to_ddl
from slotlake.scope import FULL_SCOPE, Scope
from slotlake.session import (
    apply_defaults,
    limit_partition_sizes,
    run_in_parallel,
    create_literal_df,
)
from slotlake.sources.feeds import Feeds
from slotlake.sources.footers import SourceError, get_input_files, require_columns
from slotlake.sources.inventory import read_inventory_files
from slotlake.sources.schemas import NODE_INVENTORY, VALIDATOR_ENTITIES, SourceTable
from slotlake.storage.dataset import PERIOD, Dataset, PartitionLayout
from slotlake.storage.files import Folder, escape_glob
from slotlake.storage.warehouse import Warehouse

log = logging.getLogger(__name__)


class Sources:
    """Reader for raw sources, stored as one ``<table>.parquet`` file or folder per table.

    Each table's files are listed once, so reads through one instance see a consistent snapshot.
    """

    def __init__(self, spark: SparkSession, path: str):
        apply_defaults(spark)
        limit_partition_sizes(spark)
        self.spark = spark
        self.folder = Folder(spark, path)
        self._opened: dict[SourceTable, DataFrame] = {}
        self._streamed: set[SourceTable] = set()
        self._checked: dict[SourceTable, set[str]] = defaultdict(set)

    def location(self, table: SourceTable) -> Folder:
        return self.folder / f"{table.name}.parquet"

    def open(self, *tables: SourceTable) -> Self:
        """List and validate tables in parallel, so a job fails fast if one is invalid."""
        run_in_parallel(self.spark, self.table, set(tables) - self._opened.keys())
        return self

    def read(self, feeds: Feeds, scope: Scope = FULL_SCOPE) -> DataFrame:
        """Read the feeds within the scope, pushing down the feed, network and range filters."""
        df = self.table(feeds.table, scope).filter(feeds.predicate())
        columns = feeds.table.columns
        # Joins add this null filter to some reads of a table. Applying it to all allows scan reuse.
        return df.filter(
            " AND ".join(f"{c} IS NOT NULL" for c in SLOT_KEY if c in columns)
        )

    def read_all(self, *selections: Feeds) -> list[DataFrame]:
        """Return one DataFrame per selection, in the order given."""
        self.open(*(feeds.table for feeds in selections))
        return [self.read(feeds) for feeds in selections]

    def table(self, table: SourceTable, scope: Scope = FULL_SCOPE) -> DataFrame:
        if table not in self._opened:
            self._opened[table] = self._open(table)
        df = self._opened[table]
        return df if scope == FULL_SCOPE else df.filter(scope.predicate(table.axis))

    def newest(self, table: SourceTable) -> Scope:
        """Return the narrowest scope known to contain the table's latest row, without a scan."""
        return FULL_SCOPE

    def lists_version(self) -> str:
        """Hash the file metadata of the inventory and entity tables, which have no positions."""
        json_folder = self.folder / NODE_INVENTORY.name
        folders = (
            json_folder,
            self.location(NODE_INVENTORY),
            self.location(VALIDATOR_ENTITIES),
        )
        return hashlib.sha256(
            repr([folder.versions() for folder in folders]).encode()
        ).hexdigest()

    def check_streams(self, *tables: SourceTable) -> None:
        """Validate new files in the given tables, defaulting to all streamed tables."""
        for table in tables or self._streamed:
            self._scan(table)

    def stream(self, table: SourceTable, **options: str) -> DataFrame:
        """Stream the table's existing and future files; see :meth:`check_streams`."""
        self._scan(table)
        self._streamed.add(table)
        # A file stream requires a directory or a glob pattern; a glob also works for a single file.
        pattern = f"{escape_glob(self.folder.path)}/{{{table.name}}}.parquet"
        # By default, Spark ignores files more than a week older than the newest one it has seen.
        options = {"maxFileAge": "36500d", **options}
        reader = self.spark.readStream.schema(to_ddl(table.columns)).options(**options)
        return reader.parquet(pattern).select(*table.columns)

    def _open(self, table: SourceTable) -> DataFrame:
        if table is NODE_INVENTORY and (self.folder / table.name).find("*.json"):
            return read_inventory_files(self.folder / table.name)
        if table.optional and not self.location(table).exists():
            log.warning("source table %s is absent; going on without it", table.name)
            return create_literal_df(self.spark, [], table.columns)
        return self._scan(table).selectExpr(*table.columns)

    def _scan(self, table: SourceTable) -> DataFrame:
        """Read the table's current files, validating the columns of any new ones."""
        location = self.location(table)
        if not location.exists():
            raise SourceError(
                f"source table {table.name} is absent from {self.folder.path}"
            )
        df = self.spark.read.schema(to_ddl(table.columns)).parquet(
            escape_glob(location.path)
        )
        files = set(get_input_files(df))
        require_columns(self.spark, table, sorted(files - self._checked[table]))
        self._checked[table] = files
        return df


class FilteredSources(Sources):
    """Wrapper that applies ``filter_fn`` to feed tables and leaves other tables unfiltered."""

    def __init__(self, raw: Sources, filter_fn: Callable[[DataFrame], DataFrame]):
        super().__init__(raw.spark, raw.folder.path)
        self._raw, self._select = raw, filter_fn

    def _open(self, table: SourceTable) -> DataFrame:
        df = self._raw.table(table)
        return self._select(df) if table.axis else df


class WarehouseSources(Sources):
    """Reader for feeds ingested into a warehouse, partitioned by feed, network and period.

    Range reads prune partitions before listing files. Tables without feeds are read from ``raw``.
    """

    def __init__(self, raw: Sources, warehouse: Warehouse):
        super().__init__(raw.spark, raw.folder.path)
        self._stored = warehouse.folder / "sources"

    def dataset(self, table: SourceTable) -> Dataset:
        layout = PartitionLayout(
            (FEED, NETWORK),
            table.axis,
            table.period,
            (table.counter,),
            often_in_order=True,
        )
        return Dataset(self._stored / table.name, table.columns, layout)

    def open(self, *tables: SourceTable) -> Self:
        """Open only the non-feed tables, since feed tables were validated during ingestion."""
        return super().open(*(table for table in tables if not table.axis))

    def table(self, table: SourceTable, scope: Scope = FULL_SCOPE) -> DataFrame:
        return (
            self.dataset(table).read(scope)
            if table.axis
            else super().table(table, scope)
        )

    def newest(self, table: SourceTable) -> Scope:
        periods = (
            int(part.values[PERIOD]) for part in self.dataset(table).partitions()
        )
        return Scope.of(max(periods, default=None))

    def stream(self, table: SourceTable, **options: str) -> DataFrame:
        return self.dataset(table).stream(**options)
