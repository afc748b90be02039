"""The root directory for derived tables, their progress ledger and streaming checkpoints."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from slotlake.columns import NETWORK
from slotlake.scope import FULL_SCOPE, Scope
from slotlake.session import apply_defaults, make_scratch_path
from slotlake.storage.files import Folder
from slotlake.storage.ledger import Ledger
from slotlake.storage.tables import Store, Table


class Warehouse:
    """A warehouse at ``path``, defaulting to a new one in the session's shared scratch directory."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        apply_defaults(spark)
        self.spark = spark
        self.folder = Folder(spark, path or make_scratch_path(spark, "warehouse"))
        self.ledger = Ledger(self.folder / "progress_ledger")

    def store(self, table: Table) -> Store:
        return table.open(self.folder / table.name)

    def read(self, table: Table, scope: Scope = FULL_SCOPE) -> DataFrame:
        """Read the declared columns. Use ``store(table).read()`` to include the run timestamp."""
        return self.store(table).read(scope).select(*table.columns)

    def networks(self, tables: Iterable[Table], scope: Scope = FULL_SCOPE) -> set[str]:
        """Return the networks in the scope that have a partition in any of the tables."""
        datasets = (self.store(table).dataset for table in tables)
        return {
            partition.values[NETWORK]
            for dataset in datasets
            for partition in dataset.partitions(scope)
        }

    def checkpoint_path(self, stream_name: str) -> str:
        """Return a stream's checkpoint location, stored alongside its output to keep them in sync."""
        return (self.folder / "checkpoints" / stream_name).path
