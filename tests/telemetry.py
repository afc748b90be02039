"""Build small source directories row by row. All names, keys and hashes are synthetic."""

import json
from collections import defaultdict
from datetime import datetime, timezone
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from slotlake.columns import DELAY, FEED, NETWORK, SENTRY, SLOT_TIME, UPDATED, VOTER
from slotlake.sources import schemas
from slotlake.sources.feeds import TABLE_BY_FEED
from slotlake.sources.schemas import SourceTable

# Slot 0 starts 29 seconds before 2025, so the first slots cross hour, day and year boundaries.
GENESIS = 1735689571

_COLUMN_ALIASES = {"network": NETWORK, "sentry": SENTRY, "delay": DELAY, "voter": VOTER}
_ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<bigint>": pa.list_(pa.int64()),
    "decimal(20,0)": pa.decimal128(20, 0),
    "decimal(38,0)": pa.decimal128(38, 0),
}


def slot_to_unix_time(slot: int) -> int:
    return GENESIS + 12 * slot


def at(unix_time: float) -> datetime:
    return datetime.fromtimestamp(unix_time, timezone.utc)


def to_arrow_table(table: SourceTable, rows: list[dict]) -> pa.Table:
    schema = pa.schema(
        (name, _ARROW_TYPES[dtype]) for name, dtype in table.columns.items()
    )
    return pa.Table.from_pylist(rows, schema)


class Telemetry:
    """Buffer rows and write them as new Parquet files to simulate a live source directory."""

    def __init__(self, folder: Path):
        self.folder = folder
        self.pending: dict[SourceTable, list[dict]] = defaultdict(list)
        self._deliveries = 0

    def add(self, feed: str, position: int, *, stored_after: int = 1, **values) -> None:
        """Add a row at a slot or block number. Unspecified columns default to empty or zero."""
        slot_start = slot_to_unix_time(position)
        defaults = {
            FEED: feed,
            "block_number": position,
            "slot": position,
            SLOT_TIME: at(slot_start),
            "epoch": position // 32,
            "epoch_start_date_time": at(slot_to_unix_time(position // 32 * 32)),
            UPDATED: at(slot_start + stored_after),
        }
        self.add_to(TABLE_BY_FEED[feed], defaults, **values)

    def add_to(
        self, table: SourceTable, defaults: dict | None = None, **values
    ) -> None:
        overrides = {
            _COLUMN_ALIASES.get(name, name): value for name, value in values.items()
        }
        assert overrides.keys() <= table.columns.keys(), (
            overrides.keys() - table.columns.keys()
        )
        type_defaults = {"string": "", "timestamp": at(GENESIS), "array<bigint>": []}
        merged = {NETWORK: "mainnet", **(defaults or {}), **overrides}
        row = {
            name: merged.get(name, type_defaults.get(dtype, 0))
            for name, dtype in table.columns.items()
        }
        for name, dtype in table.columns.items():
            if dtype.startswith("decimal") and row[name] is not None:
                row[name] = Decimal(row[name])
        self.pending[table].append(row)

    def inventory(self, nodes: dict | str, network: str = "mainnet") -> None:
        document = (
            nodes if isinstance(nodes, str) else json.dumps({"nodes": nodes}, indent=1)
        )
        self.add_to(schemas.NODE_INVENTORY, network=network, document=document)

    def entity(self, validator: int, name: str, version: int = 0, **values) -> None:
        values |= {
            "validator_index": validator,
            "entity": name,
            UPDATED: at(GENESIS + version),
        }
        self.add_to(schemas.VALIDATOR_ENTITIES, **values)

    def processed(
        self, table: str, start: int, size: int, version: int = 0, **values
    ) -> None:
        values |= {
            "start_position": start,
            "interval_size": size,
            UPDATED: at(GENESIS + version),
        }
        self.add_to(schemas.PROGRESS_LEDGER, table_name=table, **values)

    def deliver(self, fraction: float = 1.0) -> str:
        """Flush the first ``fraction`` of each table's pending rows and return the source path."""
        for table in schemas.SOURCE_TABLES:
            rows = self.pending[table]
            count = int(len(rows) * fraction) if table.axis else len(rows)
            table_dir = self.folder / f"{table.name}.parquet"
            if count or not table_dir.exists():
                table_dir.mkdir(parents=True, exist_ok=True)
                # Write, then rename atomically, so a running stream never reads a partial file.
                pq.write_table(
                    to_arrow_table(table, rows[:count]), table_dir / "_arriving"
                )
                (table_dir / "_arriving").rename(
                    table_dir / f"{self._deliveries}.parquet"
                )
            del rows[:count]
        self._deliveries += 1
        return str(self.folder)
