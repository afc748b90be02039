"""Source table schemas. Feeds with the same schema share a table, distinguished by ``feed``."""

from dataclasses import dataclass

from slotlake.columns import (
    BLOCK,
    CHECKPOINTS,
    DELAY,
    FEED,
    NETWORK,
    SENTRY,
    SENTRY_COLUMNS,
    SLOT,
    UPDATED,
    VOTER,
    WEI,
    Columns,
    subset,
)
from slotlake.scope import BY_BLOCK_NUMBER, BY_SLOT_TIME, Axis
from slotlake.storage.ledger import LEDGER_COLUMNS
from slotlake.storage.tables import DAILY, HOURLY, MONTHLY


@dataclass(frozen=True, eq=False)
class SourceTable:
    """A source table definition.

    ``period`` is the partition interval after ingestion. An ``optional`` table may be missing.
    """

    name: str
    columns: Columns
    axis: Axis | None = None
    period: int = 1
    optional: bool = False

    @property
    def counter(self) -> str:
        """The name of the column holding a row's chain position (slot or block number)."""
        return "slot" if self.axis == BY_SLOT_TIME else self.axis.column


def _build_slot_source_table(name: str, period: int, fields: Columns) -> SourceTable:
    columns = SLOT | {NETWORK: "string", FEED: "string", **fields, UPDATED: "timestamp"}
    return SourceTable(name, columns, BY_SLOT_TIME, period)


ATTESTATION_SIGHTINGS = _build_slot_source_table(
    "attestation_sightings",
    HOURLY,
    {
        DELAY: "bigint",
        "aggregation_bits": "string",
        VOTER: "bigint",
        "attesting_validator_committee_index": "string",
        "beacon_block_root": "string",
        **CHECKPOINTS,
        **SENTRY_COLUMNS,
    },
)

BLOCK_SIGHTINGS = _build_slot_source_table(
    "block_sightings",
    DAILY,
    {
        DELAY: "bigint",
        "block_root": "string",
        "proposer_index": "bigint",
        **SENTRY_COLUMNS,
    },
)

BLOB_SIDECARS = _build_slot_source_table(
    "blob_sidecars",
    DAILY,
    {
        DELAY: "bigint",
        "block_root": "string",
        "blob_index": "bigint",
        "kzg_commitments_count": "bigint",
        **SENTRY_COLUMNS,
    },
)

BEACON_BLOCKS = _build_slot_source_table(
    "beacon_blocks",
    MONTHLY,
    {
        "event_date_time": "timestamp",
        **BLOCK,
        "execution_payload_value": "decimal(20,0)",
        "consensus_payload_value": "decimal(20,0)",
        **subset(
            SENTRY_COLUMNS,
            SENTRY,
            "meta_client_version",
            "meta_client_implementation",
            "meta_client_geo_city",
            "meta_client_geo_country",
            "meta_client_geo_country_code",
            "meta_consensus_version",
            "meta_consensus_implementation",
        ),
    },
)

PROPOSER_DUTIES = _build_slot_source_table(
    "proposer_duties",
    MONTHLY,
    {
        "proposer_validator_index": "bigint",
        "proposer_pubkey": "string",
        SENTRY: "string",
    },
)

BEACON_COMMITTEES = _build_slot_source_table(
    "beacon_committees",
    DAILY,
    {
        "committee_index": "string",
        "validators": "array<bigint>",
        SENTRY: "string",
        "meta_client_id": "string",
    },
)

INCLUDED_ATTESTATIONS = _build_slot_source_table(
    "included_attestations",
    DAILY,
    {
        "block_slot": "bigint",
        "committee_index": "string",
        "validators": "array<bigint>",
        "beacon_block_root": "string",
        **CHECKPOINTS,
    },
)

RELAY_TRACES = _build_slot_source_table(
    "relay_traces",
    DAILY,
    {
        "relay_name": "string",
        "block_hash": "string",
        "builder_pubkey": "string",
        "proposer_pubkey": "string",
        "proposer_fee_recipient": "string",
        "gas_limit": "bigint",
        "gas_used": "bigint",
        "num_tx": "bigint",
        "value": WEI,
        "timestamp_ms": "bigint",
    },
)

STATE_ACCESSES = SourceTable(
    "state_accesses",
    {
        "block_number": "bigint",
        NETWORK: "string",
        FEED: "string",
        "transaction_index": "bigint",
        "internal_index": "bigint",
        "address": "string",
        "slot_key": "string",
        "value": "string",
        UPDATED: "timestamp",
    },
    BY_BLOCK_NUMBER,
    period=10_000,
)

VALIDATOR_ENTITIES = SourceTable(
    "validator_entities",
    {
        "validator_index": "bigint",
        NETWORK: "string",
        "entity": "string",
        UPDATED: "timestamp",
    },
    optional=True,
)

NODE_INVENTORY = SourceTable(
    "node_inventory", {NETWORK: "string", "document": "string"}, optional=True
)

PROGRESS_LEDGER = SourceTable("progress_ledger", LEDGER_COLUMNS)

FEED_TABLES = (
    ATTESTATION_SIGHTINGS,
    BLOCK_SIGHTINGS,
    BLOB_SIDECARS,
    BEACON_BLOCKS,
    PROPOSER_DUTIES,
    BEACON_COMMITTEES,
    INCLUDED_ATTESTATIONS,
    RELAY_TRACES,
    STATE_ACCESSES,
)
SOURCE_TABLES = (*FEED_TABLES, VALIDATOR_ENTITIES, NODE_INVENTORY, PROGRESS_LEDGER)


def get_feed_table(name: str) -> SourceTable:
    for table in FEED_TABLES:
        if table.name == name:
            return table
    raise ValueError(f"unknown source table {name!r}")
