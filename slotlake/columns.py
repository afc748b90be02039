"""Column names and column groups shared by source and derived tables.

A schema is a plain mapping from column name to Spark SQL type, so groups combine with ``|``.
"""

from collections.abc import Mapping

Columns = Mapping[str, str]

NETWORK = "meta_network_name"
FEED = "feed"
SLOT_TIME = "slot_start_date_time"
UPDATED = "updated_date_time"
SENTRY = "meta_client_name"
DELAY = "propagation_slot_start_diff"
VOTER = "attesting_validator_index"

# Slot numbers are not unique across networks, so the key must include the network.
SLOT_KEY = (NETWORK, "slot")

# Amounts can exceed 2^64 and are compared exactly, which rules out both bigint and double.
WEI = "decimal(38,0)"

SLOT_TIME_COLUMNS = {
    SLOT_TIME: "timestamp",
    "epoch": "bigint",
    "epoch_start_date_time": "timestamp",
}
SLOT = {"slot": "bigint"} | SLOT_TIME_COLUMNS

SENTRY_IDENTITY = {
    "username": "string",
    "node_id": "string",
    "classification": "string",
}

SENTRY_ATTRIBUTES = {
    "meta_client_version": "string",
    "meta_client_implementation": "string",
    "meta_client_geo_city": "string",
    "meta_client_geo_country": "string",
    "meta_client_geo_country_code": "string",
    "meta_client_geo_continent_code": "string",
    "meta_client_geo_longitude": "double",
    "meta_client_geo_latitude": "double",
    "meta_client_geo_autonomous_system_number": "bigint",
    "meta_client_geo_autonomous_system_organization": "string",
    "meta_consensus_version": "string",
    "meta_consensus_implementation": "string",
}
SENTRY_COLUMNS = {SENTRY: "string"} | SENTRY_ATTRIBUTES

CHECKPOINTS = {
    "source_epoch": "bigint",
    "source_epoch_start_date_time": "timestamp",
    "source_root": "string",
    "target_epoch": "bigint",
    "target_epoch_start_date_time": "timestamp",
    "target_root": "string",
}

BLOCK_CONTENTS = {
    "block_version": "string",
    "block_total_bytes": "bigint",
    "block_total_bytes_compressed": "bigint",
    "parent_root": "string",
    "state_root": "string",
    "proposer_index": "bigint",
    "eth1_data_block_hash": "string",
    "eth1_data_deposit_root": "string",
    "execution_payload_block_hash": "string",
    "execution_payload_block_number": "bigint",
    "execution_payload_fee_recipient": "string",
    "execution_payload_base_fee_per_gas": WEI,
    "execution_payload_blob_gas_used": "bigint",
    "execution_payload_excess_blob_gas": "bigint",
    "execution_payload_gas_limit": "bigint",
    "execution_payload_gas_used": "bigint",
    "execution_payload_state_root": "string",
    "execution_payload_parent_hash": "string",
    "execution_payload_transactions_count": "bigint",
    "execution_payload_transactions_total_bytes": "bigint",
    "execution_payload_transactions_total_bytes_compressed": "bigint",
}
BLOCK = {"block_root": "string"} | BLOCK_CONTENTS


def to_ddl(columns: Columns) -> str:
    """Format the schema as a DDL string for Spark's readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())


def subset(columns: Columns, *names: str) -> dict[str, str]:
    """Select the named columns from a group, in the given order."""
    return {name: columns[name] for name in names}
