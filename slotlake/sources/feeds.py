"""Feed names for each source table and the feed selections that jobs read."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import col, lit

from slotlake.columns import FEED
from slotlake.functions.clock import SLOT_SECONDS
from slotlake.sources import schemas
from slotlake.sources.schemas import SourceTable

# Values of the `feed` column. Feeds prefixed with `canonical_` contain finalized data.
API_ATTESTATION = "beacon_api_eth_v1_events_attestation"
GOSSIP_ATTESTATION = "libp2p_gossipsub_beacon_attestation"
API_BLOCK = "beacon_api_eth_v1_events_block"
API_BLOCK_GOSSIP = "beacon_api_eth_v1_events_block_gossip"
API_HEAD = "beacon_api_eth_v1_events_head"
GOSSIP_BLOCK = "libp2p_gossipsub_beacon_block"
API_BLOB = "beacon_api_eth_v1_events_blob_sidecar"
GOSSIP_BLOB = "libp2p_gossipsub_blob_sidecar"
API_DATA_COLUMN = "beacon_api_eth_v1_events_data_column_sidecar"
GOSSIP_DATA_COLUMN = "libp2p_gossipsub_data_column_sidecar"
CANONICAL_BLOB = "canonical_beacon_blob_sidecar"
API_BLOCK_CONTENTS = "beacon_api_eth_v2_beacon_block"
API_CANDIDATE_BLOCK = "beacon_api_eth_v3_validator_block"
CANONICAL_BLOCK = "canonical_beacon_block"
API_PROPOSER_DUTY = "beacon_api_eth_v1_proposer_duty"
CANONICAL_PROPOSER_DUTY = "canonical_beacon_proposer_duty"
API_COMMITTEE = "beacon_api_eth_v1_beacon_committee"
CANONICAL_COMMITTEE = "canonical_beacon_committee"
CANONICAL_ATTESTATION = "canonical_beacon_elaborated_attestation"
RELAY_BID = "mev_relay_bid_trace"
RELAY_DELIVERY = "mev_relay_proposer_payload_delivered"
NONCE_READS = "canonical_execution_nonce_reads"
NONCE_DIFFS = "canonical_execution_nonce_diffs"
BALANCE_READS = "canonical_execution_balance_reads"
BALANCE_DIFFS = "canonical_execution_balance_diffs"
STORAGE_READS = "canonical_execution_storage_reads"
STORAGE_DIFFS = "canonical_execution_storage_diffs"
CONTRACTS = "canonical_execution_contracts"


def get_settling_lag(feed: str) -> int:
    """Return how many seconds of recent data may be incomplete: one slot, or 0 if finalized."""
    return 0 if feed.startswith("canonical_") else SLOT_SECONDS


@dataclass(frozen=True)
class Feeds:
    """A selection of feeds from one source table.

    The table is complete up to the position reached by all feeds in ``names``, or by any of them
    if ``any_of`` is set. If ``all_but`` is set, every feed not listed in it is read, so new
    sighting feeds are included automatically.
    """

    table: SourceTable
    names: tuple[str, ...] = ()
    any_of: bool = False
    all_but: tuple[str, ...] | None = None

    def includes(self, feed: str) -> bool:
        return feed in self.names if self.all_but is None else feed not in self.all_but

    def predicate(self) -> Column:
        if self.all_but:
            return ~col(FEED).isin(*self.all_but)
        if self.all_but is None and self.names:
            return col(FEED).isin(*self.names)
        return lit(True)


VOTE_SIGHTINGS = Feeds(
    schemas.ATTESTATION_SIGHTINGS, (API_ATTESTATION, GOSSIP_ATTESTATION), all_but=()
)
INCLUDED_VOTES = Feeds(
    schemas.INCLUDED_ATTESTATIONS, (CANONICAL_ATTESTATION,), all_but=()
)
LIVE_COMMITTEES = Feeds(schemas.BEACON_COMMITTEES, (API_COMMITTEE,))
FINALIZED_COMMITTEES = Feeds(schemas.BEACON_COMMITTEES, (CANONICAL_COMMITTEE,))

BLOCK_SIGHTINGS = Feeds(
    schemas.BLOCK_SIGHTINGS,
    (API_BLOCK, API_BLOCK_GOSSIP, API_HEAD, GOSSIP_BLOCK),
    all_but=(),
)
# A head event reports the node's current head block, which may belong to a different slot.
BLOCK_ARRIVALS = Feeds(
    schemas.BLOCK_SIGHTINGS,
    (API_BLOCK, API_BLOCK_GOSSIP, GOSSIP_BLOCK),
    all_but=(API_HEAD,),
)
LIVE_BLOCKS = Feeds(schemas.BEACON_BLOCKS, (API_BLOCK_CONTENTS,))
CANDIDATE_BLOCKS = Feeds(schemas.BEACON_BLOCKS, (API_CANDIDATE_BLOCK,))
FINALIZED_BLOCKS = Feeds(schemas.BEACON_BLOCKS, (CANONICAL_BLOCK,))
CHAIN_BLOCKS = Feeds(schemas.BEACON_BLOCKS, (API_BLOCK_CONTENTS, CANONICAL_BLOCK))
LIVE_PROPOSER_DUTIES = Feeds(schemas.PROPOSER_DUTIES, (API_PROPOSER_DUTY,))
FINALIZED_PROPOSER_DUTIES = Feeds(schemas.PROPOSER_DUTIES, (CANONICAL_PROPOSER_DUTY,))

BLOB_EVENTS = Feeds(schemas.BLOB_SIDECARS, (API_BLOB,))
BLOB_SIGHTINGS = Feeds(schemas.BLOB_SIDECARS, (API_BLOB, GOSSIP_BLOB), any_of=True)
LIVE_SIDECARS = Feeds(
    schemas.BLOB_SIDECARS,
    (API_BLOB, GOSSIP_BLOB, API_DATA_COLUMN, GOSSIP_DATA_COLUMN),
    any_of=True,
)
FINALIZED_BLOBS = Feeds(schemas.BLOB_SIDECARS, (CANONICAL_BLOB,))

BIDS = Feeds(schemas.RELAY_TRACES, (RELAY_BID,))
DELIVERIES = Feeds(schemas.RELAY_TRACES, (RELAY_DELIVERY,))

STORAGE_ACCESSES = Feeds(schemas.STATE_ACCESSES, (STORAGE_READS, STORAGE_DIFFS))
CONTRACT_CREATIONS = Feeds(schemas.STATE_ACCESSES, (CONTRACTS,))
ACCOUNT_ACCESSES = Feeds(
    schemas.STATE_ACCESSES,
    (
        NONCE_READS,
        NONCE_DIFFS,
        BALANCE_READS,
        BALANCE_DIFFS,
        *STORAGE_ACCESSES.names,
        CONTRACTS,
    ),
    all_but=(),
)

INVENTORY = Feeds(schemas.NODE_INVENTORY)
ENTITIES = Feeds(schemas.VALIDATOR_ENTITIES)

TABLE_BY_FEED = {
    name: selection.table
    for selection in (
        VOTE_SIGHTINGS,
        INCLUDED_VOTES,
        LIVE_COMMITTEES,
        FINALIZED_COMMITTEES,
        BLOCK_SIGHTINGS,
        LIVE_BLOCKS,
        CANDIDATE_BLOCKS,
        FINALIZED_BLOCKS,
        LIVE_PROPOSER_DUTIES,
        FINALIZED_PROPOSER_DUTIES,
        LIVE_SIDECARS,
        FINALIZED_BLOBS,
        BIDS,
        DELIVERIES,
        ACCOUNT_ACCESSES,
    )
    for name in selection.names
}
