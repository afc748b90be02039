"""Read single-feed files in the format that collectors publish.

These files have no ``feed`` column, omit columns that only the table's other feeds populate, and
use different names for a few columns. They may also have extra columns that no table uses.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from slotlake.columns import DELAY, FEED, NETWORK, SENTRY_COLUMNS
from slotlake.sources import feeds
from slotlake.sources.footers import SourceError
from slotlake.sources.reader import Sources

# Per-feed mapping from table column name to the feed's column name, where the two differ.
COLUMN_NAMES_BY_FEED = {
    feeds.API_BLOCK: {"block_root": "block"},
    feeds.API_BLOCK_GOSSIP: {"block_root": "block"},
    feeds.API_HEAD: {"block_root": "block"},
    feeds.GOSSIP_BLOCK: {"block_root": "block"},
    feeds.GOSSIP_BLOB: {"block_root": "beacon_block_root"},
    feeds.GOSSIP_DATA_COLUMN: {"block_root": "beacon_block_root"},
    feeds.STORAGE_READS: {"address": "contract_address", "slot_key": "slot"},
    feeds.STORAGE_DIFFS: {"slot_key": "slot", "value": "to_value"},
    feeds.CONTRACTS: {"address": "contract_address"},
}

# Columns that are populated only by the listed feeds of their table.
FEED_SPECIFIC_COLUMNS = {
    "blob_index": (feeds.API_BLOB, feeds.GOSSIP_BLOB, feeds.CANONICAL_BLOB),
    "kzg_commitments_count": (feeds.API_DATA_COLUMN, feeds.GOSSIP_DATA_COLUMN),
    "proposer_index": (feeds.GOSSIP_BLOCK, *feeds.CHAIN_BLOCKS.names),
    **dict.fromkeys(
        ("event_date_time", "execution_payload_value", "consensus_payload_value"),
        feeds.CANDIDATE_BLOCKS.names,
    ),
    **dict.fromkeys(
        ("transaction_index", "internal_index", "slot_key"),
        feeds.STORAGE_ACCESSES.names,
    ),
    "value": (feeds.RELAY_BID, *feeds.STORAGE_ACCESSES.names),
    "timestamp_ms": (feeds.RELAY_BID,),
}


def read_feed(
    spark: SparkSession, feed: str, *paths: str, network: str | None = None
) -> DataFrame:
    """Read a feed's files into its source table's schema, overriding the network if given."""
    df = spark.read.option("mergeSchema", "true").parquet(*paths)
    overrides = {FEED: lit(feed)} | ({} if network is None else {NETWORK: lit(network)})
    column_mapping = COLUMN_NAMES_BY_FEED.get(feed, {})
    projection = []
    for name, dtype in feeds.TABLE_BY_FEED[feed].columns.items():
        source = column_mapping.get(name, name)
        if (
            name not in overrides
            and source not in df.columns
            and not is_optional_column(feed, name)
        ):
            raise SourceError(f"files of {feed} lack the column {source}")
        value = overrides.get(name, col(source) if source in df.columns else lit(None))
        projection.append(value.cast(dtype).alias(name))
    return df.select(*projection)


def add_feed_files(
    sources: Sources, feed: str, paths: Sequence[str], network: str | None = None
) -> DataFrame:
    """Append the files to their table in the source folder and return the appended rows."""
    df = read_feed(sources.spark, feed, *paths, network=network)
    df.write.mode("append").parquet(sources.location(feeds.TABLE_BY_FEED[feed]).path)
    return df


def is_optional_column(feed: str, column: str) -> bool:
    """Return whether a table column does not apply to this feed and so may be missing."""
    if column in FEED_SPECIFIC_COLUMNS:
        return feed not in FEED_SPECIFIC_COLUMNS[column]
    if feed.startswith("canonical_"):
        return column in (DELAY, "meta_client_id", *SENTRY_COLUMNS)
    if feed == feeds.API_CANDIDATE_BLOCK:
        return column.endswith(("_root", "_hash", "_recipient"))
    return feed.startswith("libp2p_") and column.startswith("meta_consensus_")
