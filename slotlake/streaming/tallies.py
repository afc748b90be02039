"""Streaming jobs that incrementally refresh block status, bid counts and vote counts."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from slotlake.columns import FEED, NETWORK, SENTRY, SLOT, VOTER
from slotlake.functions.clock import DAY
from slotlake.models import auctions, correctness, votes
from slotlake.models.model import Model
from slotlake.operators.finality import reconcile_blocks
from slotlake.operators.grouping import aggregate_per_slot, union_by_name
from slotlake.scope import BY_SLOT_TIME, Range, Scope
from slotlake.sources import feeds
from slotlake.sources.reader import Sources
from slotlake.storage.dataset import Dataset
from slotlake.storage.tables import HOURLY, MONTHLY, SlotTable
from slotlake.storage.warehouse import Warehouse
from slotlake.streaming.evidence import run_incremental_refresh
from slotlake.streaming.runner import AVAILABLE_NOW, StreamOptions, read_stream

BLOCK_STATUS = SlotTable(
    "live_block_status",
    SLOT | {"block_root": "string", "status": "string"},
    ("block_root",),
)
VOTE_COUNTS = SlotTable("live_attestation_correctness", correctness.VOTE_COUNT_FIELDS)


def stream_block_status(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    options: StreamOptions = AVAILABLE_NOW,
) -> DataFrame:
    """Incrementally update each block's status from live and much later finalized reports.

    A live block is not emitted until finality reaches its slot, and a block stored as orphaned
    is updated to canonical if its finalized report arrives late.
    """
    sources = Sources(spark, source_dir)
    reports = read_stream(sources, feeds.CHAIN_BLOCKS, options)
    return run_incremental_refresh(
        sources,
        reports.select(NETWORK, *SLOT, "block_root", FEED),
        BLOCK_STATUS,
        _compute_block_statuses,
        Warehouse(spark, warehouse_dir),
        options,
        period=MONTHLY,
        affected=_extend_scope_to_last_finalized,
    )


def stream_bid_count_by_relay(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    options: StreamOptions = AVAILABLE_NOW,
) -> DataFrame:
    """Incrementally count distinct bids per relay and slot, deduplicating redelivered rows."""
    sources = Sources(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    return _count_bids(
        auctions.RELAY_BID_COUNT, auctions.BID_DEDUP_KEY, sources, warehouse, options
    )


def stream_bid_count_by_builder(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    options: StreamOptions = AVAILABLE_NOW,
) -> DataFrame:
    """Incrementally count blocks per builder and slot, deduplicating by hash across batches."""
    sources = Sources(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    return _count_bids(
        auctions.BUILDER_BID_COUNT, ("block_hash",), sources, warehouse, options
    )


def stream_vote_correctness(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    options: StreamOptions = AVAILABLE_NOW,
) -> DataFrame:
    """Update each live slot's vote counts as votes, committees, duties and blocks arrive.

    The four inputs are unioned, so a new row in any of them refreshes the affected slots.
    """
    sources = Sources(spark, source_dir)

    def read_feeds(selection: feeds.Feeds) -> DataFrame:
        return read_stream(sources, selection, options)

    def to_evidence(kind: str, df: DataFrame, *columns: str) -> DataFrame:
        return df.select(NETWORK, *SLOT, lit(kind).alias("kind"), *columns)

    committee_columns = ("committee_index", "validators", SENTRY, "meta_client_id")
    inputs = union_by_name(
        to_evidence(
            "vote",
            votes.filter_unaggregated_votes(read_feeds(feeds.VOTE_SIGHTINGS)),
            VOTER,
            "block_root",
        ),
        to_evidence("committee", read_feeds(feeds.LIVE_COMMITTEES), *committee_columns),
        to_evidence("proposal", read_feeds(feeds.LIVE_PROPOSER_DUTIES)),
        to_evidence("proposal", read_feeds(feeds.BLOCK_ARRIVALS), "block_root"),
    )
    warehouse = Warehouse(spark, warehouse_dir)
    return run_incremental_refresh(
        sources,
        inputs,
        VOTE_COUNTS,
        _compute_vote_counts,
        warehouse,
        options,
        period=HOURLY,
    )


def _compute_block_statuses(evidence: Dataset, scope: Scope) -> DataFrame:
    blocks = aggregate_per_slot(evidence.read(scope), ["block_root", FEED])
    is_finalized = feeds.FINALIZED_BLOCKS.predicate()
    finality_reports = evidence.read(scope.widened(0, math.inf)).filter(is_finalized)
    return reconcile_blocks(
        blocks.filter(is_finalized), blocks.filter(~is_finalized), finality_reports
    )


def _extend_scope_to_last_finalized(evidence: Dataset, batch_scope: Scope) -> Scope:
    """Extend the scope to the last finalized block before the batch; later ones may be pending."""
    ranges, last_finalized = batch_scope.bridged(), {}
    # Finality lags by minutes, so older evidence is read only if finality has stalled for a day.
    for lookback in (DAY, math.inf):
        unresolved_ranges = (r for r in ranges if r.network not in last_finalized)
        lookback_scope = Scope(
            Range(r.network, r.start - lookback, r.start - 1) for r in unresolved_ranges
        )
        if evidence.partitions(lookback_scope):
            finalized = evidence.read(lookback_scope).filter(
                feeds.FINALIZED_BLOCKS.predicate()
            )
            last_finalized.update(
                finalized.groupBy(NETWORK).agg(F.max(BY_SLOT_TIME.position())).collect()
            )
    return Scope(
        Range(r.network, last_finalized.get(r.network, -math.inf), r.end)
        for r in ranges
    )


def _count_bids(
    model: Model,
    dedup_columns: tuple[str, ...],
    sources: Sources,
    warehouse: Warehouse,
    options: StreamOptions,
) -> DataFrame:
    batch_table = model.table
    live_table = SlotTable(
        batch_table.name.replace("fct_", "live_"),
        batch_table.fields,
        batch_table.unique_by,
        batch_table.period,
    )
    bids = read_stream(sources, feeds.BIDS, options).select(
        NETWORK, *SLOT, *batch_table.unique_by, *dedup_columns
    )

    def recompute_counts(evidence: Dataset, scope: Scope) -> DataFrame:
        return model.transform(evidence.read(scope))

    return run_incremental_refresh(
        sources, bids, live_table, recompute_counts, warehouse, options, period=HOURLY
    )


def _compute_vote_counts(evidence: Dataset, scope: Scope) -> DataFrame:
    df = evidence.read(scope).filter(col("slot").isNotNull())

    def filter_by_kind(kind: str) -> DataFrame:
        return df.filter(col("kind") == kind)

    committees = votes.resolve_committees_by_plurality(filter_by_kind("committee"))
    distinct_votes = (
        filter_by_kind("vote").select(*votes.DUTY_KEY, "block_root").distinct()
    )
    member_votes = votes.filter_member_votes(distinct_votes, committees)
    return correctness.count_votes_per_slot(
        member_votes, filter_by_kind("proposal"), committees
    )
