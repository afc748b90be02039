"""Resumable backfills that run range by range, so an interruption loses at most one range."""

import logging
import math
from collections.abc import Iterable
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, sequence, when

from slotlake.columns import SLOT_TIME_COLUMNS, SLOT_TIME, VOTER
from slotlake.functions.clock import DAY, EPOCH_SECONDS, seconds_before
from slotlake.models import correctness
from slotlake.models.correctness import FINALIZED_DUTY_RESULT, LOOKBACK_SECONDS
from slotlake.models.model import Input, Model, get_available_input_ranges
from slotlake.models.proposers import SLOT_OUTCOME
from slotlake.models.votes import get_included_votes
from slotlake.plans.settled import settled_scope
from slotlake.scope import Range, Scope
from slotlake.sources import feeds
from slotlake.sources.extents import RANGES_PER_FILTER
from slotlake.sources.reader import Sources
from slotlake.storage.tables import HOURLY, SlotTable
from slotlake.storage.warehouse import Warehouse

log = logging.getLogger(__name__)


def cut(extent: Scope, boundaries: Iterable[int]) -> list[Scope]:
    """Split an extent into inclusive ranges that share their boundaries, newest first.

    No single-position range is emitted for a network that merely starts or ends on a boundary.
    """
    intervals = pairwise([-math.inf, *sorted(set(boundaries)), math.inf])
    scopes = []
    for start, end in intervals:
        overlapping = (
            r for r in extent if r.start < end and (r.end > start or r.start == start)
        )
        scopes.append(Scope(overlapping) & Scope([Range(None, start, end)]))
    return [scope for scope in reversed(scopes) if scope]


def backfill(
    model: Model,
    sources: Sources,
    warehouse: Warehouse,
    *,
    range_size: int | None = None,
    max_ranges: int | None = None,
) -> int:
    """Backfill ranges not yet recorded in the ledger, newest first; return the number processed.

    ``range_size`` is in seconds or blocks. It defaults to half of the history, capped at the
    table's range size limit. The run stops after ``max_ranges``, and the next run resumes from the
    ledger. A range is recorded only after it is written, and only its settled portion is recorded;
    unsettled data is reprocessed at the end of every run.
    """
    if not model.table.axis:
        raise ValueError(f"{model.name} is a snapshot and has no history to fill")
    available = get_available_input_ranges(sources, model, per=range_size or DAY)
    extent = model.extent(available)
    settled = settled_scope(model, available, complete=True)
    if range_size:
        boundaries = available.cells(range_size, *model.feeds)[1:]
    else:
        longest = sorted(extent, key=lambda span: span.end - span.start)[-1:]
        midpoints = [(span.start + span.end) // 2 for span in longest]
        boundaries = (
            available.cells(DAY, *model.feeds)[:: model.table.range_days][1:]
            or midpoints
        )
    covered = warehouse.ledger.coverage()[model.name]
    uncovered = (
        (scope - covered).bridged(RANGES_PER_FILTER)
        for scope in cut(extent, boundaries)
    )
    pending = sorted(
        filter(None, uncovered), key=lambda scope: not (scope & settled) - covered
    )
    for scope in pending[:max_ranges]:
        warehouse.store(model.table).write(model.compute(sources, scope), scope)
        warehouse.ledger.record(
            model.name, (scope & settled) - covered, covered=covered
        )
        covered |= scope & settled
        log.info("stored %s for %s", model.name, scope)
    return len(pending[:max_ranges])


def compute_duty_results_by_epoch(
    aggregates: DataFrame,
    committees: DataFrame,
    outcomes: DataFrame,
    proposer_duties: DataFrame,
) -> DataFrame:
    """Join finalized duties to blocks from 768 s before their epoch starts until it ends.

    The lookback window is relative to each duty, so results do not depend on how the backfill
    ranges are split. Each block is replicated to the few epochs whose windows can include it,
    which keeps the join an equi-join.
    """
    lookback_epochs = math.ceil(LOOKBACK_SECONDS / EPOCH_SECONDS)
    duty_epoch = explode(sequence("epoch", col("epoch") + lookback_epochs))
    blocks = correctness.get_known_blocks(outcomes, proposer_duties).withColumn(
        "epoch", duty_epoch
    )
    duty_votes = correctness.with_voted_block(
        correctness.match_votes_to_duties(
            get_included_votes(aggregates), committees, "inclusion_distance"
        ),
        blocks.withColumnRenamed(SLOT_TIME, "block_time"),
        "status",
        "block_time",
        within=("epoch",),
    )
    is_in_window = col("block_time") >= seconds_before(
        "epoch_start_date_time", LOOKBACK_SECONDS
    )
    masked_cols = {
        name: when(is_in_window, col(name)) for name in ("status", "slot_distance")
    }
    return correctness.with_duty_status(duty_votes.withColumns(masked_cols))


_EPOCH_WINDOW = {"before": LOOKBACK_SECONDS + EPOCH_SECONDS, "after": EPOCH_SECONDS}

DUTY_HISTORY = Model(
    SlotTable(
        "validator_duty_history", FINALIZED_DUTY_RESULT.table.fields, (VOTER,), HOURLY
    ),
    compute_duty_results_by_epoch,
    feeds.INCLUDED_VOTES,
    feeds.FINALIZED_COMMITTEES,
    Input(SLOT_OUTCOME, **_EPOCH_WINDOW),
    Input(feeds.FINALIZED_PROPOSER_DUTIES, **_EPOCH_WINDOW),
)


def backfill_slot_outcomes(
    spark: SparkSession, source_dir: str, **options
) -> DataFrame:
    """Backfill slot outcomes (finalized, orphaned or missed). See :func:`backfill_in_runs`."""
    return backfill_in_runs(SLOT_OUTCOME, spark, source_dir, **options)


def backfill_validator_duties(
    spark: SparkSession, source_dir: str, **options
) -> DataFrame:
    """Backfill every validator's finalized vote history. See :func:`backfill_in_runs`."""
    return backfill_in_runs(DUTY_HISTORY, spark, source_dir, **options).drop(
        *SLOT_TIME_COLUMNS
    )


def backfill_in_runs(
    model: Model,
    spark: SparkSession,
    source_dir: str,
    *,
    warehouse_dir: str | None = None,
    epochs_per_range: int | None = None,
    first_run_ranges: int = 1,
) -> DataFrame:
    """Backfill a slot table in two runs whose only shared state is the ledger, and return it.

    The first run processes only the newest ``first_run_ranges`` ranges, which consumers need
    first. The second resumes from the ledger and backfills the rest.
    """
    sources = Sources(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    range_size = epochs_per_range and epochs_per_range * EPOCH_SECONDS
    for max_ranges in (first_run_ranges, None):
        backfill(
            model, sources, warehouse, range_size=range_size, max_ranges=max_ranges
        )
    return warehouse.read(model.table)
