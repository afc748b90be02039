"""Incremental refresh of all derived tables as source files arrive.

The pipeline has two streaming stages. First, one query per source table *lands* new files in the
warehouse's partitioned source tables. A downstream query then reads the landed data and, for each
micro-batch, recomputes the ranges that have newly settled or are affected by its rows, regardless
of slot. Up to its last settled position, each table matches a full build over all landed data.
All models ignore duplicate rows, so landing a batch again after a restart is idempotent.
"""

import logging
from collections.abc import Iterable, Sequence
from dataclasses import replace
from datetime import datetime, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from slotlake.columns import FEED
from slotlake.models.catalog import CATALOG, build_order
from slotlake.models.model import Model, get_source_tables
from slotlake.operators.grouping import union_by_name
from slotlake.operators.intervals import TABLE_KEY, compute_coverage_bounds
from slotlake.plans.build import slot_time_span, stored_sizes, take_snapshot
from slotlake.plans.settled import settled_scope
from slotlake.plans.staleness import Arrivals
from slotlake.scope import Scope
from slotlake.session import cached, run_in_parallel
from slotlake.sources.extents import (
    EXTENT_FIELDS,
    RANGES_PER_FILTER,
    FeedRanges,
    as_extents,
    outline,
    merge_extents,
)
from slotlake.sources.reader import Sources, WarehouseSources
from slotlake.sources.schemas import FEED_TABLES, PROGRESS_LEDGER
from slotlake.storage.tables import AccumulatedTable
from slotlake.storage.warehouse import Warehouse
from slotlake.streaming.runner import AVAILABLE_NOW, StreamOptions, await_all, start

log = logging.getLogger(__name__)

MAX_LEDGER_FILES = 2000

FEED_EXTENTS = AccumulatedTable(
    "feed_extents", EXTENT_FIELDS, ("source_table", FEED), fold=merge_extents
)

_CURRENT, _OUTDATED = "current", "outdated"


def get_ready_scope(model: Model, landed_ranges: FeedRanges) -> Scope:
    """Return the scope ready to write, from the earliest input to the end of the slowest input."""
    if model.helper and not model.upstream:
        return model.extent(landed_ranges)
    return model.extent(landed_ranges) & settled_scope(model, landed_ranges)


class ForwardFill:
    """Runs the streaming queries that refresh ``models``, which must be in build order.

    Snapshots require full table scans, so each is refreshed only when the chain has advanced by
    its cadence, and once more at the end of a catch-up run. ``snapshot_seconds`` sets a single
    cadence for all snapshots, which then also applies to catch-up runs.
    """

    def __init__(
        self,
        raw_sources: Sources,
        warehouse: Warehouse,
        models: Sequence[Model],
        snapshot_seconds: int | None = None,
    ):
        self.raw = raw_sources
        self.warehouse = warehouse
        self.models = models
        self.snapshot_seconds = snapshot_seconds
        self.landed = WarehouseSources(raw_sources, warehouse)
        self.states = warehouse.folder / "forward_fill"
        self.tables = [table for table in get_source_tables(*models) if table.axis]
        if not self.tables:
            raise ValueError(
                "no feed is behind these tables, so nothing would ever trigger them"
            )

    def run(self, options: StreamOptions = AVAILABLE_NOW) -> None:
        """Run the pipeline, landing the full backlog first to avoid computing from partial input."""
        await_all(*self._start_landing(replace(options, every=None)))
        landing_queries = self._start_landing(options) if options.every else []
        await_all(*landing_queries, self._start_refreshing(options))
        if not options.every and self.snapshot_seconds is None:
            self._catch_up_snapshots()

    def advance(self, batch_df: DataFrame) -> None:
        """Refresh all tables for a micro-batch of landed rows, represented as extents."""
        previous_ranges = FeedRanges(self.warehouse.read(FEED_EXTENTS))
        with cached(outline(batch_df)) as extents_df:
            self._update_tables(FeedRanges(extents_df), before=previous_ranges)
            # Write the extents last, so a batch replayed after a restart recomputes the same ranges.
            self.warehouse.store(FEED_EXTENTS).write(merge_extents(extents_df))
        ledger_files, _ = self.warehouse.ledger.dataset.folder.size()
        if ledger_files > MAX_LEDGER_FILES:
            self.warehouse.ledger.consolidate()

    def _update_tables(self, batch_ranges: FeedRanges, before: FeedRanges) -> None:
        warehouse = self.warehouse
        landed_ranges = before | batch_ranges
        run_at = datetime.now(timezone.utc)
        coverage = warehouse.ledger.coverage()
        lists_version = self.raw.lists_version()
        # Lookup lists are read once per instance, so create a new instance for each batch.
        sources = WarehouseSources(self.raw, warehouse)
        lists_state = self.states / "lists"
        arrivals = Arrivals(
            sources,
            warehouse,
            coverage,
            batch_ranges,
            lists_state.state() != lists_version,
        )
        span = slot_time_span(landed_ranges, self.models)

        def get_unsettled_scope(model: Model) -> Scope:
            return model.extent(landed_ranges).without(
                get_ready_scope(model, landed_ranges)
            )

        def refresh_model(model: Model) -> None:
            completed = coverage[model.name]
            if not model.table.axis:
                if not completed or arrivals.stale(model):
                    (self.states / model.name).set_state(_OUTDATED)
                if self._is_outdated(model) and (
                    not completed or self._has_waited(model, span - completed)
                ):
                    self._take_snapshot(model, sources, span, completed)
                return
            # A full build may have written slots before they settled, so those are not final either.
            ready = get_ready_scope(model, landed_ranges)
            finalized = get_ready_scope(model, before) & completed
            refresh_scope = ready.without(finalized) | (
                ready & arrivals.stale(model) if finalized else ready
            )
            if refresh_scope := refresh_scope.bridged(RANGES_PER_FILTER):
                result_df = model.compute(
                    sources,
                    refresh_scope,
                    stored=warehouse,
                    held_back=get_unsettled_scope,
                )
                warehouse.store(model.table).write(result_df, refresh_scope, run_at)
                warehouse.ledger.record(
                    model.name, ready - completed, covered=completed
                )
                log.info("stored %s for %s", model.name, refresh_scope)

        run_in_parallel(
            warehouse.spark,
            refresh_model,
            self.models,
            after=lambda model: model.upstream,
        )
        lists_state.set_state(lists_version)

    def _is_outdated(self, snapshot: Model) -> bool:
        return (self.states / snapshot.name).state() == _OUTDATED

    def _has_waited(self, snapshot: Model, pending_scope: Scope) -> bool:
        """Return whether the chain has advanced by at least the snapshot's cadence.

        A snapshot without a cadence is read by downstream tables, so it is always due.
        """
        cadence = snapshot.table.cadence
        if cadence and self.snapshot_seconds is not None:
            cadence = self.snapshot_seconds
        return (
            max((span.end - span.start for span in pending_scope), default=0) >= cadence
        )

    def _take_snapshot(
        self, snapshot: Model, sources: Sources, span: Scope, completed: Scope
    ) -> None:
        take_snapshot(snapshot, sources, self.warehouse, datetime.now(timezone.utc))
        self.warehouse.ledger.record(snapshot.name, span - completed, covered=completed)
        (self.states / snapshot.name).set_state(_CURRENT)

    def _catch_up_snapshots(self) -> None:
        if stale_snapshots := [
            m for m in self.models if not m.table.axis and self._is_outdated(m)
        ]:
            span = slot_time_span(
                FeedRanges(self.warehouse.read(FEED_EXTENTS)), self.models
            )
            coverage = self.warehouse.ledger.coverage()

            def refresh_snapshot(model: Model) -> None:
                self._take_snapshot(model, self.landed, span, coverage[model.name])

            run_in_parallel(
                self.raw.spark,
                refresh_snapshot,
                stale_snapshots,
                after=lambda model: model.upstream,
            )

    def _start_landing(self, options: StreamOptions) -> list[StreamingQuery]:
        streams = run_in_parallel(
            self.raw.spark,
            lambda table: self.raw.stream(table, **options.read_options),
            self.tables,
        )
        return [
            start(
                stream_df,
                self.landed.dataset(table).append,
                self.warehouse,
                f"land_{table.name}",
                options,
                partial(self.raw.check_streams, table),
            )
            for table, stream_df in zip(self.tables, streams)
        ]

    def _start_refreshing(self, options: StreamOptions) -> StreamingQuery:
        """Stream from all source tables, so the checkpoint stays valid when models are added."""
        extents_df = union_by_name(
            *(as_extents(self.landed.stream(table), table) for table in FEED_TABLES)
        )
        return start(extents_df, self.advance, self.warehouse, "forward_fill", options)


def warehouse_forward_fill(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    options: StreamOptions = AVAILABLE_NOW,
    *,
    tables: Iterable[str] | None = None,
    snapshot_seconds: int | None = None,
) -> DataFrame:
    """Incrementally refresh all 40 tables, each up to the point where its inputs have settled.

    Progress is persisted in the warehouse, so the next call resumes where this one stopped. Returns
    the row count and ledger coverage bounds per network and table. If the source directory contains
    a previous deployment's ledger, ``previous_max_position`` is the position that deployment
    reached, which indicates when consumers can cut over.
    """
    raw_sources = Sources(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    models = build_order(tables)
    ForwardFill(raw_sources, warehouse, models, snapshot_seconds).run(options)

    ledger_df = warehouse.ledger.read().filter(col("table_name").isin(list(CATALOG)))
    has_previous = raw_sources.location(PROGRESS_LEDGER).exists()
    previous_df = compute_coverage_bounds(
        raw_sources.table(PROGRESS_LEDGER) if has_previous else ledger_df.limit(0)
    )
    previous_max_df = previous_df.select(
        *TABLE_KEY, col("max_position").alias("previous_max_position")
    )
    return (
        stored_sizes(warehouse, models)
        .join(
            compute_coverage_bounds(ledger_df).drop("range_count"),
            list(TABLE_KEY),
            "full",
        )
        .join(previous_max_df, list(TABLE_KEY), "left")
        .fillna(0, ["row_count"])
    )
