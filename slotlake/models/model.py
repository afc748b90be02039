"""Model and input definitions, and the logic to compute and materialize a model for a range."""

import math
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from slotlake.columns import NETWORK, SLOT_KEY
from slotlake.operators.joins import broadcast_or_salted_join
from slotlake.scope import BY_SLOT_TIME, FULL_SCOPE, EMPTY_SCOPE, Bound, Scope
from slotlake.sources.extents import FeedRanges, feed_extents
from slotlake.sources.feeds import Feeds
from slotlake.sources.reader import Sources
from slotlake.sources.schemas import SourceTable
from slotlake.storage.tables import SlotTable, Table
from slotlake.storage.warehouse import Warehouse

# Maximum number of keys to push down as an IN filter, which lets the scan skip non-matching files.
MAX_PUSHDOWN_KEYS = 256


@dataclass(frozen=True)
class Input:
    """Feeds or an upstream model, read over the target range padded by ``before`` and ``after``.

    If the upstream model is not materialized, ``stand_in`` is read as a fallback. It returns
    rows that are cheaper to compute and give the same result after this model's transformation.
    """

    origin: "Feeds | Model"
    before: int = 0
    after: int = 0
    stand_in: Callable[[Sources, Scope], DataFrame] | None = None

    def needed_for(self, scope: Scope, sources: Sources, look_back: bool) -> Scope:
        """Return the input scope required to compute ``scope``."""
        return scope.widened(self.before, self.after)


@dataclass(frozen=True)
class KeyMatch:
    """A join key (hash or root) that matches a table's rows to input rows from any slot.

    The ``offered_by`` feeds hold the join key in column ``key``. The small lookup table
    ``sought_by`` lists the keys that each slot references, in column ``sought_as``.
    """

    key: str
    offered_by: tuple[Feeds, ...]
    sought_by: "Model"
    sought_as: str

    def seekers(self, df: DataFrame) -> DataFrame:
        """Select the network, join key and ``position`` from rows of ``sought_by``."""
        key = col(self.sought_as)
        position = BY_SLOT_TIME.position()
        return df.select(NETWORK, key.alias(self.key), position.alias("position"))

    def narrow(self, df: DataFrame, stored: Warehouse, scope: Scope) -> DataFrame:
        """Filter to rows whose join key is referenced within ``scope``.

        If ``df`` has a ``slot`` column, keep every row of each matching slot.
        """
        join_keys = [NETWORK, self.key]
        lookup_keys = self.seekers(stored.read(self.sought_by.table, scope)).select(
            *join_keys
        )
        if (
            len(key_rows := lookup_keys.take(MAX_PUSHDOWN_KEYS + 1))
            <= MAX_PUSHDOWN_KEYS
        ):
            matched = df.filter(
                col(self.key).isin({key for _, key in key_rows} - {None})
            )
        else:
            matched = broadcast_or_salted_join(
                df, lookup_keys, join_keys, [self.key], "left_semi"
            )
        if "slot" not in df.columns:
            return matched
        return df.join(matched.select(*SLOT_KEY), list(SLOT_KEY), "left_semi")


@dataclass(frozen=True, kw_only=True)
class CrossSlotInput(Input):
    """An input whose rows are looked up by the ``match`` join key, regardless of slot.

    ``before`` bounds the lookup only when the caller enables ``look_back``.
    """

    match: KeyMatch

    def needed_for(self, scope: Scope, sources: Sources, look_back: bool) -> Scope:
        if look_back and self.before:
            return scope.widened(self.before, 0)
        return scope.whole_networks()


class FinalityWatermark(Input):
    """A finalized feed whose latest slot, even beyond the range, is the table's upper bound."""

    def needed_for(self, scope: Scope, sources: Sources, look_back: bool) -> Scope:
        return scope.widened(0, math.inf)


class RecentInput(Input):
    """A feed input covering at least ``before`` seconds up to the latest row across networks."""

    def needed_for(self, scope: Scope, sources: Sources, look_back: bool) -> Scope:
        return sources.newest(self.origin.table).widened(self.before, 0)


class Model:
    """A table, the transformation that computes it, and one input per transformation argument.

    A ``helper`` model is materialized only to save other tables a scan, and includes rows that
    have not settled yet.
    """

    def __init__(
        self,
        table: Table,
        transform: Callable[..., DataFrame],
        *inputs: "Feeds | Model | Input",
        helper: bool = False,
    ):
        self.table = table
        self.name = table.name
        self.transform = transform
        self.helper = helper
        self.inputs = [
            spec if isinstance(spec, Input) else Input(spec) for spec in inputs
        ]
        input_models = [i.origin for i in self.inputs if isinstance(i.origin, Model)]
        lookup_models = [
            i.match.sought_by for i in self.inputs if isinstance(i, CrossSlotInput)
        ]
        self.upstream = list(dict.fromkeys(input_models + lookup_models))

    def __repr__(self) -> str:
        return f"Model({self.name})"

    @property
    def feeds(self) -> list[Feeds]:
        """All feeds that the model depends on, directly or through upstream models."""
        direct_feeds = [i.origin for i in self.inputs if isinstance(i.origin, Feeds)]
        return list(
            dict.fromkeys(
                direct_feeds + [f for model in self.upstream for f in model.feeds]
            )
        )

    def extent(self, feed_ranges: FeedRanges) -> Scope:
        """Return the contiguous range per network in which the available input can produce rows."""
        scope = feed_ranges.of(*self.feeds).bridged()
        for watermark in (i for i in self.inputs if isinstance(i, FinalityWatermark)):
            scope &= feed_ranges.of(watermark.origin).widened(math.inf, 0)
        return scope

    def compute(
        self,
        sources: Sources,
        scope: Scope = FULL_SCOPE,
        *,
        stored: Warehouse | None = None,
        held_back: Callable[["Model"], Scope] = lambda model: EMPTY_SCOPE,
        look_back: bool = False,
        **transform_kwargs,
    ) -> DataFrame:
        """Compute the rows that a full refresh would produce for ``scope``, without writing them.

        Upstream tables are read from the ``stored`` warehouse if given, and otherwise computed
        inline in the same query plan. Unsettled ranges that the warehouse has ``held_back`` are
        also computed inline. With ``look_back``, :class:`CrossSlotInput` inputs that define a
        lookback window are limited to it. ``transform_kwargs`` are passed to the transformation.
        """
        if not self.table.axis:
            scope = scope.whole_networks()
        if not stored:
            sources.open(*get_source_tables(self))

        def compute_upstream(model: Model, input_scope: Scope) -> DataFrame:
            return model.compute(sources, input_scope).select(*model.table.columns)

        def read_input(spec: Input) -> DataFrame:
            origin = spec.origin
            input_scope = spec.needed_for(scope, sources, look_back)
            if isinstance(origin, Feeds):
                return sources.read(origin, input_scope)
            if not stored and spec.stand_in:
                return spec.stand_in(sources, input_scope)
            if not stored:
                return compute_upstream(origin, input_scope)
            if not isinstance(spec, CrossSlotInput):
                return (
                    stored.store(origin.table)
                    .read_all(input_scope)
                    .select(*origin.table.columns)
                )
            filter_by_keys = partial(spec.match.narrow, stored=stored, scope=scope)
            if unsettled_scope := input_scope & held_back(origin):
                settled_df = stored.read(origin.table, input_scope).filter(
                    ~unsettled_scope.predicate(BY_SLOT_TIME)
                )
                return filter_by_keys(
                    settled_df.unionByName(compute_upstream(origin, unsettled_scope))
                )
            df = stored.store(origin.table).read_keys(filter_by_keys, input_scope)
            return df.select(*origin.table.columns)

        df = self.transform(*map(read_input, self.inputs), **transform_kwargs)
        return df if self.table.axis else df.filter(scope.predicate(None))


def get_source_tables(*models: Model) -> list[SourceTable]:
    """Return the distinct source tables that the models depend on."""
    return list(dict.fromkeys(feeds.table for model in models for feeds in model.feeds))


def get_available_input_ranges(
    sources: Sources, *models: Model, per: int | None = None
) -> FeedRanges:
    """Return the ranges the models' feeds cover, overall or in buckets of ``per`` positions."""
    return FeedRanges(feed_extents(sources, get_source_tables(*models), per))


def refresh(
    model: Model,
    spark: SparkSession,
    source_dir: str,
    *,
    warehouse_dir: str | None = None,
    start: Bound = None,
    end: Bound = None,
    networks: Iterable[str] | None = None,
    run_at: datetime | None = None,
    **transform_kwargs,
) -> DataFrame:
    """Compute a table from the raw feeds, write it to the warehouse, and return the stored table.

    Args:
        source_dir: Directory containing the source tables.
        warehouse_dir: Output directory. Defaults to a new directory in the shared scratch space.
        start, end: Inclusive range of slot times, or of block numbers for the access tables.
            Defaults to the whole input and is ignored by snapshots. If set, votes are matched
            only to blocks from 768 seconds before ``start`` through ``end``.
        networks: Networks to refresh. Defaults to all.
        run_at: Run timestamp written to each row. Defaults to the current time.
    """
    sources = Sources(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    store = warehouse.store(model.table)
    scope = Scope.of(start, end, networks)
    if (
        isinstance(model.table, SlotTable)
        and not scope.is_bounded
        and store.dataset.partitions()
    ):
        # Clamp an open-ended range to the available input so that older history is not deleted.
        scope &= model.extent(get_available_input_ranges(sources, model))
    df = model.compute(
        sources, scope, look_back=(start, end) != (None, None), **transform_kwargs
    )
    store.write(df, scope, run_at)
    return warehouse.read(model.table)
