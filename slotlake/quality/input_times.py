"""Input arrival times for each position of a table, including cross-slot dependencies."""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, col, explode, least, lit, when

from slotlake.columns import FEED, NETWORK, UPDATED
from slotlake.models.model import (
    CrossSlotInput,
    FinalityWatermark,
    Input,
    KeyMatch,
    Model,
    get_source_tables,
)
from slotlake.operators.grouping import union_by_name
from slotlake.operators.scans import with_running_aggregate
from slotlake.session import materialize
from slotlake.sources.feeds import Feeds
from slotlake.sources.reader import Sources


def get_last_input_times(sources: Sources, models: Sequence[Model]) -> DataFrame:
    """Return input arrival times (``arrived``) by network, ``table_name`` and ``position``."""
    source_dfs = (
        sources.table(table).select(
            NETWORK,
            lit(table.name).alias("source_table"),
            FEED,
            table.axis.position().alias("position"),
            UPDATED,
        )
        for table in get_source_tables(*models)
        if table.axis
    )
    arrivals_df = materialize(
        union_by_name(*source_dfs)
        .groupBy(NETWORK, "source_table", FEED, "position")
        .agg(F.min(UPDATED).alias("first_arrived"), F.max(UPDATED).alias("arrived"))
    )

    model_name_cols = []
    models_by_watermark = defaultdict(list)
    feeds_by_match = defaultdict(list)
    for model in models:
        same_slot_feeds = []
        for consumer, model_input in _iter_slot_inputs(model):
            if isinstance(model_input, CrossSlotInput):
                feeds_by_match[model.name, model_input.match] += _get_input_feeds(
                    model_input
                )
            elif isinstance(model_input, FinalityWatermark):
                models_by_watermark[consumer, model_input.origin].append(model.name)
            else:
                same_slot_feeds.append(model_input.origin)
        model_name_cols.append(when(_build_feed_filter(same_slot_feeds), model.name))

    arrivals_with_models = [(arrivals_df, array_compact(array(*model_name_cols)))]
    arrivals_with_models += [
        (_get_finalization_times(arrivals_df, *watermark), lit(names))
        for watermark, names in models_by_watermark.items()
    ]
    arrivals_with_models += [
        (
            _get_matched_arrival_times(
                sources, arrivals_df.filter(_build_feed_filter(feeds)), match
            ),
            lit([name]),
        )
        for (name, match), feeds in feeds_by_match.items()
    ]
    return union_by_name(
        *(
            df.select(
                NETWORK, "position", "arrived", explode(names).alias("table_name")
            )
            for df, names in arrivals_with_models
        )
    )


def _iter_slot_inputs(model: Model) -> Iterator[tuple[Model, Input]]:
    """Yield (consuming model, input) pairs, recursively expanding same-slot upstream models."""
    for model_input in model.inputs:
        if isinstance(model_input, CrossSlotInput) or isinstance(
            model_input.origin, Feeds
        ):
            yield model, model_input
        else:
            yield from _iter_slot_inputs(model_input.origin)


def _get_input_feeds(model_input: Input) -> list[Feeds]:
    return (
        [model_input.origin]
        if isinstance(model_input.origin, Feeds)
        else model_input.origin.feeds
    )


def _build_feed_filter(selections: Iterable[Feeds]) -> Column:
    predicates = (
        (col("source_table") == feeds.table.name) & feeds.predicate()
        for feeds in set(selections)
    )
    return reduce(or_, predicates)


def _get_finalization_times(
    arrivals_df: DataFrame, consumer: Model, finalized_feeds: Feeds
) -> DataFrame:
    """Return the earliest arrival time of a finalized row at or after each position."""
    first_arrival = F.min(
        when(_build_feed_filter([finalized_feeds]), col("first_arrived"))
    ).alias("here")
    positions_df = (
        arrivals_df.filter(_build_feed_filter(consumer.feeds))
        .groupBy(NETWORK, "position")
        .agg(first_arrival)
    )
    reversed_df = positions_df.withColumn("back", -col("position"))
    running_min_df = with_running_aggregate(
        reversed_df, F.min, col("here"), "later", group=[NETWORK], position="back"
    )
    return running_min_df.withColumn("arrived", least("here", "later"))


def _get_matched_arrival_times(
    sources: Sources, arrivals_df: DataFrame, match: KeyMatch
) -> DataFrame:
    """For each position that looks up a key, return the latest arrival in any slot with that key."""
    position = match.sought_by.table.axis.position().alias("position")
    join_keys = [NETWORK, match.key]
    key_positions_df = union_by_name(
        *(
            sources.read(feeds).select(*join_keys, position)
            for feeds in match.offered_by
        )
    )
    slot_arrivals_df = arrivals_df.groupBy(NETWORK, "position").agg(
        F.max("arrived").alias("arrived")
    )
    key_arrivals_df = (
        key_positions_df.distinct()
        .join(slot_arrivals_df, [NETWORK, "position"])
        .groupBy(*join_keys)
        .agg(F.max("arrived").alias("arrived"))
    )
    return match.seekers(match.sought_by.compute(sources)).join(
        key_arrivals_df, join_keys
    )
