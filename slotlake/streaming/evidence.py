"""Incremental refresh for slot tables whose aggregates cannot be updated from the output alone.

Aggregates such as distinct count or mode need the underlying rows. Each micro-batch is therefore
deduplicated and appended to a time-partitioned *evidence* table, and the affected slots are
recomputed from all of their evidence rows. Duplicate evidence rows never affect the result, so
replaying a batch is idempotent.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame

from slotlake.scope import BY_SLOT_TIME, Scope
from slotlake.session import cached
from slotlake.sources.extents import compute_covering_scope
from slotlake.sources.reader import Sources
from slotlake.storage.dataset import Dataset, PartitionLayout
from slotlake.storage.tables import SlotTable
from slotlake.storage.warehouse import Warehouse
from slotlake.streaming.runner import StreamOptions, await_all, start

MAX_FILES_PER_PARTITION = 128


def run_incremental_refresh(
    sources: Sources,
    stream_df: DataFrame,
    table: SlotTable,
    recompute_fn: Callable[[Dataset, Scope], DataFrame],
    warehouse: Warehouse,
    options: StreamOptions,
    *,
    period: int,
    affected: Callable[
        [Dataset, Scope], Scope
    ] = lambda evidence, batch_scope: batch_scope,
) -> DataFrame:
    """Run the streaming query and return the updated table.

    Args:
        stream_df: The input from ``sources``, projected to the columns ``recompute_fn`` needs.
        recompute_fn: Computes the table's rows for a scope from the evidence table.
        period: The partition period of the evidence table, in seconds.
        affected: Expands a batch's scope if its rows also affect other slots.
    """
    layout = PartitionLayout(axis=BY_SLOT_TIME, period_size=period, sort_by=("slot",))
    evidence = Dataset(
        warehouse.folder / "evidence" / table.name, dict(stream_df.dtypes), layout
    )

    def process_batch(batch_df: DataFrame) -> None:
        with cached(batch_df.distinct()) as deduplicated_df:
            batch_scope = compute_covering_scope(
                deduplicated_df, BY_SLOT_TIME.position()
            )
            evidence.append(deduplicated_df)
        if scope := affected(evidence, batch_scope):
            warehouse.store(table).write(recompute_fn(evidence, scope), scope)
        if fragmented := evidence.fragmented(
            evidence.partitions(batch_scope), MAX_FILES_PER_PARTITION
        ):
            evidence.replace(
                evidence.read_partitions(fragmented).distinct(), fragmented
            )

    await_all(
        start(
            stream_df,
            process_batch,
            warehouse,
            table.name,
            options,
            sources.check_streams,
        )
    )
    return warehouse.read(table)
