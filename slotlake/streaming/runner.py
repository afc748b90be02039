"""Helpers for configuring, starting and awaiting streaming queries."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from slotlake.sources.feeds import Feeds
from slotlake.sources.reader import Sources
from slotlake.storage.warehouse import Warehouse


@dataclass(frozen=True)
class StreamOptions:
    """Trigger and rate limit options for a streaming query.

    By default, the query processes all available files and terminates. If ``every`` is set, e.g.
    to ``"5 seconds"``, it polls for new files at that interval until stopped. Micro-batches are
    limited by ``max_files`` if set, and by ``max_bytes`` otherwise.
    """

    every: str | None = None
    max_files: int | None = None
    max_bytes: int = 256 * 2**30

    @property
    def read_options(self) -> dict[str, str]:
        if self.max_files:
            return {"maxFilesPerTrigger": str(self.max_files)}
        return {"maxBytesPerTrigger": str(self.max_bytes)}

    @property
    def trigger(self) -> dict:
        return {"processingTime": self.every} if self.every else {"availableNow": True}


AVAILABLE_NOW = StreamOptions()


def read_stream(sources: Sources, feeds: Feeds, options: StreamOptions) -> DataFrame:
    """Read the given feeds as a streaming DataFrame."""
    return sources.stream(feeds.table, **options.read_options).filter(feeds.predicate())


def start(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame], None],
    warehouse: Warehouse,
    name: str,
    options: StreamOptions,
    validate_files: Callable[[], None] = lambda: None,
) -> StreamingQuery:
    """Start a query that runs ``process_batch`` per micro-batch, resuming from checkpoint ``name``.

    ``validate_files`` runs before each batch, so an invalid file fails the query before it is used.
    """

    def validate_and_process(batch_df: DataFrame, _: int) -> None:
        validate_files()
        process_batch(batch_df)

    return (
        stream_df.writeStream.option(
            "checkpointLocation", warehouse.checkpoint_path(name)
        )
        .trigger(**options.trigger)
        .foreachBatch(validate_and_process)
        .start()
    )


def await_all(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and propagate its error."""
    try:
        running = list(queries)
        while running:
            running = [query for query in running if not query.awaitTermination(1)]
    finally:
        for query in queries:
            query.stop()
