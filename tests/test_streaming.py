"""Tests that streaming matches batch results regardless of arrival order, batching or restarts."""

import time
from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest

from slotlake.columns import SENTRY
from slotlake.models import auctions, blocks, ownership, propagation
from slotlake.sources import feeds, schemas
from slotlake.sources.reader import Sources
from slotlake.storage.tables import SlotStore
from slotlake.streaming import access, active_nodes, first_seen, settled_slots, tallies
from slotlake.streaming.forward_fill import ForwardFill, warehouse_forward_fill
from slotlake.streaming.runner import AVAILABLE_NOW, StreamOptions, read_stream
from tests.helpers import (
    list_data_files,
    collect_sorted_rows,
    run_concurrently,
    get_selected_param_values,
    simulate_crash_at,
)
from tests.messy import generate_messy_telemetry
from tests.telemetry import to_arrow_table

SQL_SPEC_NAMES = {
    tallies.stream_vote_correctness: "fct_attestation_correctness_head",
    tallies.stream_block_status: "stream_block_status",
    tallies.stream_bid_count_by_relay: "fct_mev_bid_count_by_relay",
    tallies.stream_bid_count_by_builder: "fct_mev_bid_count_by_builder",
    first_seen.stream_block_first_seen: "stream_block_first_seen",
    first_seen.stream_blob_first_seen: "stream_blob_first_seen",
    first_seen.stream_attestation_first_seen: "stream_attestation_first_seen",
    access.stream_address_access: "stream_address_access",
    access.stream_storage_access: "stream_storage_access",
    active_nodes.stream_active_nodes: "fct_node_active_last_24h",
}


@pytest.fixture(scope="module")
def streamed(request, spark, tmp_path_factory):
    """Run each stream over three shuffled batches, with a restart after the first."""
    telemetry = generate_messy_telemetry(tmp_path_factory.mktemp("arriving"), seed=11)
    warehouse_dir = str(tmp_path_factory.mktemp("streamed"))
    jobs = get_selected_param_values(request, "job")
    source_dir = telemetry.deliver(0.1)

    def run_stream(job):
        return job(spark, source_dir, warehouse_dir, StreamOptions(max_files=1))

    for first_run in run_concurrently(run_stream, jobs).values():
        first_run.result()
    telemetry.deliver(0.9)
    telemetry.deliver()
    return source_dir, run_concurrently(run_stream, jobs)


def test_block_status_is_deferred_then_orphaned_then_canonical(
    spark, telemetry, warehouse
):
    def stream_statuses():
        result_df = tallies.stream_block_status(
            spark, telemetry.deliver(), warehouse.folder.path
        )
        return dict(collect_sorted_rows(result_df, "block_root", "status"))

    telemetry.add(feeds.CANONICAL_BLOCK, 1, block_root="a")
    telemetry.add(feeds.API_BLOCK_CONTENTS, 2, block_root="b")
    assert stream_statuses() == {"a": "canonical"}
    telemetry.add(feeds.CANONICAL_BLOCK, 900_000, block_root="c")
    assert stream_statuses() == {"a": "canonical", "b": "orphaned", "c": "canonical"}
    telemetry.add(feeds.CANONICAL_BLOCK, 2, block_root="b")
    assert stream_statuses() == dict.fromkeys("abc", "canonical")


def test_batch_replay_after_crash_is_idempotent(
    spark, telemetry, warehouse, monkeypatch
):
    def run_stream():
        return tallies.stream_bid_count_by_relay(
            spark, telemetry.deliver(), warehouse.folder.path
        )

    for value in (1, 2):
        telemetry.add(feeds.RELAY_BID, 5, value=value)
    with simulate_crash_at(SlotStore, "write"):
        run_stream()
    monkeypatch.setattr("slotlake.streaming.evidence.MAX_FILES_PER_PARTITION", 1)
    assert collect_sorted_rows(run_stream(), "slot", "bid_total") == [(5, 2)]
    assert len(list_data_files(f"{warehouse.folder.path}/evidence")) == 1


def test_first_seen_rewrites_partition_only_for_earlier_sighting(
    spark, telemetry, warehouse
):
    def ingest_sighting(sentry, delay):
        telemetry.add(feeds.API_BLOCK, 5, sentry=sentry, delay=delay)
        result_df = first_seen.stream_block_first_seen(
            spark, telemetry.deliver(), warehouse.folder.path
        )
        return collect_sorted_rows(result_df, SENTRY, propagation.SEEN_DELAY), set(
            list_data_files(warehouse.folder.path)
        )

    rows, initial_files = ingest_sighting("a", 500)
    assert ingest_sighting("a", 600) == (rows, initial_files)
    rows, files_after_append = ingest_sighting("b", 700)
    assert rows == [("a", 500), ("b", 700)] and files_after_append > initial_files
    rows, files_after_rewrite = ingest_sighting("a", 400)
    assert rows == [("a", 400), ("b", 700)] and not files_after_rewrite & initial_files


def test_file_with_missing_column_fails_running_stream(spark, telemetry, warehouse):
    telemetry.add(feeds.STORAGE_READS, 1)
    source_dir = telemetry.deliver()
    options = StreamOptions(every="1 second")
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            access.stream_storage_access,
            spark,
            source_dir,
            warehouse.folder.path,
            options,
        )
        try:
            wait_for(
                lambda: warehouse.store(access.STORAGE_LIFETIME).dataset.partitions(),
                future,
            )
            # Deliberately write a file that is missing a required column.
            telemetry.add(feeds.STORAGE_READS, 2)
            table = schemas.STATE_ACCESSES
            folder = telemetry.folder / "state_accesses.parquet"
            invalid_table = to_arrow_table(
                table, telemetry.pending[table]
            ).drop_columns("slot_key")
            pq.write_table(invalid_table, folder / "_arriving")
            (folder / "_arriving").rename(folder / "damaged.parquet")
            assert "lacks the column slot_key" in str(future.exception(timeout=120))
        finally:
            for query in spark.streams.active:
                query.stop()


def test_active_nodes_and_their_attributes_expire_after_24_hours(
    spark, telemetry, warehouse
):
    def run_stream():
        result_df = active_nodes.stream_active_nodes(
            spark, telemetry.deliver(), warehouse.folder.path
        )
        return collect_sorted_rows(result_df, SENTRY, "meta_client_geo_latitude")

    for sentry in ("leaves", "stays"):
        telemetry.add(feeds.API_BLOCK, 1, sentry=sentry, meta_client_geo_latitude=1.0)
    assert run_stream() == [("leaves", 1.0), ("stays", 1.0)]
    telemetry.add(feeds.API_BLOCK, 7202, sentry="stays", meta_client_geo_latitude=None)
    assert run_stream() == [("stays", None)]
    assert collect_sorted_rows(warehouse.read(active_nodes.REPORTS), SENTRY) == [
        ("stays",)
    ]


def test_settled_slots_are_emitted_once_and_never_updated(spark, telemetry, tmp_path):
    def run_stream(name, selection, aggregate, *columns):
        stream_df = aggregate(
            read_stream(Sources(spark, telemetry.deliver()), selection, AVAILABLE_NOW)
        )
        writer = stream_df.writeStream.option(
            "checkpointLocation", str(tmp_path / f"{name}-progress")
        )
        writer.trigger(availableNow=True).start(str(tmp_path / name)).awaitTermination()
        return collect_sorted_rows(
            spark.read.parquet(str(tmp_path / name)), "slot", *columns
        )

    def aggregate_sightings(sightings_df):
        return settled_slots.aggregate_first_seen(
            sightings_df, [SENTRY], propagation.BLOCK_ORDER
        )

    def count_bids(bids_df):
        return settled_slots.aggregate_bid_counts(
            bids_df, "relay_name", auctions.BID_DEDUP_KEY
        )

    for batch, expected_delays, expected_totals in [
        ([(1, 900), (1, 300), (1, 300), (5, 700)], [(1, 300)], [(1, 2)]),
        ([(1, 100), (5, 600), (9, 500)], [(1, 300), (5, 600)], [(1, 2), (5, 2)]),
    ]:
        for slot, value in batch:
            telemetry.add(feeds.API_BLOCK, slot, delay=value)
            telemetry.add(feeds.RELAY_BID, slot, value=value)
        assert (
            run_stream(
                "firsts",
                feeds.BLOCK_SIGHTINGS,
                aggregate_sightings,
                propagation.SEEN_DELAY,
            )
            == expected_delays
        )
        assert (
            run_stream("counts", feeds.BIDS, count_bids, "bid_total") == expected_totals
        )


def test_continuous_forward_fill_processes_new_files(spark, telemetry, warehouse):
    model = auctions.RELAY_BID_COUNT
    job = ForwardFill(Sources(spark, telemetry.deliver()), warehouse, [model])
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(job.run, StreamOptions(every="1 second"))
        try:
            wait_for(lambda: len(spark.streams.active) == 2, future)
            for slot in (4, 5, 6):
                telemetry.add(feeds.RELAY_BID, slot)
            telemetry.deliver()
            wait_for(lambda: warehouse.ledger.knows(model.name), future)
        finally:
            for query in spark.streams.active:
                query.processAllAvailable()
                query.stop()
    assert collect_sorted_rows(warehouse.read(model.table), "slot") == [(4,), (5,)]


def test_forward_fill_requires_at_least_one_feed(spark, telemetry, warehouse):
    with pytest.raises(ValueError, match="no feed"):
        ForwardFill(Sources(spark, telemetry.deliver()), warehouse, [ownership.OWNERS])


def wait_for(condition, future, timeout_seconds=120):
    deadline = time.monotonic() + timeout_seconds
    while not condition():
        assert not future.done(), future.exception()
        assert time.monotonic() < deadline
        time.sleep(0.2)
