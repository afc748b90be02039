"""Tests for builds, backfills and repairs: output, ledger entries and crash recovery."""

import pyarrow.parquet as pq
import pytest

from slotlake.columns import NETWORK, UPDATED
from slotlake.models import access, proposers
from slotlake.plans import repair
from slotlake.plans.backfill import backfill, backfill_validator_duties
from slotlake.scope import Scope
from slotlake.sources import feeds
from slotlake.sources.reader import Sources
from slotlake.storage.ledger import Ledger
from slotlake.storage.tables import AccumulatedStore, SlotStore
from tests.helpers import (
    collect_sorted_rows,
    simulate_crash_at,
)
from tests.telemetry import slot_to_unix_time


def test_backfill_runs_newest_first_and_resumes_from_ledger(
    spark, telemetry, warehouse
):
    # Slot 4 starts at a multiple of the range size, so two ranges share it.
    range_size, slots = 1613, [0, 4, 6, 9_000_000]
    assert slot_to_unix_time(4) % range_size == 0
    for slot in slots:
        telemetry.add(feeds.CANONICAL_PROPOSER_DUTY, slot)
    model = proposers.SLOT_OUTCOME
    sources = Sources(spark, telemetry.deliver())

    def run(**options):
        return backfill(model, sources, warehouse, range_size=range_size, **options)

    assert run(max_ranges=1) == 1
    assert collect_sorted_rows(warehouse.read(model.table), "slot") == [(9_000_000,)]
    with simulate_crash_at(SlotStore, "write"):
        run()
    with simulate_crash_at(Ledger, "record"):
        run()
    assert (run(), run()) == (2, 0)
    assert collect_sorted_rows(warehouse.read(model.table), "slot") == [
        (slot,) for slot in slots
    ]
    expected_coverage = Scope.of(
        slot_to_unix_time(0), slot_to_unix_time(9_000_000), ["mainnet"]
    )
    assert warehouse.ledger.coverage()[model.name] == expected_coverage


def test_start_on_range_boundary_does_not_overwrite_ledger_entry(
    spark, telemetry, warehouse
):
    for network, block in [
        ("early", 5),
        ("early", 15_000),
        ("late", 10_000),
        ("late", 19_000),
    ]:
        telemetry.add(feeds.NONCE_READS, block, network=network)
    model = access.FIRST_ACCOUNT_ACCESS
    sources = Sources(spark, telemetry.deliver())
    assert [
        backfill(model, sources, warehouse, range_size=10_000) for _ in range(2)
    ] == [2, 0]
    late_entries_df = warehouse.ledger.read().filter(f"{NETWORK} = 'late'")
    assert collect_sorted_rows(late_entries_df, "start_position", "interval_size") == [
        (10_000, 9_000)
    ]


def test_repair_rewrites_only_slots_with_late_arriving_rows(
    spark, telemetry, warehouse
):
    for slot in (4, 5, 50_000):
        telemetry.add(feeds.API_BLOCK, slot, sentry="a", delay=900, block_root="first")
    telemetry.add(
        feeds.API_BLOCK, 4, sentry="a", delay=100, block_root="fork", stored_after=61
    )
    telemetry.add(
        feeds.API_BLOCK, 4, sentry="b", delay=500, block_root="fork", stored_after=61
    )
    source_dir = telemetry.deliver()
    options = {"warehouse_dir": warehouse.folder.path}
    columns = ("slot", "meta_client_name", "block_root", "change")

    repaired_rows = collect_sorted_rows(
        repair.repair_late_sightings(spark, source_dir, **options), *columns
    )
    assert repaired_rows == [
        (4, "a", "fork", "corrected"),
        (4, "b", "fork", "added"),
        (5, "a", "first", "unchanged"),
        (50_000, "a", "first", "unchanged"),
    ]
    updated_at_by_slot = dict(
        collect_sorted_rows(
            warehouse.store(repair.BLOCK_FIRST_SEEN).read(), "slot", UPDATED
        )
    )
    assert updated_at_by_slot[4] > updated_at_by_slot[5] == updated_at_by_slot[50_000]
    rerun_rows = collect_sorted_rows(
        repair.repair_late_sightings(spark, source_dir, **options), *columns
    )
    assert rerun_rows == [(*row[:3], "unchanged") for row in repaired_rows]


def test_access_history_merge_recovers_from_crash_and_is_idempotent(
    spark, telemetry, warehouse
):
    # The test clock puts blocks 0 to 2 in 2024 and the later ones in 2025.
    for block, address in [(1, "0xAA"), (5, "0xaa"), (2, "0xbb"), (6, "0xcc")]:
        telemetry.add(feeds.NONCE_READS, block, address=address)
    source_dir = telemetry.deliver()
    options = {"warehouse_dir": warehouse.folder.path}

    with simulate_crash_at(
        AccumulatedStore, "write", when=lambda store, _: store.dataset.partitions()
    ):
        repair.merge_address_access_history(spark, source_dir, **options)
    stored_df = warehouse.read(access.ACCOUNT_ACCESS_RANGE).drop(NETWORK)
    assert collect_sorted_rows(stored_df) == [("0xaa", 5, 5), ("0xcc", 6, 6)]

    merged_rows = collect_sorted_rows(
        repair.merge_address_access_history(spark, source_dir, **options).drop(NETWORK)
    )
    assert merged_rows == [
        ("0xaa", 1, 5, "updated"),
        ("0xbb", 2, 2, "inserted"),
        ("0xcc", 6, 6, "unchanged"),
    ]
    rerun_rows = collect_sorted_rows(
        repair.merge_address_access_history(spark, source_dir, **options).drop(NETWORK)
    )
    assert rerun_rows == [(*row[:3], "unchanged") for row in merged_rows]
