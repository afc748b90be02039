"""Tests for table storage under reruns, crashes and special characters in names."""

from pathlib import Path
from unittest.mock import Mock

import pytest

from slotlake.columns import NETWORK, UPDATED
from slotlake.models import access, auctions, propagation
from slotlake.scope import Scope
from slotlake.session import create_literal_df, materialize, get_shared_folder
from slotlake.sources import feeds
from slotlake.storage.dataset import Dataset
from slotlake.storage.files import Folder
from slotlake.storage.tables import AccumulatedStore, SlotStore
from slotlake.storage.warehouse import Warehouse
from tests.helpers import (
    SimulatedCrash,
    list_data_files,
    collect_sorted_rows,
    simulate_crash_at,
)
from tests.telemetry import Telemetry, at, slot_to_unix_time

BID_COUNT_TABLE = auctions.BUILDER_BID_COUNT.table
NEXT_WEEK_SLOT = 50_400


@pytest.fixture
def store_counts(spark, tmp_path, warehouse):
    """Return a function that runs the bid count job on a new source with one builder's bids."""

    def run(builder, slots, network="mainnet", **options):
        source = Telemetry(tmp_path / builder)
        for slot in slots:
            source.add(feeds.RELAY_BID, slot, builder_pubkey=builder, network=network)
        result_df = auctions.fct_mev_bid_count_by_builder(
            spark, source.deliver(), warehouse_dir=warehouse.folder.path, **options
        )
        return collect_sorted_rows(result_df, "slot", "builder_pubkey")

    return run


def test_rerun_overwrites_only_requested_range(store_counts, warehouse):
    store_counts("old", [3, 4, 5, 6, 7, NEXT_WEEK_SLOT], run_at=at(100))
    untouched_file = list_data_files(warehouse.folder.path)[-1]
    rerun_options = {
        "start": slot_to_unix_time(4),
        "end": at(slot_to_unix_time(6)),
        "run_at": at(200),
    }
    assert store_counts("new", [3, 4, 6, 7], **rerun_options) == [
        (3, "old"),
        (4, "new"),
        (6, "new"),
        (7, "old"),
        (NEXT_WEEK_SLOT, "old"),
    ]
    timestamps_df = (
        warehouse.store(BID_COUNT_TABLE)
        .read()
        .selectExpr("builder_pubkey", f"unix_seconds({UPDATED})")
    )
    assert collect_sorted_rows(timestamps_df.distinct()) == [("new", 200), ("old", 100)]
    assert untouched_file in list_data_files(warehouse.folder.path)
    assert not list(Path(warehouse.folder.path).glob("*/_staged/*"))


def test_rerun_with_empty_input_clears_range(store_counts):
    store_counts("old", [5, NEXT_WEEK_SLOT])
    assert store_counts(
        "none", [], start=slot_to_unix_time(0), end=slot_to_unix_time(9)
    ) == [(NEXT_WEEK_SLOT, "old")]


def test_unbounded_run_overwrites_only_input_range(store_counts):
    store_counts("old", [3, 9])
    store_counts("other", [3], network="shadow-2")
    assert store_counts("new", [5, 9]) == [
        (3, "old"),
        (3, "other"),
        (5, "new"),
        (9, "new"),
    ]


def test_crash_during_partition_swap_loses_no_data(
    store_counts, warehouse, monkeypatch
):
    store_counts("old", [4, 5, 6])

    def truncate_partition_and_crash(dataset, _):
        dataset._write_no_rows(dataset.partitions()[0])
        raise SimulatedCrash

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(Dataset, "_overwrite", truncate_partition_and_crash)
        store_counts("stopped", [5])
    assert collect_sorted_rows(warehouse.read(BID_COUNT_TABLE)) == []
    assert store_counts("next", [6]) == [(4, "old"), (5, "stopped"), (6, "next")]
    assert store_counts("last", [4]) == [(4, "last"), (5, "stopped"), (6, "next")]


def test_scoped_read_prunes_partitions(store_counts, warehouse):
    store_counts("b", [5, NEXT_WEEK_SLOT, 2 * NEXT_WEEK_SLOT])
    df = warehouse.read(
        BID_COUNT_TABLE,
        Scope.of(
            slot_to_unix_time(NEXT_WEEK_SLOT), slot_to_unix_time(NEXT_WEEK_SLOT + 1)
        ),
    )
    assert len(df.inputFiles()) == 1
    assert collect_sorted_rows(df, "slot") == [(NEXT_WEEK_SLOT,)]


def test_special_network_and_folder_names_round_trip(spark, telemetry, tmp_path):
    networks = ["", "007", "Main net", "a/b=c%20{*}", "null"]
    for network in networks:
        telemetry.add(feeds.RELAY_BID, 1, network=network)
    options = {"warehouse_dir": str(tmp_path / "ware [house] 100%")}
    for _ in range(2):
        result_df = auctions.fct_mev_bid_count_by_builder(
            spark, telemetry.deliver(), **options
        )
        assert collect_sorted_rows(result_df, NETWORK) == [
            (network,) for network in networks
        ]


def test_snapshot_replaces_all_previous_rows(spark, telemetry, warehouse):
    telemetry.add(feeds.API_BLOCK, 1, sentry="early")
    telemetry.add(feeds.API_BLOCK, 1, sentry="early", network="shadow-2")
    options = {"warehouse_dir": warehouse.folder.path}
    assert (
        propagation.fct_node_active_last_24h(
            spark, telemetry.deliver(), **options
        ).count()
        == 2
    )
    telemetry.add(feeds.API_BLOCK, NEXT_WEEK_SLOT, sentry="late")
    latest_df = propagation.fct_node_active_last_24h(
        spark, telemetry.deliver(), **options
    )
    assert collect_sorted_rows(latest_df, NETWORK, "meta_client_name") == [
        ("mainnet", "late")
    ]


def test_accumulated_rows_are_appended_then_compacted(spark, warehouse, monkeypatch):
    table = access.ACCOUNT_ACCESS_RANGE
    store = warehouse.store(table)

    def merge(address, block):
        store.write(
            create_literal_df(
                spark, [("mainnet", address, block, block)], table.columns
            )
        )

    merge("a", 5)
    base_files = list_data_files(warehouse.folder.path)
    merge("a", 9)
    assert set(base_files) < set(list_data_files(warehouse.folder.path))
    assert collect_sorted_rows(warehouse.read(table)) == [("mainnet", "a", 5, 9)]

    monkeypatch.setattr(AccumulatedStore, "MAX_DELTA_FILES", 1)
    with simulate_crash_at(Dataset, "_overwrite"):
        merge("a", 2)
    merge("b", 1)
    expected = [("mainnet", "a", 2, 9), ("mainnet", "b", 1, 1)]
    assert collect_sorted_rows(store.dataset.read(), *table.columns) == expected
    assert collect_sorted_rows(warehouse.read(table)) == expected


def test_uncommitted_files_from_crashed_first_write_are_ignored(spark, warehouse):
    table = access.ACCOUNT_ACCESS_RANGE
    store = warehouse.store(table)
    rows = [("mainnet", "a", 5, 5)]
    folder = Path(store.dataset.folder.path)
    store.write(create_literal_df(spark, rows, table.columns))
    # This is where Hadoop keeps a finished task's output until its job commits.
    uncommitted_dir = folder / "_temporary" / "0" / "task_0_0000_m_000000"
    uncommitted_dir.mkdir(parents=True)
    (folder / "layer=base").rename(uncommitted_dir / "layer=base")

    store.write(create_literal_df(spark, rows, table.columns))
    assert collect_sorted_rows(warehouse.read(table)) == rows


def test_ledger_merges_ranges_and_consolidation_preserves_coverage(warehouse):
    ledger = warehouse.ledger
    for bounds in [(0, 10), (10, 20), (21, 30)]:
        ledger.record("t", Scope.of(*bounds, ["mainnet"]))
    expected = Scope.of(0, 20, ["mainnet"]) | Scope.of(21, 30, ["mainnet"])
    assert ledger.coverage() == {"t": expected}
    ledger.consolidate()
    assert collect_sorted_rows(ledger.read(), "start_position", "interval_size") == [
        (0, 20),
        (21, 9),
    ]


def test_shorter_range_does_not_shrink_coverage(warehouse):
    for end in (20, 5):
        warehouse.ledger.record("t", Scope.of(0, end, ["mainnet"]))
    assert warehouse.ledger.coverage() == {"t": Scope.of(0, 20, ["mainnet"])}


def test_new_slots_are_appended_until_small_file_limit_triggers_compaction(
    store_counts, warehouse, monkeypatch
):
    monkeypatch.setattr(SlotStore, "MAX_SMALL_FILES", 2)
    store_counts("a", [4])
    initial_files = set(list_data_files(warehouse.folder.path))
    with simulate_crash_at(Folder, "hand_over"):
        store_counts("b", [5])
    assert store_counts("c", [6]) == [(4, "a"), (5, "b"), (6, "c")]
    assert initial_files < set(list_data_files(warehouse.folder.path))
    assert (
        len(store_counts("d", [7])) == 4
        and len(list_data_files(warehouse.folder.path)) == 1
    )


def test_scratch_data_uses_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert Warehouse(spark).folder.path.startswith(checkpoint_dir)
    assert all(
        checkpoint_dir in file for file in materialize(spark.range(3)).inputFiles()
    )


def test_cluster_without_checkpoint_dir_raises():
    mock_spark = Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(mock_spark)
