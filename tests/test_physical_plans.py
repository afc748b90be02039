"""Test physical plan properties that matter at scale but have no visible effect on small data."""

import re

import pytest

from slotlake.analytics import builders, participation, sentries
from slotlake.models import blocks, correctness, expiry, propagation, votes
from slotlake.scope import Scope
from slotlake.sources.reader import Sources
from tests.helpers import get_final_plan, create_session


@pytest.fixture(scope="module")
def sources(spark, sample_dir):
    """Return sources with automatic broadcast joins disabled to mimic production-sized input."""
    return Sources(
        create_session(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}),
        sample_dir,
    )


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def count_scans(plan: str, column: str) -> int:
    return len(re.findall(rf"FileScan parquet \[[^\]]*\b{column}#", plan))


def test_network_feed_and_range_filters_are_pushed_down(sources, capsys):
    scope = Scope.of("2025-01-01", "2025-01-02", ["mainnet"])
    blocks.LIVE_BLOCK.compute(sources, scope).explain("formatted")
    pushed_filters = re.search("PushedFilters: (.*)", capsys.readouterr().out)[1]
    for expected_filter in (
        "meta_network_name,mainnet",
        "feed,",
        "slot_start_date_time,2025-01-0",
    ):
        assert expected_filter in pushed_filters


def test_downstream_tables_prune_unused_columns_and_aggregates(sources):
    assert "meta_client_geo" not in get_physical_plan(
        propagation.VOTE_ARRIVALS.compute(sources)
    )
    assert "source_root" not in get_physical_plan(
        correctness.LIVE_VOTE_COUNT.compute(sources)
    )
    assert "SortAggregate" not in get_physical_plan(
        expiry.STORAGE_TOTALS.compute(sources)
    )


@pytest.mark.parametrize(
    "model, step",
    [
        (votes.LIVE_VOTE, "partial_min"),
        (correctness.LIVE_DUTY_RESULT, "partial_min"),
        (propagation.FIRST_VOTE_SIGHTING, "WindowGroupLimit"),
    ],
)
def test_sightings_are_reduced_before_first_shuffle(spark, sample_dir, model, step):
    auto_broadcast_session = create_session(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "10m"}
    )
    plan = get_physical_plan(model.compute(Sources(auto_broadcast_session, sample_dir)))
    plan_above_scan = plan[
        : re.search(r"FileScan parquet \[[^\]]*aggregation_bits", plan).start()
    ]
    assert step in plan_above_scan.rsplit("Exchange", 1)[1]


@pytest.mark.parametrize("model", [blocks.FINALIZED_BLOCK, expiry.LARGEST_CONTRACTS])
def test_rank_filters_apply_window_group_limit_before_shuffle(sources, model):
    assert re.search(
        "WindowGroupLimit .*Partial", get_physical_plan(model.compute(sources))
    )


@pytest.mark.parametrize(
    "model", [correctness.LIVE_VOTE_COUNT, correctness.LIVE_DUTY_RESULT]
)
def test_votes_and_committees_are_scanned_once(sources, model):
    plan = get_final_plan(model.compute(sources))
    assert count_scans(plan, "aggregation_bits") == count_scans(plan, "validators") == 1


@pytest.mark.parametrize(
    "job, column",
    [
        (sentries.block_propagation_by_region_daily, "propagation_slot_start_diff"),
        (participation.validator_missed_streaks, "block_slot"),
        (builders.prepared_block_value_gap, "timestamp_ms"),
    ],
)
def test_two_level_prefix_scans_read_input_once(spark, sample_dir, job, column):
    assert count_scans(get_final_plan(job(spark, sample_dir)), column) == 1
