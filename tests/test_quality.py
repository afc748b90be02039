"""Test data quality assertions, acceptance checks and source profiling."""

import pytest

from slotlake.models import auctions
from slotlake.quality.acceptance import AcceptanceFailure, check_row_counts
from slotlake.quality.assertions import Assertion, load_assertions, run_assertions
from slotlake.quality.profile import profile_sources
from slotlake.sources import feeds
from slotlake.sources.reader import Sources
from tests.helpers import collect_sorted_rows


def test_assertion_reports_status_per_column(spark):
    sql = "SELECT count(*) AS n, max(id) AS top, timestamp_seconds(7) AS time FROM numbers;"
    expected = {"n": "3", "top": "9", "time": "1970-01-01T00:00:07Z", "absent": "0"}
    result_df = run_assertions(
        spark, {"numbers": spark.range(3)}, [Assertion("a", sql, expected)]
    )
    assert collect_sorted_rows(result_df, "column", "actual", "status") == [
        ("absent", None, "failed"),
        ("n", "3", "passed"),
        ("time", "1970-01-01T00:00:07Z", "passed"),
        ("top", "2", "pending"),
    ]


def test_assertions_are_isolated_and_do_not_modify_session(spark):
    session = spark.newSession()
    session.range(1).createTempView("numbers")
    checks = [
        Assertion(
            "crashes",
            "SELECT raise_error(string(max(id))) AS n FROM numbers",
            {"n": "1"},
        ),
        Assertion("drops", "DROP VIEW numbers", {"n": "1"}),
        Assertion("null", "SELECT max(id) AS n FROM numbers WHERE id < 0", {"n": "1"}),
    ]
    result_df = run_assertions(session, {"numbers": session.range(3)}, checks)
    assert collect_sorted_rows(result_df, "name", "actual", "status") == [
        ("crashes", None, "failed"),
        ("drops", None, "failed"),
        ("null", None, "pending"),
    ]
    assert session.table("numbers").count() == 1


def test_yaml_assertion_values_load_without_type_coercion(tmp_path):
    pytest.importorskip("yaml")
    checks_path = tmp_path / "checks.yaml"
    checks_path.write_text(
        "- {name: a, sql: SELECT 1, expected: {n: 010, at: 2025-01-01T00:00:07Z}}"
    )
    assert load_assertions(checks_path)[0].expected == {
        "n": "010",
        "at": "2025-01-01T00:00:07Z",
    }


def test_row_count_check_fails_on_missing_rows(spark, telemetry, warehouse):
    for slot in (1, 2):
        telemetry.add(feeds.RELAY_BID, slot)
    model = auctions.BUILDER_BID_COUNT
    sources = Sources(spark, telemetry.deliver())
    warehouse.store(model.table).write(model.compute(sources).filter("slot = 1"))
    with pytest.raises(AcceptanceFailure, match="has 1 rows, expected 2") as exc_info:
        check_row_counts(warehouse, {model: sources.read(feeds.BIDS)})
    assert collect_sorted_rows(exc_info.value.report) == [(model.name, 2, 1, "pending")]


def test_distinct_row_count_respects_null_position_and_array_order(spark, telemetry):
    for version, (key, value) in enumerate(
        [("x", None), (None, "x"), ("x", None), ("", "x")]
    ):
        telemetry.add(
            feeds.STORAGE_READS, 1, slot_key=key, value=value, stored_after=version
        )
    for validators in ([1, 2], [2, 1], [1, 2], []):
        telemetry.add(feeds.API_COMMITTEE, 1, validators=validators)
    profile_df = profile_sources(spark, telemetry.deliver())
    assert collect_sorted_rows(profile_df, "row_count", "distinct_rows") == [
        (4, 3),
        (4, 3),
    ]
