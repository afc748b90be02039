import json

import pytest

from slotlake.cli import main
from slotlake.sources import feeds
from tests.helpers import list_data_files
from tests.telemetry import slot_to_unix_time

TABLE = "fct_mev_bid_count_by_relay"


@pytest.fixture
def run(spark, warehouse, capsys):
    def run_command(name, *arguments):
        exit_code = main(
            [name, "--warehouse", warehouse.folder.path, *map(str, arguments)]
        )
        return exit_code, [
            json.loads(line) for line in capsys.readouterr().out.splitlines()
        ]

    return run_command


def test_refresh_list_check_and_build_commands(run, telemetry, warehouse, tmp_path):
    for slot in (1, 2, 3):
        telemetry.add(feeds.RELAY_BID, slot)
    exit_code, report = run(
        "refresh",
        TABLE,
        "--sources",
        telemetry.deliver(),
        "--end",
        slot_to_unix_time(2),
    )
    assert (exit_code, report[0]["row_count"]) == (0, 2)

    request = {
        "filters": [{"column": "slot", "op": "gte", "value": 0}],
        "order_by": [{"column": "slot", "descending": True}],
    }
    exit_code, page = run("list", TABLE, json.dumps(request))
    assert (exit_code, [row["slot"] for row in page]) == (0, [2, 1])
    assert run("list", TABLE, '{"filters": []}') == (2, [])
    assert run("list", "fct_block", json.dumps(request)) == (2, [])
    assert run(
        "refresh", TABLE, "--sources", telemetry.folder, "--start", 2, "--end", 1
    ) == (2, [])

    checks_path = tmp_path / "checks.json"
    sql = f"SELECT count(*) AS n FROM {TABLE}"
    checks_path.write_text(
        json.dumps([{"name": "size", "sql": sql, "expected": {"n": 3}}])
    )
    assert run("check", checks_path)[0] == 1
    assert run("build", "--sources", telemetry.folder, "--tables", TABLE)[0] == 0
    assert run("check", checks_path)[0] == 0

    telemetry.add(feeds.RELAY_BID, 2, relay_name="late")
    build_args = ("build", "--sources", telemetry.deliver(), "--tables", TABLE)
    assert run(*build_args)[1][0]["row_count"] == 4
    for flag in ([], ["--redo"]):
        files_before = list_data_files(f"{warehouse.folder.path}/{TABLE}")
        assert run(*build_args, *flag)[1][0]["row_count"] == 4
        assert (
            list_data_files(f"{warehouse.folder.path}/{TABLE}") != files_before
        ) == bool(flag)


def test_load_then_repair_applies_late_data(run, telemetry):
    telemetry.add(feeds.RELAY_BID, 1)
    options = ("--sources", telemetry.deliver(), "--tables", TABLE)
    assert run("load", "../outside", *options) == (2, [])
    assert run("load", "2025-01-01", *options)[1][0]["row_count"] == 1
    telemetry.add(feeds.RELAY_BID, 1, value=2)
    telemetry.deliver()
    assert run("repair", *options)[1][0]["updated_rows"] == 1


def test_table_without_feeds_builds_independently(run, telemetry):
    telemetry.entity(1, "pool")
    exit_code, report = run(
        "build", "--sources", telemetry.deliver(), "--tables", "dim_node"
    )
    assert (exit_code, report[0]["row_count"]) == (0, 1)
