"""Test that lookups and filtered listings return the matching rows without a full table scan."""

import pytest

from slotlake.columns import NETWORK
from slotlake.models import access
from slotlake.serving.lookups import lookup_addresses, lookup_slots
from slotlake.sources import feeds
from tests.helpers import collect_sorted_rows, run_sql


@pytest.fixture(scope="module")
def slots(sample_dir) -> list[int]:
    result = run_sql(
        sample_dir,
        f"SELECT DISTINCT slot FROM block_sightings WHERE {NETWORK} = 'mainnet'",
    )
    return sorted(result["slot"].to_pylist())


def test_address_filter_is_pushed_down_after_merge(spark, telemetry, warehouse, capsys):
    def run_lookup(*addresses):
        return lookup_addresses(
            spark, telemetry.deliver(), warehouse.folder.path, addresses=addresses
        )

    telemetry.add(feeds.NONCE_READS, 1, address="0xAB")
    telemetry.add(feeds.STORAGE_READS, 2, address="0xab", slot_key="K", value="first")
    telemetry.add(feeds.NONCE_READS, 3, address="0xcd")
    assert collect_sorted_rows(run_lookup("0xCD", "0xunknown")) == [
        ("mainnet", "0xcd", None, 3, 3, *[None] * 4)
    ]

    telemetry.add(feeds.STORAGE_DIFFS, 9, address="0xAb", slot_key="K", value="last")
    for model in access.MODELS:
        getattr(access, model.name)(
            spark, telemetry.deliver(), warehouse_dir=warehouse.folder.path, start=9
        )
    result_df = run_lookup("0xaB")
    assert collect_sorted_rows(result_df) == [
        ("mainnet", "0xab", "K", 1, 9, 2, "first", 9, "last")
    ]
    result_df.explain("formatted")
    pushed_filters = [
        line for line in capsys.readouterr().out.splitlines() if "PushedFilters" in line
    ]
    assert pushed_filters and all(
        "EqualTo(address,0xab)" in line for line in pushed_filters
    )
