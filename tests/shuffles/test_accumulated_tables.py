from dataclasses import replace

import pytest

from slotlake.models.access import ACCOUNT_ACCESS_RANGE
from slotlake.scope import FULL_SCOPE
from slotlake.session import create_literal_df
from tests.helpers import collect_sorted_rows

LIFETIMES = [
    ("mainnet", None, 5, 9),
    ("mainnet", "new", 9, 9),
    ("mainnet", "old", 5, 5),
]


@pytest.fixture
def folded() -> list:
    """Record the address of every row passed to the ``fold`` aggregation."""
    return []


@pytest.fixture
def store(spark, warehouse, folded):
    def record_and_aggregate(df):
        folded.extend(row.address for row in df.collect())
        return ACCOUNT_ACCESS_RANGE.fold(df)

    store = warehouse.store(replace(ACCOUNT_ACCESS_RANGE, fold=record_and_aggregate))
    for address, block in [("old", 5), ("new", 9)]:
        rows = [("mainnet", key, block, block) for key in (address, None)]
        store.write(create_literal_df(spark, rows, ACCOUNT_ACCESS_RANGE.columns))
    return store


def test_full_read_aggregates_only_duplicate_keys(store, folded):
    assert collect_sorted_rows(store.read_all()) == LIFETIMES
    assert folded == [None, None]


def test_aggregates_all_rows_when_duplicate_keys_exceed_limit(
    store, folded, monkeypatch
):
    monkeypatch.setattr("slotlake.operators.joins.MAX_REPEATED_KEYS", 0)
    assert collect_sorted_rows(store.read_all()) == LIFETIMES
    assert len(folded) == 4


def test_key_filter_is_applied_before_aggregation(store, folded):
    result_df = store.read_keys(lambda df: df.filter("address = 'new'"), FULL_SCOPE)
    assert collect_sorted_rows(result_df) == [LIFETIMES[1]]
    assert folded == ["new"]
