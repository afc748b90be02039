"""Test account access, storage access and state expiry against hand-computed results."""

from slotlake.columns import NETWORK
from slotlake.models import access, expiry
from slotlake.sources import feeds
from tests.helpers import collect_sorted_rows
from tests.messy import SLOTS_PER_YEAR


def test_range_merges_are_order_independent_and_idempotent(spark, telemetry, warehouse):
    for block, address in [(5, "0xab"), (20, "0xAB"), (12, "0xcd"), (99, "0xab")]:
        telemetry.add(feeds.NONCE_READS, block, address=address)
    source_dir = telemetry.deliver()
    for start, end in [(10, 20), (0, 10), (10, 20)]:
        options = {"warehouse_dir": warehouse.folder.path, "start": start, "end": end}
        first_access_df = access.int_address_first_access(spark, source_dir, **options)
        last_access_df = access.int_address_last_access(spark, source_dir, **options)
    assert collect_sorted_rows(
        first_access_df, "address", "block_number", "version"
    ) == [
        ("0xab", 5, 2**32 - 6),
        ("0xcd", 12, 2**32 - 13),
    ]
    assert collect_sorted_rows(last_access_df, "address", "block_number") == [
        ("0xab", 20),
        ("0xcd", 12),
    ]


def test_accesses_within_block_are_ordered_by_transaction_and_internal_index(
    telemetry, compute
):
    key = {"address": "0xab", "slot_key": "0x1"}
    telemetry.add(
        feeds.STORAGE_READS, 7, transaction_index=1, internal_index=2, value="v", **key
    )
    telemetry.add(
        feeds.STORAGE_DIFFS, 7, transaction_index=2, internal_index=0, value="u", **key
    )
    telemetry.add(feeds.STORAGE_DIFFS, 9, value=None, **key)
    assert collect_sorted_rows(
        compute(access.FIRST_STORAGE_ACCESS), "block_number", "value"
    ) == [(7, "v")]
    assert collect_sorted_rows(
        compute(access.LAST_STORAGE_ACCESS), "block_number", "value"
    ) == [(7, "u")]


def test_first_and_last_accesses_are_bucketed_independently(telemetry, compute):
    for block in (9_999, 10_000):
        telemetry.add(feeds.BALANCE_DIFFS, block, address="0xab")
    assert collect_sorted_rows(compute(expiry.ACCOUNT_ACCESS_COUNTS).drop(NETWORK)) == [
        (0, 1, 0),
        (10_000, 0, 1),
    ]


def test_accounts_expire_only_below_defined_cutoff(telemetry, compute):
    for slot, block_number in [(0, 99), (1, 100), (1 + SLOTS_PER_YEAR, 500)]:
        telemetry.add(
            feeds.CANONICAL_BLOCK, slot, execution_payload_block_number=block_number
        )
    for network in ("mainnet", "shadow-2"):
        telemetry.add(feeds.CONTRACTS, 98, address="0xAA", network=network)
        telemetry.add(feeds.CONTRACTS, 99, address="0xaa", network=network)
        telemetry.add(feeds.NONCE_READS, 99, address="0xbb", network=network)
        telemetry.add(feeds.NONCE_READS, 100, address="0xcc", network=network)
    assert collect_sorted_rows(compute(expiry.ACCOUNT_TOTALS)) == [
        ("mainnet", 3, 2, 2, 1),
        ("shadow-2", 3, 0, 2, 0),
    ]


def test_contract_ranking_breaks_ties_by_address_and_keeps_top_100(telemetry, compute):
    for i in range(101):
        telemetry.add(feeds.STORAGE_READS, 1, address=f"0x{i:03}")
    ranked = collect_sorted_rows(
        compute(expiry.LARGEST_CONTRACTS), "rank", "contract_address"
    )
    assert ranked == [(i + 1, f"0x{i:03}") for i in range(100)]
