"""Tests for the bid and delivered-block tables, with hand-computed expected results."""

from slotlake.models import auctions
from slotlake.scope import Scope
from slotlake.sources import feeds
from tests.helpers import collect_sorted_rows
from tests.telemetry import slot_to_unix_time


def bid(telemetry, block_hash, offset_ms, value=1, relay="r1", slot=1):
    timestamp_ms = (
        None if offset_ms is None else slot_to_unix_time(slot) * 1000 + offset_ms
    )
    telemetry.add(
        feeds.RELAY_BID,
        slot,
        block_hash=block_hash,
        timestamp_ms=timestamp_ms,
        value=value,
        relay_name=relay,
    )


def test_delivered_block_value_uses_bids_from_any_slot(telemetry, compute):
    for name in ("no bids", "zero", "priced", "undelivered"):
        telemetry.add(
            feeds.CANONICAL_BLOCK, 1, block_root=name, execution_payload_block_hash=name
        )
    for name, relay in [
        ("no bids", "r"),
        ("zero", "r"),
        ("priced", "r"),
        ("priced", "R"),
    ]:
        telemetry.add(feeds.RELAY_DELIVERY, 1, block_hash=name, relay_name=relay)
    bid(telemetry, "zero", 0, value=0)
    bid(telemetry, "priced", 0, value=3)
    bid(telemetry, "priced", 0, value=2**64, slot=9000)
    delivered_df = compute(
        auctions.FINALIZED_DELIVERY,
        Scope.of(slot_to_unix_time(1), slot_to_unix_time(1)),
    )
    select_exprs = (
        "block_root",
        "relay_names",
        "value",
        "earliest_bid_date_time IS NULL",
    )
    assert collect_sorted_rows(delivered_df.selectExpr(*select_exprs)) == [
        ("no bids", ["r"], None, True),
        ("priced", ["R", "r"], 2**64, False),
        ("zero", ["r"], None, False),
    ]


def test_counts_distinct_bids_per_relay_and_distinct_blocks_per_builder(
    telemetry, compute
):
    for offset_ms, relay in [
        (0, "r1"),
        (0, "r1"),
        (None, "r1"),
        (None, "r1"),
        (0, "R1"),
    ]:
        bid(telemetry, "h", offset_ms, relay=relay)
    relay_counts_df = compute(auctions.RELAY_BID_COUNT)
    assert collect_sorted_rows(relay_counts_df, "relay_name", "bid_total") == [
        ("R1", 1),
        ("r1", 2),
    ]
    assert collect_sorted_rows(compute(auctions.BUILDER_BID_COUNT), "bid_total") == [
        (1,)
    ]


def test_bid_buckets_span_two_slots_and_floor_negative_offsets(telemetry, compute):
    for offset_ms in (-12_001, -12_000, -1, 11_999, 12_000, None):
        bid(telemetry, str(offset_ms), offset_ms)
    buckets_df = compute(auctions.HIGHEST_BID_PER_BUCKET)
    assert collect_sorted_rows(buckets_df, "chunk_slot_start_diff") == [
        (-12_000,),
        (-50,),
        (11_950,),
    ]


def test_highest_bid_uses_earliest_value_per_block_and_exact_comparison(
    telemetry, compute
):
    bid(telemetry, "raised", 10, value=5)
    bid(telemetry, "raised", 500, value=9, relay="r2")
    bid(telemetry, "large", 100, value=10**20)
    bid(telemetry, "larger", 101, value=10**20 + 1)
    buckets_df = compute(auctions.HIGHEST_BID_PER_BUCKET)
    assert collect_sorted_rows(
        buckets_df, "chunk_slot_start_diff", "block_hash", "value", "relay_names"
    ) == [
        (0, "raised", 5, ["r1", "r2"]),
        (100, "larger", 10**20 + 1, ["r1"]),
    ]
