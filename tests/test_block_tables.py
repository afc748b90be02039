"""Tests for the block, proposer and blob tables, with hand-computed expected results."""

from slotlake.models import blocks, proposers
from slotlake.models.proposers import PROPOSER
from slotlake.scope import Scope
from slotlake.sources import feeds
from tests.helpers import collect_sorted_rows
from tests.telemetry import at, slot_to_unix_time


def test_live_block_keeps_latest_non_null_size(telemetry, compute):
    telemetry.add(feeds.API_BLOCK_CONTENTS, 1, block_total_bytes=7, block_version="old")
    telemetry.add(
        feeds.API_BLOCK_CONTENTS,
        1,
        stored_after=2,
        block_total_bytes=None,
        block_version="new",
    )
    assert collect_sorted_rows(
        compute(blocks.LIVE_BLOCK), "block_total_bytes", "block_version"
    ) == [(7, "new")]


def test_finalized_block_update_replaces_entire_row(telemetry, compute):
    telemetry.add(feeds.CANONICAL_BLOCK, 1, block_total_bytes=7)
    telemetry.add(feeds.CANONICAL_BLOCK, 1, stored_after=2, block_total_bytes=None)
    assert collect_sorted_rows(
        compute(blocks.FINALIZED_BLOCK), "block_total_bytes"
    ) == [(None,)]


def test_live_block_is_orphaned_only_after_its_slot_is_finalized(telemetry, compute):
    for slot, root in [(1, "a"), (1, "b"), (2, "c"), (4, "e")]:
        telemetry.add(feeds.API_BLOCK_CONTENTS, slot, block_root=root)
    telemetry.add(feeds.API_BLOCK_CONTENTS, 1, block_root="x", network="devnet-7")
    telemetry.add(feeds.CANONICAL_BLOCK, 1, block_root="a")
    telemetry.add(feeds.CANONICAL_BLOCK, 3, block_root="d")
    assert collect_sorted_rows(
        compute(blocks.BLOCK_STATUS), "block_root", "status"
    ) == [
        ("a", "canonical"),
        ("b", "orphaned"),
        ("c", "orphaned"),
        ("d", "canonical"),
    ]
    slot_2_df = compute(
        blocks.BLOCK_STATUS, Scope.of(slot_to_unix_time(2), slot_to_unix_time(2))
    )
    assert collect_sorted_rows(slot_2_df, "block_root", "status") == [("c", "orphaned")]


def test_keeps_latest_candidate_per_second_with_exact_reward(telemetry, compute):
    for offset_seconds, reward in [(0.1, 1), (0.9, 2**64 + 1), (1.0, None)]:
        event_time = at(slot_to_unix_time(1) + offset_seconds)
        telemetry.add(
            feeds.API_CANDIDATE_BLOCK,
            1,
            event_date_time=event_time,
            execution_payload_value=reward,
        )
    candidates_df = compute(blocks.CANDIDATE_BLOCK).selectExpr(
        "unix_millis(event_date_time)", "execution_payload_value"
    )
    assert collect_sorted_rows(candidates_df) == [
        (slot_to_unix_time(1) * 1000, 2**64 + 1),
        (slot_to_unix_time(1) * 1000 + 1000, None),
    ]


def test_live_proposer_keeps_unmatched_duties_and_blocks(telemetry, compute):
    for slot in (1, 2):
        telemetry.add(
            feeds.API_PROPOSER_DUTY, slot, **{PROPOSER: 5}, proposer_pubkey="key"
        )
    for slot, root in [(1, "b"), (1, "a"), (1, ""), (3, "c"), (3, "d")]:
        telemetry.add(feeds.API_BLOCK, slot, block_root=root, proposer_index=77)
    telemetry.add(feeds.API_HEAD, 2, block_root="followed")
    telemetry.add(feeds.GOSSIP_BLOCK, 3, block_root="d", proposer_index=9)
    proposers_df = compute(proposers.LIVE_PROPOSER)
    assert collect_sorted_rows(
        proposers_df, "slot", PROPOSER, "proposer_pubkey", "block_root"
    ) == [
        (1, 5, "key", "a"),
        (2, 5, "key", None),
        (3, 0, "", "c"),
        (3, 9, "", "d"),
    ]


def test_classifies_slots_as_canonical_orphaned_or_missed(telemetry, compute):
    for slot in (1, 2, 3):
        telemetry.add(feeds.CANONICAL_PROPOSER_DUTY, slot, **{PROPOSER: slot * 10})
    for slot in (1, 2, 5):
        telemetry.add(feeds.API_BLOCK, slot, block_root=f"seen{slot}")
    telemetry.add(feeds.API_BLOCK, 3, block_root="elsewhere", network="shadow-2")
    telemetry.add(feeds.CANONICAL_BLOCK, 1, block_root="kept1")
    telemetry.add(feeds.CANONICAL_BLOCK, 4, block_root="kept4", proposer_index=44)
    assert collect_sorted_rows(
        compute(proposers.SLOT_OUTCOME), "slot", PROPOSER, "block_root", "status"
    ) == [
        (1, 10, "kept1", "canonical"),
        (2, 20, "seen2", "orphaned"),
        (3, 30, None, "missed"),
        (4, 44, "kept4", "canonical"),
    ]


def test_selects_min_non_null_proposer_entity_per_slot(telemetry, compute):
    for slot, validator in [(1, 1), (1, 2), (1, 3), (2, 3)]:
        telemetry.add(feeds.API_PROPOSER_DUTY, slot, **{PROPOSER: validator})
    telemetry.entity(1, "zeta")
    telemetry.entity(2, "alpha")
    assert collect_sorted_rows(
        compute(proposers.PROPOSER_ENTITY), "slot", "entity"
    ) == [
        (1, "alpha"),
        (2, None),
    ]
