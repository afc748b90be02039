"""Tests with hand-computed results for the committee, vote and vote correctness tables."""

from slotlake.columns import VOTER
from slotlake.models import correctness, votes
from slotlake.plans.backfill import DUTY_HISTORY
from slotlake.scope import Scope
from slotlake.sources import feeds
from tests.helpers import collect_sorted_rows
from tests.telemetry import slot_to_unix_time


def add_canonical_attestation(telemetry, slot, block_root, validators, distance=1):
    telemetry.add(
        feeds.CANONICAL_ATTESTATION,
        slot,
        beacon_block_root=block_root,
        validators=validators,
        block_slot=slot + distance,
    )


def test_committee_is_selected_by_distinct_sentry_count_then_greatest_list(
    telemetry, compute
):
    reports = [("0", "a", [2, 1, 1]), ("0", "b", [1, 2]), *[("0", "c", [1, 3])] * 5]
    reports += [("1", "a", [1, 2]), ("1", "b", [1, 2, 3]), ("1", "c", [])]
    for index, sentry, members in reports:
        telemetry.add(
            feeds.API_COMMITTEE,
            1,
            committee_index=index,
            sentry=sentry,
            validators=members,
        )
    committees_df = compute(votes.LIVE_COMMITTEE)
    assert collect_sorted_rows(committees_df, "committee_index", "validators") == [
        ("0", [1, 2]),
        ("1", [1, 2, 3]),
    ]


def test_live_votes_keep_only_unaggregated_member_votes_at_min_distance(
    telemetry, compute
):
    telemetry.add(feeds.API_COMMITTEE, 1, validators=[1, 2])
    telemetry.add(feeds.API_ATTESTATION, 1, voter=1, delay=25_000, source_root="a")
    telemetry.add(feeds.GOSSIP_ATTESTATION, 1, voter=1, delay=12_000, source_root="b")
    telemetry.add(feeds.API_ATTESTATION, 1, voter=2, aggregation_bits="0x03")
    telemetry.add(feeds.API_ATTESTATION, 1, voter=3)
    telemetry.add(feeds.API_ATTESTATION, 1, voter=None)
    votes_df = compute(votes.LIVE_VOTE)
    assert collect_sorted_rows(
        votes_df, VOTER, "propagation_distance", "source_root"
    ) == [(1, 1, "b")]


def test_finalized_votes_are_deduplicated_to_earliest_inclusion(telemetry, compute):
    telemetry.add(feeds.CANONICAL_COMMITTEE, 1, validators=[1])
    add_canonical_attestation(telemetry, 1, "a", [1, 9], distance=3)
    add_canonical_attestation(telemetry, 1, "a", [1])
    assert collect_sorted_rows(
        compute(votes.FINALIZED_VOTE), VOTER, "inclusion_distance"
    ) == [(1, 1)]


def test_vote_counts_distinguish_null_from_zero(telemetry, compute):
    for slot in (1, 2, 3, 4):
        telemetry.add(feeds.CANONICAL_COMMITTEE, slot, validators=[1, 2, 3, 4])
    for slot in (1, 2, 3, 4, 5):
        telemetry.add(feeds.CANONICAL_PROPOSER_DUTY, slot)
    telemetry.add(feeds.CANONICAL_BLOCK, 1, block_root="a")
    telemetry.add(feeds.CANONICAL_BLOCK, 4, block_root="d")
    add_canonical_attestation(telemetry, 1, "a", [1, 2])
    add_canonical_attestation(telemetry, 1, "0", [3])
    add_canonical_attestation(telemetry, 2, "a", [1, 2, 3])
    add_canonical_attestation(telemetry, 4, "d", [1])
    vote_counts_df = compute(correctness.FINALIZED_VOTE_COUNT)
    assert collect_sorted_rows(
        vote_counts_df, "slot", "votes_max", "votes_head", "votes_other"
    ) == [
        (1, 4, 2, 1),
        (2, 4, None, 3),
        (3, 4, None, None),
        (4, 4, 1, 0),
        (5, 0, None, None),
    ]


def test_duty_inherits_status_of_attested_block(telemetry, compute):
    telemetry.add(feeds.CANONICAL_BLOCK, 1, block_root="kept")
    telemetry.add(feeds.CANONICAL_PROPOSER_DUTY, 2)
    telemetry.add(feeds.API_BLOCK, 2, block_root="lost")
    telemetry.add(feeds.CANONICAL_COMMITTEE, 2, validators=[1, 2, 3, 4])
    for voter, root in enumerate(["kept", "lost", "never seen"], start=1):
        add_canonical_attestation(telemetry, 2, root, [voter])
    result_df = compute(correctness.FINALIZED_DUTY_RESULT)
    assert collect_sorted_rows(result_df, VOTER, "slot_distance", "status") == [
        (1, 1, "canonical"),
        (2, 0, "orphaned"),
        (3, None, "unknown"),
        (4, None, "missed"),
    ]


def test_attested_block_lookup_window_boundaries(telemetry, compute):
    block_slots = [31, 32, 35, 36, 127, 128]
    telemetry.add(feeds.CANONICAL_COMMITTEE, 100, validators=block_slots)
    for slot in block_slots:
        telemetry.add(feeds.CANONICAL_BLOCK, slot, block_root=str(slot))
        add_canonical_attestation(telemetry, 100, str(slot), [slot])

    def get_matched_slots(*args, **options):
        canonical_df = compute(*args, **options).filter("status = 'canonical'")
        return [slot for (slot,) in collect_sorted_rows(canonical_df, VOTER)]

    slot_100_scope = Scope.of(slot_to_unix_time(100), slot_to_unix_time(100))
    assert get_matched_slots(correctness.FINALIZED_DUTY_RESULT) == block_slots
    assert (
        get_matched_slots(correctness.FINALIZED_DUTY_RESULT, slot_100_scope)
        == block_slots
    )
    assert get_matched_slots(
        correctness.FINALIZED_DUTY_RESULT, slot_100_scope, look_back=True
    ) == [36]
    assert (
        get_matched_slots(DUTY_HISTORY)
        == get_matched_slots(DUTY_HISTORY, slot_100_scope)
        == [32, 35, 36, 127]
    )
