"""Test the reports against hand-computed results."""

from slotlake.analytics import builders, forks, participation, sentries
from slotlake.columns import NETWORK, SENTRY
from slotlake.quality import feed_health
from slotlake.sources import feeds
from tests.helpers import collect_sorted_rows
from tests.telemetry import at, slot_to_unix_time


def test_fork_reports_compute_orphan_branches_continuity_and_vote_weight(
    spark, telemetry
):
    canonical = [(1, "a", "unknown"), (2, "b", "a"), (5, "c", "b")]
    non_canonical = [
        (3, "x", "a"),
        (4, "y", "x"),
        (5, "loop", "loop"),
        (6, "too new", "c"),
    ]
    for feed, blocks in [
        (feeds.CANONICAL_BLOCK, canonical),
        (feeds.API_BLOCK_CONTENTS, non_canonical),
    ]:
        for slot, root, parent in blocks:
            telemetry.add(feed, slot, block_root=root, parent_root=parent)
    for voter, root in enumerate(["b", "c", "c", "y", "y", "unknown"]):
        for feed in (feeds.API_ATTESTATION, feeds.GOSSIP_ATTESTATION):
            telemetry.add(feed, 5, voter=voter, beacon_block_root=root)
    source_dir = telemetry.deliver()

    assert collect_sorted_rows(
        forks.orphan_branches(spark, source_dir).drop(NETWORK, "slot")
    ) == [
        ("loop", "loop", "loop", 1, 1),
        ("x", "x", "a", 1, 2),
        ("y", "x", "a", 2, 2),
    ]
    continuity_df = forks.chain_continuity(spark, source_dir).filter("slot >= 5")
    assert collect_sorted_rows(
        continuity_df, "block_root", "anchor_root", "height", "segment_blocks"
    ) == [
        ("c", "a", 2, 6),
        ("loop", "loop", 0, 1),
        ("too new", "a", 3, 6),
    ]
    vote_weight_df = forks.fork_vote_weight(spark, source_dir).filter("slot <= 3")
    assert collect_sorted_rows(vote_weight_df.drop(NETWORK, "slot")) == [
        ("a", 0, 5, True),
        ("b", 1, 3, True),
        ("x", 0, 2, False),
    ]


def test_missed_streak_spans_slots_without_duties_and_can_be_open_ended(
    spark, telemetry
):
    duties = {1: 0, 2: 1, 3: 0, 70_000: 0, 70_001: 1, 10**6: 0, 10**7: 0}
    for slot, included in duties.items():
        telemetry.add(feeds.CANONICAL_COMMITTEE, slot, validators=[7])
        telemetry.add(feeds.CANONICAL_ATTESTATION, slot, validators=[7] * included)
    assert collect_sorted_rows(
        participation.validator_missed_streaks(spark, telemetry.deliver())
    ) == [
        ("mainnet", 7, 3, 70_000, 2, 70_001),
        ("mainnet", 7, 10**6, 10**7, 2, None),
    ]


def test_value_gap_uses_bids_as_of_candidate_millisecond(spark, telemetry):
    slot_start = slot_to_unix_time(1)
    bids = {
        0: 900,
        None: 900,
        slot_start * 1000 + 500: 2**64,
        slot_start * 1000 + 600: 1,
    }
    for timestamp_ms, value in bids.items():
        telemetry.add(feeds.RELAY_BID, 1, timestamp_ms=timestamp_ms, value=value)
    for sentry, offset_seconds in [
        ("a early", 0.4995),
        ("b same", 0.5),
        ("c much later", 500),
    ]:
        fields = {
            "event_date_time": at(slot_start + offset_seconds),
            "execution_payload_value": 2**64 + 1,
        }
        telemetry.add(feeds.API_CANDIDATE_BLOCK, 1, sentry=sentry, **fields)
    gaps_df = builders.prepared_block_value_gap(spark, telemetry.deliver())
    assert [gap for _, gap in collect_sorted_rows(gaps_df, SENTRY, "value_gap")] == [
        None,
        -1,
        -1,
    ]


def test_tied_sentries_count_as_first_but_not_sole_observer(spark, telemetry):
    sightings = [
        (1, "a", 10),
        (1, "b", 10),
        (2, "a", 50),
        (2, "b", 80),
        (2, "b", 99),
        (3, "b", 7),
    ]
    for voter, sentry, delay in sightings:
        telemetry.add(feeds.API_ATTESTATION, 1, voter=voter, sentry=sentry, delay=delay)
    scorecard_df = sentries.sentry_scorecard(spark, telemetry.deliver()).drop(NETWORK)
    assert collect_sorted_rows(scorecard_df) == [
        ("a", 2, 2, 0, 0.0, 0),
        ("b", 3, 2, 1, 10.0, 30),
    ]


def test_feed_outage_is_reported_only_while_other_feeds_have_data(spark, telemetry):
    for feed, slots in [
        (feeds.API_BLOCK, [1, 2, 3, 4, 900]),
        (feeds.RELAY_BID, [1, 4, 900]),
    ]:
        for slot in slots:
            telemetry.add(feed, slot)
    outages_df = feed_health.report_feed_outages(
        spark, telemetry.deliver(), min_slots=1
    )
    assert collect_sorted_rows(outages_df) == [("mainnet", feeds.RELAY_BID, 1, 4, 2)]
