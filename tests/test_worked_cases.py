"""Hand-computed test cases for ties, nulls and boundaries in daily reports and selected tables."""

from datetime import date

from slotlake.analytics import (
    builders,
    checkpoints,
    owners,
    participation,
    revivals,
    sentries,
)
from slotlake.columns import NETWORK, VOTER
from slotlake.models import auctions, correctness, propagation
from slotlake.quality import feed_health
from slotlake.sources import feeds
from tests.helpers import collect_sorted_rows
from tests.messy import SLOTS_PER_YEAR
from tests.telemetry import slot_to_unix_time

# Slots 0 to 2 fall on 2024-12-31.
EVE = date(2024, 12, 31)
NEW_YEAR = date(2025, 1, 1)


def report(job, spark, telemetry, *columns) -> list[tuple]:
    return collect_sorted_rows(job(spark, telemetry.deliver()).drop(NETWORK), *columns)


def test_double_vote_requires_conflicting_attestation_data(spark, telemetry):
    telemetry.add(
        feeds.CANONICAL_ATTESTATION, 1, validators=[1, 2, 3], beacon_block_root="a"
    )
    telemetry.add(feeds.API_ATTESTATION, 1, voter=1, beacon_block_root="a")
    telemetry.add(
        feeds.API_ATTESTATION, 1, voter=2, beacon_block_root="a", target_epoch=1
    )
    telemetry.add(
        feeds.API_ATTESTATION, 1, voter=3, beacon_block_root="b", aggregation_bits="0x1"
    )
    for root in "xy":
        telemetry.add(feeds.API_ATTESTATION, 1, voter=None, beacon_block_root=root)
    assert report(participation.double_votes, spark, telemetry) == [(1, 2, 2, 1, ["a"])]


def test_rolling_participation_window_spans_seven_calendar_days(spark, telemetry):
    for slot, voters in [(2, [1, 2]), (3, [1]), (3 + 6 * 7200, [9])]:
        telemetry.add(feeds.CANONICAL_COMMITTEE, slot, validators=[1, 2, 2])
        telemetry.add(feeds.CANONICAL_ATTESTATION, slot, validators=voters)
        telemetry.add(feeds.CANONICAL_BLOCK, slot, block_root="a" if slot == 2 else "")
    assert report(participation.network_health_daily, spark, telemetry) == [
        (EVE, 1, 1, 2, 2, 1.0, 1.0),
        (NEW_YEAR, 1, 0, 2, 1, 0.5, 0.75),
        (date(2025, 1, 7), 1, 0, 2, 0, 0.0, 0.25),
    ]


def test_duties_are_classified_as_seen_included_both_or_neither(spark, telemetry):
    telemetry.add(feeds.CANONICAL_COMMITTEE, 1, validators=[1, 2, 3, 4, 5])
    telemetry.add(feeds.CANONICAL_ATTESTATION, 1, validators=[1, 3, 9])
    for voter, bits in [(1, ""), (1, ""), (2, ""), (4, "0x3"), (9, ""), (None, "")]:
        telemetry.add(feeds.API_ATTESTATION, 1, voter=voter, aggregation_bits=bits)
    assert report(participation.votes_seen_versus_included, spark, telemetry) == [
        (1, 5, 1, 1, 1, 2)
    ]


def test_market_share_counts_undelivered_blocks_and_breaks_ties_by_min_pubkey(
    spark, telemetry
):
    for slot, block_hash in enumerate(["rich", "unbid", "local", "local"], 3):
        telemetry.add(
            feeds.CANONICAL_BLOCK, slot, execution_payload_block_hash=block_hash
        )
    for block_hash, builder in [("rich", "b"), ("rich", "a"), ("unbid", "a")]:
        telemetry.add(
            feeds.RELAY_DELIVERY, 900, block_hash=block_hash, builder_pubkey=builder
        )
    for block_hash, value in [("rich", 2**64 + 1), ("rich", 3), ("local", 9)]:
        telemetry.add(feeds.RELAY_BID, 0, block_hash=block_hash, value=value)
    shares = report(builders.builder_market_share_daily, spark, telemetry)
    assert shares == [(NEW_YEAR, "a", 2, 2**64 + 1, 0.5)]


def test_block_is_available_once_all_blobs_arrive(spark, telemetry):
    telemetry.add(feeds.CANONICAL_BLOB, 1, block_root="r", blob_index=1)
    blobs_by_sentry = {
        "all": [(0, 900), (0, 700), (1, 50)],
        "some": [(0, 1), (1, None), (2, 1)],
    }
    for sentry, blobs in blobs_by_sentry.items():
        telemetry.add(feeds.API_HEAD, 1, block_root="r", sentry=sentry, delay=100)
        for index, delay in blobs:
            telemetry.add(
                feeds.API_BLOB,
                1,
                block_root="r",
                sentry=sentry,
                blob_index=index,
                delay=delay,
            )
    assert report(sentries.blob_availability_by_node, spark, telemetry) == [
        (1, "r", "all", 2, 2, 100, 700),
        (1, "r", "some", 2, 1, 100, None),
    ]


def test_regional_percentiles_use_nearest_rank_method(spark, telemetry):
    sightings = [
        (3, 10, "EU"),
        (3, 10, "NA"),
        (4, 20, "EU"),
        (5, 2**32, "EU"),
        (2, 7, ""),
    ]
    for slot, delay, region in sightings:
        telemetry.add(
            feeds.API_BLOCK, slot, delay=delay, meta_client_geo_continent_code=region
        )
    assert report(sentries.block_propagation_by_region_daily, spark, telemetry) == [
        (EVE, "", 1, 1, 7, 7, 7),
        (NEW_YEAR, "EU", 3, 1, 20, 2**32, 2**32),
    ]


def test_operator_lookup_prefers_inventory_and_falls_back_to_latest_entity(
    spark, telemetry
):
    telemetry.inventory(
        {
            "b": {"source": "home", "tags": ["t"], "validatorRanges": [{"end": 1}]},
            "a": {
                "source": "home",
                "groups": ["g"],
                "validatorRanges": [{"start": 1, "end": 1}],
            },
        }
    )
    for entity in [(1, "outranked", 9), (2, "old", 0), (2, "z", 1), (2, "pool", 1)]:
        telemetry.entity(*entity)
    for validator in (1, 2, 3):
        telemetry.add(
            feeds.CANONICAL_PROPOSER_DUTY,
            2 + validator,
            proposer_validator_index=validator,
        )
    telemetry.add(feeds.CANONICAL_BLOCK, 3, block_root="kept")
    telemetry.add(feeds.API_BLOCK, 4, block_root="lost")
    telemetry.add(feeds.API_HEAD, 5, block_root="kept")
    telemetry.add(feeds.CANONICAL_COMMITTEE, 3, validators=[0, 1, 2, 3])
    for voters, inclusion_slot in [([0, 1, 2], 7), ([1], 4)]:
        telemetry.add(
            feeds.CANONICAL_ATTESTATION, 3, validators=voters, block_slot=inclusion_slot
        )

    assert report(owners.node_summary, spark, telemetry) == [
        (3, 2, 1, 3, ["a", "b"], [1, 1])
    ]
    assert report(owners.proposer_outcomes_by_operator, spark, telemetry) == [
        ("home", 1, 1, 0, 0),
        ("pool", 1, 0, 1, 0),
        ("unknown", 1, 0, 0, 1),
    ]
    hourly_rows = report(
        owners.validator_performance_by_operator_hourly, spark, telemetry
    )
    assert [row[1:] for row in hourly_rows] == [
        ("home", 2, 2, 1.0, 2.5),
        ("pool", 1, 1, 1.0, 4.0),
        ("unknown", 1, 0, 0.0, None),
    ]


def test_exactly_two_thirds_is_a_supermajority(spark, telemetry):
    for slot in (1, 32):
        telemetry.add(feeds.CANONICAL_COMMITTEE, slot, validators=[1, 2, 3])
        for voters, root in [([1, 2, 9], "b"), ([2, 1], "a")]:
            telemetry.add(
                feeds.CANONICAL_ATTESTATION, slot, validators=voters, target_root=root
            )
    assert report(checkpoints.checkpoint_support_by_epoch, spark, telemetry) == [
        (0, 3, 2, "a", 2, 2 / 3, True),
        (1, 3, 0, None, 0, 0.0, False),
    ]


def test_revival_requires_over_one_year_between_timestamped_blocks(spark, telemetry):
    one_year_block = 5_000_000
    over_one_year_block = 5_000_001
    for block, slot in [
        (1, 0),
        (one_year_block, SLOTS_PER_YEAR),
        (over_one_year_block, SLOTS_PER_YEAR + 1),
    ]:
        telemetry.add(feeds.CANONICAL_BLOCK, slot, execution_payload_block_number=block)
    for address, blocks in {
        "just a year": [1, one_year_block, over_one_year_block],
        "untimed": [1, 7, over_one_year_block],
    }.items():
        for block in blocks:
            telemetry.add(feeds.NONCE_READS, block, address=address)
    telemetry.add(feeds.STORAGE_READS, 1, address="0xAB", slot_key="K")
    telemetry.add(
        feeds.STORAGE_DIFFS, over_one_year_block, address="0xab", slot_key="K"
    )
    assert report(revivals.state_revivals, spark, telemetry) == [
        ("account", "0xab", "", over_one_year_block, 1, 365 * 86_400 + 12),
        ("storage", "0xab", "K", over_one_year_block, 1, 365 * 86_400 + 12),
    ]


def test_single_slot_gap_and_stalled_feed_are_outages(spark, telemetry):
    for feed, slots in [(feeds.API_BLOCK, [1, 2, 3, 4, 5]), (feeds.RELAY_BID, [1, 3])]:
        for slot in slots:
            telemetry.add(feed, slot, stored_after=10 * slot)
    outages = report(feed_health.report_feed_outages, spark, telemetry)
    assert outages == [(feeds.RELAY_BID, 1, 3, 1), (feeds.RELAY_BID, 3, None, 2)]
    lags = report(
        feed_health.report_feed_arrival_lag,
        spark,
        telemetry,
        "feed",
        "p50_seconds",
        "p95_seconds",
    )
    assert lags == [(feeds.API_BLOCK, 30, 50), (feeds.RELAY_BID, 10, 30)]


def test_late_arriving_rows_from_other_slots_mark_range_stale(spark, telemetry):
    telemetry.add(feeds.API_BLOCK_CONTENTS, 200, execution_payload_block_hash="h")
    telemetry.add(feeds.API_ATTESTATION, 200, beacon_block_root="old")
    for table_name in feed_health.RANGED_TABLES:
        telemetry.processed(table_name, slot_to_unix_time(200), 0, version=12 * 200 + 1)
    telemetry.add(feeds.API_BLOCK, 1, block_root="old", stored_after=9000)
    telemetry.add(feeds.RELAY_BID, 700, block_hash="h")
    telemetry.add(feeds.CANONICAL_BLOCK, 201)
    assert report(
        feed_health.report_stale_ledger_ranges, spark, telemetry, "table_name"
    ) == [
        ("fct_attestation_correctness_by_validator_head",),
        ("fct_block",),
        ("fct_block_mev",),
        ("fct_block_mev_head",),
    ]


def test_tied_blob_sightings_resolve_to_min_value_per_column(telemetry, compute):
    sightings = [(5, "b", "1", None), (5, "a", "2", None), (9, "0", "0", 1.5)]
    for delay, city, version, latitude in sightings:
        metadata = {"geo_city": city, "version": version, "geo_latitude": latitude}
        telemetry.add(
            feeds.API_BLOB,
            1,
            delay=delay,
            **{f"meta_client_{c}": v for c, v in metadata.items()},
        )
    telemetry.add(feeds.API_BLOB, 1, delay=None)
    columns = (propagation.SEEN_DELAY, *(f"meta_client_{name}" for name in metadata))
    assert collect_sorted_rows(compute(propagation.FIRST_BLOB_SIGHTING), *columns) == [
        (5, "a", "1", 1.5)
    ]


def test_live_vote_counts_and_slot_distance_use_min_block_root(telemetry, compute):
    for slot, root in [(1, "old"), (90, "a"), (90, "b"), (90, "")]:
        telemetry.add(feeds.API_BLOCK, slot, block_root=root)
    telemetry.add(feeds.API_COMMITTEE, 90, validators=[1, 2, 3, 4])
    for voter, root, delay in [
        (1, "a", 11_999),
        (2, "old", 12_000),
        (3, "b", 0),
        (9, "a", 0),
    ]:
        telemetry.add(
            feeds.API_ATTESTATION, 90, voter=voter, beacon_block_root=root, delay=delay
        )
    vote_counts = collect_sorted_rows(
        compute(correctness.LIVE_VOTE_COUNT),
        "slot",
        "votes_max",
        "votes_head",
        "votes_other",
    )
    assert vote_counts == [(1, 0, None, None), (90, 4, 1, 2)]
    duties = collect_sorted_rows(
        compute(correctness.LIVE_DUTY_RESULT),
        VOTER,
        "slot_distance",
        "propagation_distance",
    )
    assert duties == [(1, 0, 0), (2, 89, 1), (3, None, 0), (4, None, None)]


def test_delivered_block_is_orphaned_only_after_slot_is_finalized(telemetry, compute):
    for slot in (1, 2, 3):
        telemetry.add(
            feeds.API_BLOCK_CONTENTS, slot, execution_payload_block_hash=str(slot)
        )
        telemetry.add(feeds.RELAY_DELIVERY, 900, block_hash=str(slot))
        telemetry.add(feeds.RELAY_BID, 0, block_hash=str(slot), value=slot - 1)
    telemetry.add(feeds.CANONICAL_BLOCK, 2, execution_payload_block_hash="2")
    live_deliveries = collect_sorted_rows(
        compute(auctions.LIVE_DELIVERY), "slot", "value", "earliest_bid_date_time"
    )
    assert live_deliveries == [(1, None, None), (2, 1, None), (3, 2, None)]
    assert collect_sorted_rows(compute(auctions.DELIVERY_STATUS), "slot", "status") == [
        (1, "orphaned"),
        (2, "canonical"),
    ]
