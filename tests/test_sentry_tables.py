"""Test first sightings, sentry identity and validator ownership against hand-computed results."""

import json

from slotlake.columns import NETWORK, SENTRY, SENTRY_IDENTITY
from slotlake.functions.clock import DAY
from slotlake.models import ownership, propagation
from slotlake.models.propagation import SEEN_DELAY
from slotlake.sources import feeds
from tests.helpers import collect_sorted_rows
from tests.telemetry import Telemetry, slot_to_unix_time

LATITUDE = "meta_client_geo_latitude"


def test_first_sighting_fills_nulls_from_later_sightings(telemetry, compute):
    telemetry.add(feeds.API_HEAD, 1, delay=900, block_root="a", **{LATITUDE: None})
    telemetry.add(feeds.API_BLOCK, 1, delay=1200, block_root="b", **{LATITUDE: 10.0})
    telemetry.add(feeds.API_BLOCK, 1, delay=1300, block_root="b", **{LATITUDE: 5.0})
    first_seen_df = compute(propagation.FIRST_BLOCK_SIGHTING)
    assert collect_sorted_rows(
        first_seen_df, "source", SEEN_DELAY, "block_root", LATITUDE
    ) == [(feeds.API_HEAD, 900, "a", 10.0)]


def test_sentry_identity_is_parsed_from_name(telemetry, compute):
    expected = [
        ("corp-x", "", "", "corporate"),
        ("homeops/m/n2", "homeops", "n2", "internal"),
        ("pub-x/ann/n1/extra", "ann", "n1", "individual"),
        ("solo", "homeops", "solo", "unclassified"),
    ]
    for name, *_ in expected:
        telemetry.add(feeds.API_BLOCK, 1, sentry=name)
    assert (
        collect_sorted_rows(
            compute(propagation.FIRST_BLOCK_SIGHTING), SENTRY, *SENTRY_IDENTITY
        )
        == expected
    )


def test_gossip_sightings_derive_consensus_client_from_implementation(
    telemetry, compute
):
    clients = {
        "TYSM": "",
        "dimhouse": "lighthouse",
        "t-y\ns-m": "prysm",
        "temu": "teku",
    }
    for voter, implementation in enumerate(clients):
        telemetry.add(
            feeds.GOSSIP_ATTESTATION,
            1,
            voter=voter,
            meta_client_implementation=implementation,
        )
    first_seen_df = compute(propagation.FIRST_VOTE_SIGHTING)
    actual = collect_sorted_rows(
        first_seen_df, "meta_client_implementation", "meta_consensus_implementation"
    )
    assert dict(actual) == clients


def test_arrival_histogram_excludes_delays_outside_slot(telemetry, compute):
    for voter, delay in [(1, 49), (1, 70), (2, 50), (3, 11_999), (4, 12_000), (5, -1)]:
        telemetry.add(feeds.API_ATTESTATION, 1, voter=voter, delay=delay)
    telemetry.add(feeds.API_ATTESTATION, 1, voter=6, aggregation_bits="0x03")
    histogram_df = compute(propagation.VOTE_ARRIVALS)
    assert collect_sorted_rows(
        histogram_df, "chunk_slot_start_diff", "attestation_count"
    ) == [
        (0, 1),
        (50, 1),
        (11_950, 1),
    ]


def test_sentry_is_active_for_exactly_24_hours(telemetry, compute):
    telemetry.add(feeds.API_BLOCK, 0, sentry="gone")
    telemetry.add(feeds.API_BLOCK, 1, sentry="edge")
    telemetry.add(feeds.API_HEAD, 7201, sentry="sets the clock", network="shadow-2")
    assert collect_sorted_rows(compute(propagation.ACTIVE_SENTRIES), SENTRY) == [
        ("edge",)
    ]
    assert (
        collect_sorted_rows(
            compute(propagation.ACTIVE_SENTRIES, as_of=slot_to_unix_time(1) + DAY + 1)
        )
        == []
    )


def test_ownership_prefers_last_inventory_node_and_falls_back_to_entities(
    telemetry, compute
):
    telemetry.inventory(
        {
            "z": {"validatorRanges": [{"end": 2}], "source": "guild", "tags": ["t"]},
            "a": {"validatorRanges": [{"start": 2, "end": 3}, {"start": 9, "end": 7}]},
        }
    )
    telemetry.entity(3, "overruled")
    for name, version in [("old", 0), ("new-b", 1), ("new-a", 1)]:
        telemetry.entity(4, name, version)
    assert collect_sorted_rows(
        compute(ownership.OWNERS), "validator_index", "name", "source", "tags"
    ) == [
        (0, "z", "guild", ["t", "source:inventory"]),
        (1, "z", "guild", ["t", "source:inventory"]),
        (2, "a", "unknown", ["source:inventory"]),
        (3, "a", "unknown", ["source:inventory"]),
        (4, None, "new-a", ["source:entities"]),
    ]


def test_large_validator_range_expands_to_exact_bounds(telemetry, compute):
    telemetry.inventory({"big": {"validatorRanges": [{"start": 4095, "end": 300_000}]}})
    bounds_df = compute(ownership.OWNERS).selectExpr(
        "count(*)", "min(validator_index)", "max(validator_index)"
    )
    assert collect_sorted_rows(bounds_df) == [(300_000 - 4094, 4095, 300_000)]


def test_dim_node_reads_json_inventory_without_entities_table(spark, tmp_path, caplog):
    attributes = {"on": True, "cores": 8, "note": None, "cloud": "8"}
    document = {"nodes": {"n": {"validatorRanges": [{}], "attributes": attributes}}}
    (tmp_path / "node_inventory").mkdir()
    (tmp_path / "node_inventory" / "shadow-2.json").write_text(
        json.dumps(document, indent=2)
    )
    owners_df = ownership.dim_node(spark, str(tmp_path))
    assert collect_sorted_rows(owners_df, NETWORK, "attributes") == [
        ("shadow-2", [("cloud", "8"), ("cores", "8"), ("note", "null"), ("on", "true")])
    ]
    assert "validator_entities is absent" in caplog.text


def test_malformed_inventory_is_logged_and_preserves_existing_rows(
    spark, tmp_path, caplog
):
    def make_nodes(name: str) -> dict:
        return {name: {"validatorRanges": [{"end": 0 if name == "new" else 1}]}}

    before = Telemetry(tmp_path / "before")
    after = Telemetry(tmp_path / "after")
    for network in ("mainnet", "cut", "junk"):
        before.inventory(make_nodes("old"), network)
    after.inventory(make_nodes("new"))
    # Both JSON documents are intentionally malformed.
    after.inventory(json.dumps({"nodes": make_nodes("new")})[:-1], "cut")
    after.inventory(json.dumps({"nodes": make_nodes("new")}) + " junk", "junk")
    for source in (before, after):
        owners_df = ownership.dim_node(
            spark, source.deliver(), warehouse_dir=str(tmp_path / "w")
        )
    assert collect_sorted_rows(owners_df.groupBy(NETWORK, "name").count()) == [
        ("cut", "old", 2),
        ("junk", "old", 2),
        ("mainnet", "new", 1),
    ]
    assert "inventory of cut is not valid" in caplog.text
    assert "inventory of junk is not valid" in caplog.text
