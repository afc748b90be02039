"""Generate random synthetic telemetry from low-cardinality values to force key collisions.

Ties, nulls, duplicates, forks, empty roots and conflicting sentry reports are common. Only the
slot-to-time mapping is kept consistent.
"""

import json
import random
from pathlib import Path

from slotlake.columns import DELAY, NETWORK, SENTRY, VOTER
from slotlake.sources import schemas
from slotlake.sources.feeds import TABLE_BY_FEED
from tests.telemetry import GENESIS, Telemetry, at, slot_to_unix_time

SLOTS_PER_YEAR = 365 * 7200
SLOTS = [
    0,
    1,
    2,
    3,
    4,
    5,
    31,
    32,
    70,
    97,
    130,
    7300,
    SLOTS_PER_YEAR + 3,
    SLOTS_PER_YEAR + 4,
]
BLOCKS = [0, 1, 2, 9_999, 10_000, 990_000, 1_000_000, 1_010_000]
ROOTS = ["", *(f"0x{letter}" for letter in "0123456789aAbcdef")]
HASHES = ["", "0xh1", "0xh2", "0xH2", "0xh3", "0xh4", "0xh5", "0xh6"]
SENTRIES = [
    "pub-x/ann/node_1",
    "pub-x/twin/node-2",
    "pub-",
    "corp-x/firm",
    "homeops/core/ñode",
    "homeopsy",
    "Pub-x/ann/node_1",
    "",
]
AMOUNTS = [0, 1, 5, 2**64 + 1, 2**64 + 2]

_COLUMN_CHOICES = {
    NETWORK: ["mainnet"] * 4 + ["shadow-2"],
    SENTRY: SENTRIES,
    DELAY: [0, 49, 50, 50, 11_999, 12_000, 25_000, 2**32 - 1],
    VOTER: [None, *range(8)],
    "aggregation_bits": ["", "", "", "0x03"],
    "block_root": ROOTS,
    "beacon_block_root": ROOTS[:7],
    "parent_root": ROOTS,
    "block_hash": HASHES,
    "execution_payload_block_hash": [*HASHES, "0xunsold"],
    "meta_client_implementation": [
        "t-y-s-m",
        "TYSM",
        "dimhouse",
        "temu tysm",
        "item-u",
        "x",
    ],
    "meta_consensus_version": [None, "v1.0", "v2.0", "v2.1"],
    "proposer_index": range(12),
    "proposer_validator_index": range(12),
    "blob_index": [None, 0, 0, 1, 2],
    "relay_name": ["one", "One", "two"],
    "address": ["0xab", "0xAB", "0xcd", "0xEf", *(f"0x{n}" for n in range(30))],
    "slot_key": [None, "0x0", "0xa", "0xA"],
}
_NULLABLE_SUFFIXES = (
    "itude",
    "_number",
    "_organization",
    "consensus_implementation",
    "_bytes",
    "_compressed",
    "_count",
    "payload_value",
    "_per_gas",
)


def generate_messy_telemetry(folder: Path, seed: int = 7) -> Telemetry:
    rng = random.Random(seed)
    telemetry = Telemetry(folder)
    for feed, table in TABLE_BY_FEED.items():
        num_rows = {
            schemas.ATTESTATION_SIGHTINGS: 400,
            schemas.PROPOSER_DUTIES: 20,
        }.get(table, 60)
        if table is schemas.BEACON_BLOCKS and feed.startswith("canonical"):
            num_rows = 18
        for _ in range(300 if feed == "mev_relay_bid_trace" else num_rows):
            position = rng.choice(BLOCKS if table is schemas.STATE_ACCESSES else SLOTS)
            _add_row(rng, telemetry, feed, position)
    for slot in range(40, 50):
        _add_row(
            rng, telemetry, "beacon_api_eth_v1_events_block", slot, network="mainnet"
        )
    for table in schemas.FEED_TABLES:
        _add_duplicates(rng, telemetry.pending[table])
    _add_entities(rng, telemetry)
    for _ in range(60):
        telemetry.processed(
            rng.choice(["fct_block", "fct_mev_bid_count_by_relay"]),
            slot_to_unix_time(rng.choice(SLOTS)) + rng.choice([-1, 0, 0]),
            rng.choice([-5, 0, 0, 1, 11, 12, 400]),
            version=rng.randrange(3),
            network=rng.choice(["mainnet", "elsewhere"]),
        )
    return telemetry


def _add_row(
    rng: random.Random, telemetry: Telemetry, feed: str, position: int, **overrides
) -> None:
    table = TABLE_BY_FEED[feed]
    slot_start = slot_to_unix_time(position)
    offsets_ms = [-12_001, -12_000, -1, 0, 10, 49, 500, 11_999, 12_000]
    choices = _COLUMN_CHOICES | {
        "validators": [
            rng.choices(range(8), k=rng.randrange(5)),
            [2, 1, 1],
            [1, 2],
            [1, 2, 3],
        ],
        "block_slot": [position + 1, position + 2],
        "execution_payload_block_number": BLOCKS[:3] if position < 4 else BLOCKS[3:],
        "timestamp_ms": [
            None,
            0,
            *(slot_start * 1000 + offset for offset in offsets_ms),
        ],
        "event_date_time": [
            at(slot_start + fraction) for fraction in (0, 0.01, 0.5, 1)
        ],
        "value": [None, "0x0", "0x1"] if table is schemas.STATE_ACCESSES else AMOUNTS,
    }
    if not feed.startswith(("canonical", "mev")):
        choices[NETWORK] = [*choices[NETWORK], "devnet-7"]
    if table is schemas.BLOB_SIDECARS:
        choices |= {DELAY: [None, *choices[DELAY]], "block_root": ROOTS[:3]}
    if table is schemas.BLOCK_SIGHTINGS:
        choices |= {
            "proposer_index": [None, 3, 9],
            "block_root": ROOTS[: rng.choice([1, 3, 6])],
        }

    def sample_value(name: str, dtype: str):
        by_type = {
            "string": ["", "a", "B"],
            "timestamp": [at(GENESIS), at(GENESIS - 384)],
        }
        defaults = (
            AMOUNTS if dtype.startswith("decimal") else by_type.get(dtype, [1, 2])
        )
        is_nullable = name.endswith(_NULLABLE_SUFFIXES)
        return rng.choice(
            choices.get(name, [None, *defaults] if is_nullable else defaults)
        )

    fixed_cols = {"feed", "block_number", "updated_date_time", *schemas.SLOT}
    values = {
        c: sample_value(c, dtype)
        for c, dtype in table.columns.items()
        if c not in fixed_cols
    }
    ingestion_delay = rng.choice([1, 1, 60, 61, 90_000])
    telemetry.add(feed, position, stored_after=ingestion_delay, **values, **overrides)


def _add_duplicates(rng: random.Random, rows: list[dict]) -> None:
    """Add exact duplicates, plus near-duplicates with a few values copied from another row."""
    mutable_cols = [
        name for name in rows[0] if name not in (NETWORK, "feed", *schemas.SLOT)
    ]
    for row in rng.sample(rows, len(rows) // 2):
        other_row = rng.choice(rows)
        rows.append(
            row
            | {
                name: other_row[name]
                for name in rng.sample(mutable_cols, rng.randrange(4))
            }
        )
    rng.shuffle(rows)


def _add_entities(rng: random.Random, telemetry: Telemetry) -> None:
    def generate_node() -> dict:
        ranges = [
            {bound: rng.randrange(9) for bound in ("start", "end")} for _ in range(2)
        ]
        attributes = {
            "region": rng.choice(["west-1", "east", None]),
            "cores": rng.choice([8, True]),
            "cloud": rng.choice(["metal", "Metal", ""]),
        }
        fields = {
            "groups": rng.choice([None, [], ["b", "a", "a"]]),
            "tags": rng.choice([None, ["t"], ["source:entities"]]),
            "attributes": dict(
                rng.sample(list(attributes.items()), rng.choice([2, 3]))
            ),
            "source": rng.choice([None, "", "guild"]),
        }
        sampled = dict(rng.sample(list(fields.items()), rng.choice([3, 4])))
        return sampled | {
            "validatorRanges": [*ranges, rng.choice([{}, {"end": 1}, {"start": 3}])]
        }

    telemetry.inventory(
        {name: generate_node() for name in ("z", "a.b", "ø", "m", "b", "y")}
        | {"n": None}
    )
    hosted_node = {
        "attributes": {"region": "east", "cores": 8},
        "validatorRanges": [{"end": 1}],
    }
    telemetry.inventory({"any": generate_node(), "hosted": hosted_node}, "shadow-2")
    # Deliberately truncate the JSON to simulate an interrupted download.
    telemetry.inventory(
        json.dumps({"nodes": {"a": generate_node(), "b": generate_node()}})[:-9],
        "devnet-7",
    )
    for _ in range(30):
        name, network = rng.choice(["", "Pool", "pool"]), rng.choice(
            ["mainnet", "devnet-7"]
        )
        telemetry.entity(rng.randrange(11), name, rng.randrange(2), network=network)
