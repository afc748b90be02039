from slotlake.columns import DELAY
from slotlake.sources import feeds
from slotlake.sources.compact import source_compact
from tests.helpers import collect_sorted_rows


def test_sightings_are_compacted_and_written_with_one_shuffle(
    spark, telemetry, written, shuffled
):
    for slot in (1, 2, 500_000):
        telemetry.add(feeds.API_ATTESTATION, slot, delay=5)
        telemetry.add(feeds.API_ATTESTATION, slot, delay=9, stored_after=60)
        telemetry.deliver(0.5)
    compacted_df = source_compact(spark, telemetry.deliver())
    assert collect_sorted_rows(compacted_df, "slot", DELAY) == [
        (1, 9),
        (2, 9),
        (500_000, 9),
    ]
    assert [len(shuffled(df)) for df in written] == [1]
