import pytest

from slotlake.models import auctions, blocks
from slotlake.models.model import refresh
from slotlake.sources import feeds
from tests.helpers import collect_sorted_rows


@pytest.mark.parametrize("model", [auctions.HIGHEST_BID_PER_BUCKET, blocks.LIVE_BLOCK])
def test_refresh_computes_and_writes_with_one_shuffle(
    spark, messy_dir, written, shuffled, model
):
    refresh(model, spark, messy_dir)
    assert len(shuffled(*written)) == 1


@pytest.mark.parametrize(
    "model, total", [(auctions.RELAY_BID_COUNT, 4), (auctions.BUILDER_BID_COUNT, 2)]
)
def test_bids_are_counted_without_shuffling_hashes(
    telemetry, compute, shuffled, model, total
):
    for block_hash, timestamp_ms in [
        ("a", 1),
        ("a", 1),
        ("a", None),
        ("", 1),
        (None, 1),
    ]:
        telemetry.add(
            feeds.RELAY_BID, 1, block_hash=block_hash, timestamp_ms=timestamp_ms
        )
    counts_df = compute(model)
    assert collect_sorted_rows(counts_df, "bid_total") == [(total,)]
    assert ["block_hash" in columns for columns in shuffled(counts_df)] == [False]
