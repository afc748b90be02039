import pytest

from slotlake.sources import feeds
from slotlake.sources.reader import Sources, WarehouseSources
from slotlake.sources.schemas import RELAY_TRACES
from tests.helpers import list_data_files, collect_sorted_rows

SLOTS_PER_DAY = 7200


@pytest.mark.parametrize("in_order, shuffles", [(True, 0), (False, 1)])
def test_ingestion_shuffles_only_when_input_files_are_not_clustered_by_day(
    spark, telemetry, warehouse, written, shuffled, in_order, shuffles
):
    for file_idx in range(5):
        for row_idx in range(5):
            telemetry.add(
                feeds.RELAY_BID, (file_idx if in_order else row_idx) * SLOTS_PER_DAY + 9
            )
        telemetry.deliver()
    raw = Sources(spark, telemetry.deliver())
    stored = WarehouseSources(raw, warehouse)
    stored.dataset(RELAY_TRACES).add(raw.table(RELAY_TRACES))

    assert collect_sorted_rows(stored.table(RELAY_TRACES)) == collect_sorted_rows(
        raw.table(RELAY_TRACES)
    )
    assert len(list_data_files(warehouse.folder.path)) == 5
    assert len(shuffled(*written)) == shuffles
