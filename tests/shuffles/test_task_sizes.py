import re

from slotlake.quality import profile
from slotlake.sources import feeds
from slotlake.sources.reader import Sources
from tests.helpers import get_final_plan, collect_sorted_rows, create_session

MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"


def test_profile_task_count_scales_with_row_count(spark, telemetry, monkeypatch):
    monkeypatch.setattr(profile, "ROWS_PER_TASK", 2)
    num_tasks = spark.sparkContext.defaultParallelism + 3
    for slot in 2 * list(range(num_tasks)):
        telemetry.add(feeds.RELAY_BID, slot)
    report_df = profile.profile_sources(spark, telemetry.deliver())
    assert collect_sorted_rows(report_df, "row_count", "distinct_rows") == [
        (2 * num_tasks, num_tasks)
    ]
    first_stage_plan = get_final_plan(report_df).rsplit("Exchange", 1)[1]
    assert re.match(rf" hashpartitioning\(.*, {num_tasks}\)", first_stage_plan)
    assert "Aggregate" not in first_stage_plan


def test_cluster_scan_partition_size_is_capped_unless_configured(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("slotlake.session._is_local", lambda spark: False)
    for settings, expected in [({}, "4m"), ({MAX_PARTITION_BYTES_KEY: "64m"}, "64m")]:
        sources = Sources(create_session(spark, settings), str(tmp_path))
        assert sources.spark.conf.get(MAX_PARTITION_BYTES_KEY) == expected
