"""Compare shard assignments with an exhaustive search for the optimal boundaries."""

import random
import re
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, groupby, pairwise

import pyarrow.parquet as pq
import pytest

from slotlake.llm.frames import read_table
from slotlake.llm.queries import shard_assignment
from slotlake.llm.sharding import assign_shards, find_minimax_boundaries, write_shards
from slotlake.session import create_literal_df
from tests.helpers import list_data_files, get_final_plan, create_session
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_only_outputs_changed,
    documents,
    collect_records,
    load_texts,
    write_corpus,
)


def compute_min_capacity(sizes: list[int], num_shards: int) -> int:
    offsets = [0, *accumulate(sizes)]
    best = offsets
    for _ in range(num_shards - 1):
        best = [
            min(max(best[j], end - offsets[j]) for j in range(i + 1))
            for i, end in enumerate(offsets)
        ]
    return best[-1]


def assert_optimal_partition(rows: list[dict], num_shards: int) -> Counter:
    rows = sorted(rows, key=lambda row: (row["shard"], row["slot"]))
    slots_by_shard = defaultdict(list)
    shard_sizes = Counter()
    for row in rows:
        assert row["size"] == len((row["text"] or "").encode()) + 16
        slots_by_shard[row["shard"]].append(row["slot"])
        shard_sizes[row["shard"]] += row["size"]
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard.values())
    assert set(shard_sizes) <= set(range(num_shards))
    groups = [
        list(group)
        for _, group in groupby(rows, lambda row: (row["shard"], row["text"]))
    ]
    assert len(groups) == len({row["text"] for row in rows})
    group_sizes = [sum(row["size"] for row in group) for group in groups]
    assert max(shard_sizes.values()) == compute_min_capacity(group_sizes, num_shards)
    return shard_sizes


@pytest.mark.parametrize("shards, giant", [(1, 1), (7, 1), (9, 5000), (400, 1)])
def test_paged_boundary_search_finds_minimum_capacity(spark, shards, giant):
    rng = random.Random(shards)
    sizes = [
        int(rng.lognormvariate(3, 1)) + 1 for _ in range(300 if shards < 100 else 20)
    ]
    sizes[len(sizes) // 3] += giant
    offsets = [0, *accumulate(sizes)]
    groups_df = create_literal_df(
        spark, list(pairwise(offsets)), {"start": "bigint", "end": "bigint"}
    )
    bounds = find_minimax_boundaries(groups_df, shards, page_size=16)

    assert bounds.capacity == compute_min_capacity(sizes, shards)
    assert len(bounds.starts) == shards and set(bounds.starts) <= set(offsets)
    assert all(
        0 <= b - a <= bounds.capacity
        for a, b in pairwise([*bounds.starts, offsets[-1]])
    )


def test_assignment_is_independent_of_partitioning_with_skew_and_edge_cases(
    spark, tmp_path
):
    rows = [(n, "hot" if n % 3 == 0 else "é" * n) for n in range(150)] + EDGE_CASE_ROWS
    rows.append((-1, "long " * 2000))
    sharded_df = assign_shards(documents(spark, rows, clashing=True), 6)
    result = collect_records(sharded_df)
    assert len(result) == len(rows)
    assert_only_outputs_changed(result, "size", "shard", "slot")
    shard_sizes = assert_optimal_partition(result, 6)

    other_spark = create_session(spark, {"spark.sql.shuffle.partitions": "2"})
    rerun_result = collect_records(
        assign_shards(documents(other_spark, reversed(rows), clashing=True), 6)
    )
    assert sorted(map(str, rerun_result)) == sorted(map(str, result))

    manifest_df = write_shards(
        sharded_df.select("text", "size", "shard", "slot"), str(tmp_path / "out")
    )
    for shard, count, size in manifest_df.collect():
        files = list_data_files(tmp_path / "out" / f"shard={shard}")
        slots = [
            slot
            for file in files
            for slot in pq.ParquetFile(file).read()["slot"].to_pylist()
        ]
        assert (slots, size) == (list(range(count)), shard_sizes[shard])


def test_assignment_shuffles_rows_once_without_python_udfs(spark, corpus_dir):
    no_broadcast_spark = create_session(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    )
    plan = get_final_plan(
        assign_shards(read_table(no_broadcast_spark, corpus_dir, "documents"), 4)
    )
    assert not re.search("Python|Arrow", plan)
    assert plan.split("FileScan")[0].count("Exchange") == 1


def test_empty_input_produces_no_shards(spark):
    assert assign_shards(documents(spark, []), 4).isEmpty()


def test_report_treats_null_text_as_empty(spark, tmp_path):
    input_dir = write_corpus(
        tmp_path, [{"doc_id": 1, "text": None}, {"doc_id": 2, "text": ""}]
    )
    report_df = shard_assignment(spark, input_dir).select(
        "size", "text_crc32", "shard", "slot"
    )
    assert sorted(report_df.collect()) == [(16, 0, 0, 0), (16, 0, 0, 1)]


def test_sample_corpus_populates_all_40_shards(spark, sample_dir):
    texts = load_texts(sample_dir)
    report = collect_records(shard_assignment(spark, sample_dir))
    rows = [row | {"text": texts.pop(row["doc_id"])} for row in report]
    assert not texts and len(assert_optimal_partition(rows, 40)) == 40
    for row in rows:
        assert row["text_crc32"] == zlib.crc32(row["text"].encode())
        assert (row["law"], row["grown_shard"]) == ("bytes", None)
