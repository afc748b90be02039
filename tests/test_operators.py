"""Test distributed operators against plain Python equivalents, using tiny buckets and chunks."""

import math
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, length

from slotlake.operators.forest import compute_subtree_sums, find_roots
from slotlake.operators.joins import salted_join, broadcast_or_salted_join
from slotlake.operators.percentiles import compute_exact_percentiles
from slotlake.operators.scans import (
    with_row_number,
    with_running_aggregate,
    with_rolling_aggregates,
)
from slotlake.session import create_literal_df
from tests.helpers import get_final_plan, collect_sorted_rows, create_session


def numbers(spark, rows, column_names: str):
    return create_literal_df(spark, rows, dict.fromkeys(column_names.split(), "bigint"))


@pytest.fixture(scope="module")
def series():
    rng = random.Random(1)
    keys = [(group, pos) for group in (0, 1) for pos in rng.sample(range(-60, 60), 50)]
    return sorted((*key, rng.choice([None, *range(-5, 30)])) for key in keys)


@pytest.mark.parametrize("fold, plain", [(F.sum, sum), (F.max, max), (F.min, min)])
def test_running_aggregate_accumulates_across_buckets(spark, series, fold, plain):
    def expected(group, end):
        values = [
            v for g, pos, v in series if g == group and pos < end and v is not None
        ]
        return plain(values) if values else None

    df = numbers(spark, series, "g place v")
    options = {"group": ["g"], "position": "place", "overall": "all", "stretch": 4}
    assert collect_sorted_rows(
        with_running_aggregate(df, fold, col("v"), "before", **options)
    ) == [(g, pos, v, expected(g, pos), expected(g, math.inf)) for g, pos, v in series]


def test_rolling_window_is_range_based_not_row_based(spark, series):
    df = numbers(spark, series, "g place v")
    result_df = with_rolling_aggregates(
        df, {"n": count("*")}, group=["g"], position=col("place"), length=7
    )
    assert collect_sorted_rows(result_df) == [
        (
            g,
            pos,
            v,
            sum(h == g and pos - 7 < other_pos <= pos for h, other_pos, _ in series),
        )
        for g, pos, v in series
    ]


def test_row_numbers_are_consecutive_across_partitions(spark, series):
    no_coalesce_session = create_session(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    )
    result_df = with_row_number(
        numbers(no_coalesce_session, series, "g place v"), [desc("place")], "n", ["g"]
    )
    assert collect_sorted_rows(result_df) == [
        (*row, 50 - index % 50) for index, row in enumerate(series)
    ]


def test_exact_percentiles_use_nearest_rank(spark):
    rng = random.Random(2)
    population = [-70_000, 0, 0, 1, 65_535, 65_536, 2**32]
    groups = {
        size: sorted(rng.choices(population, k=size))
        for size in (1, 2, 19, 20, 21, 100)
    }
    df = numbers(
        spark, [(size, v) for size, values in groups.items() for v in values], "g v"
    )
    result_df = compute_exact_percentiles(df, ["g"], "v", {"p50": 50, "p95": 95})
    assert collect_sorted_rows(result_df) == [
        (size, *(values[-(-size * percent // 100) - 1] for percent in (50, 95)))
        for size, values in groups.items()
    ]


@pytest.mark.parametrize("chunk", [8, 1000])
def test_roots_and_subtree_sums_handle_any_tree_shape_and_id_order(spark, chunk):
    rng = random.Random(3)
    chain = {node: node - 1 if node else None for node in range(90)}
    star = {100: None} | dict.fromkeys(range(101, 130), 100)
    shuffled_ids = rng.sample(range(200, 260), 60)
    random_tree = {
        n: rng.choice(shuffled_ids[:i][-6:]) if i else None
        for i, n in enumerate(shuffled_ids)
    }
    parents = chain | star | random_tree | {300: None}
    weights = {node: rng.randrange(5) for node in parents}

    def path_to_root(node):
        return [node] if parents[node] is None else [node, *path_to_root(parents[node])]

    nodes_df = numbers(
        spark, [(n, parents[n], weights[n]) for n in parents], "id parent weight"
    )
    assert collect_sorted_rows(find_roots(nodes_df, chunk)) == [
        (node, path_to_root(node)[-1], len(path_to_root(node)) - 1)
        for node in sorted(parents)
    ]
    assert collect_sorted_rows(
        compute_subtree_sums(nodes_df, chunk), "id", "total"
    ) == [
        (node, sum(weights[other] for other in parents if node in path_to_root(other)))
        for node in sorted(parents)
    ]


@pytest.mark.parametrize(
    "limit, join", [(10_000, "BroadcastHashJoin"), (100, "SortMergeJoin")]
)
def test_dimension_is_broadcast_only_within_size_limit(spark, monkeypatch, limit, join):
    monkeypatch.setattr("slotlake.operators.joins.MAX_BROADCAST_BYTES", limit)
    session = create_session(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"})
    fact_df = numbers(session, [(0, None), (1, 1), (2, 1), (3, 2)], "id k")
    dim_df = session.range(2).selectExpr("id AS k", "repeat('x', 100) AS wide")
    joined_df = broadcast_or_salted_join(fact_df, dim_df, ["k"], ["id"]).select(
        "id", length("wide")
    )
    assert join in get_final_plan(joined_df)
    assert collect_sorted_rows(joined_df) == [(0, None), (1, 100), (2, 100), (3, None)]


def test_salted_join_splits_skewed_key(spark):
    skew_session = create_session(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "64",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
        },
    )
    fact_df = skew_session.range(90_000, numPartitions=8).selectExpr(
        "id", "IF(id % 9 > 0, 0, id) AS k"
    )
    dim_df = (
        skew_session.range(100).groupBy(col("id").alias("k")).agg(count("*").alias("n"))
    )
    result_df = salted_join(fact_df, dim_df, ["k"], ["id"]).agg(F.sum("id"), count("n"))
    assert "skew=true" in get_final_plan(result_df)
    assert collect_sorted_rows(result_df) == [(sum(range(90_000)), 80_000 + 12)]
