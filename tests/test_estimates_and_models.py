"""Test approximate jobs and ML models against exact results or held-out data, within tolerances."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import expr, lit

from slotlake.analytics import accounts, orphan_risk, sentries
from slotlake.analytics.latency_clusters import (
    LAG_PERCENTILES,
    sentry_latency_clusters,
    assign_latency_clusters,
)
from slotlake.columns import DELAY, NETWORK, SENTRY
from slotlake.session import create_literal_df
from slotlake.sources import feeds
from slotlake.sources.reader import Sources
from tests.helpers import assert_matches_sql, collect_sorted_rows, run_sql
from tests.telemetry import slot_to_unix_time


@pytest.fixture(params=["large", "messy"])
def source_dir(request, data_dir, messy_dir):
    return messy_dir if request.param == "messy" else str(data_dir / "sf0.1")


def query_exact_values(source_dir: str, query: str) -> dict:
    """Run the query and return a dict of its rows, keyed by the first two columns."""
    rows = (tuple(row.values()) for row in run_sql(source_dir, query).to_pylist())
    return {row[:2]: row[2:] for row in rows}


def test_vote_delay_quantiles_are_observed_values_within_rank_error(spark, source_dir):
    delays = query_exact_values(
        source_dir,
        f"SELECT {NETWORK}, {SENTRY}, list_sort(list({DELAY})) FROM attestation_sightings "
        "GROUP BY ALL",
    )
    actual = collect_sorted_rows(
        sentries.vote_delay_quantiles_by_node(spark, source_dir)
    )
    assert [row[:2] for row in actual] == sorted(delays)
    for network, sentry, count, *estimates in actual:
        (values,) = delays[network, sentry]
        assert count == len(values) and estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            ranks = np.flatnonzero(np.array(values) == estimate) + 1
            assert abs(ranks - quantile * count).min() <= 0.005 * count + 1


def test_active_account_estimates_are_within_five_percent(spark, source_dir):
    exact_counts = query_exact_values(
        source_dir,
        f"""
        WITH rows AS (
            SELECT {NETWORK} AS network, block_number // 10000 * 10000 AS chunk,
                lower(address) AS account
            FROM state_accesses)
        SELECT network, chunk, count(*), count(DISTINCT account), (
            SELECT count(DISTINCT account) FROM rows recent
            WHERE recent.network = rows.network AND rows.chunk - recent.chunk BETWEEN 0 AND 990000)
        FROM rows GROUP BY network, chunk
        """,
    )
    actual = collect_sorted_rows(accounts.active_accounts_estimate(spark, source_dir))
    assert [row[:3] for row in actual] == sorted(
        (*key, row[0]) for key, row in exact_counts.items()
    )
    for row in actual:
        assert row[3:] == pytest.approx(exact_counts[row[:2]][1:], rel=0.05)


def assert_heavy_hitters(actual: list[tuple], counts: dict[tuple, int]):
    totals = Counter()
    for (network, _), count in counts.items():
        totals[network] += count
    reported_keys = {(network, address) for network, address, *_ in actual}
    assert reported_keys >= {
        key for key, n in counts.items() if n >= 0.005 * totals[key[0]]
    }
    for network, address, estimate, total in actual:
        assert total == totals[network]
        assert counts[network, address] >= 0.003 * total
        assert abs(estimate - counts[network, address]) <= 0.001 * total


def test_hot_addresses_reports_all_heavy_hitters_within_error_bounds(spark, source_dir):
    query = (
        f"SELECT {NETWORK}, lower(address), count(*) FROM state_accesses GROUP BY ALL"
    )
    counts = {key: n for key, (n,) in query_exact_values(source_dir, query).items()}
    assert_heavy_hitters(
        collect_sorted_rows(accounts.hot_addresses(spark, source_dir)), counts
    )


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    address_expr = """CASE WHEN id % 3 = 0 THEN 'third' WHEN id % 600 IN (1, 2, 4) THEN 'just hot'
        WHEN id % 345 = 5 THEN 'warm' ELSE string(id) END"""
    df = spark.range(300_000, numPartitions=5).select(
        lit("mainnet").alias(NETWORK), expr(address_expr).alias("address")
    )
    counts = {
        row[:2]: row[2] for row in df.groupBy(NETWORK, "address").count().collect()
    }
    actual = collect_sorted_rows(accounts.heavy_hitters(df, 0.004))
    assert [row[1] for row in actual] == ["just hot", "third"]
    assert_heavy_hitters(actual, counts)


def test_each_sentry_is_assigned_to_nearest_centroid(spark, source_dir):
    clustered_df = sentry_latency_clusters(spark, source_dir)
    assert_matches_sql(
        clustered_df.drop("cluster"), source_dir, "sentry_lag_percentiles"
    )
    rows = np.array(collect_sorted_rows(clustered_df, *LAG_PERCENTILES, "cluster"))
    points, labels = np.log1p(rows[:, :2]), rows[:, 2]
    assert set(labels) == {0, 1, 2}
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(3)])
    assert list(centroids[:, 0]) == sorted(centroids[:, 0])
    assert (
        np.linalg.norm(points[:, None] - centroids, axis=2).argmin(axis=1) == labels
    ).all()


@pytest.mark.parametrize(
    "lags, clusters",
    [
        ([], []),
        ([7, 7], [0, 0]),
        ([7, 7, 9], [0, 0, 1]),
        ([0] * 50 + [1, 9], [0] * 50 + [1, 2]),
    ],
)
def test_cluster_count_is_capped_by_distinct_points(spark, lags, clusters):
    schema = dict.fromkeys(LAG_PERCENTILES, "bigint")
    profiles_df = create_literal_df(spark, [(lag, lag) for lag in lags], schema)
    assert [
        row[-1] for row in collect_sorted_rows(assign_latency_clusters(profiles_df))
    ] == clusters


def compute_roc_auc(scores, is_positive) -> float:
    n_pos, ranks = is_positive.sum(), scores.rank()
    return (ranks[is_positive].sum() - n_pos * (n_pos + 1) / 2) / (
        n_pos * (len(scores) - n_pos)
    )


def test_risk_model_holdout_auc_is_at_least_delay_baseline(spark, data_dir, warehouse):
    source_dir = str(data_dir / "sf0.1")
    scored_df = orphan_risk.orphan_risk_model(
        spark, source_dir, warehouse_dir=warehouse.folder.path
    )
    assert_matches_sql(scored_df.drop("risk"), source_dir, "block_outcomes")

    blocks = scored_df.toPandas()
    train, test = (blocks[blocks.split == split] for split in ("train", "test"))
    is_orphaned = test.orphaned.astype(bool)
    assert blocks.risk.between(0, 1).all()
    assert train.risk.mean() == pytest.approx(train.orphaned.mean(), abs=0.005)
    assert compute_roc_auc(test.risk, is_orphaned) >= compute_roc_auc(
        test.first_seen_ms, is_orphaned
    )

    rescored_df = orphan_risk.score_blocks(Sources(spark, source_dir), warehouse)
    assert sorted(rescored_df.toPandas().risk) == pytest.approx(sorted(blocks.risk))


def test_risk_model_separates_orphans_when_delays_exceed_slot_duration(
    spark, telemetry
):
    for slot in range(100):
        telemetry.add(
            feeds.API_BLOCK, slot, block_root="r", delay=13_000 if slot % 2 else 30_000
        )
        if slot % 2:
            telemetry.add(feeds.CANONICAL_BLOCK, slot, block_root="r")
    scored_df = orphan_risk.orphan_risk_model(
        spark, telemetry.deliver(), test_from=slot_to_unix_time(50)
    )
    test = scored_df.where("split = 'test'").toPandas()
    assert compute_roc_auc(test.risk, test.orphaned.astype(bool)) == 1


@pytest.mark.parametrize("finalized, risk", [([], 0.5), ([0, 1], 0.0), ([9], 1.0)])
def test_risk_model_handles_insufficient_training_data(
    spark, telemetry, finalized, risk
):
    for slot in (0, 1):
        telemetry.add(feeds.API_BLOCK, slot, block_root="a", delay=slot)
    for slot in finalized:
        telemetry.add(feeds.CANONICAL_BLOCK, slot, block_root="a")
    scored_df = orphan_risk.orphan_risk_model(spark, telemetry.deliver())
    assert collect_sorted_rows(scored_df, "risk") == [(risk,), (risk,)]
