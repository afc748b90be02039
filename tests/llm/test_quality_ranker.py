"""Tests for the quality ranker's held-out accuracy and edge-case handling."""

import random
import zlib

import numpy as np
import pytest

from slotlake.llm.quality_ranker import (
    classify_by_quantile,
    fit_logistic,
    fit_ranker,
    with_strength,
)
from slotlake.llm.queries import quality_scores
from slotlake.session import create_literal_df, materialize
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_only_outputs_changed,
    documents,
    generate_words,
    collect_records,
    run_sql,
    write_corpus,
)

LABEL_SCHEMA = {"doc_id": "bigint", "quality": "int"}


def test_pairwise_logistic_fit_recovers_true_weights():
    rng = np.random.default_rng(6)
    weights = np.array([2.0, -1.0, 0.0])
    differences = rng.normal(size=(20_000, 3))
    first_wins = rng.random(20_000) < 1 / (1 + np.exp(-differences @ weights))
    fitted = fit_logistic(np.where(first_wins[:, None], differences, -differences))
    assert fitted == pytest.approx(weights, abs=0.1)


def test_ranker_fit_on_sample_scores_all_rows_and_thresholds_by_quantile(spark):
    rng = random.Random(7)
    # Every fifth document is synthetic low-quality text.
    rows = [
        (n, (" " if n % 5 else "$$$ ").join(generate_words(rng, 80)))
        for n in range(300)
    ]
    rows += [(301, " ".join(generate_words(rng, 150_000))), *EDGE_CASE_ROWS]
    labels = [(n, int(n % 5 > 0)) for n in range(200)]
    labels += [(0, 1), (1, 1), (2, None), (None, 0), (777, 0)]
    docs_df = documents(spark, rows, clashing=True)
    ranker = fit_ranker(
        docs_df, create_literal_df(spark, labels, LABEL_SCHEMA), max_rows=100
    )
    ranked_df = materialize(with_strength(docs_df, ranker))

    result = collect_records(classify_by_quantile(ranked_df, ranker))
    assert len(result) == len(rows)
    assert_only_outputs_changed(result, "strength", "score", "predicted")
    assert all(
        0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.7)
        for row in result
    )
    predictions = {row["doc_id"]: row["predicted"] for row in result}
    assert sum(predictions[n] != (n % 5 > 0) for n in range(200, 300)) <= 2
    assert len({row["score"] for row in result if not row["text"]}) == 1

    median_split_df = classify_by_quantile(ranked_df, ranker, reject_share=0.5)
    assert median_split_df.filter("predicted = 0").count() == pytest.approx(
        len(rows) / 2, rel=0.15
    )


def test_ranker_without_labels_scores_equally_and_accepts_all_documents(spark):
    docs_df = documents(spark, EDGE_CASE_ROWS)
    empty_df = documents(spark, [])
    ranker = fit_ranker(empty_df, create_literal_df(spark, [], LABEL_SCHEMA))
    result = collect_records(
        classify_by_quantile(with_strength(docs_df, ranker), ranker)
    )
    assert {(row["strength"], row["predicted"]) for row in result} == {(0, 1)}
    assert classify_by_quantile(with_strength(empty_df, ranker), ranker).isEmpty()


def test_predicts_held_out_labels_without_leakage(spark, sample_dir, tmp_path):
    scores = collect_records(quality_scores(spark, sample_dir).orderBy("doc_id"))
    labels = run_sql(sample_dir, "FROM labels").to_pylist()
    for row in scores:
        assert row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 4 == 2)
    held_out = {row["doc_id"]: row["predicted"] for row in scores if row["held_out"]}
    test_labels = [label for label in labels if label["doc_id"] in held_out]
    assert (
        np.mean(
            [held_out[label["doc_id"]] == label["quality"] for label in test_labels]
        )
        >= 0.95
    )

    for label in test_labels:
        label["quality"] = 1 - label["quality"]
    flipped_dir = write_corpus(
        tmp_path, run_sql(sample_dir, "FROM documents").to_pylist(), labels=labels
    )
    assert (
        collect_records(quality_scores(spark, flipped_dir).orderBy("doc_id")) == scores
    )
