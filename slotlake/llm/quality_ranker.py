"""Bradley-Terry quality ranker, trained on pairwise preferences and thresholded at a quantile.

A document's strength is a weighted sum of its text features, and one document is preferred to
another with probability ``sigmoid(difference of strengths)``. The weights are fitted on a bounded
sample of labelled documents. Strengths and their quantile are computed over the whole corpus.
"""

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, exp, floor, lit, when, xxhash64

from slotlake.llm.frames import map_text_batches, with_struct_fields
from slotlake.llm.labels import MAX_TRAINING_ROWS, labelled_sample
from slotlake.llm.measurements import measure_form

PAIRS_PER_DOCUMENT = 4
PASS_SCORE = 0.7

# The quantile comes from a histogram of all strengths, with fine bins only near the quantile.
# Features lie between 0 and 1, so the weights alone bound the number of bins.
_COARSE_BIN, _FINE_BIN = 1e-2, 1e-6

_RIDGE = 0.1
_NEWTON_STEPS = 25


@dataclass(frozen=True)
class Ranker:
    """Feature weights and a linear calibration from strength to log-odds of high quality."""

    weights: np.ndarray
    slope: float
    intercept: float


def extract_text_features(texts: list[bytes]) -> np.ndarray:
    """Return one row per text of length, structure and character frequency features in [0, 1]."""
    counts = measure_form(texts)

    def clipped_ratio(numerator: str, denominator: str, scale: int = 1) -> np.ndarray:
        return np.minimum(
            counts[numerator] / np.maximum(counts[denominator] * scale, 1), 1
        )

    ratios = np.column_stack(
        [
            1 / (1 + counts["n_words"]),
            clipped_ratio("word_chars", "n_words", scale=20),
            clipped_ratio("n_lines", "n_words"),
            clipped_ratio("n_repeat_words", "n_words"),
            clipped_ratio("n_dup_lines", "n_lines"),
            clipped_ratio("n_symbols", "n_words"),
            clipped_ratio("n_capitals", "n_letters"),
            clipped_ratio("n_digits", "word_chars"),
        ]
    )
    char_counts = np.column_stack(
        [counts["bytes"][:, :128], counts["bytes"][:, 128:].sum(axis=1)]
    )
    frequencies = char_counts / np.maximum(char_counts.sum(axis=1, keepdims=True), 1)
    return np.hstack([ratios, ratios**2, np.sqrt(ratios), np.sqrt(frequencies)])


def fit_logistic(signed_features: np.ndarray) -> np.ndarray:
    """Fit weights ``w`` that minimize the ridge-penalized sum of ``-log sigmoid(row . w)``."""
    weights = np.zeros(signed_features.shape[1])
    for _ in range(_NEWTON_STEPS):
        error_prob = (1 - np.tanh(signed_features @ weights / 2)) / 2
        neg_gradient = signed_features.T @ error_prob - _RIDGE * weights
        hessian = (
            signed_features.T * (error_prob * (1 - error_prob))
        ) @ signed_features + _RIDGE * np.eye(len(weights))
        step = np.linalg.solve(hessian, neg_gradient)
        weights += step
        if np.abs(step).max() < 1e-4:
            break
    return weights


def fit_ranker(
    docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS, seed: int = 0
) -> Ranker:
    """Fit on at most ``max_rows`` labelled documents, sampled by a seeded hash of their ids.

    ``labels`` has ``doc_id`` and ``quality`` (1 or 0). Each document is paired with a few random
    documents of the opposite label, and the positive one is preferred. Null, unmatched and
    conflicting labels are ignored. Unless both classes are present, all documents rank equally.
    """
    features, is_positive = _training_sample(docs, labels, max_rows, seed)
    winners, losers = _preference_pairs(is_positive, np.random.default_rng(seed))
    weights = fit_logistic(features[winners] - features[losers])
    design_matrix = np.column_stack([features @ weights, np.ones(len(is_positive))])
    slope, intercept = fit_logistic(
        design_matrix * np.where(is_positive, 1.0, -1.0)[:, None]
    )
    return Ranker(weights, float(slope), float(intercept))


def with_strength(docs: DataFrame, ranker: Ranker) -> DataFrame:
    """Add ``strength``, computed from the full text only. Null text is treated as empty."""
    weights = ranker.weights
    strengths = map_text_batches(
        lambda texts: {
            "strength": (extract_text_features(texts) * weights).sum(axis=1)
        },
        "strength double",
    )
    return with_struct_fields(docs, strengths)


def classify_by_quantile(
    ranked: DataFrame, ranker: Ranker, reject_share: float | None = None
) -> DataFrame:
    """Add ``score`` in [0, 1] and ``predicted``: 0 below the quantile threshold, otherwise 1.

    ``reject_share`` defaults to the fraction of low-quality documents the ranker expects in this
    corpus. The score increases with strength and equals ``PASS_SCORE`` at the threshold. Ties get
    the same prediction, so the threshold matches ``reject_share`` as closely as they allow.
    ``ranked`` is scanned twice, so materialize it first. Empty input returns no rows.
    """
    strength = col("strength")
    low_quality_prob = 1 / (1 + exp(ranker.slope * strength + ranker.intercept))
    reject_prob = low_quality_prob if reject_share is None else lit(reject_share)
    threshold = _quantile_threshold(ranked, reject_prob.cast("decimal(20,9)"))
    score = 1 / (
        1 + exp(threshold - strength - math.log(PASS_SCORE / (1 - PASS_SCORE)))
    )
    return ranked.withColumns(
        {"score": score, "predicted": (score >= PASS_SCORE).cast("int")}
    )


def _quantile_threshold(ranked: DataFrame, reject_prob: Column) -> float:
    """Return a strength threshold with about ``sum(reject_prob)`` rows below it and none on it."""
    strength = col("strength")

    def collect_histogram(*bins: Column) -> np.ndarray:
        aggregates = F.min(strength), F.max(strength), count("*"), F.sum(reject_prob)
        rows = ranked.groupBy(*bins).agg(*aggregates).collect()
        return (
            np.array(sorted(row[len(bins) :] for row in rows), float).reshape(-1, 4).T
        )

    coarse_bin = floor(strength / _COARSE_BIN)
    bin_min, bin_max, counts, expected_rejects = collect_histogram(coarse_bin)
    if not len(counts):
        return 0.0
    target_count = expected_rejects.sum()
    target_bin = np.searchsorted(np.cumsum(counts)[:-1], target_count)
    fine_bin = when(
        strength.between(bin_min[target_bin], bin_max[target_bin]),
        floor(strength / _FINE_BIN),
    )
    bin_min, bin_max, counts, _ = collect_histogram(coarse_bin, fine_bin)
    edges = np.concatenate(
        [[bin_min[0] - 1], (bin_max[:-1] + bin_min[1:]) / 2, [bin_max[-1] + 1]]
    )
    return float(edges[np.argmin(np.abs(np.cumsum([0, *counts]) - target_count))])


def _training_sample(docs: DataFrame, labels: DataFrame, max_rows: int, seed: int):
    features_struct = map_text_batches(
        lambda texts: {"features": list(extract_text_features(texts))},
        "features array<double>",
    )
    sample = (
        with_struct_fields(
            labelled_sample(docs, labels, "quality", max_rows, seed), features_struct
        )
        .select("doc_id", "quality", "features")
        .orderBy(xxhash64("doc_id", "features"))
        .limit(max_rows)
        .toArrow()
    )
    n_features = extract_text_features([]).shape[1]
    features = (
        sample["features"].combine_chunks().flatten().to_numpy().reshape(-1, n_features)
    )
    return features, sample["quality"].to_numpy() == 1


def _preference_pairs(is_positive: np.ndarray, rng: np.random.Generator):
    """Sample preference pairs and return the row indices of the winners and losers."""
    positives, negatives = (
        np.flatnonzero(mask).repeat(PAIRS_PER_DOCUMENT)
        for mask in (is_positive, ~is_positive)
    )
    if not len(positives) or not len(negatives):
        return positives[:0], negatives[:0]
    return (
        np.concatenate([positives, rng.choice(positives, len(negatives))]),
        np.concatenate([rng.choice(negatives, len(positives)), negatives]),
    )
