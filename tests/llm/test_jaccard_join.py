"""Test the grouped prefix join against a brute-force all-pairs comparison."""

import random
from collections import Counter
from itertools import combinations, pairwise

import pytest

from slotlake.llm import prefix_groups
from slotlake.llm.components import connected_components
from slotlake.llm.frames import scratch_tables
from slotlake.llm.jaccard_join import (
    drop_near_duplicates,
    similar_pairs,
    with_components,
)
from slotlake.llm.queries import near_duplicate_components
from slotlake.session import create_literal_df
from slotlake.specs import load_expected_sql
from tests.helpers import assert_same_rows, collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_only_outputs_changed,
    documents,
    lowercase_ascii,
    generate_words,
    collect_records,
    run_sql,
    split_words,
)


def shingles(text: str | None) -> frozenset:
    words = split_words(lowercase_ascii(text))
    return frozenset(
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    )


def jaccard_similarity(left: frozenset, right: frozenset) -> float:
    return len(left & right) / max(len(left | right), 1)


def group_into_clusters(rows: list[tuple]) -> list[list[tuple]]:
    shingle_sets, labels = [shingles(text) for _, text in rows], list(range(len(rows)))
    for a, b in combinations(range(len(rows)), 2):
        if (
            labels[a] != labels[b]
            and jaccard_similarity(shingle_sets[a], shingle_sets[b]) >= 0.8
        ):
            labels = [labels[a] if label == labels[b] else label for label in labels]
    return [
        [row for row, label in zip(rows, labels) if label == cluster_id]
        for cluster_id in set(labels)
    ]


def apply_random_edits(
    rng: random.Random, words: list[str], num_edits: int, vocab_size: int = 5000
) -> list[str]:
    words = list(words)
    for word in generate_words(rng, num_edits, vocab_size):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randrange(2)] = [word]
    return words


@pytest.fixture(scope="module")
def tangled() -> list[tuple]:
    """Build clusters of varied similarity, a long chain, threshold pairs, short texts and edge cases."""
    rng, texts = random.Random(12), []
    for length in (30, 60, 100, 200):
        base = generate_words(rng, length)
        texts += [
            apply_random_edits(rng, base, rng.randrange(1, 2 + length // 35), 3)
            for _ in range(45)
        ]
    chain = generate_words(rng, 400)
    texts += [chain[start : start + 60] for start in range(0, 340, 5)]
    for num_shared_shingles in (80, 79):
        base = generate_words(rng, 104)
        texts += [base, base[: num_shared_shingles + 4]]
    long_doc = generate_words(rng, 3000)
    texts += [
        long_doc,
        apply_random_edits(rng, long_doc, 40),
        ["a", "b"],
        ["A", "b"],
        ["a", "b", "a"],
        ["É"],
        ["é"],
    ]
    texts += [["x"] * 5, ["x"] * 50, ["x"] * 4]
    rng.shuffle(texts)
    rows = [(n, " ".join(words)) for n, words in enumerate(texts)]
    return [
        *rows,
        (None, rows[0][1].upper()),
        (500, rows[1][1]),
        rows[2],
        *EDGE_CASE_ROWS,
    ]


def test_components_match_brute_force(spark, tangled):
    expected = Counter(
        (
            doc_id,
            len(shingles(text)),
            min((n for n, _ in cluster if n is not None), default=None),
        )
        for cluster in group_into_clusters(tangled)
        for doc_id, text in cluster
    )
    result = collect_records(with_components(documents(spark, tangled, clashing=True)))
    assert (
        Counter((r["doc_id"], r["n_shingles"], r["component_id"]) for r in result)
        == expected
    )
    assert_only_outputs_changed(result, "n_shingles", "component_id")


def test_lists_each_similar_pair_of_distinct_shingle_sets_once(spark, tangled):
    rows = list(
        {doc_id: text for doc_id, text in tangled if doc_id is not None}.items()
    )
    min_id_by_shingles = {
        shingles(text): doc_id for doc_id, text in sorted(rows, reverse=True)
    }
    expected_pairs = [
        (
            *sorted([min_id_by_shingles[a], min_id_by_shingles[b]]),
            jaccard_similarity(a, b),
        )
        for a, b in combinations(min_id_by_shingles, 2)
        if jaccard_similarity(a, b) >= 0.8
    ]
    pairs, membership = similar_pairs(documents(spark, rows))
    assert collect_sorted_rows(pairs) == sorted(expected_pairs)
    assert collect_sorted_rows(membership) == sorted(
        (n, min_id_by_shingles[s] if (s := shingles(t)) else n) for n, t in rows
    )


def test_deduplicates_large_cluster_with_linear_comparison_count(spark, monkeypatch):
    candidate_counts = []
    original_verify = prefix_groups._verified

    def count_and_verify(pairs, *args):
        candidate_counts.append(pairs.count())
        return original_verify(pairs, *args)

    monkeypatch.setattr(prefix_groups, "_verified", count_and_verify)
    rng = random.Random(13)
    base = generate_words(rng, 200)
    long_doc = generate_words(rng, 120_000)
    rows = [(n, " ".join(apply_random_edits(rng, base, n % 3))) for n in range(600)]
    rows += [
        (700, " ".join(long_doc)),
        (701, " ".join(long_doc[9000:])),
        (None, rows[0][1]),
        *EDGE_CASE_ROWS,
    ]
    deduplicated = collect_records(
        drop_near_duplicates(documents(spark, rows, clashing=True))
    )

    assert Counter((r["doc_id"], r["text"]) for r in deduplicated) == Counter(
        {rows[0], rows[600], *EDGE_CASE_ROWS}
    )
    assert_only_outputs_changed(deduplicated)
    assert sum(candidate_counts) < 5 * len(rows)


def test_empty_input_has_no_components(spark):
    assert with_components(documents(spark, [])).isEmpty()


def test_finds_components_spanning_many_small_chunks(spark):
    path = random.Random(14).sample(range(40), 40)
    edges = [*pairwise(path), *((150, leaf) for leaf in range(100, 130)), (7, 7)]
    random.Random(15).shuffle(edges)
    with scratch_tables(spark) as store:
        graph = create_literal_df(spark, edges, {"a": "bigint", "b": "bigint"})
        roots = collect_sorted_rows(connected_components(graph, store, chunk=12))
    assert roots == [(n, 0) for n in range(1, 40)] + [
        (n, 100) for n in (*range(101, 130), 150)
    ]


def test_report_matches_reference_sql(spark, corpus_dir):
    expected = run_sql(corpus_dir, load_expected_sql("near_duplicate_components"))
    assert expected["doc_id"] != expected["component_id"]
    assert_same_rows(near_duplicate_components(spark, corpus_dir).toArrow(), expected)
