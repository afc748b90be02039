"""Compare level-wise window doubling with a brute-force dictionary lookup of every window."""

import random
from collections import Counter

import pytest

from slotlake.llm import repeated_passages
from slotlake.llm.queries import repeated_passage_report
from slotlake.llm.repeated_passages import level_lengths, remove_repeated_passages
from slotlake.specs import load_expected_sql
from tests.helpers import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_only_outputs_changed,
    documents,
    generate_words,
    collect_records,
    run_sql,
    split_words,
)


def compute_expected_passages(rows: list[tuple], window: int) -> Counter:
    def get_ngrams(words):
        return [tuple(words[i : i + window]) for i in range(len(words) - window + 1)]

    min_doc_ids, results = {}, Counter()
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: row[0]
    ):
        for ngram in get_ngrams(split_words(text)):
            min_doc_ids.setdefault(ngram, doc_id)
    for doc_id, text in rows:
        words = split_words(text)
        dup_flags = (
            []
            if doc_id is None
            else [min_doc_ids[ngram] < doc_id for ngram in get_ngrams(words)]
        )
        removed_indices = {
            i + j for i, is_dup in enumerate(dup_flags) if is_dup for j in range(window)
        }
        deduped_text = " ".join(
            word for i, word in enumerate(words) if i not in removed_indices
        )
        results[doc_id, len(words), len(removed_indices), deduped_text] += 1
    return results


def test_level_lengths_double_up_to_window_size():
    assert [level_lengths(window) for window in (50, 64, 5)] == [
        [13, 25, 50],
        [8, 16, 32, 64],
        [5],
    ]


@pytest.mark.parametrize("window", [50, 4])
def test_removal_matches_reference_on_overlaps_duplicates_and_edge_cases(spark, window):
    rng = random.Random(11)
    source_words = generate_words(rng, 1500)
    hot_passage = generate_words(rng, 60)

    def generate_overlapping_doc() -> list[str]:
        starts = [rng.randrange(1400) for _ in range(3)]
        passages = [
            source_words[i : i + rng.choice([12, 25, 49, 50, 51, 90])] for i in starts
        ]
        passages += [hot_passage] * (rng.random() < 0.4)
        return [
            word
            for passage in passages
            for word in passage + generate_words(rng, rng.randrange(3))
        ]

    rows = [
        (n, rng.choice([" ", "\n", " \t"]).join(generate_overlapping_doc()))
        for n in range(120)
    ]
    rows += [(200 + n, rows[7][1]) for n in range(40)] + [
        (-5, rows[9][1]),
        (None, rows[3][1]),
    ]
    rows += [rows[20], (21, rows[22][1]), (300, "a " * 120), (301, "b " + "a " * 50)]
    rows += [
        (302, " ".join(hot_passage).upper()),
        (303, " ".join(generate_words(rng, 100_000) + hot_passage)),
        *EDGE_CASE_ROWS,
    ]
    result = collect_records(
        remove_repeated_passages(documents(spark, rows, clashing=True), window)
    )

    assert_only_outputs_changed(result, "n_words", "n_removed")
    actual = Counter(
        (
            row["doc_id"],
            row["n_words"],
            row["n_removed"],
            " ".join(split_words(row["text"])),
        )
        for row in result
    )
    assert actual == compute_expected_passages(rows, window)
    assert all(
        (row["doc_id"], row["text"]) in rows for row in result if not row["n_removed"]
    )


@pytest.mark.parametrize("count", [0, 5])
def test_search_stops_early_when_no_candidates_remain(spark, monkeypatch, count):
    lengths = []
    original_level = repeated_passages._level
    monkeypatch.setattr(
        repeated_passages,
        "_level",
        lambda *args: lengths.append(args[1]) or original_level(*args),
    )
    rows = [(n, " ".join(generate_words(random.Random(n), 200))) for n in range(count)]
    result = collect_records(remove_repeated_passages(documents(spark, rows)))
    assert (
        lengths == [13]
        and sorted((row["doc_id"], row["text"]) for row in result) == rows
    )


def test_report_matches_reference_sql(spark, corpus_dir):
    expected = run_sql(corpus_dir, load_expected_sql("repeated_passage_report"))
    assert sum(expected["n_removed"].to_pylist()) > 0
    assert_same_rows(repeated_passage_report(spark, corpus_dir).toArrow(), expected)
