"""Test decontamination against exact n-gram matching. The benchmark items are synthetic."""

import random
import re
from collections import defaultdict

import pytest

from slotlake.llm import decontamination
from slotlake.llm.decontamination import (
    remove_contaminated_spans,
    drop_contaminated,
    find_contamination,
)
from slotlake.llm.queries import contamination_report
from slotlake.session import create_literal_df
from slotlake.specs import load_expected_sql
from tests.helpers import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_only_outputs_changed,
    documents,
    lowercase_ascii,
    generate_words,
    collect_records,
    run_sql,
)

BENCHMARK_SCHEMA = {"item_id": "bigint", "text": "string"}


def compute_expected_contamination(text: str | None, items: list[tuple]) -> dict:
    def tokenize(raw_text):
        return tuple(
            re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercase_ascii(raw_text))
        )

    ngram_index = defaultdict(set)
    words = tokenize(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_words in (
        (item_id, tokenize(item_text)) for item_id, item_text in items
    ):
        for start in range(max(len(item_words) - 12, bool(item_words))):
            ngram_index[item_words[start : start + 13]].add(item_id)
    for length in set(map(len, ngram_index)):
        for start in range(len(words) - length + 1):
            if words[start : start + length] in ngram_index:
                hit_positions.update(range(start, start + length))
                matched_ids |= ngram_index[words[start : start + length]]
    return {
        "n_words": len(words),
        "n_hit": len(hit_positions),
        "items": sorted(map(str, matched_ids - {None})),
        "contaminated": 20 * len(hit_positions) >= max(len(words), 1),
    }


@pytest.mark.parametrize("max_bytes", [decontamination.MAX_BROADCAST_BYTES, 12_000])
def test_contamination_matches_reference_in_single_or_multiple_passes(spark, max_bytes):
    rng = random.Random(16)
    texts = [generate_words(rng, count) for count in (1, 2, 12, 13, 14, 30, 30, 30, 40)]
    items = [(n + 5, " ".join(words)) for n, words in enumerate(texts)]
    items += [
        (100, items[3][1]),
        items[4],
        (None, "no id"),
        (6, "É two"),
        (7, None),
        (8, "?!"),
    ]

    def sample_padded_excerpt() -> list[str]:
        words = rng.choice(texts)
        return words[rng.choice([0, 0, 1, 17]) :] + generate_words(
            rng, rng.choice([0, 5, 300])
        )

    rows = [
        (
            n,
            rng.choice([" ", ",\n", "_"])
            .join(sample_padded_excerpt() + sample_padded_excerpt())
            .upper(),
        )
        for n in range(150)
    ]
    rows += [(200 + n, " ".join(texts[3] + ["pad"] * (247 + n))) for n in range(2)]
    rows += [
        (300, "é two"),
        (301, " ".join(generate_words(rng, 120_000) + texts[4])),
        *EDGE_CASE_ROWS,
    ]
    docs = documents(spark, rows, clashing=True)
    benchmark = create_literal_df(spark, items, BENCHMARK_SCHEMA)
    result = collect_records(
        find_contamination(docs, benchmark, max_broadcast_bytes=max_bytes)
    )

    assert len(result) == len(rows)
    assert_only_outputs_changed(result, "n_words", "n_hit", "items", "contaminated")
    for row in result:
        assert compute_expected_contamination(row["text"], items).items() <= row.items()


def test_removes_contaminated_spans_or_documents(spark):
    benchmark = create_literal_df(
        spark, [(1, "What is six times seven?")], BENCHMARK_SCHEMA
    )
    texts = ["😀 Quiz: WHAT is six\ntimes seven? Easy.", "What is six?", None]
    docs = documents(spark, enumerate(texts), clashing=True)
    cleaned, filtered = (
        collect_records(f(docs, benchmark))
        for f in (remove_contaminated_spans, drop_contaminated)
    )
    assert [row["text"] for row in cleaned] == ["😀 Quiz: ? Easy.", *texts[1:]]
    assert [row["text"] for row in filtered] == texts[1:]
    assert_only_outputs_changed(cleaned + filtered)

    assert drop_contaminated(
        docs, create_literal_df(spark, [], BENCHMARK_SCHEMA)
    ).count() == len(texts)
    assert drop_contaminated(documents(spark, []), benchmark).isEmpty()


def test_fingerprint_collision_is_not_a_match(spark, monkeypatch):
    original_window_set = decontamination._window_set
    monkeypatch.setattr(
        decontamination,
        "_window_set",
        lambda rows: (*original_window_set(rows)[:2], {b"other": ["1"]}),
    )
    rows = [(1, "same fingerprint")]
    assert (
        drop_contaminated(
            documents(spark, rows), create_literal_df(spark, rows, BENCHMARK_SCHEMA)
        ).count()
        == 1
    )


def test_report_matches_reference_sql(spark, corpus_dir):
    expected = run_sql(corpus_dir, load_expected_sql("contamination_report"))
    assert any(expected["contaminated"].to_pylist())
    assert_same_rows(contamination_report(spark, corpus_dir).toArrow(), expected)
