"""Test the pipeline end to end on a synthetic corpus that exercises every stage."""

import random
from collections import Counter

import corpus_pipeline
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    assert_only_outputs_changed,
    collect_records,
    write_corpus,
)


def test_applies_every_stage_and_shards_clean_documents(spark, tmp_path):
    rng = random.Random(17)
    texts = [
        " ".join("".join(rng.choices("bdgklmnpaeiou", k=7)) for _ in range(100))
        for _ in range(14)
    ]
    clean_rows = [
        (n, texts[n], "a" if n < 6 else "b" if n < 10 else None) for n in range(12)
    ]
    bad_rows = [
        (20, texts[12].replace(" ", "### "), "b"),
        (21, texts[7], "b"),
        (22, f"{texts[8]} and more", None),
        (23, texts[13], "b"),
        clean_rows[9],
    ]
    rows = [
        dict(zip(("doc_id", "text", "source"), row))
        | dict.fromkeys(CONFLICTING_COLUMNS, "mine")
        for row in clean_rows + bad_rows + EDGE_CASE_ROWS
    ]
    source_dir = write_corpus(
        tmp_path, rows, benchmark=[{"item_id": 1, "text": texts[13][80:240]}]
    )
    result = collect_records(corpus_pipeline.run(spark, source_dir))

    assert_only_outputs_changed(result, "size", "shard", "slot")
    repeats = Counter(row["doc_id"] for row in result)
    assert sorted(repeats.pop(n, 0) for n in range(6)) == [0, 0, 0, 0, 1, 1]
    assert repeats == {6: 1, 7: 1, 8: 1, 9: 1, 10: 3, 11: 3}
    assert len({(row["shard"], row["slot"]) for row in result}) == len(result)
    assert len({(row["shard"], row["doc_id"]) for row in result}) == 8


def test_returns_no_rows_when_all_documents_fail_quality_rules(spark, tmp_path):
    rows = [{"doc_id": doc_id, "text": text} for doc_id, text in EDGE_CASE_ROWS]
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, rows)).isEmpty()
