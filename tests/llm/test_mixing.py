"""Test source mixing against a reference water-filling implementation."""

import random
from collections import Counter, defaultdict

import pytest

from slotlake.llm.mixing import (
    cyclic_weights,
    fixed_weights,
    mix_sources,
    plan_mix,
    water_fill,
)
from slotlake.llm.queries import source_mix
from slotlake.session import create_literal_df
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_only_outputs_changed,
    documents,
    collect_records,
    split_words,
)


def assert_meets_cyclic_targets(rows: list[dict]) -> dict:
    rows_by_source = defaultdict(list)
    for row in rows:
        rows_by_source[row["source"]].append(row)
    sizes = {
        source: sum(row["size"] for row in source_rows)
        for source, source_rows in rows_by_source.items()
    }
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    uncapped_weights = {
        source: 1 + rank % 3 for rank, source in enumerate(sorted_sources)
    }
    capped_targets = {}
    while True:
        level = (sum(sizes.values()) - sum(capped_targets.values())) / sum(
            uncapped_weights.values()
        )
        sources_over_cap = [
            source
            for source, weight in uncapped_weights.items()
            if weight * level > 3 * sizes[source]
        ]
        if not sources_over_cap:
            break
        for source in sources_over_cap:
            capped_targets[source] = 3 * sizes[source]
            del uncapped_weights[source]
    for source, source_rows in rows_by_source.items():
        target = (
            capped_targets[source]
            if source in capped_targets
            else uncapped_weights[source] * level
        )
        assert {row["source_size"] for row in source_rows} == {sizes[source]}
        assert [row["target"] for row in source_rows] == pytest.approx(
            [target] * len(source_rows)
        )
        sampled_size = sum(row["size"] * row["repeats"] for row in source_rows)
        assert abs(sampled_size - target) <= max(row["size"] for row in source_rows) / 2
        repeats = {row["repeats"] for row in source_rows}
        assert max(repeats) <= min(3, min(repeats) + 1)
    return capped_targets


@pytest.mark.parametrize(
    "budget, targets",
    [(None, [2, 60, 69, 0]), (12, [2, 5, 5, 0]), (1000, [2, 60, 180, 0])],
)
def test_redistributes_excess_budget_from_capped_sources(spark, budget, targets):
    rows = [(1, 1.0), (30, 1.0), (90, 1.0), (10, None)]
    sources = create_literal_df(
        spark, rows, {"source_size": "bigint", "weight": "double"}
    )
    assert [row.target for row in water_fill(sources, 2, budget).collect()] == targets


def test_skewed_tiny_empty_and_null_sources_meet_targets(spark):
    rng = random.Random(4)
    sources = ["hot"] * 200 + ["Z", "", "é", "😀", "￿", None] * 20 + ["tiny"]
    rows = [
        (n, "w " * rng.randrange(1, 60), source) for n, source in enumerate(sources)
    ]
    rows += [(-1, None, "wordless"), (-2, "w " * 5000, "hot"), *EDGE_CASE_ROWS]
    result = collect_records(
        plan_mix(documents(spark, rows, clashing=True), cyclic_weights([1, 2, 3]))
    )

    assert len(result) == len(rows)
    assert_only_outputs_changed(result, "size", "source_size", "target", "repeats")
    assert all(row["size"] == len(split_words(row["text"])) for row in result)
    assert assert_meets_cyclic_targets(result).keys() >= {"tiny", "wordless"}


def test_mix_depends_on_seed_but_not_row_order(spark):
    rows = [(n, "one two", "small" if n < 20 else "large") for n in range(100)]
    rows.append((100, "", "unweighted"))

    def count_sampled_docs(input_rows, seed):
        weights = fixed_weights({"small": 1, "large": 1})
        result = collect_records(
            mix_sources(documents(spark, input_rows, clashing=True), weights, seed=seed)
        )
        assert_only_outputs_changed(result)
        assert Counter(row["source"] for row in result) == {"small": 50, "large": 50}
        return Counter(row["doc_id"] for row in result)

    assert (
        count_sampled_docs(rows, 1)
        == count_sampled_docs(reversed(rows), 1)
        != count_sampled_docs(rows, 2)
    )


def test_empty_input_produces_empty_mix(spark):
    assert mix_sources(documents(spark, []), cyclic_weights([1])).isEmpty()


def test_sample_corpus_meets_targets(spark, corpus_dir):
    report = collect_records(source_mix(spark, corpus_dir))
    assert_meets_cyclic_targets(report)
    assert all(row["taken"] == row["size"] * row["repeats"] for row in report)
