"""Compare the secret scan with naive regex and entropy references. All credentials are fake."""

import hashlib
import math
import random
import re
import string
from collections import Counter

import pytest
from pyspark.sql.functions import col

from slotlake.llm.queries import secret_report
from slotlake.llm.secret_scan import (
    BASE_KINDS,
    CHARACTER_CLASSES,
    find_secrets,
    peak_entropy,
    redact_secrets,
)
from tests.helpers import get_final_plan
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_only_outputs_changed,
    documents,
    collect_records,
    load_texts,
)

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+)"""


def find_expected_spans(text: str | None) -> list[tuple]:
    rules = [(ASSIGNMENT_PATTERN, 2, 6), ("AKIA[A-Z0-9]+", 0, 20), ("[0-9a-f]+", 0, 24)]
    spans = [
        (match.start(), rank, match.end())
        for rank, (pattern, group, min_length) in enumerate(rules)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [(start, end, BASE_KINDS[rank]) for start, rank, end in sorted(spans)]


def test_base_spans_match_regex_reference_on_fuzzed_and_edge_case_rows(spark):
    rng = random.Random(2)
    fragments = [*"=:: '\"\né😀x", "token", "API_Key", "ſecret", "toKen"]
    fragments += ["AKIA", "Q7Q7Q7Q7", "0f" * 6]
    rows = [(n, "".join(rng.choices(fragments, k=40))) for n in range(1500)]
    rows += [
        (-1, "token:token:abcdefg"),
        (-2, "é passwd = 'sesame1' " * 5000),
        *EDGE_CASE_ROWS,
    ]
    result = collect_records(find_secrets(documents(spark, rows, clashing=True)))

    assert len(result) == len(rows)
    assert_only_outputs_changed(result, "spans")
    for row in result:
        spans = [
            tuple(span.values()) for span in row["spans"] if span["kind"] in BASE_KINDS
        ]
        assert spans == find_expected_spans(row["text"]), row["text"]


@pytest.mark.parametrize("characters", CHARACTER_CLASSES)
def test_incremental_entropy_matches_per_window_recomputation(spark, characters):
    def entropy(window: str) -> float:
        return -sum(
            n / len(window) * math.log2(n / len(window))
            for n in Counter(window).values()
        )

    rng, width = random.Random(3), characters.window
    alphabets = (characters.alphabet[: rng.randrange(1, 70)] for _ in range(60))
    rows = [
        (0, "".join(rng.choices(chars, k=rng.randrange(width - 1, 90))))
        for chars in alphabets
    ]
    entropy_col = peak_entropy(col("text"), characters)
    for text, actual in documents(spark, rows).select("text", entropy_col).collect():
        windows = (text[i : i + width] for i in range(len(text) - width + 1))
        assert actual == pytest.approx(
            max(map(entropy, windows), default=None), abs=1e-5
        )


def test_redacts_high_entropy_strings_unless_allowlisted(spark):
    random_key = "q8Zk3LpV0xT7mWc2RbY9hNf5"
    expected = {
        f"😀 use {random_key}.": "😀 use [ENTROPY].",
        f"{'z' * 300}{random_key}{'z' * 300} hides in padding": "[ENTROPY] hides in padding",
        "id 9F3A07C1E5B2D8460A7C3E91B5 and": "id [ENTROPY] and",
        f'Token = "{random_key}" twice': '[ASSIGN]" twice',
        None: None,
    }
    benign_texts = [
        "7c9e6679-7425-40de-944b-e07fc1f90ae7",
        "AbstractSingletonProxyFactoryBean in /usr/local/share/my_project/2024/quick-brown-fox",
        f"sha512-{random_key} EXAMPLE{random_key}",
        "Donaudampfschifffahrtsgesellschaft ZZZZZZZZZZZZZZZZZZZZZZZZ1",
    ]
    expected |= {text: text for text in benign_texts}
    docs_df = documents(spark, enumerate(expected))
    assert [row["text"] for row in collect_records(redact_secrets(docs_df))] == list(
        expected.values()
    )
    assert collect_records(find_secrets(docs_df, allowed=()))[-2]["spans"]
    assert redact_secrets(documents(spark, [])).isEmpty()


def test_detects_full_span_of_short_and_single_case_keys(spark):
    alphabets = {
        "base32": string.ascii_uppercase + "234567",
        "lower": string.ascii_lowercase + string.digits,
        "upper": string.ascii_uppercase + string.digits,
        "mixed": string.ascii_letters + string.digits,
    }
    rng = random.Random(4)
    num_samples = 500
    min_recall_by_length = {16: 0.9, 20: 0.96, 24: 0.98}
    # These keys are synthetic test data.
    rows = [
        (length, f"use {''.join(rng.choices(alphabet, k=length))} here", name)
        for name, alphabet in alphabets.items()
        for length in min_recall_by_length
        for _ in range(num_samples)
    ]
    detection_counts = Counter(
        (row["source"], row["doc_id"])
        for row in collect_records(find_secrets(documents(spark, rows)))
        if row["spans"] == [{"start": 4, "end": 4 + row["doc_id"], "kind": "entropy"}]
    )
    for name in alphabets:
        for length, min_recall in min_recall_by_length.items():
            assert detection_counts[name, length] >= min_recall * num_samples, (
                name,
                length,
            )


def test_single_case_key_detection_includes_prefix(spark):
    # This key is synthetic test data.
    key = "k3x9k2m7x4q1m8z5"
    benign_text = f"sha256-{key} EXAMPLE_{key} uncharacteristically COUNTERPRODUCTIVE"
    docs_df = documents(spark, enumerate([f"use live_{key}.", benign_text]))
    assert [row["text"] for row in collect_records(redact_secrets(docs_df))] == [
        "use [ENTROPY].",
        benign_text,
    ]


def test_report_matches_reference_without_python_udfs_or_shuffles(spark, sample_dir):
    texts = load_texts(sample_dir)
    report_df = secret_report(spark, sample_dir)
    assert not re.search("Python|Arrow|Exchange", get_final_plan(report_df))
    assert sum(row.n_assign for row in report_df.collect()) > 0
    for row in report_df.collect():
        expected = ",".join(
            f"{kind}:{start}:{end}"
            for start, end, kind in find_expected_spans(texts.pop(row.doc_id))
        )
        assert row.base_sha256 == hashlib.sha256(expected.encode()).hexdigest()
        assert [row[f"n_{kind}"] for kind in BASE_KINDS] == [
            expected.count(k) for k in BASE_KINDS
        ]
        assert bool(row.spans) == bool(expected)
    assert not texts
