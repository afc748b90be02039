"""Test anchor-based PII detection against plain regexes. All addresses and numbers are synthetic."""

import hashlib
import random
import re

from slotlake.llm.personal_data import (
    BASE_KINDS,
    find_personal_data,
    redact_personal_data,
)
from slotlake.llm.queries import personal_data_report
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_only_outputs_changed,
    documents,
    collect_records,
    load_texts,
)


def is_luhn_valid(digits: str) -> bool:
    doubled = "".join(
        str(int(d) * (1 + pos % 2)) for pos, d in enumerate(reversed(digits))
    )
    return sum(map(int, doubled)) % 10 == 0


def find_expected_spans(text: str | None) -> list[tuple]:
    def extract_digits(match: str) -> str:
        return re.sub("[^0-9]", "", match)

    detectors = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda match: True),
        (
            r"[0-9]+(\.[0-9]+){3}",
            lambda match: max(map(float, match.split("."))) <= 255,
        ),
        (
            r"[0-9]([ -]?[0-9])+",
            lambda match: 12 <= len(extract_digits(match)) <= 19
            and is_luhn_valid(extract_digits(match)),
        ),
        (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda match: 9 <= len(extract_digits(match)) <= 15,
        ),
    ]
    matches = [
        (match.start(), kind_index, match.end())
        for kind_index, (pattern, is_valid) in enumerate(detectors)
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return [
        (start, end, BASE_KINDS[kind_index])
        for start, kind_index, end in sorted(matches)
    ]


def test_base_spans_match_reference_regexes_on_fuzzed_and_edge_case_rows(spark):
    rng = random.Random(1)
    fragments = [*"@@..+- ()a_Z0019:İ😀٣", "255", "256", ".com"]
    fragments += ["4111 1111", "1.2.3", "+1 555", "b@c.d"]
    rows = [(n, "".join(rng.choices(fragments, k=40))) for n in range(3000)]
    long_text = "a@b.co 10.0.0.1 4111-1111-1111-1111 +44 20 7946 0000 x " * 4000
    rows += [(-1, long_text), (-2, "1.1.1." + "0" * 5000 + "7"), *EDGE_CASE_ROWS]
    result = collect_records(find_personal_data(documents(spark, rows, clashing=True)))

    assert len(result) == len(rows)
    assert_only_outputs_changed(result, "spans")
    for row in result:
        spans = [
            tuple(span.values()) for span in row["spans"] if span["kind"] in BASE_KINDS
        ]
        assert spans == find_expected_spans(row["text"]), row["text"]


def test_redacts_pii_detected_by_context_keywords_and_formats(spark):
    expected_by_text = {
        "😀 ann [at] example [dot] org.": "😀 [MAILBOX].",
        "see ftp://ann:hunter2@host/x": "see ftp://[LOGIN]@host/x",
        "from 2001:db8::8a2e:370:7334 today": "from [IPV6] today",
        "pay DE89 3704 0044 0532 0130 00 now": "pay [IBAN] now",
        "at 12 North Maple Street, Anytown": "at [ADDRESS], Anytown",
        "Phone: (555) 010-0199.": "Phone: [TELEPHONE].",
        "SSN is 123-45-6789": "SSN is [SSN]",
        "Passport no. X1234567;": "Passport no. [ACCOUNT];",
        "10.0.0.1@example.org, 10.0.0.2": "[EMAIL], [IP]",
        None: None,
    }
    non_pii_texts = [
        "pay DE88 3704 0044 0532 0130 00 now",
        "SSN 000-45-6789, account 12, smartphone 1234567",
        "at 12:30:45 on Main Street, std::add, https://example.org:80/a@b",
        "version 1.2.3 or 1.2.3.400",
    ]
    expected_by_text |= {text: text for text in non_pii_texts}
    result = collect_records(
        redact_personal_data(documents(spark, enumerate(expected_by_text))).orderBy(
            "doc_id"
        )
    )
    assert [row["text"] for row in result] == list(expected_by_text.values())
    assert redact_personal_data(documents(spark, [])).isEmpty()


def test_report_counts_and_hashes_base_spans(spark, sample_dir):
    texts = load_texts(sample_dir)
    report = collect_records(personal_data_report(spark, sample_dir))
    assert len(report) == len(texts) and sum(row["n_card"] for row in report) > 0
    for row in report:
        spans = find_expected_spans(texts[row["doc_id"]])
        serialized = ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)
        assert row["spans"] == serialized
        assert row["base_sha256"] == hashlib.sha256(serialized.encode()).hexdigest()
        assert [row[f"n_{kind}"] for kind in BASE_KINDS] == [
            serialized.count(k) for k in BASE_KINDS
        ]
