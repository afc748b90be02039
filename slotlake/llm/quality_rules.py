"""Rule-based quality filtering, backed by a table of metrics and failure bitmasks.

The texts are scanned once to build the metrics table. A policy is a mask over the failure bits, so
switching policy versions or running rule ablations reads one integer per document, not the texts.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, expr, inline, lit, struct

from slotlake.llm.frames import unique_column_name, map_text_batches, with_struct_fields
from slotlake.llm.insults import INSULTS
from slotlake.llm.measurements import (
    MEASUREMENTS,
    measure_form,
    measure_insults,
    fingerprint_words,
)

# Failure condition for each rule. A rule's position sets its bit, and stored metrics tables depend
# on that: append new rules at the end, and add a new rule rather than changing a threshold.
RULES = {
    "too_short": "n_words < 50",
    "repeated_words": "100 * n_repeat_words > 50 * n_words",
    "repeated_lines": "100 * n_dup_lines > 50 * n_lines",
    "symbols": "100 * n_symbols > 20 * n_words",
    "word_length": "word_chars < 2 * n_words OR word_chars > 15 * n_words",
    "shouting": "100 * n_capitals > 60 * n_letters AND 100 * n_letters > 30 * word_chars",
    "digits": "100 * n_digits > 40 * word_chars",
    "abusive": "n_distinct_insults >= 2 AND 200 * n_insults >= n_words",
    "repeated_insult": "n_distinct_insults = 1 AND n_insults >= 3 AND 200 * n_insults >= n_words",
}
RULE_BITS = {rule: 1 << index for index, rule in enumerate(RULES)}


@dataclass(frozen=True)
class Policy:
    """A versioned set of rules. A document that fails any of them is rejected."""

    version: str
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return sum(RULE_BITS[rule] for rule in set(self.rules))

    def violations(self) -> Column:
        """Return the ``failures`` bitmask restricted to this policy's rules."""
        return col("failures").bitwiseAND(self.mask)

    def keeps(self) -> Column:
        return self.violations() == 0


BASE_POLICY = Policy("v1", ("too_short", "repeated_words"))
FORM_POLICY = Policy(
    "v2",
    (
        *BASE_POLICY.rules,
        "repeated_lines",
        "symbols",
        "word_length",
        "shouting",
        "digits",
    ),
)
ABUSE_POLICY = Policy("v3", (*FORM_POLICY.rules, "abusive"))
CURRENT_POLICY = Policy("v4", (*ABUSE_POLICY.rules, "repeated_insult"))
POLICIES = (BASE_POLICY, FORM_POLICY, ABUSE_POLICY, CURRENT_POLICY)


def with_quality_metrics(
    docs: DataFrame, insults: Sequence[str] = INSULTS
) -> DataFrame:
    """Add the ``MEASUREMENTS`` of each full text and a ``failures`` bitmask of failed rules.

    Null or empty text has all-zero metrics and fails only ``too_short``. A value exactly at a
    rule's threshold passes, except for ``abusive`` and ``repeated_insult``. Rows are evaluated
    independently, so null or duplicate ids and empty input are supported.
    """
    insult_fingerprints = fingerprint_words(insults)
    metrics_struct = map_text_batches(
        lambda texts: measure_form(texts) | measure_insults(texts, insult_fingerprints),
        ", ".join(f"{name} bigint" for name in MEASUREMENTS),
    )
    failures_sql = " | ".join(
        f"IF({condition}, {RULE_BITS[rule]}L, 0L)" for rule, condition in RULES.items()
    )
    return with_struct_fields(docs, metrics_struct).withColumn(
        "failures", expr(failures_sql)
    )


def build_quality_metrics(
    docs: DataFrame, insults: Sequence[str] = INSULTS
) -> DataFrame:
    """Build the metrics table for storage, without the text. See :func:`with_quality_metrics`."""
    return with_quality_metrics(docs, insults).select(
        "doc_id", *MEASUREMENTS, "failures"
    )


def apply_policy(metrics: DataFrame, policy: Policy = CURRENT_POLICY) -> DataFrame:
    """Add the ``kept`` flag and the ``policy`` version that produced it."""
    return metrics.withColumns({"kept": policy.keeps(), "policy": lit(policy.version)})


def drop_rejected(
    docs: DataFrame, policy: Policy = CURRENT_POLICY, insults: Sequence[str] = INSULTS
) -> DataFrame:
    """Return the rows that pass the policy, with only their original columns."""
    row_col = unique_column_name(docs, "row")
    packed = docs.select(struct("*").alias(row_col), "text")
    return (
        with_quality_metrics(packed, insults)
        .filter(policy.keeps())
        .select(f"{row_col}.*")
    )


def compute_rule_ablations(
    metrics: DataFrame, policies: Sequence[Policy] = POLICIES
) -> DataFrame:
    """Report, per policy and rule, what the rule rejects and what removing it would recover.

    ``n_failed`` counts documents that fail the rule; ``n_regained`` and ``words_regained`` cover
    those that fail no other rule in the policy. ``always_with`` is the bitwise AND of the failing
    documents' violations, so any bit besides the rule's own means the rule is redundant. Empty
    input returns no rows.
    """
    failure_counts = metrics.groupBy("failures").agg(
        count("*").alias("documents"), F.sum("n_words").alias("words")
    )
    policy_rules = [
        struct(
            lit(policy.version).alias("policy"),
            lit(rule).alias("rule"),
            lit(RULE_BITS[rule]).cast("bigint").alias("bit"),
            policy.violations().alias("violations"),
        )
        for policy in policies
        for rule in policy.rules
    ]

    def sum_if(column: str, condition: str) -> Column:
        return expr(f"sum(IF({condition}, {column}, 0))")

    return (
        failure_counts.select("documents", "words", inline(array(*policy_rules)))
        .groupBy("policy", "rule")
        .agg(
            sum_if("documents", "violations = 0").alias("n_kept"),
            sum_if("documents", "violations & bit != 0").alias("n_failed"),
            sum_if("documents", "violations = bit").alias("n_regained"),
            sum_if("words", "violations = bit").alias("words_regained"),
            expr("bit_and(IF(violations & bit != 0, violations, NULL))").alias(
                "always_with"
            ),
        )
    )
