"""Jobs that run each corpus operator with production settings on the tables in a directory.

The directory contains ``documents.parquet`` and, where a job needs them, ``labels.parquet`` and
``benchmark.parquet``. Every job returns one row per document. Texts are reported as digests, so
reports are small enough to store and compare between runs.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    regexp_replace,
    sha2,
    size,
    trim,
)

from slotlake.llm import personal_data, secret_scan
from slotlake.llm.decontamination import find_contamination
from slotlake.llm.frames import has_table, read_table, text_bytes, text_or_empty
from slotlake.llm.insults import INSULTS, learn_insults
from slotlake.llm.jaccard_join import with_components
from slotlake.llm.mixing import cyclic_weights, plan_mix
from slotlake.llm.pseudo_likelihood import train_language_model, with_pseudo_likelihood
from slotlake.llm.quality_ranker import classify_by_quantile, fit_ranker, with_strength
from slotlake.llm.quality_rules import BASE_POLICY, apply_policy, build_quality_metrics
from slotlake.llm.repeated_passages import remove_repeated_passages
from slotlake.llm.sharding import assign_shards
from slotlake.llm.spans import listing, filter_by_kind
from slotlake.session import materialize

SHARDS = 40
SOURCE_WEIGHTS = (1, 2, 3)
MAX_EPOCHS = 3


def personal_data_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's PII spans, with counts of emails, IPs, cards and phone numbers."""
    findings = personal_data.find_personal_data(read_table(spark, sf_dir, "documents"))
    return _span_report(findings, personal_data.BASE_KINDS)


def secret_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's secret spans and its assignment, access key and hex string counts."""
    findings = secret_scan.find_secrets(read_table(spark, sf_dir, "documents"))
    return _span_report(findings, secret_scan.BASE_KINDS)


def shard_assignment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign documents to 40 shards of nearly equal byte size, co-locating identical texts.

    Null text is treated as empty. ``grown_shard`` is null because adding a shard moves every
    size-based boundary.
    """
    docs = read_table(spark, sf_dir, "documents")
    checksummed = docs.select("doc_id", "text", crc32(text_bytes()).alias("crc"))
    return assign_shards(checksummed, SHARDS, group=text_or_empty()).selectExpr(
        "doc_id",
        "size",
        "crc text_crc32",
        "'bytes' law",
        "shard",
        "slot",
        "int(NULL) grown_shard",
    )


def pseudo_likelihood_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document with a masked language model trained on the whole corpus."""
    docs = read_table(spark, sf_dir, "documents")
    scored = with_pseudo_likelihood(docs, train_language_model(docs))
    return scored.select("doc_id", "n_tokens", "log_likelihood", "pseudo_perplexity")


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report words sampled per document, with cyclic source weights 1, 2, 3 and up to 3 epochs."""
    docs = read_table(spark, sf_dir, "documents")
    return plan_mix(docs, cyclic_weights(SOURCE_WEIGHTS), MAX_EPOCHS).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * repeats AS taken",
        "repeats",
        "source",
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document with a quality ranker, holding out a quarter of the ids from training."""
    docs, labels = (read_table(spark, sf_dir, name) for name in ("documents", "labels"))
    ranker = fit_ranker(docs, labels.filter(~_is_held_out()))
    ranked = materialize(with_strength(docs, ranker).select("doc_id", "strength"))
    return classify_by_quantile(ranked, ranker).select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted", "strength"
    )


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's metrics, failed rules, and base and current policy results."""
    docs = read_table(spark, sf_dir, "documents")
    metrics = materialize(build_quality_metrics(docs, corpus_insults(docs, sf_dir)))
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return apply_policy(metrics).select(
        "doc_id",
        *count_cols,
        (~BASE_POLICY.keeps()).alias("base_failed"),
        "kept",
        "failures",
        "policy",
    )


def repeated_passage_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the words removed per document as part of 50-word passages seen in an earlier one."""
    deduplicated = remove_repeated_passages(read_table(spark, sf_dir, "documents"))
    normalized_text = trim(regexp_replace(text_or_empty(), r"\s{2,}|[\t-\r]", " "))
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def near_duplicate_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group near duplicates into connected components at 0.8 similarity on 5-word shingles."""
    components = with_components(read_table(spark, sf_dir, "documents"))
    return components.select("doc_id", "n_shingles", "component_id")


def contamination_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's 13-gram overlap with the benchmark and the items it matches."""
    docs, benchmark = (
        read_table(spark, sf_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("items").cast("bigint").alias("n_items"),
        sha2(array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def corpus_insults(docs: DataFrame, sf_dir: str) -> tuple[str, ...]:
    """Return the abuse rule's word list, extended from any ``toxic`` labels in the directory."""
    if not has_table(docs.sparkSession, sf_dir, "labels"):
        return INSULTS
    labels = read_table(docs.sparkSession, sf_dir, "labels")
    return learn_insults(docs, labels) if "toxic" in labels.columns else INSULTS


def _is_held_out() -> Column:
    fold = crc32(col("doc_id").cast("string").cast("binary")) % 4
    return fold.eqNullSafe(2)


def _span_report(findings: DataFrame, base_kinds: Sequence[str]) -> DataFrame:
    spans = col("spans")
    return findings.select(
        "doc_id",
        *(
            size(filter_by_kind(spans, [kind])).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(listing(filter_by_kind(spans, base_kinds)), 256).alias("base_sha256"),
        listing(spans).alias("spans"),
    )
