"""Deduplicate passages across documents by doubling the window length at each level.

A long window can only repeat where the shorter windows inside it do. The search therefore starts
with short windows and doubles their length only where they repeat: 13, 25 and then 50 words by
default. It stops when no candidates remain or the full length is reached; longer duplicates are
covered by overlapping full-length windows.

Below the full length, a candidate is tested using only its minimizer, the sub-window with the
lowest fingerprint. Identical candidates have the same minimizer, so no duplicate is missed.
Adjacent ones usually do too, so the first level shuffles about one row per twenty words.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    inline,
    lit,
    sha2,
    struct,
    unhex,
    when,
    xxhash64,
)

from slotlake.llm.frames import (
    Store,
    unique_column_name,
    map_text_batches,
    scratch_tables,
    text_bytes,
    with_struct_fields,
)
from slotlake.llm.words import Words, half_window_length
from slotlake.session import materialize

WINDOW = 50

# Much shorter windows repeat throughout ordinary prose and would not prune any candidates.
SHORTEST_LEVEL = 8

# Ids are not necessarily unique, so rows are keyed by id and text hash.
_ROW_KEY = ["doc_id", "text_hash"]

_MAX_WORD_INDEX = 2**31 - 1


def level_lengths(window: int) -> list[int]:
    """Return each level's window length: twice the previous length, or one word less than that."""
    half_length = half_window_length(window)
    return (
        [*level_lengths(half_length), window]
        if half_length >= SHORTEST_LEVEL
        else [window]
    )


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Remove duplicate passages from ``text``, adding ``n_removed`` and the original ``n_words``.

    A word is removed if it lies in ``window`` consecutive words that also occur in a document with
    a smaller id. Matching uses the original input, and repeats within one document are kept. Words
    are split on ASCII whitespace and compared without normalization using 96-bit fingerprints.
    The remaining text keeps its formatting.

    Null text stays null and has no words; text shorter than the window is unchanged. Rows with the
    same id are not deduplicated against each other, and rows with a null id are excluded from
    matching. Each input row is returned exactly once, and empty input returns no rows.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    text_hash = xxhash64(text_bytes()).alias("text_hash")
    texts = docs.select("doc_id", text_hash, "text").filter(col("doc_id").isNotNull())
    key_col, runs_col, result_col = (
        unique_column_name(docs, name) for name in ("row", "runs", "cut")
    )

    with scratch_tables(docs.sparkSession) as store:
        exact_duplicates = store(_find_exact_duplicates(texts, store))
        full_range = array(
            struct(lit(0).alias("first"), lit(_MAX_WORD_INDEX).alias("last"))
        )
        removals = _find_repeated_windows(
            texts, exact_duplicates, window, store
        ).unionByName(exact_duplicates.withColumn("runs", full_range))
        removals = materialize(
            removals.select(
                struct(*_ROW_KEY).alias(key_col), col("runs").alias(runs_col)
            )
        )

    schema = "text binary, n_words bigint, n_removed bigint"
    deduplicated = (
        docs.withColumn(key_col, struct("doc_id", text_hash))
        .join(removals, key_col, "left")
        .withColumn(
            result_col, map_text_batches(partial(_cut, window), schema, col(runs_col))
        )
    )
    text = when(col("text").isNotNull(), col(result_col)["text"].cast("string"))
    return with_struct_fields(
        deduplicated, col(result_col).withField("text", text)
    ).drop(key_col, runs_col, result_col)


def _find_exact_duplicates(texts: DataFrame, store: Store) -> DataFrame:
    """Find rows whose full text also occurs under a smaller id; these need no window search."""
    digests = store(
        texts.select(*_ROW_KEY, unhex(sha2(text_bytes(), 256)).alias("digest"))
    )
    digest_stats = digests.groupBy("digest").agg(
        F.min("doc_id").alias("owner"), count("*").alias("rows")
    )
    duplicate_digests = store(digest_stats.filter("rows > 1"))
    return (
        digests.join(duplicate_digests, "digest")
        .filter("doc_id > owner")
        .select(*_ROW_KEY)
        .distinct()
    )


def _find_repeated_windows(
    texts: DataFrame, exact_duplicates: DataFrame, window: int, store: Store
) -> DataFrame:
    """Find rows sharing windows with a smaller id; ``runs`` holds the ranges of window starts."""
    first_length, *lengths = level_lengths(window)
    candidates = _level(texts, first_length, window, store).join(
        exact_duplicates, _ROW_KEY, "left_anti"
    )
    for length in lengths:
        texts = store(texts.drop("runs").join(candidates, _ROW_KEY))
        if texts.isEmpty():
            break
        candidates = _level(texts, length, window, store)
    return candidates


def _level(texts: DataFrame, length: int, window: int, store: Store) -> DataFrame:
    """Keep the candidates whose minimizer of ``length`` words occurs in another text."""
    minimizers = map_text_batches(
        partial(_select_minimizers, length, window),
        "probes array<struct<key: bigint, check: int, first: int, last: int>>",
        *([col("runs")] if "runs" in texts.columns else []),
    )
    is_final_level = length == window
    id_col = "doc_id" if is_final_level else "text_hash"
    with scratch_tables(texts.sparkSession) as store_for_level:
        probes = store_for_level(
            texts.select(*_ROW_KEY, minimizers.alias("found")).select(
                *_ROW_KEY, inline("found.probes")
            )
        )
        # Materializing this side gives it its own shuffle, which lets Spark split skewed join keys.
        duplicate_keys = store_for_level(
            probes.groupBy("key", "check")
            .agg(F.min(id_col).alias("lowest"), F.max(id_col).alias("highest"))
            .filter("lowest < highest")
            .drop("highest")
        )
        matches = probes.join(duplicate_keys, ["key", "check"])
        if is_final_level:
            matches = matches.filter("doc_id > lowest")
        runs = collect_list(struct("first", "last")).alias("runs")
        return store(matches.groupBy(*_ROW_KEY).agg(runs))


def _candidate_mask(words: Words, window: int, runs: pa.Array | None) -> np.ndarray:
    """Return a mask of the words that start a full window, restricted to ``runs`` if given."""
    if runs is None:
        return words.fits(window)
    flat_runs = runs.flatten()
    text_index = np.repeat(
        np.arange(len(runs)), runs.value_lengths().fill_null(0).to_numpy()
    )
    starts = words.first[text_index] + flat_runs.field("first").to_numpy()
    ends = np.minimum(
        words.first[text_index] + flat_runs.field("last").to_numpy() + 1,
        words.first[text_index + 1],
    )
    return words.fits(window) & words.covered(
        starts[starts < ends], ends[starts < ends]
    )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    minima, current_width = values.copy(), 1
    while current_width < width:
        step = min(current_width, width - current_width)
        minima[:-step] = np.minimum(minima[:-step], minima[step:])
        current_width += step
    return minima


def _select_minimizers(
    length: int, window: int, texts: list[bytes], runs: pa.Array | None = None
) -> dict:
    """Return one probe per run of candidates that share a minimizer of ``length`` words."""
    words = Words(texts)
    minimizers = _sliding_minimum(words.windows(length), window - length + 1)
    first, last = words.runs(_candidate_mask(words, window, runs), minimizers)
    # Only the final level removes words, so only it needs 32 extra bits against hash collisions.
    check_hash = (
        words.windows(half_window_length(length))[first]
        if length == window
        else np.zeros(len(first))
    )
    offset = words.first[words.text_index[first]]
    columns = [
        minimizers[first].view(np.int64),
        check_hash.astype(np.int32),
        first - offset,
        last - offset,
    ]
    probes = pa.StructArray.from_arrays(columns, ["key", "check", "first", "last"])
    return {
        "probes": pa.ListArray.from_arrays(np.searchsorted(first, words.first), probes)
    }


def _cut(window: int, texts: list[bytes], runs: pa.Array) -> dict:
    words = Words(texts)
    starts = np.flatnonzero(_candidate_mask(words, window, runs))
    removal_mask = words.covered(starts, starts + window)
    return {
        "text": words.without(texts, removal_mask),
        "n_words": words.counts,
        "n_removed": words.count_per_text(removal_mask),
    }
