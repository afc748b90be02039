"""Benchmark decontamination using a broadcast hash set of the benchmark's word windows (n-grams).

Texts are lowercased (A to Z only) and tokenized on non-alphanumeric ASCII characters. Each task
looks up its documents' window fingerprints in the set and verifies every candidate against the
actual words, so hash collisions never cause false positives. The corpus is not shuffled.
"""

import math
from collections import defaultdict
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    inline,
    lit,
    pmod,
    size,
    struct,
    when,
    xxhash64,
)

from slotlake.llm.frames import (
    unique_column_name,
    map_text_batches,
    scratch_tables,
    with_struct_fields,
)
from slotlake.llm.words import SPLIT_PUNCTUATION_LOWER, Words, find_sorted
from slotlake.session import materialize

WINDOW = 13
CONTAMINATED_PERCENT = 5
MAX_BROADCAST_BYTES = 256 * 1024 * 1024

# Python memory overhead per window, excluding its words and item ID.
_ENTRY_BYTES = 200
_PREFILTER_BITS = 22
_SCAN_FIELDS = (
    "n_words bigint, hit_words array<int>, items array<string>, clean_text binary"
)


def _prefilter_indices(fingerprints: np.ndarray) -> np.ndarray:
    return (fingerprints >> np.uint64(64 - _PREFILTER_BITS)).view(np.int64)


def _window_set(windows: pa.Table) -> tuple:
    """Build a hash-prefix prefilter, fingerprints by window length, and item IDs by phrase."""
    fingerprints = windows["fingerprint"].to_numpy().view(np.uint64)
    lengths = windows["length"].to_numpy()
    prefilter = np.zeros(1 << _PREFILTER_BITS, bool)
    prefilter[_prefilter_indices(fingerprints)] = True
    items_by_phrase = defaultdict(list)
    for phrase, item_id in zip(
        windows["phrase"].to_pylist(), windows["item"].to_pylist()
    ):
        items_by_phrase[phrase].append(item_id)
    return (
        prefilter,
        {int(n): np.unique(fingerprints[lengths == n]) for n in np.unique(lengths)},
        items_by_phrase,
    )


def _find_window_matches(window_set: tuple, words: Words):
    """Yield the start index, length and item IDs of each occurrence of a benchmark window."""
    prefilter, fingerprints_by_length, items_by_phrase = window_set
    for length, benchmark_fingerprints in fingerprints_by_length.items():
        fingerprints = words.windows(length)
        candidates = np.flatnonzero(
            prefilter[_prefilter_indices(fingerprints)] & words.fits(length)
        )
        for start in candidates[
            find_sorted(benchmark_fingerprints, fingerprints[candidates]) >= 0
        ].tolist():
            if item_ids := items_by_phrase.get(words.phrase(start, length)):
                yield start, length, item_ids


def _item_windows(window: int, texts: list[bytes]) -> dict:
    words = Words(texts, SPLIT_PUNCTUATION_LOWER)

    def extract_windows(offset: int, word_count: int) -> list[tuple]:
        length = min(window, word_count)
        fingerprints = words.windows(length).view(np.int64)
        starts = range(offset, offset + word_count - length + 1)
        return [
            (int(fingerprints[start]), length, words.phrase(start, length))
            for start in starts
        ]

    item_spans = zip(words.first.tolist(), words.counts.tolist())
    return {
        "windows": [
            extract_windows(offset, word_count) if word_count else []
            for offset, word_count in item_spans
        ]
    }


def _scan(
    windows: Broadcast,
    cut: bool,
    texts: list[bytes],
    previous_results: pa.Array | None = None,
):
    """Match ``texts`` against one window set and merge the hits with ``previous_results``."""
    words = Words(texts, SPLIT_PUNCTUATION_LOWER)
    hit_mask = np.zeros(len(words), bool)
    items_by_doc: list[set] = [set() for _ in texts]
    for start, length, item_ids in _find_window_matches(windows.value, words):
        hit_mask[start : start + length] = True
        items_by_doc[words.text_index[start]].update(item_ids)
    for doc_index, result in enumerate(
        [] if previous_results is None else previous_results.to_pylist()
    ):
        hit_mask[words.first[doc_index] :][result["hit_words"]] = True
        items_by_doc[doc_index].update(result["items"])
    hit_indices = np.flatnonzero(hit_mask)
    return {
        "n_words": words.counts,
        "hit_words": pa.ListArray.from_arrays(
            np.searchsorted(hit_indices, words.first),
            hit_indices - words.first[words.text_index[hit_indices]],
        ),
        "items": [sorted(doc_items - {None}) for doc_items in items_by_doc],
        "clean_text": words.without(texts, hit_mask) if cut else [None] * len(texts),
    }


def _broadcast_window_sets(
    benchmark: DataFrame, window: int, max_bytes: int
) -> list[Broadcast]:
    """Estimate the benchmark windows' size and broadcast them in shards that fit ``max_bytes``."""
    spark = benchmark.sparkSession
    windows_col = map_text_batches(
        partial(_item_windows, window),
        "windows array<struct<fingerprint: bigint, length: int, phrase: binary>>",
    )
    items_df = benchmark.select(
        col("item_id").cast("string").alias("item"), windows_col.alias("found")
    )
    with scratch_tables(spark) as write_scratch_table:
        windows = write_scratch_table(
            items_df.select("item", inline("found.windows")).distinct()
        )
        entry_bytes = expr(
            f"length(phrase) + coalesce(octet_length(item), 0) + {_ENTRY_BYTES}"
        )
        num_shards = math.ceil(
            (windows.agg(F.sum(entry_bytes)).first()[0] or 1) / max_bytes
        )
        shard_col = pmod(xxhash64("fingerprint", "item"), lit(num_shards))
        return [
            spark.sparkContext.broadcast(
                _window_set(windows.filter(shard_col == shard).toArrow())
            )
            for shard in range(num_shards)
        ]


def _with_scan_results(
    docs: DataFrame, name: str, window_sets: list[Broadcast], cut: bool
) -> DataFrame:
    """Scan ``docs`` once per window set, accumulating the results in the struct column ``name``."""
    previous_cols = []
    for windows in window_sets[:-1]:
        scan_col = map_text_batches(
            partial(_scan, windows, False), _SCAN_FIELDS, *previous_cols
        )
        docs = materialize(docs.withColumn(name, scan_col))
        previous_cols = [col(name)]
        windows.unpersist()
    return docs.withColumn(
        name,
        map_text_batches(
            partial(_scan, window_sets[-1], cut), _SCAN_FIELDS, *previous_cols
        ),
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    percent: int = CONTAMINATED_PERCENT,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Add the ``n_words``, ``n_hit``, ``items`` and ``contaminated`` columns to ``docs``.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Each window is ``window`` consecutive
    words of an item, or the whole item if it is shorter. A document word counts as a hit if it falls
    within a matching window. A document is contaminated if it has at least one hit and at least
    ``percent`` percent of its words are hits. ``items`` lists the matched item IDs as sorted strings.

    Null text has no words in either input. An item with a null ID produces hits but is not listed,
    and duplicate item IDs are listed once. Documents are evaluated independently, so their IDs may
    be null or duplicated. Either input may be empty. A benchmark larger than ``max_broadcast_bytes``
    takes multiple passes over the corpus and gives the same result.
    """
    name = unique_column_name(docs, "scan")
    scanned_df = _with_scan_results(
        docs,
        name,
        _broadcast_window_sets(benchmark, window, max_broadcast_bytes),
        cut=False,
    )
    n_words = col(name)["n_words"]
    n_hit = size(col(name)["hit_words"]).cast("bigint")
    result_struct = struct(
        n_words.alias("n_words"),
        n_hit.alias("n_hit"),
        col(name)["items"].alias("items"),
        ((n_hit > 0) & (100 * n_hit >= percent * n_words)).alias("contaminated"),
    )
    return with_struct_fields(scanned_df, result_struct).drop(name)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Drop the rows flagged by :func:`find_contamination` and return the rest unchanged."""
    packed_df = docs.select(struct("*").alias("row"), "text")
    labeled_df = find_contamination(packed_df, benchmark, **options)
    return labeled_df.filter("NOT contaminated").select("row.*")


def remove_contaminated_spans(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Remove every span of matched words from ``text``, keeping all rows. Null text stays null."""
    name = unique_column_name(docs, "scan")
    scanned_df = _with_scan_results(
        docs,
        name,
        _broadcast_window_sets(benchmark, window, max_broadcast_bytes),
        cut=True,
    )
    clean_text = when(col("text").isNotNull(), col(name)["clean_text"].cast("string"))
    return scanned_df.withColumn("text", clean_text).drop(name)
