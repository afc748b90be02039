"""Compute each text's set of word shingles as a sorted array of 64-bit fingerprints."""

from functools import partial

import numpy as np
import xxhash
from pyspark.sql import Column

from slotlake.llm.frames import map_text_batches
from slotlake.llm.words import SPLIT_WHITESPACE_LOWER, Words


def shingle_set(width: int, sample_fraction: float = 1.0) -> Column:
    """Return a struct of the shingle set's ``size``, 128-bit ``digest`` and ``shingles``.

    If ``sample_fraction`` is below 1, only shingles in that fraction of the fingerprint range are
    listed. The same range is used for every text.
    """
    schema = "size bigint, digest binary, shingles array<bigint>"
    return map_text_batches(partial(_shingle_sets, width, sample_fraction), schema)


def _shingle_sets(width: int, sample_fraction: float, texts: list[bytes]) -> dict:
    words = Words(texts, SPLIT_WHITESPACE_LOWER)
    max_hash = np.uint64(min(int(sample_fraction * 2**64), 2**64 - 1))
    hash_sets = []
    for start, n_words in zip(words.first.tolist(), words.counts.tolist()):
        length = max(min(width, n_words), 1)
        hashes = np.sort(words.windows(length)[start : start + n_words - length + 1])
        hash_sets.append(
            np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])
        )
    return {
        "size": [len(hashes) for hashes in hash_sets],
        "digest": [xxhash.xxh3_128_digest(hashes.tobytes()) for hashes in hash_sets],
        "shingles": [hashes[hashes <= max_hash].view(np.int64) for hashes in hash_sets],
    }
