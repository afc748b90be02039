"""Text statistics, computed once and shared by the quality rules and the quality ranker."""

import string
from collections.abc import Sequence

import numpy as np

from slotlake.llm.words import SPLIT_PUNCTUATION_LOWER, Words, find_sorted, mix_bits

REPEAT_WINDOW = 3

MEASUREMENTS = {
    "n_words": "runs of anything but ASCII white space",
    "word_chars": "code points in words",
    "n_symbols": "characters of #*$%&|<>",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words in three-word windows that occur twice or more, the first included",
    "n_lines": "lines with a word",
    "n_letters": "letters A to Z, in either case",
    "n_capitals": "letters A to Z in upper case",
    "n_digits": "digits 0 to 9",
    "n_insults": "listed insults, in any case and between any punctuation",
    "n_distinct_insults": "different listed insults",
}

_UTF8_CONTINUATIONS = range(0x80, 0xC0)
_BYTES_COUNTED = {
    "word_chars": sorted(
        {*range(256)} - {*_UTF8_CONTINUATIONS, *string.whitespace.encode()}
    ),
    "n_symbols": list(b"#*$%&|<>"),
    "n_letters": list(string.ascii_letters.encode()),
    "n_capitals": list(string.ascii_uppercase.encode()),
    "n_digits": list(string.digits.encode()),
}


def measure_form(texts: list[bytes]) -> dict[str, np.ndarray]:
    """Return word, line and character counts per text, plus a byte histogram under ``bytes``."""
    words = Words(texts)
    histogram = np.zeros((len(texts), 256), np.int64)
    n_lines, n_distinct_lines = np.zeros((2, len(texts)), np.int64)
    for row, text in enumerate(texts):
        histogram[row] = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
        lines = [line for line in text.split(b"\n") if line and not line.isspace()]
        n_lines[row], n_distinct_lines[row] = len(lines), len(set(lines))
    return {
        "bytes": histogram,
        "n_words": words.counts,
        "n_lines": n_lines,
        "n_dup_lines": n_lines - n_distinct_lines,
        "n_repeat_words": words.count_per_text(_in_repeated_windows(words)),
        **{
            name: histogram[:, codes].sum(axis=1)
            for name, codes in _BYTES_COUNTED.items()
        },
    }


def fingerprint_words(words: Sequence[str]) -> np.ndarray:
    """Return the sorted, unique word fingerprints that :func:`measure_insults` expects."""
    return np.unique(
        Words([" ".join(words).encode()], SPLIT_PUNCTUATION_LOWER).windows(1)
    )


def measure_insults(texts: list[bytes], blocklist: np.ndarray) -> dict[str, np.ndarray]:
    """Count the total and distinct blocklisted words in each text."""
    words = Words(texts, SPLIT_PUNCTUATION_LOWER)
    index = find_sorted(blocklist, words.windows(1))
    hits = np.flatnonzero(index >= 0)
    _, first_hits = np.unique(
        words.text_index[hits] * len(blocklist) + index[hits], return_index=True
    )
    return {
        "n_insults": words.count_per_text(hits),
        "n_distinct_insults": words.count_per_text(hits[first_hits]),
    }


def _in_repeated_windows(words: Words) -> np.ndarray:
    starts = np.flatnonzero(words.fits(REPEAT_WINDOW))
    text_keys = mix_bits(np.arange(len(words.counts), dtype=np.uint64))
    keys = words.windows(REPEAT_WINDOW)[starts] ^ text_keys[words.text_index[starts]]
    order = np.argsort(keys)
    duplicates = np.flatnonzero(np.diff(keys[order]) == 0)
    repeat_starts = starts[order[np.concatenate([duplicates, duplicates + 1])]]
    return words.covered(repeat_starts, repeat_starts + REPEAT_WINDOW)
