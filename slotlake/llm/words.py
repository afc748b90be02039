"""Words and word windows of a batch of texts, as numpy arrays, for use inside tasks.

A window is known by a 64-bit fingerprint of its words. All arrays run through the whole batch;
``Words.first`` says where each text begins in them.
"""

import string
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash

# Texts are worked on in batches of about this size, which keeps the arrays in the CPU's cache.
BATCH_BYTES = 512 * 1024

_SPACE = ord(" ")
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_LONG_WORD_BYTES = 40

# The increment and the two multipliers of the SplitMix64 generator.
_GAMMA = 0x9E3779B97F4A7C15
_MIX_1 = 0xBF58476D1CE4E5B9
_MIX_2 = 0x94D049BB133111EB


def _build_split_table(separators: str, lower: bool) -> bytes:
    table = bytes(_SPACE if chr(code) in separators else code for code in range(256))
    return table.lower() if lower else table


# Ways to split a text, as byte translations that turn every separator into a space.
SPLIT_WHITESPACE = _build_split_table(string.whitespace, lower=False)
SPLIT_WHITESPACE_LOWER = _build_split_table(string.whitespace, lower=True)
SPLIT_PUNCTUATION_LOWER = _build_split_table(
    "".join(chr(code) for code in range(128) if not chr(code).isalnum()), lower=True
)


class Words:
    """The words of some UTF-8 texts."""

    def __init__(self, texts: Sequence[bytes], splitting: bytes = SPLIT_WHITESPACE):
        # The padding lets eight bytes be read at any word.
        self.data = b" ".join([b"", *texts, b" " * 8]).translate(splitting)
        self.text_starts = np.cumsum([1, *(len(text) + 1 for text in texts)])
        inside = np.frombuffer(self.data, np.uint8) != _SPACE
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        self.starts = edges[::2] + 1
        self.ends = edges[1::2] + 1
        self.first = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.first)
        self.text_index = np.repeat(np.arange(len(texts)), self.counts)
        self._windows: dict[int, np.ndarray] = {}

    def __len__(self) -> int:
        return len(self.starts)

    def windows(self, length: int) -> np.ndarray:
        """The fingerprint of the ``length`` words from each word on; see :meth:`fits`."""
        if length not in self._windows:
            self._windows[length] = (
                self._doubled(length) if length > 1 else self._single()
            )
        return self._windows[length]

    def fits(self, length: int) -> np.ndarray:
        """Whether a window of ``length`` words that starts at each word ends in the same text."""
        return np.repeat(self.first[1:] - length, self.counts) >= np.arange(len(self))

    def covered(self, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Whether each word lies in one of the ranges, whose ends are excluded."""
        reach = np.zeros(len(self), np.int64)
        np.maximum.at(reach, begins, ends)
        return np.maximum.accumulate(reach) > np.arange(len(self))

    def count_per_text(self, marked: np.ndarray) -> np.ndarray:
        return np.bincount(self.text_index[marked], minlength=len(self.counts))

    def phrase(self, start: int, length: int) -> bytes:
        """The words of one window, joined by single spaces."""
        return b" ".join(
            self.data[self.starts[start] : self.ends[start + length - 1]].split()
        )

    def runs(self, marked: np.ndarray, values: np.ndarray | None = None):
        """The first and last word of each run of marked words of one text and of equal value."""
        joined = (
            marked[1:] & marked[:-1] & (self.text_index[1:] == self.text_index[:-1])
        )
        if values is not None:
            joined &= values[1:] == values[:-1]
        opens, closes = marked.copy(), marked.copy()
        opens[1:] &= ~joined
        closes[:-1] &= ~joined
        return np.flatnonzero(opens), np.flatnonzero(closes)

    def without(self, texts: Sequence[bytes], marked: np.ndarray) -> list[bytes]:
        """The texts with each run of marked words cut out, along with what separated them."""
        pieces: list[list[bytes]] = [[] for _ in texts]
        resume = [0] * len(texts)
        for first, last in zip(*self.runs(marked)):
            index = self.text_index[first]
            offset = self.text_starts[index]
            pieces[index].append(
                texts[index][resume[index] : self.starts[first] - offset]
            )
            resume[index] = self.ends[last] - offset
        return [
            b"".join([*kept, text[at:]])
            for kept, text, at in zip(pieces, texts, resume)
        ]

    def _doubled(self, length: int) -> np.ndarray:
        halves = self.windows(half_window_length(length))
        joined = halves * np.uint64(_GAMMA)
        shift = length - half_window_length(length)
        joined[:-shift] += halves[shift:]
        return mix_bits(joined)

    def _single(self) -> np.ndarray:
        eights = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=1)
        lengths = self.ends - self.starts
        prints = mix_bits(eights[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        prints += lengths.view(np.uint64)
        longer = np.flatnonzero(lengths > 8)
        for done in range(8, _LONG_WORD_BYTES, 8):
            left = lengths[longer] - done
            piece = (
                eights[self.starts[longer] + done]
                & _LOW_BYTE_MASKS[np.minimum(left, 8)]
            )
            prints[longer] = mix_bits(prints[longer] ^ piece)
            longer = longer[left > 8]
        for word in longer:
            prints[word] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[word] : self.ends[word]]
            )
        return prints


def half_window_length(length: int) -> int:
    """The length of the two windows, overlapping by a word at most, that make up a longer one."""
    return (length + 1) // 2


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Mix the bits of unsigned 64-bit values in place; distinct values stay distinct."""
    values ^= values >> np.uint64(30)
    values *= np.uint64(_MIX_1)
    values ^= values >> np.uint64(27)
    values *= np.uint64(_MIX_2)
    values ^= values >> np.uint64(31)
    return values


def find_sorted(table: np.ndarray, values: np.ndarray) -> np.ndarray:
    """The place of each value in an ascending table, or -1."""
    if not len(table):
        return np.full(len(values), -1)
    places = np.minimum(np.searchsorted(table, values), len(table) - 1)
    return np.where(table[places] == values, places, -1)


def iter_text_batches(column: pa.Array) -> Iterator[tuple[int, list[bytes]]]:
    """Cut a binary column into batches of whole texts, each with the number of its first row."""
    first, texts, size = 0, [], 0
    for row, text in enumerate(column.to_pylist()):
        if texts and size + len(text) > BATCH_BYTES:
            yield first, texts
            first, texts, size = row, [], 0
        texts.append(text)
        size += len(text)
    yield first, texts
