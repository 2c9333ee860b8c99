"""Split chunks of UTF-8 texts into words and n-grams, represented as arrays of 64-bit hashes."""

from dataclasses import dataclass

import numpy as np

from marketlake.llm.batches import offsets

WHITE_SPACE = b" \t\n\x0b\x0c\r"

_LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


def build_word_table(separators: bytes, lower_case: bool) -> bytes:
    """Build a translation table that maps separators to spaces and optionally lowercases ASCII letters."""
    table = bytes.maketrans(separators, b" " * len(separators))
    return table.lower() if lower_case else table


@dataclass(frozen=True)
class Words:
    """Words of concatenated texts. Text ``i`` spans word positions ``bounds[i]:bounds[i + 1]``."""

    data: bytes
    byte_bounds: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray

    @classmethod
    def of(cls, texts: list[bytes], table: bytes) -> "Words":
        """Split texts into words using a translation table from ``build_word_table``."""
        data = b" ".join([b"", *texts, b" " * 8]).translate(table)
        is_word_byte = np.frombuffer(data, np.uint8) != ord(" ")
        edges = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
        starts, ends = edges[::2], edges[1::2]
        byte_bounds = offsets([len(text) + 1 for text in texts]) + 1
        bounds = np.searchsorted(starts, byte_bounds)
        return cls(
            data, byte_bounds, bounds, starts, ends, _hash_slices(data, starts, ends)
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def owners(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each word position."""
        return np.searchsorted(self.bounds, positions, side="right") - 1

    def window_starts(self, length: int) -> np.ndarray:
        """Return the start positions of all ``length``-word windows that fit within a single text."""
        remaining_words = np.repeat(self.bounds[1:], self.counts) - np.arange(
            len(self.hashes)
        )
        return np.flatnonzero(remaining_words >= length)

    def phrase(self, start: int, end: int) -> list[bytes]:
        """Return the words from position ``start`` (inclusive) to ``end`` (exclusive)."""
        return self.data[self.starts[start] : self.ends[end - 1]].split()


def ngram_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash every n-gram of ``length`` words, including those that cross text boundaries."""
    n_windows = max(len(hashes) - length + 1, 0)
    combined = hashes[:n_windows].copy()
    for offset in range(1, length):
        combined *= np.uint64(0x9E3779B97F4A7C15)
        combined += hashes[offset : offset + n_windows]
    return _splitmix64_finalise(combined)


def _hash_slices(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each slice in 8-byte blocks, mixing in each block's distance from the end of the slice."""
    block_counts = (ends - starts + 7) >> 3
    bounds = offsets(block_counts)
    block_starts = np.repeat(starts - 8 * bounds[:-1], block_counts) + 8 * np.arange(
        bounds[-1]
    )
    remaining = np.repeat(ends, block_counts) - block_starts
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    values = uint64_view[block_starts] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
    return np.add.reduceat(
        _splitmix64_finalise(_splitmix64_finalise(values) + remaining.view(np.uint64)),
        bounds[:-1],
    )


def _splitmix64_finalise(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser in place."""
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(multiplier)
    values ^= values >> np.uint64(31)
    return values
