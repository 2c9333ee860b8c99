"""Vectorized BPE merging for many short pieces: each step applies the lowest-ranked merge in every piece."""

from array import array
from dataclasses import dataclass

import numpy as np

from marketlake.llm.batches import offsets, pack

_NO_MERGE_RANK = np.iinfo(np.int32).max


@dataclass(frozen=True)
class PairTable:
    """BPE lookup tables: each byte's token, and the merged token (``joined``) for each of the sorted ``pairs``."""

    ranks: dict[bytes, int]
    of_bytes: np.ndarray
    pairs: np.ndarray
    joined: np.ndarray

    @classmethod
    def build(cls, ranks: dict[bytes, int]) -> "PairTable":
        """Build the table from token ranks. Any two tokens can merge if their concatenation is also a token."""
        merges = {
            ranks[token[:split]] << 32 | ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        pairs, merged_ids = zip(
            *sorted(merges.items()), (_NO_MERGE_RANK << 32, _NO_MERGE_RANK)
        )
        byte_ids = [ranks[bytes([code])] for code in range(256)]
        return cls(ranks, *map(np.array, (byte_ids, pairs, merged_ids)))

    def merge(self, pieces: list[bytes]) -> list[bytes]:
        """Encode each piece as packed 32-bit ids. A piece in the vocabulary is one id, even if no merges produce it."""
        return [
            array("i", [self.ranks[piece]]).tobytes() if piece in self.ranks else ids
            for piece, ids in zip(pieces, self._from_bytes(pieces))
        ]

    def _from_bytes(self, pieces: list[bytes]) -> np.ndarray:
        ids = self.of_bytes[np.frombuffer(b"".join(pieces), np.uint8)]
        bounds = offsets(list(map(len, pieces)))
        merge_ranks = np.empty_like(ids)
        stale = np.arange(len(ids))
        while len(stale):
            merge_ranks[stale] = self._join(
                ids[stale], ids.take(stale + 1, mode="wrap")
            )
            merge_ranks[bounds[1:] - 1] = _NO_MERGE_RANK
            best_merges = np.minimum.reduceat(
                merge_ranks << 32 | np.arange(len(ids)), bounds[:-1]
            )
            positions = best_merges[best_merges >> 32 != _NO_MERGE_RANK] & 0xFFFFFFFF
            ids[positions] = merge_ranks[positions]
            ids = np.delete(ids, positions + 1)
            merge_ranks = np.delete(merge_ranks, positions + 1)
            bounds = bounds - np.searchsorted(positions, bounds)
            positions = positions - np.arange(len(positions))
            stale = np.append(positions - 1, positions)
        return pack(ids.astype(np.int32), bounds).to_numpy(zero_copy_only=False)

    def _join(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left << 32 | right
        indices = np.searchsorted(self.pairs, pairs)
        return np.where(
            self.pairs[indices] == pairs, self.joined[indices], _NO_MERGE_RANK
        )
