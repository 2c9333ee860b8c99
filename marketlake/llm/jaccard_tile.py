"""Candidate filtering and verification for the Jaccard join, within one tile of bounded size.

The filters follow Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection" (2008).
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from marketlake.llm.batches import count_per_segment, offsets, ranges, unpack
from marketlake.llm.jaccard_plan import HUB_BLOCK
from marketlake.llm.shingles import SimilarityConfig

EDGES_SCHEMA = "key binary, other_key binary, overlap bigint"

_SUFFIX_PARTS = 16


class Tile:
    """The sets of one block, or of two blocks that are compared with each other.

    Rows have ``key``, ``size`` and ``tokens``; ``owned``, the prefix tokens to join on in this tile; ``label``,
    shared by sets that are known to be connected; and their first-pass ``block``. In the second pass,
    ``is_probe`` distinguishes the probe side from the indexed side.
    """

    def __init__(self, table: pa.Table, similarity: SimilarityConfig):
        table = table.sort_by([("size", "ascending"), ("key", "ascending")])
        self._similarity = similarity
        self._keys = table["key"].to_pylist()
        self._sizes = table["size"].to_numpy()
        self._blocks = table["block"].to_numpy()
        self._low = table["low"][0].as_py()
        self._high = table["high"][0].as_py()
        self._is_probe = (
            None if table["is_probe"].null_count else table["is_probe"].to_numpy()
        )
        labels = np.array(table["label"].to_pylist(), object)
        self._label_keys, self._labels = np.unique(labels, return_inverse=True)

        tokens, self._bounds = unpack(table["tokens"], np.int64)
        vocabulary, self._tokens = np.unique(tokens, return_inverse=True)
        self._holders = np.repeat(np.arange(len(table)), np.diff(self._bounds))
        self._cells = self._holders * len(vocabulary) + self._tokens
        self._is_marked = np.zeros(len(vocabulary), bool)
        self._owned = [
            np.searchsorted(vocabulary, np.sort(join_tokens))
            for join_tokens in table["owned"].to_numpy()
        ]

        prefix_lengths = (
            np.diff(self._bounds)
            - similarity.least_overlap(self._sizes, self._sizes)
            + 1
        )
        postings = ranges(self._bounds[:-1], prefix_lengths.clip(min=0))
        self._postings = postings[np.argsort(self._tokens[postings])]
        self._posted_tokens = self._tokens[self._postings]

    def every_link(self) -> pa.Table:
        """Return all similar pairs assigned to this tile, with their number of shared shingles."""
        edges = []
        for probe, candidates in self._candidates():
            for match, overlap in zip(*self._verify(probe, candidates)):
                edges.append((self._keys[probe], self._keys[match], overlap))
        return _to_edge_table(edges)

    def merges(self) -> pa.Table:
        """Map each merged label to its component's minimum label. Already connected sets are not compared."""
        initial_labels = self._labels.copy()
        for probe, candidates in self._candidates():
            batch_size = 1
            while len(candidates):
                connected_labels = self._labels[
                    np.append(self._verify(probe, candidates[:batch_size])[0], probe)
                ]
                self._labels[np.isin(self._labels, connected_labels)] = (
                    connected_labels.min()
                )
                candidates = candidates[batch_size:]
                batch_size = batch_size * 4
                candidates = candidates[self._labels[candidates] != self._labels[probe]]
        label_roots = sorted(
            set(zip(self._label_keys[initial_labels], self._label_keys[self._labels]))
        )
        return _to_edge_table(
            [(label, root, None) for label, root in label_roots if label != root]
        )

    def _candidates(self) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each probe with the smaller sets that pass every filter, most likely match first."""
        for probe in range(1, len(self._keys)):
            matches = self._prefix_matches(probe)
            if len(matches):
                probe_tokens = self._tokens[
                    self._bounds[probe] : self._bounds[probe + 1]
                ]
                self._is_marked[probe_tokens] = True
                yield probe, self._filter(probe, probe_tokens, matches)
                self._is_marked[probe_tokens] = False

    def _prefix_matches(self, probe: int) -> np.ndarray:
        """Locate the first match on the probe's join tokens in each eligible set that passes the length filter."""
        is_eligible = self._sizes >= self._similarity.least_partner(self._sizes[probe])
        is_eligible[probe:] = False
        is_eligible &= (self._labels != self._labels[probe]) & self._meet_here(probe)
        join_tokens = self._owned[probe] if is_eligible.any() else []
        starts, ends = (
            np.searchsorted(self._posted_tokens, join_tokens, side)
            for side in ("left", "right")
        )
        matches = self._postings[ranges(starts, ends - starts)]
        matches = matches[is_eligible[self._holders[matches]]]
        return matches[np.unique(self._holders[matches], return_index=True)[1]]

    def _meet_here(self, probe: int) -> np.ndarray:
        """Return a mask of the sets that are compared with the probe in this tile and in no other."""
        block = self._blocks[probe]
        if self._is_probe is not None:
            return (
                self._is_probe[probe]
                & ~self._is_probe
                & (np.abs(self._blocks - block) > 1)
            )
        if self._low != self._high:
            return self._blocks != block
        return (self._blocks != HUB_BLOCK) | (block != HUB_BLOCK) | (self._low == 0)

    def _filter(
        self, probe: int, probe_tokens: np.ndarray, matches: np.ndarray
    ) -> np.ndarray:
        candidates = self._holders[matches]
        positions = np.searchsorted(probe_tokens, self._tokens[matches])
        min_overlap = self._similarity.least_overlap(
            self._sizes[probe], self._sizes[candidates]
        )

        # Positional filter. A pair that shares an earlier token is handled by that token's anchor.
        keep = (
            np.minimum(
                len(probe_tokens) - positions, self._bounds[candidates + 1] - matches
            )
            >= min_overlap
        )
        keep[keep] = self._marked(self._bounds[candidates[keep]], matches[keep]) == 0
        candidates = candidates[keep]
        positions = positions[keep]
        matches = matches[keep]
        min_overlap = min_overlap[keep]

        # Suffix filter: split both suffixes at the same pivots; the shorter side bounds each part's overlap.
        probe_splits = np.arange(_SUFFIX_PARTS + 1) * len(probe_tokens) // _SUFFIX_PARTS
        pivots = np.append(probe_tokens[probe_splits[:-1]], len(self._is_marked))
        candidate_splits = np.searchsorted(
            self._cells, candidates[:, None] * len(self._is_marked) + pivots
        )
        probe_part_sizes = np.diff(np.maximum(probe_splits, positions[:, None]))
        candidate_part_sizes = np.diff(np.maximum(candidate_splits, matches[:, None]))
        slack = (
            np.minimum(probe_part_sizes, candidate_part_sizes).sum(axis=1) - min_overlap
        )
        return candidates[slack >= 0][np.argsort(-slack[slack >= 0], kind="stable")]

    def _verify(
        self, probe: int, candidates: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        overlaps = self._marked(self._bounds[candidates], self._bounds[candidates + 1])
        is_similar = overlaps >= self._similarity.least_overlap(
            self._sizes[probe], self._sizes[candidates]
        )
        return candidates[is_similar], overlaps[is_similar]

    def _marked(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Count the tokens in each range that also occur in the probe."""
        is_shared = self._is_marked[self._tokens[ranges(starts, ends - starts)]]
        return count_per_segment(is_shared, offsets(ends - starts))


def _to_edge_table(edges: list[tuple]) -> pa.Table:
    fields = [("key", pa.binary()), ("other_key", pa.binary()), ("overlap", pa.int64())]
    return pa.Table.from_struct_array(pa.array(edges, pa.struct(fields)))
