"""Byte-level BPE encoding and decoding. Token ids match tiktoken's for the same merge ranks.

There are no special tokens. Null text is treated as empty and produces no tokens. Rows are processed
independently, without a shuffle, so null or duplicate document ids and extra columns have no effect.
"""

import base64
import heapq
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_compact, arrow_udf, coalesce

from marketlake.llm.batches import (
    CHUNK_BYTES,
    Chunks,
    to_list_array,
    offsets,
    apply_text_kernel,
    pack,
    ranges,
    chunk_rows,
    to_struct_array,
)
from marketlake.llm.memo import MemoCache
from marketlake.llm.pair_table import PairTable
from marketlake.llm.pretokenize import Splitter

_TOKENS = "ids array<int>, offsets array<int>"


@dataclass(frozen=True)
class Vocabulary:
    """A vocabulary stored as concatenated bytes. Token ``i`` has rank ``i`` and starts at ``bounds[i]``."""

    data: bytes
    bounds: np.ndarray

    @classmethod
    def read(cls, path: str) -> "Vocabulary":
        """Read a ``.tiktoken`` file, which has a base64-encoded token and its rank on each line."""
        with open(path, "rb") as file:
            entries = (line.split() for line in file if line.strip())
            tokens_by_rank = {
                int(rank): base64.b64decode(token) for token, rank in entries
            }
        if sum(len(token) == 1 for token in set(tokens_by_rank.values())) < 256:
            raise ValueError(f"{path} lacks a token for some single byte")
        tokens = [
            tokens_by_rank.get(rank, b"") for rank in range(max(tokens_by_rank) + 1)
        ]
        return cls(b"".join(tokens), offsets(list(map(len, tokens))))

    def ranks(self) -> dict[bytes, int]:
        """Return a mapping from token bytes to rank."""
        return {
            self.data[start:end]: rank
            for rank, (start, end) in enumerate(pairwise(self.bounds))
        }

    def lengths(self, ids: np.ndarray) -> np.ndarray:
        """Return the byte length of each token in ``ids``."""
        return self.bounds[ids + 1] - self.bounds[ids]

    def spell(self, ids: np.ndarray, byte_offsets: np.ndarray) -> np.ndarray:
        """Decode ids to bytes. Token ``ids[i]`` spans ``byte_offsets[i]`` up to ``byte_offsets[i + 1]``."""
        return np.frombuffer(self.data, np.uint8)[
            ranges(self.bounds[ids], np.diff(byte_offsets))
        ]


def encode_texts(
    docs: DataFrame, vocabulary: Vocabulary, decode: bool = False
) -> DataFrame:
    """Tokenize documents, returning ``doc_id``, token ``ids`` and the tokens' starting byte ``offsets``.

    With ``decode``, the same task also decodes the tokens into a binary ``decoded`` column.
    """
    splitter = Splitter.build()
    pair_table = PairTable.build(vocabulary.ranks())

    def encode(chunks: Chunks) -> Iterator[pa.Array]:
        cache = MemoCache(
            lambda piece: array(
                "i", merge_byte_pairs(piece, pair_table.ranks)
            ).tobytes()
        )
        for texts in chunks:
            ids = np.concatenate(
                [
                    _encode_chunk(subchunk, splitter, pair_table, cache)
                    for subchunk in _split_chunk(texts)
                ]
            )
            byte_offsets = offsets(vocabulary.lengths(ids))
            bounds = np.searchsorted(byte_offsets, offsets(list(map(len, texts))))
            offsets_in_doc = (
                byte_offsets[:-1]
                - np.repeat(byte_offsets[bounds[:-1]], np.diff(bounds))
            ).astype(np.int32)
            decoded = (
                {
                    "decoded": pack(
                        vocabulary.spell(ids, byte_offsets), byte_offsets[bounds]
                    )
                }
                if decode
                else {}
            )
            yield to_struct_array(
                ids=to_list_array(ids, bounds),
                offsets=to_list_array(offsets_in_doc, bounds),
                **decoded,
            )

    tokens = apply_text_kernel(
        encode, f"{_TOKENS}, decoded binary" if decode else _TOKENS, "text"
    )
    return docs.select("doc_id", tokens.alias("tokens")).select("doc_id", "tokens.*")


def decode_ids(ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode an array of token ids to bytes. Nulls decode to empty bytes; an unknown id raises an error."""

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for rows in chunk_rows(batch, pc.list_value_length(batch).to_numpy()):
                flat_ids = rows.flatten().to_numpy()
                if ((flat_ids < 0) | (flat_ids >= len(vocabulary.bounds) - 1)).any():
                    raise ValueError("a token id lies outside the vocabulary")
                byte_offsets = offsets(vocabulary.lengths(flat_ids))
                yield pack(
                    vocabulary.spell(flat_ids, byte_offsets),
                    byte_offsets[offsets(pc.list_value_length(rows))],
                )

    return arrow_udf(decode, "binary")(coalesce(array_compact(ids), F.array()))


def merge_byte_pairs(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Encode a pre-tokenized piece by repeatedly merging the lowest-ranked adjacent pair, leftmost first.

    Parts are stored in a linked list and candidate merges in a heap, so this takes O(n log n) time.
    """
    if piece in ranks:
        return [ranks[piece]]
    size, get_rank = len(piece), ranks.get
    ends = list(range(1, size + 2))
    prev_starts = list(range(-1, size))
    merge_heap = [
        (rank, pos, pos + 2)
        for pos in range(size - 1)
        if (rank := get_rank(piece[pos : pos + 2])) is not None
    ]
    heapq.heapify(merge_heap)
    while merge_heap:
        _, start, end = heapq.heappop(merge_heap)
        middle = ends[start]
        if not middle or ends[middle] != end:
            continue
        ends[start], ends[middle], prev_starts[end] = end, 0, start
        if start and (rank := get_rank(piece[prev_starts[start] : end])) is not None:
            heapq.heappush(merge_heap, (rank, prev_starts[start], end))
        if end < size and (rank := get_rank(piece[start : ends[end]])) is not None:
            heapq.heappush(merge_heap, (rank, start, ends[end]))
    return [ranks[piece[start:end]] for start, end in enumerate(ends[:size]) if end]


def _split_chunk(texts: list[bytes]) -> Chunks:
    """Yield subchunks, splitting the last text at piece boundaries. Only the last text can be oversized."""
    *pending_texts, last_text = texts
    start = 0
    while end := next(_find_word_ends(last_text, start + CHUNK_BYTES), None):
        yield [*pending_texts, last_text[start:end]]
        pending_texts, start = [], end
    yield [*pending_texts, last_text[start:]]


def _find_word_ends(text: bytes, pos: int) -> Iterator[int]:
    """Yield the offset of each space after ``pos`` that follows a visible ASCII character."""
    while (pos := text.find(b" ", pos + 1)) > 0:
        if ord("!") <= text[pos - 1] <= ord("~"):
            yield pos


def _encode_chunk(
    texts: list[bytes], splitter: Splitter, pair_table: PairTable, cache: MemoCache
) -> np.ndarray:
    """Return the concatenated token ids of all texts. Only distinct pieces are processed in Python.

    Short uncached pieces are encoded as a batch. Long ones would stall it, so they are encoded individually.
    """
    pieces = pack(
        np.frombuffer(b"".join(texts), np.uint8), splitter.piece_bounds(texts)
    ).dictionary_encode()
    distinct_pieces = pieces.dictionary.to_numpy(zero_copy_only=False)
    cache.fill(distinct_pieces, pair_table.merge)
    encoded_pieces = [cache[piece] for piece in distinct_pieces]
    ids = np.frombuffer(b"".join(encoded_pieces), np.int32)
    bounds = offsets(list(map(len, encoded_pieces))) // ids.itemsize
    piece_indices = pieces.indices.to_numpy()
    return ids[ranges(bounds[piece_indices], np.diff(bounds)[piece_indices])]
