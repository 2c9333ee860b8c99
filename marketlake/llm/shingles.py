"""Build the shingle set of each distinct text, sorted by ascending document frequency.

A shingle's document frequency is the number of distinct texts in the corpus that contain it:

1. Texts are hash-partitioned into blocks of a few megabytes, with map-side deduplication before the shuffle.
2. Each block pre-aggregates its shingle counts and emits one packed row per bucket. Even a shingle that
   occurs in every document therefore adds only one entry per block to its bucket.
3. Each bucket sums the partial counts and returns only the shingles that occur in two or more texts.
4. Each block sorts its sets. Shingles unique to one text sort first and can never match, so only their
   count is kept.

Counting uses a truncated shingle hash. A collision can only overestimate a shingle's frequency, which
adds a little work but never affects correctness.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set, lit, pmod, transform, xxhash64

from marketlake.llm.batches import (
    chunk_texts,
    count_per_segment,
    to_list_array,
    offsets,
    pack,
    find_run_starts,
    unpack,
)
from marketlake.llm.expressions import null_to_empty, text_key
from marketlake.llm.words import WHITE_SPACE, Words, ngram_hashes, build_word_table

BLOCK_BYTES = 4 << 20

_BLOCKS_PER_BUCKET = 2
_WORD_TABLE = build_word_table(WHITE_SPACE, lower_case=True)
_MESSAGES_SCHEMA = "block bigint, bucket bigint, tails binary, counts binary"
_SETS_SCHEMA = (
    "key binary, size bigint, tokens binary, prefix array<bigint>, indexed bigint"
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Two texts match if the Jaccard similarity of their ``words``-word shingles is at least ``threshold``.

    Bounds use integer arithmetic, so a pair exactly at the threshold matches.
    """

    words: int = 5
    threshold: Fraction = Fraction(80, 100)

    def __post_init__(self):
        object.__setattr__(
            self, "threshold", Fraction(self.threshold).limit_denominator(10**6)
        )
        if self.words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "shingles need a word or more, and the threshold must lie in (0, 1]"
            )

    def least_partner(self, size):
        """Return the minimum overlap between a set of this size and any set that matches it."""
        return -(-size * self.threshold.numerator // self.threshold.denominator)

    def least_overlap(self, size, other_size):
        """Return the minimum overlap required for sets of these two sizes to match."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return -(-(size + other_size) * numerator // (numerator + denominator))


def build_ordered_sets(
    docs: DataFrame, similarity: SimilarityConfig, total_bytes: int
) -> DataFrame:
    """Return one shingle set per distinct ``text``. ``total_bytes``, the texts' size, only affects partitioning.

    ``key`` identifies the text and ``size`` is its set size. ``tokens`` packs its shared shingles as
    ascending 64-bit integers, rarest first, and is empty if there are too few for any match. For prefix
    filtering, every matching pair has a token in common between the ``prefix`` of the larger set and
    the first ``indexed`` tokens of the smaller.
    """
    n_blocks = max(
        math.ceil(total_bytes / BLOCK_BYTES),
        docs.sparkSession.sparkContext.defaultParallelism,
    )
    n_slots = np.uint64(math.ceil(n_blocks / _BLOCKS_PER_BUCKET) << 32)

    def count_slots(block: pa.Table) -> pa.Table:
        return _count_block_slots(block, similarity, n_slots)

    def sort_tokens(block: pa.Table, answers: pa.Table) -> pa.Table:
        return _sort_tokens_by_frequency(block, answers, similarity, n_slots)

    text = null_to_empty("text")
    block_texts = docs.select(
        pmod(xxhash64(text), lit(n_blocks)).alias("block"), text.alias("text")
    )
    blocks = block_texts.groupBy("block").agg(collect_set("text").alias("texts"))
    partial_counts = blocks.groupBy("block").applyInArrow(count_slots, _MESSAGES_SCHEMA)
    frequencies = partial_counts.groupBy("bucket").applyInArrow(
        _aggregate_slot_counts, _MESSAGES_SCHEMA
    )
    keyed_blocks = blocks.withColumn("keys", transform("texts", text_key))
    return (
        keyed_blocks.groupBy("block")
        .cogroup(frequencies.groupBy("block"))
        .applyInArrow(sort_tokens, _SETS_SCHEMA)
    )


def _iter_shingle_sets(block: pa.Table, length: int) -> Iterator[np.ndarray]:
    for texts in chunk_texts(block["texts"][0].values.cast(pa.large_binary())):
        words = Words.of(texts, _WORD_TABLE)
        shingles = ngram_hashes(words.hashes, length)
        for start, end in pairwise(words.bounds.tolist()):
            if end - start < length:
                yield ngram_hashes(words.hashes[start:end], max(end - start, 1))
            else:
                sorted_shingles = np.sort(shingles[start : end - length + 1])
                yield sorted_shingles[find_run_starts(sorted_shingles)]


def _count_block_slots(
    block: pa.Table, similarity: SimilarityConfig, n_slots: np.uint64
) -> pa.Table:
    """Count a block's shingles per hash slot (bucket id, then a 32-bit tail, so slots widen as data grows)."""
    slots = np.sort(
        np.concatenate(list(_iter_shingle_sets(block, similarity.words))) % n_slots
    ).view(np.int64)
    slot_starts = find_run_starts(slots)
    counts = np.diff(slot_starts, append=len(slots)).clip(max=np.iinfo(np.uint16).max)
    buckets = slots[slot_starts] >> 32
    bucket_starts = find_run_starts(buckets)
    bounds = np.append(bucket_starts, len(buckets))
    return pa.table(
        {
            "block": np.full(len(bucket_starts), block["block"][0].as_py()),
            "bucket": buckets[bucket_starts],
            "tails": pack(slots[slot_starts].astype(np.uint32), bounds),
            "counts": pack(counts.astype(np.uint16), bounds),
        }
    )


def _aggregate_slot_counts(tallies: pa.Table) -> pa.Table:
    """Sum the partial counts and return each block's shared slots, with totals log-scaled from 4 to 127."""
    tails, bounds = unpack(tallies["tails"], np.uint32)
    slot_indices = np.unique(tails, return_inverse=True)[1]
    totals = np.bincount(slot_indices, unpack(tallies["counts"], np.uint16)[0])[
        slot_indices
    ]
    is_shared = totals > 1
    log_frequencies = (
        np.rint(4 * np.log2(totals[is_shared])).clip(max=127).astype(np.uint8)
    )
    n_shared = count_per_segment(is_shared, bounds)
    packed = {
        "tails": pack(tails[is_shared], offsets(n_shared)),
        "counts": pack(log_frequencies, offsets(n_shared)),
    }
    return pa.table(
        {"block": tallies["block"], "bucket": tallies["bucket"], **packed}
    ).filter(n_shared > 0)


def _sort_tokens_by_frequency(
    block: pa.Table, answers: pa.Table, similarity: SimilarityConfig, n_slots: np.uint64
) -> pa.Table:
    """Encode each text's shared shingles as sorted tokens: the log-scaled frequency, then 56 bits of the hash."""
    answers = answers.sort_by("bucket")
    tails, bounds = unpack(answers["tails"], np.uint32)
    bucket_bits = np.repeat(
        answers["bucket"].to_numpy().astype(np.uint64) << np.uint64(32), np.diff(bounds)
    )
    shared_slots = np.append(bucket_bits | tails, n_slots)
    frequency_bits = unpack(answers["counts"], np.uint8)[0].astype(
        np.uint64
    ) << np.uint64(56)

    sizes, token_sets, prefixes = [], [], []
    for shingles in _iter_shingle_sets(block, similarity.words):
        slots = shingles % n_slots
        indices = np.searchsorted(shared_slots, slots)
        is_shared = shared_slots[indices] == slots
        tokens = np.sort(
            frequency_bits[indices[is_shared]] | shingles[is_shared] >> np.uint64(8)
        ).view(np.int64)
        prefix_length = max(
            len(tokens) - similarity.least_partner(len(shingles)) + 1, 0
        )
        sizes.append(len(shingles))
        token_sets.append(tokens if prefix_length else tokens[:0])
        prefixes.append(tokens[:prefix_length])

    sizes = np.array(sizes)
    token_counts = np.array(list(map(len, token_sets)))
    return pa.table(
        {
            "key": block["keys"][0].values,
            "size": sizes,
            "tokens": pack(np.concatenate(token_sets), offsets(token_counts)),
            "prefix": to_list_array(
                np.concatenate(prefixes), offsets(list(map(len, prefixes)))
            ),
            "indexed": token_counts - similarity.least_overlap(sizes, sizes) + 1,
        }
    )
