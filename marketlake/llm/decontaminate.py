"""Detect benchmark contamination in training documents by winnowing.

Texts are lower-cased (A-Z), and a word is a run of ASCII letters, digits and non-ASCII characters. A
*window* is a fixed number of consecutive words of a benchmark item, or the whole item if it is shorter.

A window's fingerprint is the minimum hash of its k-grams (Schleimer et al., "Winnowing", 2003).
Adjacent windows usually share it, so a text has few fingerprints, and equal windows always have the
same one, so no shared window is missed. Documents and items are joined on fingerprints. Each match is
then expanded to the windows that selected the fingerprint, and those are compared word for word.

A benchmark may be of any size. Only a fixed-size bitmap is broadcast, which lets tasks filter out nearly
all fingerprints that cannot join. A saturated bitmap slows the job down but does not affect the results.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    bit_or,
    call_function,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    flatten,
    inline,
    lit,
    pmod,
    sequence,
    shiftright,
    size,
    sort_array,
    split,
    struct,
)

from marketlake.llm.batches import (
    Chunks,
    apply_text_kernel,
    find_run_starts,
    to_struct_array,
)
from marketlake.llm.expressions import merge_spans, row_key, span, text_key
from marketlake.llm.words import Words, ngram_hashes, build_word_table
from marketlake.operators.joins import join_lookup
from marketlake.scratch import staged, stored

_WORD_TABLE = build_word_table(
    bytes(code for code in range(128) if not chr(code).isalnum()), lower_case=True
)
_SCAN_SCHEMA = "n_words bigint, marks array<struct<fingerprint bigint, length int, start int, words string>>"
_FINGERPRINT_FIELDS = [
    ("fingerprint", pa.int64()),
    ("length", pa.int32()),
    ("start", pa.int32()),
    ("words", pa.string()),
]


@dataclass(frozen=True)
class WinnowingConfig:
    """Window length in words and bitmap size as a power of two. The default 16 MB suits 10 million item words."""

    window: int = 10
    bitmap_bits: int = 27


def find_contamination(
    docs: DataFrame, items: DataFrame, config: WinnowingConfig = WinnowingConfig()
) -> DataFrame:
    """Find the overlap of each document (``doc_id``, ``text``) with the benchmark items (``item_id``, ``text``).

    Returns one row per row of ``docs``, including null and duplicate ids: ``doc_id``, ``n_words``, the
    ``spans`` of word positions inside a matching window, their total length ``n_hit``, and the distinct
    ``item_ids``. A null text has no words. An item with a null id contributes spans but is not listed.
    """
    scanned, hits = _scan_and_match(docs, items, config)
    spans = coalesce("spans", array())
    item_ids = coalesce("item_ids", array())
    n_hit = aggregate(
        spans, lit(0).cast("bigint"), lambda acc, hit: acc + hit["end"] - hit["start"]
    )
    return join_lookup(scanned.drop("marks"), hits, ["key"], "left").select(
        "doc_id",
        "n_words",
        spans.alias("spans"),
        n_hit.alias("n_hit"),
        item_ids.alias("item_ids"),
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, config: WinnowingConfig = WinnowingConfig()
) -> DataFrame:
    """Drop rows that contain a window of any benchmark item. All columns and rows with null text are kept."""
    scanned, hits = _scan_and_match(docs, items, config)
    candidates = scanned.filter(size("marks") > 0).select("doc_id", "key")
    contaminated = stored(
        join_lookup(candidates, hits, ["key"], "left_semi").select(
            row_key("key").alias("row_key")
        )
    )
    keyed_docs = docs.select(
        row_key(text_key("text")).alias("row_key"), struct("*").alias("row")
    )
    return keyed_docs.join(contaminated, "row_key", "left_anti").select("row.*")


def _scan_and_match(
    docs: DataFrame, items: DataFrame, config: WinnowingConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the scanned documents, and the ``spans`` and ``item_ids`` of each distinct contaminated text."""
    scanned_items = items.select(
        "item_id", _fingerprint_items(config.window).alias("scan")
    )
    with staged(
        scanned_items.select("item_id", inline("scan.marks"))
    ) as item_fingerprints:
        lengths = [
            row.length
            for row in item_fingerprints.select("length").distinct().collect()
        ]
        bitmap = docs.sparkSession.sparkContext.broadcast(
            _build_bitmap(item_fingerprints, config.bitmap_bits)
        )
        scan = _fingerprint_documents(lengths, bitmap).alias("scan")
        keyed_docs = docs.select("doc_id", text_key("text").alias("key"), scan)
        scanned = stored(keyed_docs.select("doc_id", "key", "scan.*"))

        doc_fingerprints = (
            scanned.filter(size("marks") > 0)
            .dropDuplicates(["key"])
            .select("key", inline("marks"))
        )
        item_keys = item_fingerprints.select("fingerprint", "length").distinct()
        joined = join_lookup(
            doc_fingerprints, item_keys, item_keys.columns, "left_semi"
        )
        windows = (
            _expand_to_windows(joined, "key")
            .groupBy("key", "window")
            .agg(collect_list("span").alias("spans"))
        )
        item_windows = (
            _expand_to_windows(item_fingerprints, "item_id")
            .select("window", "item_id")
            .distinct()
        )
        return scanned, stored(_aggregate_matches(windows, item_windows))


def _expand_to_windows(fingerprints: DataFrame, id_col: str) -> DataFrame:
    """Explode each fingerprint into one row per ``window`` that selected it, with the window's ``span``."""
    words, length = col("words"), col("length")
    tokenized = fingerprints.withColumn("words", split(words, " "))
    exploded = tokenized.withColumn(
        "shift", explode(sequence(lit(0), size(words) - length))
    )
    start = col("start") + col("shift")
    window = array_join(F.slice(words, col("shift") + 1, length), " ")
    return exploded.select(
        id_col, window.alias("window"), span(start, start + length).alias("span")
    )


def _aggregate_matches(windows: DataFrame, item_windows: DataFrame) -> DataFrame:
    """Aggregate each text's spans and item ids separately, so repeated windows do not fan out across items."""
    matched = join_lookup(
        windows, item_windows.select("window").distinct(), ["window"], "left_semi"
    )
    spans = matched.groupBy("key").agg(flatten(collect_list("spans")).alias("spans"))
    matched_items = join_lookup(windows.drop("spans"), item_windows, ["window"])
    item_ids = matched_items.groupBy("key").agg(
        sort_array(collect_set("item_id")).alias("item_ids")
    )
    return spans.join(item_ids, "key").withColumn("spans", merge_spans("spans"))


def _build_bitmap(fingerprints: DataFrame, bits: int) -> np.ndarray:
    """Build a bitmap indexed by the low ``bits`` of each fingerprint, collected as one 64-bit mask per row."""
    mask_index = shiftright(pmod("fingerprint", lit(1 << bits)), 6).alias("place")
    mask = call_function(
        "shiftleft", lit(1).cast("bigint"), pmod("fingerprint", lit(64)).cast("int")
    )
    masks = fingerprints.groupBy(mask_index).agg(bit_or(mask).alias("flags")).toArrow()
    bitmap = np.zeros(1 << bits - 6, np.int64)
    bitmap[masks["place"].to_numpy()] = masks["flags"].to_numpy()
    return bitmap


def _fingerprint_items(window_length: int) -> Column:
    def winnow_items(chunks: Chunks) -> Iterator[pa.Array]:
        for texts in chunks:
            words = Words.of(texts, _WORD_TABLE)
            window_lengths = np.minimum(words.counts, window_length)
            by_length = {}
            for length in set(window_lengths.tolist()) - {0}:
                winnowed = winnow(words, length)
                by_length[length] = winnowed[
                    window_lengths[words.owners(winnowed[:, 1])] == length
                ]
            yield _build_scan_result(words, by_length)

    return apply_text_kernel(winnow_items, _SCAN_SCHEMA, "text")


def _fingerprint_documents(window_lengths: list[int], bitmap: Broadcast) -> Column:
    def winnow_documents(chunks: Chunks) -> Iterator[pa.Array]:
        masks = bitmap.value
        for texts in chunks:
            words = Words.of(texts, _WORD_TABLE)
            by_length = {}
            for length in window_lengths:
                winnowed = winnow(words, length)
                by_length[length] = winnowed[
                    masks[(winnowed[:, 0] >> 6) % len(masks)] >> (winnowed[:, 0] & 63)
                    & 1
                    == 1
                ]
            yield _build_scan_result(words, by_length)

    return apply_text_kernel(winnow_documents, _SCAN_SCHEMA, "text")


def winnow(words: Words, length: int) -> np.ndarray:
    """Return one row per fingerprint: its hash, and the start and end of the windows that selected it."""
    k = length // 2 + 1
    kgram_hashes = ngram_hashes(words.hashes, k).view(np.int64)
    starts = words.window_starts(length)
    if not len(starts):
        return np.empty((0, 3), np.int64)
    selected = (
        starts
        + np.lib.stride_tricks.sliding_window_view(kgram_hashes, length - k + 1).argmin(
            axis=1
        )[starts]
    )
    run_starts = find_run_starts(selected)
    run_ends = np.append(run_starts[1:], len(starts)) - 1
    return np.column_stack(
        [
            kgram_hashes[selected[run_starts]],
            starts[run_starts],
            starts[run_ends] + length,
        ]
    )


def _build_scan_result(
    words: Words, fingerprints_by_length: dict[int, np.ndarray]
) -> pa.Array:
    by_text = [[] for _ in words.counts]
    for length, winnowed in fingerprints_by_length.items():
        for text_index, (fingerprint, start, end) in zip(
            words.owners(winnowed[:, 1]), winnowed.tolist()
        ):
            phrase = b" ".join(words.phrase(start, end)).decode(
                errors="backslashreplace"
            )
            by_text[text_index].append(
                (fingerprint, length, start - words.bounds[text_index], phrase)
            )
    return to_struct_array(
        n_words=words.counts,
        marks=pa.array(by_text, pa.list_(pa.struct(_FINGERPRINT_FIELDS))),
    )
