"""Text statistics used by the quality rules. Words are delimited by ASCII whitespace."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from marketlake.llm.batches import (
    Chunks,
    count_per_segment,
    apply_text_kernel,
    to_struct_array,
)
from marketlake.llm.words import WHITE_SPACE, Words, ngram_hashes, build_word_table

COUNT_FIELDS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_capitals",
    "n_digits",
)

_WORD_TABLE = build_word_table(WHITE_SPACE, lower_case=False)
_REPEAT_WINDOW = 3

# Byte values included in each character count. 0x80 to 0xBF are UTF-8 continuation bytes.
_COUNTED_BYTES = {
    "word_chars": bytes(
        code
        for code in range(256)
        if code not in WHITE_SPACE and not 0x80 <= code < 0xC0
    ),
    "n_symbols": b"#*$%&|<>",
    "n_capitals": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "n_digits": b"0123456789",
}


def text_counts(text: Column | str) -> Column:
    """Return a struct of the counts in ``COUNT_FIELDS``, all zero for null text.

    ``word_chars`` counts code points in words. ``n_dup_lines`` counts non-blank lines that duplicate an
    earlier line. ``n_repeat_words`` counts words covered by a word trigram that occurs more than once.
    """
    return apply_text_kernel(
        _count, ", ".join(f"{name} bigint" for name in COUNT_FIELDS), text
    )


def _count(chunks: Chunks) -> Iterator[pa.Array]:
    flag_tables = {
        name: bytes(code in byte_set for code in range(256))
        for name, byte_set in _COUNTED_BYTES.items()
    }
    for texts in chunks:
        words = Words.of(texts, _WORD_TABLE)
        counts = {
            name: count_per_segment(
                np.frombuffer(words.data.translate(flags), bool), words.byte_bounds
            )
            for name, flags in flag_tables.items()
        }
        counts["n_words"] = words.counts
        counts["n_dup_lines"] = np.array(list(map(_count_duplicate_lines, texts)))
        counts["n_repeat_words"] = _count_repeated_words(words)
        yield to_struct_array(**{name: counts[name] for name in COUNT_FIELDS})


def _count_duplicate_lines(text: bytes) -> int:
    lines = list(filter(bytes.strip, text.split(b"\n")))
    return len(lines) - len(set(lines))


def _count_repeated_words(words: Words) -> np.ndarray:
    """Count the words covered by repeated n-grams in each text.

    Hashes are salted with the text index, so one sort handles the chunk without matching across texts.
    """
    starts = words.window_starts(_REPEAT_WINDOW)
    salted_hashes = ngram_hashes(words.hashes, _REPEAT_WINDOW)[starts].view(
        np.int64
    ) + words.owners(starts)
    order = np.argsort(salted_hashes)
    duplicates = np.flatnonzero(np.diff(salted_hashes[order]) == 0)
    is_covered = np.zeros(len(words.hashes), bool)
    is_covered[
        starts[order[np.append(duplicates, duplicates + 1)], None]
        + np.arange(_REPEAT_WINDOW)
    ] = True
    return count_per_segment(is_covered, words.bounds)
