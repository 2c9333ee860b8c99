"""Run NumPy kernels on small chunks of texts, and convert arrays between NumPy and Arrow.

A task's memory usage scales with the chunk size or its longest text, not with the partition size.
"""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from marketlake.llm.expressions import null_to_empty

CHUNK_BYTES = 1 << 19

Chunks = Iterator[list[bytes]]


def apply_text_kernel(
    kernel: Callable[[Chunks], Iterator[pa.Array]], result_type: str, text: Column | str
) -> Column:
    """Apply a kernel to a text column as an Arrow UDF.

    The kernel receives chunks of UTF-8 texts and yields one array per chunk. Null text is treated as empty.
    """

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return kernel(chunk for batch in batches for chunk in chunk_texts(batch))

    apply.__name__ = kernel.__name__
    return arrow_udf(apply, result_type)(null_to_empty(text).cast("binary"))


def chunk_texts(texts: pa.Array) -> Chunks:
    """Group consecutive texts into chunks of about ``CHUNK_BYTES``, without splitting any text."""
    return (
        chunk.to_pylist()
        for chunk in chunk_rows(texts, pc.binary_length(texts).to_numpy())
    )


def chunk_rows(rows: pa.Array, sizes: np.ndarray) -> Iterator[pa.Array]:
    """Group consecutive rows into chunks whose ``sizes`` sum to about ``CHUNK_BYTES``."""
    chunk_starts = find_run_starts(offsets(sizes)[:-1] // CHUNK_BYTES)
    return (rows[start:end] for start, end in pairwise([*chunk_starts, len(rows)]))


def offsets(lengths) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_start)


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the ranges with the given starts and lengths."""
    bounds = offsets(lengths)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)


def count_per_segment(mask: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Count the true values of ``mask`` in each segment ``[bounds[i], bounds[i + 1])``."""
    return np.diff(np.searchsorted(np.flatnonzero(mask), bounds))


def to_struct_array(**fields) -> pa.StructArray:
    """Build an Arrow struct array from one array per field."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def to_list_array(values, bounds: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array by splitting ``values`` at the offsets in ``bounds``."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def pack(values: np.ndarray, bounds: np.ndarray) -> pa.BinaryArray:
    """Pack each segment of ``values`` into one binary value, which is much smaller to shuffle than rows."""
    offsets_buffer = pa.array(bounds * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(bounds) - 1, [None, offsets_buffer, pa.py_buffer(values)]
    )


def unpack(packed: pa.ChunkedArray | pa.Array, dtype) -> tuple[np.ndarray, np.ndarray]:
    """Invert ``pack``, returning the original values and bounds."""
    segments = packed.to_pylist()
    values = np.frombuffer(b"".join(segments), dtype)
    return values, offsets(list(map(len, segments))) // values.itemsize
