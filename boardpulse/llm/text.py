"""Text utilities for Spark column expressions and for Arrow arrays inside tasks."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Tasks process text in chunks of this size to bound memory, since NumPy needs many bytes per character.
CHUNK_BYTES = 1 << 20


def sanitize_text(column: str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 bytes with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(column), F.lit(""))


def extract_words(text: Column, pattern: str = WORD_PATTERN) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def word_count(text: Column) -> Column:
    return F.regexp_count(text, F.lit(WORD_PATTERN)).cast("long")


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once per row.

    Spark inlines a column's expression into the lambdas that use it, where it would otherwise be
    re-evaluated for every element.
    """
    return F.transform(F.array(value), lambda bound_value: body(bound_value))[0]


def window_starts(words: Column, length: int) -> Column:
    """Return the 0-based start index of each sliding window of ``length`` words."""
    return F.when(
        F.size(words) >= length, F.sequence(F.lit(0), F.size(words) - length)
    ).otherwise(F.array())


def chunk_bounds(
    sizes: np.ndarray, target_size: int = CHUNK_BYTES
) -> Iterator[tuple[int, int]]:
    """Return ``(offset, length)`` for consecutive row chunks, each exceeding ``target_size`` by at most one row."""
    starts = np.unique((np.cumsum(sizes) - sizes) // target_size, return_index=True)[1]
    return zip(starts.tolist(), np.diff(starts, append=len(sizes)).tolist())


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], target_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into chunks with about ``target_bytes`` of ``text``."""
    for batch in batches:
        for start, length in chunk_bounds(
            pc.binary_length(batch["text"]).to_numpy(), target_bytes
        ):
            yield batch.slice(start, length)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)


def strings_to_buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of an Arrow string array and the string offsets into them."""
    offsets = np.frombuffer(
        strings.buffers()[1], np.int32, len(strings) + 1, 4 * strings.offset
    )
    return (
        np.frombuffer(strings.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def strings_from_buffers(
    data: np.ndarray, offsets: np.ndarray, data_type: pa.DataType = pa.string()
) -> pa.Array:
    """Build an Arrow string array from ``data`` and ``offsets`` without copying the data buffer."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(data_type, len(offsets) - 1, buffers)
