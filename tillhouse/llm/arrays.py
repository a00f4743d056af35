"""Arrow and NumPy helpers for code that runs on executors."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20


def slice_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield slices of consecutive items whose sizes sum to at most ``max_size``. A larger item gets its own slice."""
    ends = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(ends):
        stop = max(
            start + 1,
            int(
                np.searchsorted(
                    ends, ends[start] - sizes[start] + max_size, side="right"
                )
            ),
        )
        yield slice(start, stop)
        start = stop


def byte_sizes(values: pa.Array) -> np.ndarray:
    return pc.binary_length(values).fill_null(0).to_numpy()


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches by the byte size of ``column``, so that working memory is independent of Spark's batch size."""
    for batch in batches:
        for row_slice in slice_by_size(byte_sizes(batch[column]), max_bytes):
            yield batch[row_slice]


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and value offsets of a string or binary array. Nulls are treated as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy binary array from ``data``, split at ``offsets`` (in elements, not bytes)."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def sizes_to_offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def to_matrix(vectors: pa.Array, dtype: type = np.float64) -> np.ndarray:
    """Convert a non-empty array of equal-length lists to a matrix with one row per list."""
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(dtype)
    return values.reshape(len(vectors), len(values) // len(vectors))


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def runs(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Yield one batch per group from a partition sorted by integer ``keys``. The caller must bound the group size."""
    buffered: list[pa.RecordBatch] = []
    last_key = None
    for batch in filter(len, batches):
        key_values = np.column_stack([batch[key].to_numpy() for key in keys])
        lagged_keys = np.vstack(
            [key_values[:1] if last_key is None else last_key, key_values[:-1]]
        )
        start, last_key = 0, key_values[-1:]
        for stop in np.flatnonzero((key_values != lagged_keys).any(axis=1)).tolist():
            yield (
                pa.concat_batches([*buffered, batch[start:stop]])
                if buffered
                else batch[start:stop]
            )
            start, buffered = stop, []
        buffered.append(batch[start:])
    if buffered:
        yield pa.concat_batches(buffered)
