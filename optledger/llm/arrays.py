"""Zero-copy helpers for viewing and regrouping Arrow array values."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def split_ranges_by_size(sizes: np.ndarray, budget: int) -> Iterator[slice]:
    """Yield consecutive slices with a total size of at most `budget`. An oversized item gets its own slice."""
    end_offsets = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(
                np.searchsorted(
                    end_offsets,
                    end_offsets[start] - sizes[start] + budget,
                    side="right",
                )
            ),
        )
        yield slice(start, stop)
        start = stop


def split_batches_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str, budget: int
) -> Iterator[pa.RecordBatch]:
    """Split batches to at most `budget` bytes of a string or binary column. An oversized row gets its own batch."""
    for batch in batches:
        for row_slice in split_ranges_by_size(
            pc.binary_length(batch[column]).to_numpy(), budget
        ):
            yield batch[row_slice]
        # Workers are reused across tasks, and each memory pool would otherwise retain its peak allocation.
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()


def to_offsets_and_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets (each string's start, plus the final end) and the concatenated bytes of all strings."""
    texts = texts.cast(pa.binary())
    if len(texts) == 0:
        return np.zeros(1, np.int32), np.zeros(0, np.uint8)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(texts) + 1, 4 * texts.offset)
    return (
        offsets - offsets[0],
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
    )


def from_offsets_and_bytes(
    data: np.ndarray, offsets: np.ndarray, data_type: pa.DataType
) -> pa.Array:
    """Build a string or binary array from bytes and offsets. Inverse of `to_offsets_and_bytes`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(data_type, len(offsets) - 1, buffers)


def get_list_offsets(lists: pa.ListArray) -> np.ndarray:
    """Return the offsets into `lists.flatten()`: each list's start, plus the final end."""
    offsets = lists.offsets.to_numpy()
    return offsets - offsets[0]


def build_list_array(
    values: pa.Array | np.ndarray, offsets: np.ndarray
) -> pa.ListArray:
    """Build a list array by grouping the values between consecutive offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def concatenate_list_groups(lists: pa.ListArray, offsets: np.ndarray) -> pa.ListArray:
    """Concatenate each group of lists between consecutive offsets into a single list."""
    return build_list_array(lists.flatten(), get_list_offsets(lists)[offsets])
