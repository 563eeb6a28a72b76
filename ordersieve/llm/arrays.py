"""Vectorised NumPy helpers for variable-length lists (ragged arrays).

The lists are concatenated into one flat array. As in an Arrow list array, `offsets` holds the
start index of each list, followed by the end index of the last one.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to offsets."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the list that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def list_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each list, or 0 for an empty list."""
    sums = np.zeros(
        len(offsets) - 1, np.int64 if values.dtype == bool else values.dtype
    )
    non_empty = np.flatnonzero(np.diff(offsets))
    sums[non_empty] = np.add.reduceat(values, offsets[non_empty], dtype=sums.dtype)
    return sums


def pad_lists(values: np.ndarray, offsets: np.ndarray, fill_value: int) -> np.ndarray:
    """Right-pad the lists into a matrix with one row per list and at least one column."""
    lengths = np.diff(offsets)
    mask = np.arange(lengths.max(initial=1)) < lengths[:, None]
    matrix = np.full(mask.shape, fill_value, values.dtype)
    matrix[mask] = values
    return matrix


def sum_by_key(
    keys: np.ndarray, weights: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct keys in ascending order and the count or total weight of each."""
    if weights is None:
        sorted_keys = np.sort(keys)
        offsets = run_offsets(sorted_keys)
        return sorted_keys[offsets[:-1]], np.diff(offsets)
    order = np.argsort(keys)
    offsets = run_offsets(keys[order])
    return keys[order[offsets[:-1]]], list_sums(weights[order], offsets)


def sort_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Stably sort signed 64-bit hashes in ascending order; return them and their original indices.

    Indices are packed into the low bits because a direct sort is several times faster than an
    argsort. A second pass reorders the few hashes that differ only in those bits.
    """
    index_mask = (1 << len(hashes).bit_length()) - 1
    order = hashes & ~index_mask | np.arange(len(hashes))
    order.sort()
    order &= index_mask
    sorted_hashes = hashes[order]
    if (sorted_hashes[1:] >= sorted_hashes[:-1]).all():
        return sorted_hashes, order
    corrected_order = np.argsort(sorted_hashes, kind="stable")
    return sorted_hashes[corrected_order], order[corrected_order]


def find(sorted_values: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Return the index of each query in the ascending `sorted_values`, or -1 if not found."""
    if not len(sorted_values):
        return np.full(len(queries), -1)
    indices = np.searchsorted(sorted_values, queries).clip(max=len(sorted_values) - 1)
    return np.where(sorted_values[indices] == queries, indices, -1)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective hash, to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def batch_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield batch slices whose total size, excluding the last element, is below `limit`."""
    for start, end in pairwise(
        run_offsets(lengths_to_offsets(sizes)[:-1] // limit).tolist()
    ):
        yield slice(start, end)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def from_list_array(
    column: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and offsets of an Arrow list column, which must have no nulls."""
    list_array = (
        column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    )
    return list_array.flatten().to_numpy(), lengths_to_offsets(
        list_array.value_lengths().to_numpy()
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Pack each list into a binary value, which Spark transfers as opaque bytes."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32())
    buffers = [
        None,
        byte_offsets.buffers()[1],
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def from_binary_array(
    column: pa.Array | pa.ChunkedArray, dtype=np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and offsets of a binary or string column, which must have no nulls."""
    if not len(column):
        return np.empty(0, dtype), np.zeros(1, np.int64)
    blobs = column.cast(pa.large_binary())
    blobs = blobs.combine_chunks() if isinstance(blobs, pa.ChunkedArray) else blobs
    _, offsets_buffer, data_buffer = blobs.buffers()
    byte_offsets = np.frombuffer(
        offsets_buffer, np.int64, len(blobs) + 1, blobs.offset * 8
    )
    values = np.frombuffer(data_buffer or b"", np.uint8)[
        byte_offsets[0] : byte_offsets[-1]
    ].view(dtype)
    return values, (byte_offsets - byte_offsets[0]) // values.itemsize
