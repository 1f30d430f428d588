"""Array utilities shared by the kernels. Offsets follow Arrow's layout: item i spans ``offsets[i]:offsets[i + 1]``."""

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the offsets of consecutive items with the given lengths."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def owners(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the parent item for each flattened position."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    np.not_equal(values[1:], values[:-1], out=is_boundary[1:-1])
    return np.flatnonzero(is_boundary)


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order. For integers this is much faster than ``np.unique``."""
    sorted_values = np.sort(values)
    return sorted_values[run_offsets(sorted_values)[:-1]]


def splitmix64_hash(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finalizer."""
    hashes = values ^ (values >> 30)
    hashes *= 0xBF58476D1CE4E5B9
    hashes ^= hashes >> 27
    hashes *= 0x94D049BB133111EB
    hashes ^= hashes >> 31
    return hashes


def bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and value offsets of a string or binary array without nulls."""
    if len(values) == 0:
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array with one value per slice of ``values``, without copying the data."""
    offsets_buffer = pa.array(offsets * values.itemsize).cast(pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, pa.py_buffer(values)]
    )


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build a list array with one list per slice of ``values``."""
    return pa.ListArray.from_arrays(pa.array(offsets).cast(pa.int32()), values)


def struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build a struct array from named arrays of equal length."""
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))


def unpack_binary_array(
    column: pa.ChunkedArray, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of a column packed by ``binary_array``."""
    data, offsets = bytes_and_offsets(column.combine_chunks())
    return data.view(dtype), offsets // np.dtype(dtype).itemsize


def union_components(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> None:
    """Add edges to a union-find forest in place. ``roots`` maps each node to the smallest node in its component."""
    while (is_disjoint := roots[src] != roots[dst]).any():
        src = roots[src[is_disjoint]]
        dst = roots[dst[is_disjoint]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents
