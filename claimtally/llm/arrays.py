"""Task-local helpers for ragged NumPy arrays, stored as flat values plus the ``offsets`` at which rows start."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))
_CACHE_CHUNK_SIZE = 1 << 13


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 bit mixer to unsigned 64-bit values."""
    mixed = values ^ (values >> 30)
    mixed *= _MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def iter_cache_slices(length: int) -> Iterator[slice]:
    """Yield slices small enough to stay in the CPU cache across chained operations."""
    return (
        slice(start, start + _CACHE_CHUNK_SIZE)
        for start in range(0, length, _CACHE_CHUNK_SIZE)
    )


def hash_columns(columns: Sequence[np.ndarray]) -> np.ndarray:
    """Compute a 64-bit hash for each row of the given integer columns."""
    hashes = np.full(len(columns[0]), GOLDEN_RATIO_64)
    for chunk in iter_cache_slices(len(hashes)):
        chunk_hashes = hashes[chunk]
        for column in columns:
            chunk_hashes += column[chunk].astype(np.uint64)
            chunk_hashes *= _MULTIPLIERS[0]
            chunk_hashes ^= chunk_hashes >> 29
        chunk_hashes *= _MULTIPLIERS[1]
        chunk_hashes ^= chunk_hashes >> 32
    return hashes


def sort_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort indices and the sorted hashes.

    Sorting values is several times faster than argsort, so each index is packed into the low bits of its hash.
    """
    index_mask = np.uint64((1 << len(hashes).bit_length()) - 1)
    sort_keys = np.arange(len(hashes), dtype=np.uint64)
    for chunk in iter_cache_slices(len(hashes)):
        sort_keys[chunk] |= hashes[chunk] & ~index_mask
    sort_keys.sort()
    order = np.bitwise_and(sort_keys, index_mask, out=sort_keys).view(np.int64)
    hashes = hashes.take(order)
    if (hashes[1:] < hashes[:-1]).any():
        tiebreak_order = np.argsort(hashes, kind="stable")
        return order[tiebreak_order], hashes[tiebreak_order]
    return order, hashes


def _iter_radix_digits(
    columns: Sequence[np.ndarray], width: int
) -> Iterator[np.ndarray]:
    """Yield ``width``-bit digits of each row's concatenated bits, lowest first. Higher bits are not masked off."""
    digit, used_bits = np.uint64(0), 0
    for column in reversed(columns):
        remaining = column.astype(np.uint64)
        bits = int(column.max(initial=0)).bit_length()
        while used_bits + bits > width:
            yield digit | remaining << used_bits
            remaining = remaining >> (width - used_bits)
            bits = bits - (width - used_bits)
            digit, used_bits = np.uint64(0), 0
        digit = digit | remaining << used_bits
        used_bits = used_bits + bits
    yield digit


def argsort_rows(columns: Sequence[np.ndarray]) -> np.ndarray:
    """Return the indices that sort rows of non-negative integers lexicographically, using a radix sort.

    As in ``sort_hashes``, indices are packed into the low bits. Each pass sorts by as many row bits as fit above them.
    """
    index_bits = len(columns[0]).bit_length()
    order = None
    for digit in _iter_radix_digits(columns, 64 - index_bits):
        sort_keys = digit if order is None else digit.take(order)
        sort_keys <<= index_bits
        sort_keys |= np.arange(len(sort_keys), dtype=np.uint64)
        sort_keys.sort()
        sort_keys &= np.uint64((1 << index_bits) - 1)
        order = (
            sort_keys.view(np.int64)
            if order is None
            else order.take(sort_keys.view(np.int64))
        )
    return order


def find_first_occurrences(hashes: np.ndarray) -> np.ndarray:
    """Return the index of each hash's first occurrence, using a hash table instead of sorting.

    Each slot stores the first index that maps to it. Colliding hashes are rehashed and resolved recursively.
    Slots use the low bits, because hashes in the same ``assign_buckets`` bucket share their high bits.
    """
    first_indices = np.arange(len(hashes))
    has_collision = np.empty(len(hashes), bool)
    hash_table = np.full(
        1 << (3 * len(hashes) // 2).bit_length(),
        len(hashes),
        np.min_scalar_type(len(hashes)),
    )
    for chunk in iter_cache_slices(len(hashes)):
        slots = hashes[chunk].view(np.int64) & (len(hash_table) - 1)
        np.minimum.at(hash_table, slots, first_indices[chunk].astype(hash_table.dtype))
        first_indices[chunk] = hash_table.take(slots)
        has_collision[chunk] = hashes.take(first_indices[chunk]) != hashes[chunk]
    retry_indices = np.flatnonzero(has_collision)
    if len(retry_indices):
        first_indices[retry_indices] = retry_indices.take(
            find_first_occurrences(mix(hashes.take(retry_indices)))
        )
    return first_indices


def assign_buckets(hashes: np.ndarray, num_buckets: int | np.ndarray) -> np.ndarray:
    """Distribute hashes evenly across buckets. Sorted hashes produce sorted bucket IDs."""
    return (((hashes >> 32) * np.asarray(num_buckets, np.uint64)) >> 32).view(np.int64)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the end offset of the last row."""
    offsets = np.zeros(len(counts) + 1, np.int64)
    np.cumsum(counts, out=offsets[1:])
    return offsets


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def places(offsets: np.ndarray) -> np.ndarray:
    """Return the position of each value within its row."""
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], np.diff(offsets))


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def run_length_encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Run-length encode an array, returning the run values and run offsets."""
    offsets = np.flatnonzero(np.append(run_starts(values), True))
    return values.take(offsets[:-1]), offsets


def batches(offsets: np.ndarray, max_values: int) -> Iterator[slice]:
    """Yield row slices with at most ``max_values`` values in total. An oversized row gets its own batch."""
    start = 0
    while start < len(offsets) - 1:
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_values, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def get_binary_buffers(
    array: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of an Arrow string or binary array, which must not contain nulls."""
    if not len(array):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    array = array.cast(pa.large_binary())
    if isinstance(array, pa.ChunkedArray):
        array = array.combine_chunks()
    _, offsets, data = array.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(array) + 1, 8 * array.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the raw bytes of each row's values."""
    buffers = [
        None,
        pa.py_buffer(offsets * values.itemsize),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array with one list of values per row."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def records(**fields: np.ndarray | pa.Array) -> pa.Array:
    """Combine named columns into an Arrow struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))
