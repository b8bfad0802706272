"""Parity sketches that use a few bits per shingle to prune candidate pairs before joining their full sets.

Every shingle flips one bit, and shared shingles flip the same bits in both sketches. The Hamming distance between
two sketches is therefore a lower bound on the size of the sets' symmetric difference.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

_BITS_PER_SHINGLE = 4


def folded_sketches(sets: pa.Array) -> pa.Array:
    """Return the parity sketch of each set of hashes. Bit widths are powers of two to allow further XOR folding."""

    def build_sketch(hashes: np.ndarray) -> bytes:
        n_bits = 1 << max(_BITS_PER_SHINGLE * len(hashes), 63).bit_length()
        return np.packbits(
            np.bincount(hashes & (n_bits - 1), minlength=n_bits) & 1
        ).tobytes()

    return pa.array(
        [build_sketch(np.frombuffer(value, np.int64)) for value in sets.to_pylist()],
        pa.binary(),
    )


def hamming_distances(left: pa.Array, right: pa.Array) -> pa.Array:
    """Return the Hamming distance of each pair of sketches, after XOR-folding the wider one to the narrower width."""

    def compute_distance(a: bytes, b: bytes) -> int:
        chunks = np.frombuffer(a + b, np.uint64).reshape(-1, min(len(a), len(b)) // 8)
        return int(np.bitwise_count(np.bitwise_xor.reduce(chunks)).sum())

    return pa.array(
        map(compute_distance, left.to_pylist(), right.to_pylist()), pa.int64()
    )
