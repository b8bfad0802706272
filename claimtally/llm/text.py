"""Vectorised tokenisation and shingling of text batches on their UTF-8 bytes, without a Python loop over words."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from claimtally.llm.arrays import (
    GOLDEN_RATIO_64,
    batches,
    to_binary_array,
    get_binary_buffers,
    mix,
    counts_to_offsets,
    offsets_to_row_indices,
    places,
    run_starts,
)

# Small enough that a chunk's intermediate arrays fit in the CPU cache.
_CHUNK_BYTES = 256 * 1024
_ROW_OVERHEAD_BYTES = 8
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def iter_text_chunks(
    texts: pa.Array, chunk_bytes: int = _CHUNK_BYTES
) -> Iterator[slice]:
    """Iterate over slices of consecutive whole texts, each totalling about ``chunk_bytes`` bytes."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    return batches(counts_to_offsets(sizes + _ROW_OVERHEAD_BYTES), chunk_bytes)


def make_text_udf(
    func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Wrap a function of a text array (and optional extra arrays) in an Arrow UDF, chunking input to bound memory."""

    def apply_in_chunks(*columns: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                func(*(column[chunk] for column in columns))
                for chunk in iter_text_chunks(columns[0])
            ]
        )

    return arrow_udf(apply_in_chunks, return_type)


def to_terminated_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte buffer and offsets of the texts, with a newline appended to each."""
    return get_binary_buffers(
        pc.binary_join_element_wise(texts.cast(pa.string()).fill_null(""), "", "\n")
    )


def not_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a mask of bytes that are not ASCII whitespace (space, or tab through carriage return)."""
    return (data != ord(" ")) & ~between(data, "\t", "\r")


def alphanumeric(data: np.ndarray) -> np.ndarray:
    """Return a mask of lowercase letters, digits and non-ASCII bytes."""
    return between(data, "a", "z") | between(data, "0", "9") | (data > 127)


def between(data: np.ndarray, low: str, high: str) -> np.ndarray:
    return (data >= ord(low)) & (data <= ord(high))


@dataclass(frozen=True)
class Words:
    """The ASCII-lowercased words of a text batch. ``edges`` holds each word's start and end offset in ``data``."""

    data: np.ndarray
    edges: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(
        cls,
        texts: pa.Array,
        is_word_byte: Callable[[np.ndarray], np.ndarray] = not_whitespace,
    ) -> Words:
        data, text_offsets = to_terminated_bytes(pc.ascii_lower(texts))
        edges = np.flatnonzero(np.diff(is_word_byte(data), prepend=False))
        return cls(data, edges, np.searchsorted(edges, text_offsets) // 2)

    @property
    def starts(self) -> np.ndarray:
        return self.edges[::2]

    @property
    def lengths(self) -> np.ndarray:
        return self.edges[1::2] - self.starts

    def spelled(self, indices: np.ndarray) -> pa.Array:
        """Return the words at ``indices`` as a binary array."""
        starts = self.starts[indices]
        offsets = counts_to_offsets(self.edges[1::2][indices] - starts)
        return to_binary_array(
            self.data[starts[offsets_to_row_indices(offsets)] + places(offsets)],
            offsets,
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each whole word, computed in 8-byte blocks."""
        uint64_view = np.ndarray(
            len(self.data),
            "<u8",
            np.append(self.data, np.zeros(8, np.uint8)),
            strides=(1,),
        )

        def hash_block(start: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            return mix(
                mix(uint64_view[start] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)])
                + remaining.view(np.uint64)
            )

        starts, lengths = self.starts, self.lengths
        hashes = hash_block(starts, lengths)
        long_word_indices = np.flatnonzero(lengths > 8)
        block_offsets = counts_to_offsets((lengths[long_word_indices] - 1) // 8)
        word_indices = long_word_indices[offsets_to_row_indices(block_offsets)]
        byte_offsets = 8 * (places(block_offsets) + 1)
        np.add.at(
            hashes,
            word_indices,
            hash_block(
                starts[word_indices] + byte_offsets,
                lengths[word_indices] - byte_offsets,
            ),
        )
        return hashes


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingles of ``width`` words, as sorted 64-bit hashes and per-text offsets.

    A text with fewer than ``width`` words has one shingle, and a text without words has none.
    """
    words = Words.of(texts)
    n_words = np.diff(words.offsets)
    padded_offsets = counts_to_offsets(n_words + width)
    padded = np.zeros(padded_offsets[-1] + width, np.uint64)
    padded[
        np.arange(words.offsets[-1]) + width * offsets_to_row_indices(words.offsets)
    ] = words.hashes()
    rolling_hashes = padded[:-width].copy()
    for shift in range(1, width):
        rolling_hashes *= GOLDEN_RATIO_64
        rolling_hashes += padded[shift : shift - width]

    counts = np.maximum(n_words - width + 1, n_words > 0)
    offsets = counts_to_offsets(counts)
    shingles = mix(
        rolling_hashes[np.repeat(padded_offsets[:-1], counts) + places(offsets)]
    )
    for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
        shingles[start:end].sort()
    distinct_mask = run_starts(shingles)
    distinct_mask[offsets[:-1][counts > 0]] = True
    return shingles[distinct_mask], counts_to_offsets(distinct_mask)[offsets]
