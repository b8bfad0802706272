"""Wu-Manber multi-pattern matching over words instead of characters.

At each cursor position, the last block of words in the search window is looked up in a shift table, which gives
the distance that can be skipped without missing a match. When the shift is zero, the suffix hash selects a bucket
of patterns, the prefix hash filters it, and the remaining candidates are verified word by word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow.compute as pc

from claimtally.llm.arrays import (
    batches,
    assign_buckets,
    hash_columns,
    counts_to_offsets,
    offsets_to_row_indices,
    places,
)
from claimtally.llm.text import Words

# The input is split into lanes of this many words, each with its own cursor, so NumPy can vectorise the scan.
_LANE_WORDS = 96
_SLOTS_PER_BLOCK = 4
_COMPARISON_BATCH_SIZE = 1 << 18


def _block_hashes(
    hashes: np.ndarray, starts: np.ndarray, block_size: int
) -> np.ndarray:
    return hash_columns([hashes[starts + offset] for offset in range(block_size)])


def _bucket_keys(
    hashes: np.ndarray, starts: np.ndarray, span: int, block_size: int
) -> np.ndarray:
    """Pack each span's suffix hash (high bits) and prefix hash (low bits) so that sorting groups by suffix."""
    suffixes = _block_hashes(hashes, starts + span - block_size, block_size)
    prefixes = _block_hashes(hashes, starts, block_size)
    return (suffixes << 32) | (prefixes >> 32)


@dataclass(frozen=True)
class _SearchTables:
    """Shift table and hash buckets built from the first ``span`` words of each pattern in a group."""

    span: int
    block: int
    shifts: np.ndarray
    keys: np.ndarray
    patterns: np.ndarray

    @classmethod
    def of(
        cls, hashes: np.ndarray, starts: np.ndarray, patterns: np.ndarray, span: int
    ) -> _SearchTables:
        block_size = min(span, 2 if span < 8 else 3)
        n_blocks = span - block_size + 1
        shifts = np.full(
            max(_SLOTS_PER_BLOCK * n_blocks * len(starts), 1024),
            n_blocks,
            np.min_scalar_type(n_blocks),
        )
        for offset in range(n_blocks):
            shifts[
                assign_buckets(
                    _block_hashes(hashes, starts + offset, block_size), len(shifts)
                )
            ] = (n_blocks - 1 - offset)
        keys = _bucket_keys(hashes, starts, span, block_size)
        order = np.argsort(keys)
        return cls(span, block_size, shifts, keys[order], patterns[order])

    def stops(self, hashes: np.ndarray) -> np.ndarray:
        """Return the candidate start positions that the shift table cannot rule out."""
        n_positions = len(hashes) - self.span + 1
        cursors = np.arange(0, n_positions, _LANE_WORDS)
        lane_ends = np.minimum(cursors + _LANE_WORDS, n_positions)
        positions = [cursors[:0]]
        while len(cursors):
            suffix_hashes = _block_hashes(
                hashes, cursors + self.span - self.block, self.block
            )
            shifts = self.shifts[assign_buckets(suffix_hashes, len(self.shifts))]
            positions.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            is_active = cursors < lane_ends
            cursors = cursors[is_active]
            lane_ends = lane_ends[is_active]
        return np.concatenate(positions)

    def candidates(self, hashes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield candidate start positions and pattern indices in bounded batches."""
        positions = self.stops(hashes)
        keys = _bucket_keys(hashes, positions, self.span, self.block)
        bucket_starts = np.searchsorted(self.keys, keys)
        bucket_sizes = np.searchsorted(self.keys, keys, "right") - bucket_starts
        for batch in batches(counts_to_offsets(bucket_sizes), _COMPARISON_BATCH_SIZE):
            offsets = counts_to_offsets(bucket_sizes[batch])
            row_indices = offsets_to_row_indices(offsets)
            if len(row_indices):
                yield positions[batch][row_indices], self.patterns[
                    bucket_starts[batch][row_indices] + places(offsets)
                ]


class PatternMatcher:
    """Matcher for the patterns defined by ``starts`` and ``lengths`` within ``words``.

    The shortest pattern limits the maximum shift, so patterns are grouped by length and each group gets
    separate search tables.
    """

    def __init__(self, words: Words, starts: np.ndarray, lengths: np.ndarray):
        self._words = words
        self._starts = starts
        self.lengths = lengths
        hashes = words.hashes()
        max_length = lengths.max(initial=0)
        length_classes = np.where(lengths == max_length, 0, np.frexp(lengths)[1])
        groups = [
            np.flatnonzero(length_classes == label)
            for label in np.unique(length_classes)
        ]
        self._tables = [
            _SearchTables.of(hashes, starts[group], group, int(lengths[group].min()))
            for group in groups
        ]

    def occurrences(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the position and pattern index of every match that does not cross a text boundary."""
        hashes = words.hashes()
        matches = [
            self._confirmed(words, *batch)
            for tables in self._tables
            for batch in tables.candidates(hashes)
        ]
        positions, patterns = np.hstack([np.zeros((2, 0), np.int64), *matches])
        return positions, patterns

    def _confirmed(
        self, words: Words, positions: np.ndarray, patterns: np.ndarray
    ) -> np.ndarray:
        lengths = self.lengths[patterns]
        is_match = (
            positions + lengths
            <= words.offsets[np.searchsorted(words.offsets, positions, "right")]
        )
        for offset in range(lengths.max()):
            pending = np.flatnonzero(is_match & (offset < lengths))
            text_words = words.spelled(positions[pending] + offset)
            pattern_words = self._words.spelled(
                self._starts[patterns[pending]] + offset
            )
            is_match[pending] = pc.equal(text_words, pattern_words).to_numpy(
                zero_copy_only=False
            )
        return np.array([positions[is_match], patterns[is_match]])
