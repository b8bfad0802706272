"""MinHash fingerprints of word shingles, and near-duplicate detection with LSH banding.

Each signature value is the minimum hash of a text's shingles under one function from the universal
multiply-add-shift family. Two texts match on a value with a probability equal to their Jaccard similarity.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, explode, length, lit, sequence, size, substring

from claimtally.llm.arrays import (
    to_binary_array,
    hash_columns,
    to_list_array,
    counts_to_offsets,
)
from claimtally.llm.frames import Store, evaluate_once
from claimtally.llm.linking import BucketSearch, Corpus, SketchFunction
from claimtally.llm.text import shingle_sets, make_text_udf

_DIGITS_PER_VALUE = 8


def compute_signatures(
    shingles: np.ndarray, offsets: np.ndarray, n_values: int, seed: int
) -> np.ndarray:
    """Return one row of 32-bit MinHash values per set. Empty sets get the maximum value in every position."""
    coefficients = hash_columns(
        [np.full(2 * n_values, seed), np.arange(2 * n_values)]
    ).reshape(-1, 2)
    non_empty = np.flatnonzero(np.diff(offsets))
    keys = shingles & 0xFFFFFFFF
    starts = offsets[non_empty]
    min_hashes = np.full(
        (n_values, len(offsets) - 1), np.iinfo(np.uint64).max, np.uint64
    )
    hashes = np.empty_like(keys)
    for values, (multiplier, increment) in zip(min_hashes, coefficients):
        np.multiply(keys, multiplier, out=hashes)
        hashes += increment
        values[non_empty] = np.minimum.reduceat(hashes, starts)
    return min_hashes.T >> 32


def _compute_fingerprints(
    texts: pa.Array, width: int, n_values: int, seed: int
) -> pa.Array:
    signatures = compute_signatures(*shingle_sets(texts, width), n_values, seed)
    hex_digits = np.frombuffer(
        signatures.astype(">u4").tobytes().hex().encode(), np.uint8
    )
    return to_binary_array(
        hex_digits, np.arange(len(texts) + 1) * _DIGITS_PER_VALUE * n_values
    ).cast(pa.string())


def _compute_band_keys(
    shingles: np.ndarray, offsets: np.ndarray, bands: int, rows: int, seed: int
) -> pa.Array:
    """Return one LSH bucket key per band for each set. Empty sets get no keys."""
    non_empty = np.diff(offsets) > 0
    band_values = compute_signatures(shingles, offsets, bands * rows, seed)[
        non_empty
    ].reshape(-1, rows)
    keys = hash_columns([np.arange(len(band_values)) % bands, *band_values.T])
    return to_list_array(keys.view(np.int64), counts_to_offsets(non_empty * bands))


@dataclass(frozen=True)
class MinHash(BucketSearch):
    """MinHash LSH search with signatures of ``bands * rows`` values.

    ``groups`` and ``pairs`` take texts that match on a whole band as candidates and verify them against their
    shingle sets, so there are no false positives. With the defaults, the false negative rate is one in 900 for pairs
    exactly at the threshold, and one in two million at a similarity of 0.85.
    """

    bands: int = 25
    rows: int = 5
    seed: int = 0

    def fingerprint(self, text: Column | str) -> Column:
        """Return the signature as a hex string. Null and blank texts share the same fingerprint."""
        fingerprint_fn = partial(
            _compute_fingerprints,
            width=self.width,
            n_values=self.bands * self.rows,
            seed=self.seed,
        )
        return make_text_udf(fingerprint_fn, "string")(text)

    def summariser(self) -> SketchFunction:
        return partial(
            _compute_band_keys, bands=self.bands, rows=self.rows, seed=self.seed
        )

    def postings(self, corpus: Corpus, keep: Store) -> DataFrame:
        return corpus.texts.select(
            explode("summary").alias("key"), "node", "size", lit(0).alias("misses")
        )


def estimate_jaccard_similarity(fingerprint: Column, other: Column) -> Column:
    """Estimate Jaccard similarity as the fraction of matching values in two fingerprints."""

    def compute_match_fraction(pair: Column) -> Column:
        def matches_at(start: Column) -> Column:
            return substring(pair[0], start, _DIGITS_PER_VALUE) == substring(
                pair[1], start, _DIGITS_PER_VALUE
            )

        starts = sequence(lit(1), length(pair[0]), lit(_DIGITS_PER_VALUE))
        return size(F.filter(starts, matches_at)) * _DIGITS_PER_VALUE / length(pair[0])

    return evaluate_once(
        array(fingerprint.cast("binary"), other.cast("binary")), compute_match_fraction
    )
