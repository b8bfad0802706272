"""Document quality scoring with a conditional random field (CRF) that labels each line good or bad.

Each line is represented by its own features and those of the previous and next lines. A document's score is the
length-weighted mean of its lines' probabilities of being good. Scores depend only on the text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, avg, broadcast, col, xxhash64

from claimtally.llm.arrays import (
    GOLDEN_RATIO_64,
    to_list_array,
    counts_to_offsets,
    offsets_to_row_indices,
    records,
    run_starts,
)
from claimtally.llm.crf import Chains, fit, marginals
from claimtally.llm.frames import Store, scratch, text_or_empty, with_struct_fields
from claimtally.llm.ordering import long_array
from claimtally.llm.text import (
    Words,
    between,
    not_whitespace,
    to_terminated_bytes,
    make_text_udf,
)

FEATURES = (
    "log_bytes",
    "log_word_length",
    "capitals",
    "digits",
    "punctuation",
    "symbols",
    "beyond_ascii",
    "short_words",
    "stuttered_words",
    "repeated_words",
    "repeated_pairs",
    "ends_sentence",
    "blank",
)
# Floor on the scale, so a feature that is nearly constant in the sample is not amplified if it varies in the corpus.
_MIN_SCALE = 0.05


def _is_any_of(data: np.ndarray, characters: bytes) -> np.ndarray:
    return np.logical_or.reduce([data == character for character in characters])


def _count_repeats_per_line(
    hashes: np.ndarray, line_indices: np.ndarray, n_lines: int
) -> np.ndarray:
    """Count the hashes in each line that duplicate an earlier hash in the same line."""
    keys = np.sort((line_indices.view(np.uint64) << 32) | (hashes >> 32))
    return np.bincount(
        (keys[~run_starts(keys)] >> 32).view(np.int64), minlength=n_lines
    )


def _extract_line_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return one row of ``FEATURES`` per line, and each text's line offsets. A line includes its trailing newline."""
    data, text_offsets = to_terminated_bytes(texts)
    line_bounds = np.append(0, np.flatnonzero(data == ord("\n")) + 1)
    n_bytes = np.diff(line_bounds)
    n_lines = len(line_bounds) - 1

    def byte_fraction(mask: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(mask), line_bounds)) / n_bytes

    is_upper = between(data, "A", "Z")
    is_digit = between(data, "0", "9")
    is_non_ascii = data > 127
    is_punctuation = _is_any_of(data, b".,;:'\"")
    is_symbol = not_whitespace(data) & ~(
        between(data, "a", "z") | is_upper | is_digit | is_non_ascii | is_punctuation
    )

    words = Words.of(texts)
    word_offsets = np.searchsorted(words.starts, line_bounds)
    line_indices = offsets_to_row_indices(word_offsets)
    hashes = words.hashes()
    lengths = words.lengths
    is_blank = np.diff(word_offsets) == 0
    n_words = np.maximum(np.diff(word_offsets), 1)
    prev_hashes = np.where(run_starts(line_indices), 0, np.roll(hashes, 1))
    ends_sentence = np.zeros(n_lines)
    ends_sentence[~is_blank] = _is_any_of(
        data[words.edges[2 * word_offsets[1:][~is_blank] - 1] - 1], b'.!?"'
    )

    def mean_per_word(values: np.ndarray) -> np.ndarray:
        return np.diff(counts_to_offsets(values)[word_offsets]) / n_words

    features = {
        "log_bytes": np.log(n_bytes),
        "log_word_length": np.log1p(mean_per_word(lengths)),
        "capitals": byte_fraction(is_upper),
        "digits": byte_fraction(is_digit),
        "punctuation": byte_fraction(is_punctuation),
        "symbols": byte_fraction(is_symbol),
        "beyond_ascii": byte_fraction(is_non_ascii),
        "short_words": mean_per_word(lengths <= 3),
        "stuttered_words": mean_per_word(hashes == prev_hashes),
        "repeated_words": _count_repeats_per_line(hashes, line_indices, n_lines)
        / n_words,
        "repeated_pairs": _count_repeats_per_line(
            hashes + GOLDEN_RATIO_64 * prev_hashes, line_indices, n_lines
        )
        / n_words,
        "ends_sentence": ends_sentence,
        "blank": is_blank,
    }
    return np.column_stack([features[name] for name in FEATURES]), np.searchsorted(
        line_bounds, text_offsets
    )


def _build_chains(
    line_features: np.ndarray,
    offsets: np.ndarray,
    centre: np.ndarray,
    scale: np.ndarray,
) -> Chains:
    """Concatenate each line's standardised features with its two neighbours', zero-padded at document boundaries."""
    current = np.column_stack(
        [np.ones(len(line_features)), (line_features - centre) / scale]
    )
    preceding = np.roll(current, 1, axis=0)
    following = np.roll(current, -1, axis=0)
    preceding[offsets[:-1]] = following[offsets[1:] - 1] = 0
    n_bytes = np.exp(line_features[:, FEATURES.index("log_bytes")])
    line_weights = (
        n_bytes
        / np.add.reduceat(n_bytes, offsets[:-1])[offsets_to_row_indices(offsets)]
    )
    return Chains(np.hstack([current, preceding, following]), line_weights, offsets)


@dataclass(frozen=True)
class QualityModel:
    """A fitted CRF: standardisation parameters, feature weights and the coupling between adjacent labels."""

    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    coupling: float

    def score(self, docs: DataFrame, threshold: float = 0.3) -> DataFrame:
        """Add ``score`` (0 to 1), ``line_scores`` and ``predicted`` (1 if score >= threshold), without a shuffle.

        A null or empty text is scored as one blank line.
        """

        def score_batch(texts: pa.Array) -> pa.Array:
            chains = _build_chains(
                *_extract_line_features(texts), self.centre, self.scale
            )
            line_scores = marginals(
                np.einsum("ij,j", chains.features, self.weights),
                self.coupling,
                chains.offsets,
            )
            doc_scores = np.clip(chains.total(chains.shares * line_scores), 0, 1)
            return records(
                score=doc_scores, line_scores=to_list_array(line_scores, chains.offsets)
            )

        scored = with_struct_fields(
            docs,
            make_text_udf(score_batch, "score double, line_scores array<double>")(
                text_or_empty()
            ),
        )
        return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def _sample_training_data(
    docs: DataFrame,
    labels: DataFrame,
    max_docs: int,
    max_lines: int,
    materialise: Store,
) -> pa.Table:
    """Sample labelled documents by hash within both limits, returning ``target`` and flattened line ``features``."""

    def extract_flat_features(texts: pa.Array) -> pa.Array:
        line_features, offsets = _extract_line_features(texts)
        return to_list_array(line_features.ravel(), offsets * len(FEATURES))

    targets = (
        labels.filter(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(avg("quality").alias("target"))
    )
    matched_targets = targets.join(docs.select("doc_id").distinct(), "doc_id")
    sampled_targets = matched_targets.orderBy(xxhash64("doc_id")).limit(max_docs)
    texts = (
        docs.select("doc_id", text_or_empty().alias("text"))
        .join(broadcast(sampled_targets), "doc_id")
        .distinct()
    )
    features = make_text_udf(extract_flat_features, "array<double>")("text")
    sample = materialise(
        texts.select(
            xxhash64("doc_id", "text").alias("draw"),
            "target",
            features.alias("features"),
        )
    )

    selected_hashes = []
    remaining_budget = max_lines * len(FEATURES)
    for doc_hash, size in (
        sample.select("draw", F.size("features")).orderBy("draw").take(max_docs)
    ):
        if size <= remaining_budget:
            selected_hashes.append(doc_hash)
            remaining_budget -= size
    return (
        sample.filter(array_contains(long_array(selected_hashes), col("draw")))
        .toArrow()
        .sort_by("draw")
    )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_docs: int = 10_000,
    max_lines: int = 100_000,
    ridge: float = 2.0,
) -> QualityModel:
    """Fit the model to ``labels`` (``doc_id``, ``quality`` 0 or 1) on a sample of whole documents.

    The sample contains at most ``max_docs`` documents and ``max_lines`` lines. Null labels are ignored, and multiple
    labels for one id are averaged. If no document is labelled, the model scores every text 0.5.
    """
    with scratch(docs.sparkSession) as materialise:
        sample = _sample_training_data(docs, labels, max_docs, max_lines, materialise)
    n_features = len(FEATURES)
    if not sample.num_rows:
        return QualityModel(
            np.zeros(n_features),
            np.ones(n_features),
            np.zeros(3 * (n_features + 1)),
            0.0,
        )
    features = sample["features"].combine_chunks()
    line_features = features.flatten().to_numpy().reshape(-1, n_features)
    offsets = counts_to_offsets(features.value_lengths().to_numpy() // n_features)
    centre = line_features.mean(axis=0)
    scale = np.maximum(line_features.std(axis=0), _MIN_SCALE)
    weights, coupling = fit(
        _build_chains(line_features, offsets, centre, scale),
        sample["target"].to_numpy(),
        ridge,
    )
    return QualityModel(centre, scale, weights, coupling)
