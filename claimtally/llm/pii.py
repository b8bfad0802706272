"""Detect personally identifiable information (PII) using weak supervision.

Patterns generate candidate spans, and regex, gazetteer and context labelers vote on each. Spark counts how often
every combination of votes occurs in the whole corpus. From those counts expectation-maximisation estimates each
labeler's reliability, and a span classifier is trained on the result. The classifier is applied as a column
expression, so texts and candidates never leave the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    col,
    concat,
    exp,
    inline,
    lit,
    map_from_arrays,
    struct,
    transform,
    when,
)

from claimtally.llm.frames import store, text_or_empty
from claimtally.llm.pii_labelers import CUES, ENTITY_TYPES, LABELERS, EntityType
from claimtally.llm.spans import Match, sort_spans, map_matches
from claimtally.llm.weak_labels import (
    Reliabilities,
    estimate_reliabilities,
    train_classifier,
)


def find_candidate_spans(
    text: Column, entity_types: Sequence[EntityType] = ENTITY_TYPES
) -> Column:
    """Return a text's candidate spans with ``kind``, ``start``, ``end`` and ``evidence`` (votes followed by cues)."""

    def find_candidates(entity_type: EntityType) -> Column:
        def build_candidate(match: Match) -> Column:
            features = array(
                *entity_type.votes(match),
                *(cue(match).cast("int") for cue in CUES.values()),
            )
            span = (
                lit(entity_type.name).alias("kind"),
                match.start.alias("start"),
                match.end.alias("end"),
            )
            return struct(*span, features.alias("evidence"))

        return map_matches(text, entity_type.pattern, build_candidate, entity_type.hint)

    return concat(*map(find_candidates, entity_types))


@dataclass(frozen=True)
class SpanClassifier:
    """PII span classifier with estimated labeler ``reliabilities`` and model ``weights``, keyed by entity type name."""

    kinds: Sequence[EntityType]
    reliabilities: dict[str, Reliabilities]
    weights: dict[str, np.ndarray]

    @classmethod
    def fit(
        cls, candidates: DataFrame, entity_types: Sequence[EntityType] = ENTITY_TYPES
    ) -> SpanClassifier:
        """Fit the classifier on a single-column DataFrame of ``find_candidate_spans`` output.

        Collects at most 3^5 * 2^4 counts per entity type: one for each combination of votes and cues.
        """
        feature_counts = sorted(
            candidates.select(inline(candidates[0]))
            .groupBy("kind", "evidence")
            .count()
            .collect()
        )
        reliabilities, weights = {}, {}
        for entity_type in entity_types:
            matrix = np.array(
                [
                    [*features, count]
                    for name, features, count in feature_counts
                    if name == entity_type.name
                ],
                float,
            )
            matrix = matrix.reshape(-1, len(LABELERS) + len(CUES) + 1)
            votes = matrix[:, : len(LABELERS)]
            cues = matrix[:, len(LABELERS) : -1]
            counts = matrix[:, -1]
            reliabilities[entity_type.name] = estimate_reliabilities(votes, counts)
            weights[entity_type.name] = train_classifier(
                votes, cues, counts, reliabilities[entity_type.name]
            )
        return cls(entity_types, reliabilities, weights)

    def accepted(self, candidates: Column, threshold: float = 0.5) -> Column:
        """Return candidates that are ``certain``, or have a positive vote and a ``probability`` of at least ``threshold``."""
        type_names = [entity_type.name for entity_type in self.kinds]
        weights_by_type = map_from_arrays(
            lit(type_names), lit([self.weights[name].tolist() for name in type_names])
        )

        def classify_candidate(candidate: Column) -> Column:
            weights = weights_by_type[candidate.kind]
            features = candidate.evidence
            terms = transform(features, lambda value, index: value * weights[index + 1])
            probability = 1 / (
                1 + exp(-aggregate(terms, weights[0], lambda acc, term: acc + term))
            )
            is_conclusive = candidate.kind.isin(
                [
                    entity_type.name
                    for entity_type in self.kinds
                    if entity_type.conclusive
                ]
            )
            is_certain = is_conclusive & (features[LABELERS.index("validity")] > 0)
            has_positive_vote = array_contains(F.slice(features, 1, len(LABELERS)), 1)
            span = (
                candidate.dropFields("evidence")
                .withField("probability", probability)
                .withField("certain", is_certain)
            )
            return when(
                is_certain | (has_positive_vote & (probability >= threshold)), span
            )

        return sort_spans(
            array_compact(transform(candidates, classify_candidate)), type_names
        )


def find_personal_data(
    docs: DataFrame,
    entity_types: Sequence[EntityType] = ENTITY_TYPES,
    *,
    threshold: float = 0.5,
    keep_text: bool = False,
) -> DataFrame:
    """Add a ``personal_data`` column of spans with ``kind``, ``start``, ``end``, ``probability`` and ``certain``.

    Offsets are in code points, end exclusive. Spans are sorted by start and then by the order of ``entity_types``;
    spans of different types may overlap. Valid email addresses, IP addresses, card numbers and international phone
    numbers are ``certain`` and always reported, and the classifier adds others. A null or empty text has no spans.

    The ``text`` column is read once and never shuffled. It is dropped from the result unless ``keep_text`` is set.
    """
    candidates = docs.withColumn(
        "personal_data", find_candidate_spans(text_or_empty(), entity_types)
    )
    candidates = store(candidates if keep_text else candidates.drop("text"))
    classifier = SpanClassifier.fit(candidates.select("personal_data"), entity_types)
    return candidates.withColumn(
        "personal_data", classifier.accepted(col("personal_data"), threshold)
    )
