"""Extract regex matches with their offsets, using only built-in Spark functions.

Spark returns the matches of a pattern and the gaps between them, but no offsets. A prefix sum over the lengths of
both gives the offsets in near-linear time, regardless of the number of matches.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_position,
    array_sort,
    call_function,
    coalesce,
    get,
    length,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    signum,
    size,
    split,
    transform,
    when,
)

from claimtally.llm.frames import evaluate_once


class Match(NamedTuple):
    """A regex match, its span in code points (end exclusive), and the text between it and each adjacent match."""

    text: Column
    start: Column
    end: Column
    before: Column
    after: Column


def _prefix_sums(values: Column) -> Column:
    """Compute an array's inclusive prefix sums with a Hillis-Steele scan (strides 1, 2, 4, ...)."""

    def scan_step(acc: Column, level: Column) -> Column:
        stride = call_function("shiftleft", lit(1), level)
        return transform(
            acc, lambda total, index: total + coalesce(get(acc, index - stride), lit(0))
        )

    return aggregate(
        sequence(lit(0), log2(size(values) + 0.5).cast("int")), values, scan_step
    )


def map_matches(
    text: Column, pattern: str, func: Callable[[Match], Column], hint: str | None = None
) -> Column:
    """Map ``func`` over the leftmost, non-overlapping matches. The pattern must not match the empty string.

    Returns an array column. ``hint`` is a substring that every match contains; texts without it are skipped.
    """
    if hint:
        text = when(text.contains(hint), text).otherwise("")

    def map_with_offsets(matches: Column, gaps: Column) -> Column:
        segment_lengths = transform(
            matches, lambda match, index: length(gaps[index]) + length(match)
        )

        def map_match(end: Column, index: Column) -> Column:
            return func(
                Match(
                    matches[index],
                    end - length(matches[index]),
                    end,
                    gaps[index],
                    gaps[index + 1],
                )
            )

        return transform(evaluate_once(segment_lengths, _prefix_sums), map_match)

    def split_and_map(matches: Column) -> Column:
        mapped = evaluate_once(
            split(text, pattern), lambda gaps: map_with_offsets(matches, gaps)
        )
        return when(size(matches) > 0, mapped).otherwise(array())

    return evaluate_once(regexp_extract_all(text, lit(pattern), 0), split_and_map)


def sort_spans(spans: Column, kinds: list[str]) -> Column:
    """Sort an array of span structs by ``start``, then by the position of ``kind`` in ``kinds``."""

    def sort_key(span: Column) -> Column:
        return span.start.cast("long") * len(kinds) + array_position(
            lit(kinds), span.kind
        )

    return array_sort(
        spans, lambda left, right: signum(sort_key(left) - sort_key(right)).cast("int")
    )
