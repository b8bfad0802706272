"""Interleave sources according to target weights with a proportionate-fair (Pfair) schedule.

Each source's documents are shuffled and split into blocks. Each block gets a release time and a deadline from its
source's weight, and released blocks are scheduled earliest deadline first. Weights are never rounded, so each
source stays less than one block away from its target share regardless of the mixture's length.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    col,
    count,
    isnotnull,
    lit,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from claimtally.llm.frames import (
    Store,
    scratch,
    unique_column_name,
    store,
    with_struct_fields,
)
from claimtally.llm.ordering import with_global_index
from claimtally.llm.pfair import PfairScheduler

Weights = Mapping[str | None, float]

# Up to this count, each source is its own group. Above it, sources are grouped by weight, which only affects tie-breaking.
_SMALL_SOURCE_COUNT = 10_000


def _compute_quotas(
    groups: Sequence[tuple[int, int]], exponent: float = 0.5, keep_share: float = 0.8
) -> list[int]:
    """Return the tempered per-source quota for each group, given as a (source size, source count) pair."""
    budget = keep_share * sum(n_sources * size for size, n_sources in groups)
    total_weight = sum(n_sources * size**exponent for size, n_sources in groups)
    scale = 0.0
    for size, n_sources in sorted(groups):
        scale = budget / total_weight
        if scale * size**exponent <= size:
            break
        budget = budget - n_sources * size
        total_weight = total_weight - n_sources * size**exponent
    return [min(size, math.ceil(scale * size**exponent)) for size, _ in groups]


def tempered_weights(
    sizes: Mapping[str | None, int], exponent: float = 0.5, keep_share: float = 0.8
) -> dict[str | None, int]:
    """Return temperature sampling weights proportional to ``size ** exponent``, which downweights large sources.

    The weights are document quotas for a mixture covering ``keep_share`` of the corpus. Each quota is capped at the
    source's size and the shortfall is redistributed, so that a small source cannot end the mixture early.
    """
    return dict(
        zip(
            sizes,
            _compute_quotas(
                [(size, 1) for size in sizes.values()], exponent, keep_share
            ),
        )
    )


def _to_integer_weights(weights: Sequence[float]) -> list[int]:
    """Scale weights to integers, preserving the exact ratios of their decimal representations."""
    if not all(0 <= weight < math.inf for weight in weights):
        raise ValueError("Weights must be finite and not negative.")
    exact_weights = [Fraction(str(weight)) for weight in weights]
    scale = math.lcm(*(weight.denominator for weight in exact_weights))
    return [int(weight * scale) for weight in exact_weights]


def _with_weight_level(
    sources: DataFrame, weights: Weights | None
) -> tuple[DataFrame, list[float]]:
    """Add the ``level`` column that determines each source's weight.

    It holds the source's size if ``weights`` is None, and otherwise an index into the returned list of weights.
    """
    if weights is None:
        return sources.withColumn("level", col("size")), []
    levels = {
        weight: level
        for level, weight in enumerate(dict.fromkeys([0, *weights.values()]))
    }
    level_rows = [(name, levels[weight]) for name, weight in weights.items()]
    level_lookup = sources.sparkSession.createDataFrame(
        level_rows, "given_name string, level long"
    )
    joined = sources.join(
        level_lookup, col("known_name").eqNullSafe(col("given_name")), "left"
    )
    return joined.drop("given_name").fillna({"level": 0}), list(levels)


def _build_schedule(
    sources: DataFrame,
    weights: Weights | None,
    block_docs: int,
    has_few_sources: bool,
    keep: Store,
) -> tuple[DataFrame, DataFrame]:
    """Return the sources with their ``weight`` and ``source`` index, and the full Pfair schedule.

    Collects one row per group to the driver.
    """
    spark = sources.sparkSession
    sources, levels = _with_weight_level(sources, weights)
    sources = sources.withColumn(
        "group", col("first_rank" if has_few_sources else "level")
    )
    sources = with_global_index(
        sources, [col("group"), col("first_rank")], "number", keep
    )
    min_exprs = (F.min(name).alias(name) for name in ("number", "size", "level"))
    groups = sorted(
        sources.groupBy("group").agg(count("*").alias("members"), *min_exprs).collect()
    )
    if weights is None:
        shares = _compute_quotas([(group.size, group.members) for group in groups])
    else:
        shares = _to_integer_weights([levels[group.level] for group in groups])
    weighted = [(group, share) for group, share in zip(groups, shares) if share]
    total = sum(group.members * share for group, share in weighted) or 1
    n_slots = min(
        (
            max(group.size * total // (share * block_docs), 1)
            for group, share in weighted
        ),
        default=0,
    )
    scheduler = PfairScheduler(
        [share for _, share in weighted], [group.members for group, _ in weighted]
    )

    rows, n_skipped = [], 0
    for group, share in zip(groups, shares):
        rows.append((group.group, n_skipped if share else None, share / total))
        n_skipped += 0 if share else group.members
    sources = sources.join(
        broadcast(
            spark.createDataFrame(rows, "group long, skipped long, weight double")
        ),
        "group",
    )
    source_index = (col("number") - col("skipped")).alias("source")
    return sources.select("known_name", "first_rank", source_index, "weight"), keep(
        scheduler.table(spark, n_slots)
    )


def _assign_mixture_positions(
    ranked: DataFrame, weights: Weights | None, block_docs: int, keep: Store
) -> DataFrame:
    """Compute each ``row``'s ``place`` in the mixture from its source ``name`` and a global ``rank`` ordered by source."""
    sources = keep(
        ranked.groupBy("name")
        .agg(F.min("rank"), count("*"))
        .toDF("known_name", "first_rank", "size")
    )
    has_few_sources = sources.count() <= _SMALL_SOURCE_COUNT
    sources, schedule = _build_schedule(
        sources, weights, block_docs, has_few_sources, keep
    )

    rank_in_source = col("rank") - col("first_rank")
    blocks = ranked.join(
        broadcast(sources) if has_few_sources else sources,
        col("name").eqNullSafe(col("known_name")),
    )
    blocks = blocks.withColumn(
        "block", call_function("div", rank_in_source, lit(block_docs))
    )
    position = (col("slot") * block_docs + rank_in_source % block_docs).alias(
        "position"
    )
    placement = struct(
        "weight",
        "block",
        "release",
        "deadline",
        "slot",
        position,
        isnotnull("slot").alias("selected"),
    )
    return blocks.join(schedule, ["source", "block"], "left").select(
        "row", placement.alias("place")
    )


def mix_sources(
    docs: DataFrame,
    weights: Weights | None = None,
    *,
    block_docs: int = 4,
    seed: int = 0,
) -> DataFrame:
    """Add each document's ``weight``, ``block``, ``release``, ``deadline``, ``slot``, ``position`` and ``selected``.

    ``weights`` are relative shares of documents by ``source``; the default is ``tempered_weights``. They are
    normalised over the sources present, and ``weight`` is the normalised share. The mixture ends as soon as a source
    has too few documents to maintain its share. Documents up to that point are ``selected``, and sorting them by
    ``position`` gives the training order. The rest have a null release, deadline, slot and position.

    Null is treated as a regular source, and sources without a weight are not selected. Duplicate rows get
    consecutive ranks within their source. There is no limit on the number of sources.

    Only row IDs are sorted and scheduled. The other columns are shuffled at most once, in the final join.
    """
    if block_docs < 1:
        raise ValueError("A block holds at least one document.")
    row_id_col = unique_column_name(docs, "row")
    placement_col = unique_column_name(docs, "place")
    docs = store(docs.withColumn(row_id_col, monotonically_increasing_id()))
    sort_keys = docs.select(
        row_id_col, col("source").cast("string"), xxhash64("doc_id", lit(seed))
    )
    with scratch(docs.sparkSession) as keep:
        ranked = with_global_index(
            sort_keys.toDF("row", "name", "draw"),
            [col("name"), col("draw"), col("row")],
            "rank",
            keep,
        )
        placements = store(
            _assign_mixture_positions(ranked, weights, block_docs, keep).toDF(
                row_id_col, placement_col
            )
        )
    return with_struct_fields(
        docs.join(placements, row_id_col), col(placement_col)
    ).drop(row_id_col, placement_col)
