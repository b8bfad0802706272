"""Tests that Pfair scheduling and source mixing keep each source within one block of its target share."""

from collections import Counter
from fractions import Fraction
from itertools import accumulate, pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from claimtally.llm.mixing import mix_sources, tempered_weights
from claimtally.llm.pfair import PfairScheduler
from tests.helpers import frame, sorted_rows


def make_docs_by_source(spark, sizes: dict):
    sources = [source for source, size in sizes.items() for _ in range(size)]
    return frame(spark, "doc_id long, source string", list(enumerate(sources)))


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 40), max_size=8))
def test_source_lag_stays_below_one_slot(shares):
    shares, period = [share for share in shares if share], sum(shares)
    schedule = list(PfairScheduler(shares).turns(range(period)))
    slots_by_source = [
        [entry[-1] for entry in schedule if entry[0] == source]
        for source in range(len(shares))
    ]
    assert sorted(sum(slots_by_source, [])) == list(range(period))
    for share, slots in zip(shares, slots_by_source):
        assert all(
            abs(sum(slot < t for slot in slots) * period - share * t) < period
            for t in range(1, period + 1)
        )


@settings(deadline=None, database=None, max_examples=500)
@given(
    st.lists(st.integers(1, 12) | st.integers(1, 300), min_size=1, max_size=12),
    st.lists(st.integers(0, 30)),
)
def test_chunked_schedule_matches_single_pass(shares, chunk_sizes):
    scheduler = PfairScheduler(shares)
    pending = []
    schedule = []
    for start, stop in pairwise(accumulate(chunk_sizes, initial=0)):
        slots = range(start, stop)
        schedule += scheduler.turns(slots, pending)
        pending = scheduler.waiting_after(slots, pending, scheduler.left_over(slots))
    assert schedule == list(scheduler.turns(range(sum(chunk_sizes))))


@settings(deadline=None, database=None, max_examples=500)
@given(
    st.lists(st.tuples(st.integers(1, 40), st.integers(1, 9)), min_size=1, max_size=6),
    st.lists(st.integers(0, 30)),
)
def test_grouped_schedule_matches_ungrouped_schedule(groups, chunk_sizes):
    scheduler = PfairScheduler(*zip(*groups))
    pending = []
    schedule = []
    for start, stop in pairwise(accumulate(chunk_sizes, initial=0)):
        slots = range(start, stop)
        schedule += scheduler.turns(slots, pending)
        pending = scheduler.waiting_after(slots, pending, scheduler.left_over(slots))
    ungrouped_scheduler = PfairScheduler(
        [share for share, n_members in groups for _ in range(n_members)]
    )
    assert schedule == list(ungrouped_scheduler.turns(range(sum(chunk_sizes))))


@pytest.mark.parametrize("tempered", [True, False])
def test_lag_stays_below_one_block_with_many_sources(spark, as_on_a_cluster, tempered):
    sizes = {None: 3_000} | {f"site{i}": 2 + i % 7 for i in range(12_000)}
    weights = (
        tempered_weights(sizes)
        if tempered
        else {None: 500} | {f"site{i}": i % 3 for i in range(11_000)}
    )
    mixed = mix_sources(
        make_docs_by_source(spark, sizes), None if tempered else weights, block_docs=2
    ).collect()
    total = sum(weights.values())
    assert sorted(row.doc_id for row in mixed) == list(range(sum(sizes.values())))
    assert all(row.weight == weights.get(row.source, 0) / total for row in mixed)

    n_slots = min(
        sizes[source] * total // (2 * weight)
        for source, weight in weights.items()
        if weight
    )
    schedule = sorted(
        {(row.slot, row.source, row.block) for row in mixed if row.selected}
    )
    block_counts = Counter()
    assert [slot for slot, *_ in schedule] == list(range(n_slots))
    for slot, source, block in schedule:
        assert block == block_counts[source]
        assert weights[source] * slot < (block + 1) * total and block * total < weights[
            source
        ] * (slot + 1)
        block_counts[source] += 1
    assert all(
        abs(block_counts[source] * total - weight * n_slots) < total
        for source, weight in weights.items()
    )


def test_long_schedule_does_not_drift_or_starve_rare_source(spark):
    shares = [100_003, 70_001, 29_989, 17, 1]
    n_slots = 500_000
    schedule = PfairScheduler(shares).table(spark, n_slots).toArrow().sort_by("slot")
    assert np.array_equal(schedule["slot"], np.arange(n_slots))
    for source, share in enumerate(shares):
        mask = schedule["source"].to_numpy() == source
        assert mask.sum() >= 2 and np.array_equal(
            schedule["block"].filter(mask), np.arange(mask.sum())
        )
        assert np.abs(
            np.cumsum(mask) * sum(shares) - share * np.arange(1, n_slots + 1)
        ).max() < sum(shares)


def test_mixture_follows_weights_until_a_source_is_exhausted(spark, as_if_huge):
    weights = {"web": 0.5, "books": 0.3, None: 0.2, "absent": 9}
    docs_df = make_docs_by_source(
        spark, {"web": 900, "books": 100, None: 150, "unwanted": 5}
    )
    mixed = mix_sources(docs_df, weights, block_docs=3).collect()
    assert sorted(row.doc_id for row in mixed) == list(range(1155))
    assert {(row.source, row.weight) for row in mixed} == {
        ("web", 0.5),
        ("books", 0.3),
        (None, 0.2),
        ("unwanted", 0),
    }
    assert {row.source for row in mixed if row.selected} == {"web", "books", None}
    assert all(
        row.release <= row.slot < row.deadline if row.selected else row.slot is None
        for row in mixed
    )

    selected = sorted(
        (row for row in mixed if row.selected), key=lambda row: row.position
    )
    assert len({row.position for row in selected}) == len(selected) and {
        row.slot for row in selected
    } == set(range(111))
    for t in range(112):
        counts = Counter(row.source for row in selected if row.slot < t)
        assert all(
            abs(counts[source] - Fraction(str(weights[source])) * 3 * t) < 3
            for source in ("web", "books", None)
        )


def test_default_weights_downsample_dominant_source_and_keep_rare_source(spark):
    sizes = {"hot": 600, "a": 200, "b": 199, "rare": 1}
    assert tempered_weights(sizes) == {"hot": 400, "a": 200, "b": 199, "rare": 1}
    selected_counts = dict(
        mix_sources(make_docs_by_source(spark, sizes), block_docs=1)
        .filter("selected")
        .groupBy("source")
        .count()
        .collect()
    )
    assert selected_counts == tempered_weights(sizes)


def test_order_depends_on_seed_but_not_partitioning(spark):
    docs_df = make_docs_by_source(spark, {"a": 40, "b": 20})
    baseline = sorted_rows(mix_sources(docs_df), "doc_id", "position")
    assert baseline == sorted_rows(
        mix_sources(docs_df.repartition(5)), "doc_id", "position"
    )
    assert baseline != sorted_rows(mix_sources(docs_df, seed=1), "doc_id", "position")


def test_handles_duplicate_rows_null_ids_and_conflicting_columns(spark):
    duplicate_rows = [(None, None, "x", 7), (1, "a", "x", 7)] * 4
    docs_df = frame(
        spark, "doc_id long, source string, slot string, _row int", duplicate_rows
    )
    assert sorted_rows(mix_sources(docs_df), "position", "_row", "selected") == [
        (i, 7, True) for i in range(8)
    ]


def test_empty_weights_select_no_rows(spark):
    assert (
        sorted_rows(
            mix_sources(make_docs_by_source(spark, {"a": 2}), {}), "weight", "selected"
        )
        == [(0, False)] * 2
    )


def test_rejects_negative_weights(spark):
    with pytest.raises(ValueError, match="not negative"):
        mix_sources(make_docs_by_source(spark, {"a": 1}), {"a": -1})
