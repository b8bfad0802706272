"""Tests for the parity-sketch join and MinHash against brute-force pairwise comparison."""

from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from claimtally.llm import jaccard_join, linking
from claimtally.llm.arrays import to_binary_array
from claimtally.llm.jaccard_join import ParityJoin
from claimtally.llm.linking import BucketSearch, deduplicate_by_group
from claimtally.llm.minhash import MinHash, estimate_jaccard_similarity
from claimtally.llm.parity import folded_sketches, hamming_distances
from claimtally.llm.text import shingle_sets
from tests.helpers import frame, rows, sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    brute_force_components,
    corpus,
    apply_random_edits,
    sort_rows,
    jaccard,
    random_text,
    shingles,
)


def make_near_duplicate_clusters(
    rng, sizes=(1, 4, 6, 8, 11, 20, 36, 68, 70, 130, 260, 600)
) -> list[tuple]:
    """Generate a text of each size, plus duplicates, cumulative edits and prefixes around the Jaccard threshold."""
    texts = []
    for size in sizes:
        text = random_text(rng, size)
        cutoff = 4 + (size - 4) * 3 // 4
        texts += [
            text,
            text,
            f" {text.title()}\n",
            *(" ".join(text.split()[: cutoff + delta]) for delta in (-1, 0, 1)),
        ]
        texts += [
            text := apply_random_edits(rng, text, 1 + size // 40) for _ in range(6)
        ]
    return list(enumerate(rng.sample(texts, len(texts))))


def find_similar_pairs(docs: list[tuple], threshold: float, width: int) -> list[tuple]:
    distinct_docs = sorted(
        {
            text: (doc_id, shingles(text, width)) for doc_id, text in reversed(docs)
        }.values()
    )
    scored_pairs = [
        (left[0], right[0], jaccard(left[1], right[1]))
        for left, right in combinations(distinct_docs, 2)
    ]
    return [pair for pair in scored_pairs if pair[2] >= threshold]


def test_hamming_distance_never_exceeds_symmetric_difference(rng):
    texts = [text for _, text in make_near_duplicate_clusters(rng)]
    sketches = folded_sketches(to_binary_array(*shingle_sets(pa.array(texts), 5)))
    left, right = map(list, zip(*combinations(range(len(texts)), 2)))
    sets = [shingles(text) for text in texts]
    differences = np.array([len(sets[i] ^ sets[j]) for i, j in zip(left, right)])
    distances = hamming_distances(sketches.take(left), sketches.take(right)).to_numpy()
    assert (distances <= differences).all() and (distances[differences > 10] > 0).all()


@pytest.mark.parametrize("search", [ParityJoin(), MinHash()], ids=["parity", "minhash"])
def test_groups_match_brute_force_connected_components(spark, rng, as_if_huge, search):
    long_text = random_text(rng, 50_000)
    docs = [
        *make_near_duplicate_clusters(rng),
        *EDGE_CASE_ROWS,
        (1000, long_text),
        (1001, apply_random_edits(rng, long_text, 900)),
    ]
    docs.append((None, docs[0][1]))
    docs_df = corpus(spark, docs, "node", "digest", "size", "_row_key", "component_id")
    groups_df = search.groups(docs_df)
    expected = brute_force_components(docs)
    assert sorted_rows(groups_df, "doc_id", "n_shingles", "component_id") == sort_rows(
        expected
    )
    representatives = {
        doc
        for doc, (doc_id, _, component_id) in zip(docs, expected)
        if doc_id == component_id
    }
    assert sorted_rows(deduplicate_by_group(docs_df, groups_df)) == sort_rows(
        (*doc, *["clash"] * 5) for doc in representatives
    )


@pytest.mark.parametrize(
    "threshold, width, fewest_segments", [(0.75, 5, 256), (0.4, 2, 1)]
)
def test_parity_join_finds_all_similar_pairs(
    spark, rng, monkeypatch, threshold, width, fewest_segments
):
    monkeypatch.setattr(jaccard_join, "_FEWEST_SEGMENTS", fewest_segments)
    monkeypatch.setattr(linking, "_NODES_PER_SALT", 3)
    docs = make_near_duplicate_clusters(rng)
    assert sorted_rows(
        ParityJoin(threshold, width).pairs(corpus(spark, docs))
    ) == find_similar_pairs(docs, threshold, width)


@pytest.mark.parametrize("search", [ParityJoin(), MinHash()], ids=["parity", "minhash"])
def test_avoids_all_pairs_comparison_for_large_cluster_and_shared_passage(
    spark, rng, monkeypatch, search
):
    original = random_text(rng, 150)
    passage = random_text(rng, 70)
    texts = [
        original,
        *(apply_random_edits(rng, original, rng.randint(1, 7)) for _ in range(300)),
    ]
    docs = list(
        enumerate(
            texts
            + [f"{passage} {random_text(rng, rng.randint(12, 60))}" for _ in range(300)]
        )
    )
    pair_counts = []
    original_verified = BucketSearch._verified

    def count_and_verify(self, pairs, sets):
        pair_counts.append(pairs.count())
        return original_verified(self, pairs, sets)

    monkeypatch.setattr(BucketSearch, "_verified", count_and_verify)
    groups_df = search.groups(corpus(spark, docs))
    assert sorted_rows(
        groups_df, "doc_id", "n_shingles", "component_id"
    ) == brute_force_components(docs)
    assert sum(pair_counts) < 10 * len(docs)


def test_minhash_estimate_approximates_jaccard_similarity(spark, rng):
    texts = [random_text(rng, 400) for _ in range(60)]
    pairs = [
        (text, apply_random_edits(rng, text, 3 * i)) for i, text in enumerate(texts)
    ]
    left, right = map(MinHash().fingerprint, ("one", "other"))
    estimates = rows(
        frame(spark, "one string, other string", pairs).select(
            estimate_jaccard_similarity(left, right)
        )
    )
    errors = np.ravel(estimates) - [jaccard(*map(shingles, pair)) for pair in pairs]
    assert errors[0] == 0 and abs(errors.mean()) < 0.015 and np.abs(errors).max() < 0.15


def test_fingerprint_depends_on_full_shingle_set_and_seed(spark):
    prefix = "the same opening " * 100_000
    texts = [
        None,
        "",
        " \n",
        "One two",
        "one\ttwo ",
        "two one",
        prefix,
        f"{prefix} and a different end",
    ]
    fingerprints = [MinHash(seed=seed).fingerprint("text") for seed in (0, 1)]
    baseline, reseeded = zip(
        *rows(corpus(spark, list(enumerate(texts))).select(fingerprints))
    )
    assert [baseline.index(value) for value in baseline] == [0, 0, 0, 3, 3, 5, 6, 7]
    assert {len(value) for value in baseline} == {1000} and baseline[3] != reseeded[3]
