"""Verify bucketed candidate pairs and cluster near-duplicate texts into connected components.

A search method assigns each distinct text (a graph node) to buckets. Comparing all pairs in a bucket is infeasible
when it holds thousands of near duplicates, and is not needed to find connected components:

1. Compare each node with one leader chosen from its buckets. This connects most of a component in linear time.
2. Drop buckets whose nodes all belong to one component. Re-bucket the remaining large ones by their nodes' rarest
   shingles (prefix filtering), which separates out texts that are only loosely similar to the rest.
3. Compare the remaining cross-component pairs.

Every step is exact: a pair is skipped only if it cannot meet the threshold or its nodes are already connected.
"""

from __future__ import annotations

import itertools
import math
from abc import ABC, abstractmethod
from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    ceil,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    isnull,
    least,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
    rank,
    sequence,
    shiftright,
    struct,
    when,
    xxhash64,
)

from claimtally.llm.arrays import (
    to_binary_array,
    get_binary_buffers,
    to_list_array,
    records,
)
from claimtally.llm.components import find_connected_components
from claimtally.llm.frames import (
    Store,
    join_one_row_per_key,
    row_key,
    scratch,
    unique_column_name,
    prepare_for_skew_join,
    store,
    text_digest,
    text_or_empty,
)
from claimtally.llm.parity import folded_sketches, hamming_distances
from claimtally.llm.text import shingle_sets, make_text_udf

SketchFunction = Callable[[np.ndarray, np.ndarray], pa.Array]

# Up to this many unresolved pairs per posting, direct comparison is cheaper than another pruning round.
_CHEAP_PAIRS_PER_POSTING = 8
_NODES_PER_SALT = 256
_POSTING_COLUMNS = ("key", "node", "size", "misses", "reach")


@dataclass(frozen=True)
class Corpus:
    """Input documents with their ``rows`` (``doc_id``, ``digest``) and distinct ``texts``.

    Each text has a ``node`` ID, a ``digest``, its minimum ``doc_id``, its shingle set ``size`` and a ``summary`` sketch.
    """

    docs: DataFrame
    rows: DataFrame
    texts: DataFrame

    def spelled_out(self, texts: DataFrame) -> DataFrame:
        """Look up the content of the given distinct texts by digest, returning ``node`` and ``text``."""
        keyed_texts = self.docs.select(
            text_digest().alias("digest"), text_or_empty().alias("text")
        )
        return join_one_row_per_key(
            keyed_texts, texts.select("digest", "node"), "digest"
        ).select("node", "text")


def _join_node_attributes(pairs: DataFrame, attributes: DataFrame) -> DataFrame:
    """Add the attributes of each pair's ``node`` as the struct ``own``, and those of ``other`` as ``theirs``.

    High-degree nodes are always in ``other``, which is joined last: only then are the rows wide enough for Spark
    to split the skewed partitions.
    """
    node_structs = attributes.select("node", struct("*").alias("own"))
    return pairs.join(node_structs, "node").join(
        node_structs.toDF("other", "theirs"), "other"
    )


def _intersection_sizes(left: pa.Array, right: pa.Array) -> pa.Array:
    sets = (
        [np.frombuffer(value, np.uint64) for value in side.to_pylist()]
        for side in (left, right)
    )
    return pa.array(
        [len(np.intersect1d(a, b, assume_unique=True)) for a, b in zip(*sets)],
        pa.int64(),
    )


def _decode_shingle_sets(sets: pa.Array) -> pa.Array:
    data, offsets = get_binary_buffers(sets)
    return to_list_array(data.copy().view(np.int64), offsets // 8)


def _with_roots(nodes: DataFrame, roots: DataFrame) -> DataFrame:
    return (
        nodes.drop("root")
        .join(roots, "node", "left")
        .withColumn("root", coalesce("root", "node"))
    )


def _filter_unresolved_buckets(postings: DataFrame) -> DataFrame:
    """Return the postings of buckets that span multiple components.

    Adds the bucket's node count (``members``) and largest component (``majority``). A posting's ``reach`` is the
    size of the largest set that its node can match through this bucket.
    """
    components = postings.groupBy("key", "root").agg(
        count("*").alias("nodes"), F.min("size").alias("smallest")
    )
    buckets = components.groupBy("key").agg(
        count("*").alias("groups"),
        F.sum("nodes").alias("members"),
        F.max(struct("nodes", "root")).root.alias("majority"),
        F.min("smallest").alias("smallest"),
    )
    unresolved = postings.join(
        prepare_for_skew_join(buckets.filter(col("groups") > 1)), "key"
    )
    return unresolved.filter(col("reach") >= col("smallest")).select(
        *_POSTING_COLUMNS, "root", "members", "majority"
    )


def _count_excess_pairs(postings: DataFrame) -> int:
    """Return how far the pair count of the unresolved buckets exceeds the direct comparison budget."""
    pair_count = when(col("root") != col("majority"), col("members")).otherwise(0)
    return postings.agg(F.sum(pair_count - _CHEAP_PAIRS_PER_POSTING)).first()[0] or 0


def _is_candidate_pair(other: Column) -> Column:
    return (
        (col("root") != other.root)
        & (col("size") <= other.reach)
        & (other.size <= col("reach"))
    )


def _pair_with_bucket_leaders(postings: DataFrame, iteration: int) -> DataFrame:
    """Pair each node with at most one bucket leader.

    The first iteration picks the node with the largest total bucket size as leader. Later ones pick pseudo-randomly.
    """
    score = (
        xxhash64("node", lit(iteration))
        if iteration
        else F.sum("members").over(Window.partitionBy("node"))
    )
    scored = postings.select(
        "key",
        struct(score.alias("merit"), "node", "root", "size", "reach").alias("leader"),
    )
    with_leaders = postings.join(
        prepare_for_skew_join(
            scored.groupBy("key").agg(F.max("leader").alias("leader"))
        ),
        "key",
    )
    return (
        with_leaders.filter(_is_candidate_pair(col("leader")))
        .groupBy("node")
        .agg(F.max("leader").node.alias("other"))
    )


@dataclass(frozen=True)
class BucketSearch(ABC):
    """Links texts whose sets of ``width``-word shingles have a Jaccard similarity of at least ``threshold``.

    Texts are tokenised on ASCII whitespace, with A-Z lowercased. A text shorter than ``width`` words is one shingle.
    Null and blank texts have no shingles and are never linked. Shingles are compared by their 64-bit hashes.
    """

    threshold: float = 0.75
    width: int = 5

    def __post_init__(self):
        if not 0 < self.threshold <= 1 or self.width < 1:
            raise ValueError("Need 0 < threshold <= 1 and width >= 1.")

    @abstractmethod
    def summariser(self) -> SketchFunction:
        """Return the function that executors use to sketch each shingle set as a short list of integers."""

    @abstractmethod
    def postings(self, corpus: Corpus, keep: Store) -> DataFrame:
        """Return inverted index rows with the bucket ``key``, ``node``, ``size`` and ``misses``.

        Two nodes that first collide in this bucket differ in at least ``misses`` shingles.
        """

    @property
    def ratio(self) -> tuple[int, int]:
        """The threshold as an integer ratio, so that a pair exactly at the threshold is never lost to rounding."""
        return Fraction(self.threshold).limit_denominator(1_000_000).as_integer_ratio()

    def tolerates(self, difference: Column, total_size: Column) -> Column:
        """Check whether two sets meet the threshold, given their symmetric difference size and the sum of their sizes."""
        numerator, denominator = self.ratio
        return difference * (denominator + numerator) <= total_size * (
            denominator - numerator
        )

    def groups(self, docs: DataFrame) -> DataFrame:
        """Assign each document to a connected component of near duplicates.

        Returns ``doc_id``, ``n_shingles``, ``component_id``, ``class_id``, ``is_first`` and the text's ``digest``
        for each input row.

        ``component_id`` is the minimum ID in the component, and ``class_id`` the minimum ID with identical text.
        Documents with null IDs are linked as usual, but nulls are ignored when taking the minimum. ``is_first``
        marks the component's representative document and any duplicate rows of it.
        """
        with scratch(docs.sparkSession) as keep:
            corpus, postings, sets = self._prepare(docs, keep)
            texts = corpus.texts.withColumnRenamed("doc_id", "class_id").drop("summary")
            texts = _with_roots(texts, self._connect(postings, sets, keep))
            representative = F.min(
                struct(isnull("class_id").alias("nameless"), "class_id", "digest")
            )
            texts = texts.join(
                prepare_for_skew_join(
                    texts.groupBy("root").agg(representative.alias("first"))
                ),
                "root",
            )
            rows = corpus.rows.join(texts, "digest")
            first = col("first")
            is_empty = col("size") == 0
            is_first = (first.digest == col("digest")) & first.class_id.eqNullSafe(
                col("doc_id")
            )
            return store(
                rows.select(
                    "doc_id",
                    col("size").alias("n_shingles"),
                    when(is_empty, col("doc_id"))
                    .otherwise(first.class_id)
                    .alias("component_id"),
                    when(is_empty, col("doc_id"))
                    .otherwise(col("class_id"))
                    .alias("class_id"),
                    (is_empty | is_first).alias("is_first"),
                    "digest",
                )
            )

    def pairs(self, docs: DataFrame) -> DataFrame:
        """Return all verified pairs of distinct texts: the smaller ``class_id``, ``other_class_id`` and ``jaccard``.

        Unlike ``groups``, the output grows quadratically with the size of a near-duplicate cluster.
        """
        with scratch(docs.sparkSession) as keep:
            corpus, postings, sets = self._prepare(docs, keep)
            edges = self._verified(self._pairs_across_groups(postings), sets)
            with_ids = _join_node_attributes(
                edges, corpus.texts.select("node", "doc_id")
            )
            id_cols = ("own.doc_id", "theirs.doc_id")
            sorted_ids = array_sort(array(*id_cols))
            return store(
                with_ids.select(
                    sorted_ids[0].alias("class_id"),
                    sorted_ids[1].alias("other_class_id"),
                    "jaccard",
                )
            )

    def _prepare(
        self, docs: DataFrame, keep: Store
    ) -> tuple[Corpus, DataFrame, DataFrame]:
        """Build the corpus, the postings of all buckets with multiple nodes, and the shingle sets of those nodes."""
        width, sketch_fn = self.width, self.summariser()

        def compute_profiles(texts: pa.Array) -> pa.Array:
            shingles, offsets = shingle_sets(texts, width)
            return records(size=np.diff(offsets), summary=sketch_fn(shingles, offsets))

        profiles = make_text_udf(compute_profiles, "size long, summary array<long>")(
            text_or_empty()
        )
        rows = keep(
            docs.select(
                "doc_id", text_digest().alias("digest"), profiles.alias("profile")
            )
        )
        texts = rows.groupBy("digest").agg(
            F.min("doc_id").alias("doc_id"), F.first("profile").alias("profile")
        )
        texts = keep(
            texts.select(
                monotonically_increasing_id().alias("node"),
                "digest",
                "doc_id",
                "profile.*",
            )
        )
        corpus = Corpus(docs, rows.drop("profile"), texts)

        numerator, denominator = self.ratio
        initial_cols = {
            "reach": floor(col("size") * denominator / numerator),
            "root": col("node"),
        }
        postings = keep(
            _filter_unresolved_buckets(
                self.postings(corpus, keep).withColumns(initial_cols)
            )
        )
        shingles = make_text_udf(
            lambda texts: to_binary_array(*shingle_sets(texts, width)), "binary"
        )("text")
        candidates = corpus.spelled_out(
            keep(texts.join(postings.select("node").distinct(), "node").drop("summary"))
        )
        return (
            corpus,
            postings,
            keep(candidates.select("node", shingles.alias("shingles"))),
        )

    def _connect(self, postings: DataFrame, sets: DataFrame, keep: Store) -> DataFrame:
        """Return the component root of every node that is directly or transitively linked to a smaller node ID."""
        roots, excess = postings.select("node", "root").limit(0), math.inf

        def merge_components(pairs: DataFrame) -> DataFrame:
            return find_connected_components(
                roots.union(self._verified(pairs, sets).select("node", "other")), keep
            )

        for iteration in itertools.count():
            roots = merge_components(_pair_with_bucket_leaders(postings, iteration))
            postings = keep(
                _filter_unresolved_buckets(
                    _with_roots(postings.select(*_POSTING_COLUMNS), roots)
                )
            )
            previous_excess = excess
            excess = _count_excess_pairs(postings)
            if excess > 0 and not iteration:
                postings = keep(
                    _filter_unresolved_buckets(
                        self._without_crowds(postings, sets, keep)
                    )
                )
                excess = _count_excess_pairs(postings)
            if not 0 < excess < previous_excess / 2:
                break
        return (
            roots
            if postings.isEmpty()
            else merge_components(self._pairs_across_groups(postings))
        )

    def _without_crowds(
        self, postings: DataFrame, sets: DataFrame, keep: Store
    ) -> DataFrame:
        """Replace oversized buckets with buckets keyed by their nodes' rarest shingles (prefix filtering).

        Two sets that first collide on a shingle share none of the rarer ones, which tightens their ``reach`` bound.
        """
        is_oversized = col("members") > _CHEAP_PAIRS_PER_POSTING
        nodes = sets.join(
            postings.filter(is_oversized).select("node", "size", "root").distinct(),
            "node",
        )
        keys = explode(make_text_udf(_decode_shingle_sets, "array<long>")("shingles"))
        shingles = nodes.select(keys.alias("key"), "node", "size", "root")
        shingles = shingles.join(
            prepare_for_skew_join(shingles.groupBy("key").count()), "key"
        )
        shingles = shingles.withColumn(
            "misses",
            rank().over(Window.partitionBy("node").orderBy("count", "key")) - 1,
        )
        numerator, denominator = self.ratio
        size = col("size")
        max_overlap = col("size") - col("misses")
        prefixes = shingles.filter(
            (col("count") > 1) & (max_overlap * denominator >= size * numerator)
        )
        prefixes = prefixes.withColumn(
            "reach", floor(max_overlap * (denominator + numerator) / numerator) - size
        )
        return keep(prefixes.select(*_POSTING_COLUMNS, "root")).union(
            postings.filter(~is_oversized).select(*_POSTING_COLUMNS, "root")
        )

    def _pairs_across_groups(self, postings: DataFrame) -> DataFrame:
        """Return the distinct cross-component candidate pairs that share a bucket. Large buckets are salted."""
        n_salts = ceil(col("members") / _NODES_PER_SALT)
        is_minority = col("root") != col("majority")
        probes = postings.filter(is_minority).withColumn(
            "salt", explode(sequence(lit(0), n_salts - 1))
        )
        salted = postings.select(
            "key",
            pmod(xxhash64("node"), n_salts).alias("salt"),
            struct("*").alias("met"),
        )
        other = col("met")
        is_canonical_order = (other.root == other.majority) | (col("node") < other.node)
        may_match = self.tolerates(
            greatest("misses", other.misses), col("size") + other.size
        )
        pairs = probes.join(salted, ["key", "salt"]).filter(
            is_canonical_order & _is_candidate_pair(other) & may_match
        )
        return (
            pairs.select(least("node", other.node), greatest("node", other.node))
            .toDF("node", "other")
            .distinct()
        )

    def _screened(self, pairs: DataFrame, sets: DataFrame) -> DataFrame:
        """Drop pairs whose parity sketches show that they cannot meet the threshold."""
        sketches = sets.select(
            "node",
            "size",
            make_text_udf(folded_sketches, "binary")("shingles").alias("sketch"),
        )
        distance = make_text_udf(hamming_distances, "long")(
            "own.sketch", "theirs.sketch"
        )
        may_match = self.tolerates(distance, col("own.size") + col("theirs.size"))
        return (
            _join_node_attributes(pairs, sketches)
            .filter(may_match)
            .select("node", "other")
        )

    def _verified(self, pairs: DataFrame, sets: DataFrame) -> DataFrame:
        """Return the pairs that meet the threshold, with their exact ``jaccard`` similarity."""
        sets = sets.withColumn("size", shiftright(length("shingles"), 3).cast("long"))
        overlap = make_text_udf(_intersection_sizes, "long")(
            "own.shingles", "theirs.shingles"
        )
        total_size = col("own.size") + col("theirs.size")
        edges = _join_node_attributes(self._screened(pairs, sets), sets).filter(
            self.tolerates(total_size - 2 * overlap, total_size)
        )
        return edges.select(
            "node", "other", (overlap / (total_size - overlap)).alias("jaccard")
        )


def deduplicate_by_group(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """Keep one row, the one with the minimum ID, per component that ``BucketSearch.groups`` found in ``docs``."""
    join_key = unique_column_name(docs, "row_key")
    representatives = (
        groups.filter("is_first")
        .select(row_key(col("digest")).alias(join_key))
        .distinct()
    )
    return join_one_row_per_key(
        docs.withColumn(join_key, row_key(text_digest())), representatives, join_key
    ).drop(join_key)
