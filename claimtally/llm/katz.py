"""An n-gram language model with Katz backoff, trained on a full corpus and never collected to the driver.

    P(w | h) = c*(h w) / c(h)          if the model contains h w
             = alpha(h) P(w | h')      otherwise, where h' is h without its first word

c* is the Good-Turing discounted count. The backoff weight alpha(h) redistributes exactly the mass discounted from the
continuations of h to all other words. It is stored as two integer sums over those continuations, of c*(h w) and of
c*(h' w), so it does not depend on Spark's aggregation order.

Text is split on ASCII whitespace, with ASCII letters lowercased. An end token is appended, and also serves as the
history of a text's first word. All out-of-vocabulary words map to one token, which receives the mass discounted from
known words. Words and n-grams are identified by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    desc,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)

from claimtally.llm.arrays import (
    to_list_array,
    counts_to_offsets,
    places,
    iter_cache_slices,
)
from claimtally.llm.count_tables import (
    MAX_HISTOGRAM_COUNT,
    Columns,
    CountTable,
    decode_responses,
    map_blocks,
    lookup_keys,
    pack,
    sum_by_key,
    unpack,
    unpack_shard,
)
from claimtally.llm.frames import (
    Store,
    get_block_bytes,
    scratch,
    choose_shard_count,
    store,
    text_or_empty,
)
from claimtally.llm.ordering import with_global_index
from claimtally.llm.text import Words, iter_text_chunks
from claimtally.operators.totals import union_by_name

# Discounted counts are fixed-point integers in units of 1/10,000.
_COUNT_SCALE = 10_000
_BYTES_PER_TOKEN = 6
_WORD_BATCHES_PER_BLOCK = 50
_END_TOKEN_ID = 0
_BLOCK_SCHEMA = "doc_ids array<long>, lengths array<long>, tokens binary"
_SCORES_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, base_score double, score double"
)


def compute_good_turing_discounts(
    counts_of_counts: list[int], max_discounted: int
) -> np.ndarray:
    """Return the fixed-point discounts for counts 0, 1, ... ``max_discounted``, plus one entry for all higher counts.

    Falls back to a discount of 0.5 where the counts of counts are too irregular for Katz's formula to give a valid one.
    """
    n, k = counts_of_counts, max_discounted
    cutoff_ratio = (k + 1) * n[k + 1] / n[1] if n[1] else 1
    discounts = np.zeros(k + 2, np.int64)
    for count in range(1, k + 1):
        turing_discount = (
            count - (count + 1) * n[count + 1] / n[count] if n[count] else 0
        )
        discount = (
            round(_COUNT_SCALE * turing_discount / (1 - cutoff_ratio))
            if cutoff_ratio < 1
            else 0
        )
        discounts[count] = (
            discount if 0 < discount < count * _COUNT_SCALE else _COUNT_SCALE // 2
        )
    return discounts


def _apply_discounts(counts: np.ndarray, discounts: np.ndarray) -> np.ndarray:
    return counts * np.int64(_COUNT_SCALE) - discounts.take(counts, mode="clip")


def _history_total(
    count: np.ndarray | int, discounted_sum: np.ndarray | int
) -> np.ndarray | int:
    """Return a history's fixed-point count. If nothing was discounted, add one to reserve mass for unseen words."""
    total = count * np.int64(_COUNT_SCALE)
    return total + (discounted_sum == total) * _COUNT_SCALE


def _tokenise_documents(docs: DataFrame) -> DataFrame:
    """Tokenise into blocks of whole documents. ``tokens`` index the block-local ``words``, most frequent first."""
    block_bytes = get_block_bytes(docs.sparkSession)

    def tokenise_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in iter_text_chunks(batch["text"], block_bytes):
                texts, hashes, lengths = batch["text"][rows], [], []
                for words in (
                    Words.of(texts[chunk]) for chunk in iter_text_chunks(texts)
                ):
                    positive_hashes = np.maximum(words.hashes() >> 1, 1).view(np.int64)
                    hashes.append(
                        np.insert(positive_hashes, words.offsets[1:], _END_TOKEN_ID)
                    )
                    lengths.append(np.diff(words.offsets) + 1)
                encoded = pa.array(np.concatenate(hashes)).dictionary_encode()
                tokens = encoded.indices.to_numpy()
                words = encoded.dictionary.to_numpy()
                frequency_order = np.argsort(-np.bincount(tokens))
                block_offsets = np.array([0, len(texts)])
                columns = {
                    "doc_ids": to_list_array(batch["doc_id"][rows], block_offsets),
                    "lengths": to_list_array(np.concatenate(lengths), block_offsets),
                    "tokens": pack(
                        [np.argsort(frequency_order).astype(np.uint32).take(tokens)]
                    ),
                    "words": pack([words[frequency_order]]),
                }
                yield pa.record_batch(columns)

    texts = docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    return texts.mapInArrow(
        tokenise_batches, f"{_BLOCK_SCHEMA}, words binary"
    ).withColumn("block", monotonically_increasing_id())


def _tokens_per_shard(docs: DataFrame) -> int:
    return get_block_bytes(docs.sparkSession) // _BYTES_PER_TOKEN


def _count_tokens(blocks: DataFrame) -> int:
    return (
        blocks.select(explode("lengths").alias("length"))
        .agg(F.sum("length"))
        .first()[0]
        or 0
    )


def _build_vocabulary(
    blocks: DataFrame, n_shards: int, store_temp: Store
) -> tuple[CountTable, CountTable, int]:
    """Return the hash-to-id table, the id-to-count table and the vocabulary size. Frequent words get small ids."""

    def count_words(block: pa.RecordBatch) -> Columns:
        return [*unpack(block["words"], 1), np.bincount(*unpack(block["tokens"], 1))]

    def unpack_rows(shard: pa.RecordBatch) -> dict:
        word, count = unpack_shard(shard["entries"], 1, 1)
        return {"word": word.astype(np.int64), "count": count.astype(np.int64)}

    def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        while block_batches := list(islice(batches, _WORD_BATCHES_PER_BLOCK)):
            columns = pa.Table.from_batches(block_batches).columns
            yield pa.record_batch(
                {"entries": pack([column.to_numpy() for column in columns])}
            )

    word_counts = sum_by_key(
        blocks.select("words", "tokens"), count_words, (1, 1), n_shards, store_temp
    )
    words = map_blocks(word_counts.frame, unpack_rows, "word long, count long")
    ranked = with_global_index(words, [desc("count"), col("word")], "rank", store_temp)
    vocab_blocks = ranked.select("word", col("rank") + 1, "count").mapInArrow(
        pack_blocks, "entries binary"
    )
    ids = sum_by_key(
        vocab_blocks,
        lambda block: unpack(block["entries"], 3)[:2],
        (1, 1),
        n_shards,
        store,
    )
    counts = sum_by_key(
        vocab_blocks,
        lambda block: unpack(block["entries"], 3)[1:],
        (1, 1),
        n_shards,
        store,
    )
    return ids, counts, ranked.count()


def _with_word_ids(
    blocks: DataFrame, word_ids: CountTable, n_replicas: int = 1
) -> DataFrame:
    """Replace each block's ``tokens`` with vocabulary ids, using 0 for out-of-vocabulary words."""

    def unpack_words(block: pa.RecordBatch) -> Columns:
        return unpack(block["words"], 1)

    def encode_tokens(block: pa.RecordBatch) -> dict:
        (ids,), (tokens,) = decode_responses(
            unpack_words(block), block["answers"], 1
        ), unpack(block["tokens"], 1)
        return {name: block[name] for name in ("block", "doc_ids", "lengths")} | {
            "tokens": pack([ids.take(tokens)])
        }

    responses = lookup_keys(
        blocks.select("block", "words"), unpack_words, [word_ids], n_replicas
    )
    return map_blocks(
        blocks.join(responses.hint("merge"), "block"),
        encode_tokens,
        f"block long, {_BLOCK_SCHEMA}",
    )


def _extract_ngrams(block: pa.RecordBatch, order: int) -> Columns:
    """Return the n-gram ending at each token. The block's final end token wraps around to precede its first text."""
    (tokens,) = unpack(block["tokens"], 1)
    return [np.roll(tokens, lag) for lag in reversed(range(order))]


def _count_ngrams(
    blocks: DataFrame, order: int, n_shards: int, min_count: int
) -> CountTable:
    def extract_occurrences(block: pa.RecordBatch) -> Columns:
        within_text = (
            places(counts_to_offsets(block["lengths"].flatten().to_numpy()))
            >= order - 2
        )
        return [*_extract_ngrams(block, order), within_text]

    return sum_by_key(
        blocks.select("tokens", "lengths"),
        extract_occurrences,
        (order, 1),
        n_shards,
        store,
        min_count,
    )


def _compute_backoff_sums(
    counts: CountTable,
    lower_counts: CountTable,
    discounts: np.ndarray,
    lower_discounts: np.ndarray,
) -> CountTable:
    """For each history h, sum c*(h w) and c*(h' w) over the continuations w stored in the model."""
    order = counts.key_width

    def extract_suffixes(shard: pa.RecordBatch) -> Columns:
        return unpack_shard(shard["entries"], order, 1)[1:order]

    def discount_counts(shard: pa.RecordBatch) -> Columns:
        *ngram, count = unpack_shard(shard["entries"], order, 1)
        (suffix_count,) = decode_responses(ngram[1:], shard["answers"], 1)
        return [
            *ngram[:-1],
            _apply_discounts(count, discounts),
            _apply_discounts(suffix_count, lower_discounts),
        ]

    count_blocks = counts.frame.select(col("shard").alias("block"), "entries")
    with scratch(count_blocks.sparkSession) as store_temp:
        joined = count_blocks.join(
            store_temp(
                lookup_keys(count_blocks, extract_suffixes, [lower_counts])
            ).hint("merge"),
            "block",
        )
        return sum_by_key(joined, discount_counts, (order - 1, 2), counts.shards, store)


@dataclass(frozen=True)
class _ModelStats:
    """Summary statistics needed by every task. ``losses`` maps each n-gram order, from 1, to its discounts."""

    tokens: int
    words: int
    kept_by_words: int
    losses: dict[int, np.ndarray]

    def probability(
        self, ngrams: list[Columns], histories: list[Columns]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's probability and the total count of its history.

        Both arguments hold lookup results for n-gram orders 1, 2, ...: ``ngrams`` for those ending at the token, and
        ``histories`` for those ending at the previous token.
        """
        order, count = len(ngrams), ngrams[-1][0]
        if order == 1:
            total = _history_total(self.tokens, self.kept_by_words)
            unseen_prob = (total - self.kept_by_words) / total
        else:
            lower_prob, lower_total = self.probability(ngrams[:-1], histories)
            history_count, discounted_sum, lower_sum = histories[order - 2]
            total = _history_total(history_count, discounted_sum)
            unseen_prob = (
                (total - discounted_sum)
                / total
                / ((lower_total - lower_sum) / lower_total)
                * lower_prob
            )
        return (
            np.where(
                count > 0,
                _apply_discounts(count, self.losses[order]) / total,
                unseen_prob,
            ),
            total,
        )

    def scores(self, block: pa.RecordBatch) -> dict:
        max_order = len(self.losses)
        ngrams = [
            decode_responses(
                _extract_ngrams(block, order),
                block[f"answers_{order}"],
                1 if order == max_order else 3,
            )
            for order in range(1, max_order + 1)
        ]
        histories = [
            [np.roll(column, 1) for column in columns] for columns in ngrams[:-1]
        ]
        counts = ngrams[0][0]
        scores, base_scores = np.empty((2, len(counts)))
        for chunk in iter_cache_slices(len(counts)):
            inputs = (
                [[column[chunk] for column in columns] for columns in by_order]
                for by_order in (ngrams, histories)
            )
            scores[chunk] = np.log10(self.probability(*inputs)[0])
            base_scores[chunk] = np.log10(
                (counts[chunk] + 0.5) / (self.tokens + 0.5 * (self.words + 1))
            )

        lengths = block["lengths"].flatten()
        sum_per_text = partial(
            np.add.reduceat, indices=counts_to_offsets(lengths.to_numpy())[:-1]
        )
        return {
            "doc_id": block["doc_ids"].flatten(),
            "n_tokens": lengths,
            "n_known": sum_per_text(counts > 0),
            "base_score": sum_per_text(base_scores),
            "score": sum_per_text(scores),
        }


@dataclass(frozen=True)
class KatzModel:
    """A fitted model, with materialised tables of n-gram ``counts`` and per-history ``backoffs`` keyed by order."""

    word_ids: CountTable
    counts: dict[int, CountTable]
    backoffs: dict[int, CountTable]
    totals: _ModelStats
    training_blocks: DataFrame

    def score(
        self, docs: DataFrame, *, and_training: bool = False, n_passes: int = 2
    ) -> DataFrame:
        """Score each row, returning ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score``.

        ``score`` is the text's log10 probability. ``base_score`` is a baseline from a unigram model with add-0.5
        smoothing. A null or empty text consists of only the end token. If ``and_training`` is set, the training
        rows are also scored, without rereading their source.

        Lookup results use more disk space than the text itself, so rows are scored in ``n_passes`` passes, and
        each pass's lookup results are deleted before the next one starts.
        """
        with scratch(docs.sparkSession) as store_temp:
            tokenised = store_temp(_tokenise_documents(docs))
            n_tokens = _count_tokens(tokenised) + and_training * self.totals.tokens
            n_replicas = (
                n_tokens // (2 * _tokens_per_shard(docs) * self.word_ids.shards) + 1
            )
            blocks = store(_with_word_ids(tokenised, self.word_ids, n_replicas))
        if and_training:
            blocks = blocks.union(
                self.training_blocks.withColumn("block", bitwise_not("block"))
            )
        pass_id = pmod(xxhash64("block"), lit(n_passes))
        return union_by_name(
            [
                self._scored(blocks.filter(pass_id == i), n_replicas)
                for i in range(n_passes)
            ]
        )

    def _scored(self, blocks: DataFrame, n_replicas: int) -> DataFrame:
        requests = blocks.select("block", "tokens")
        with scratch(blocks.sparkSession) as store_temp:
            # The highest order needs the most disk space, so look it up first, before other results are stored.
            for order in sorted(self.counts, reverse=True):
                tables = [
                    by_order[order]
                    for by_order in (self.counts, self.backoffs)
                    if order in by_order
                ]
                responses = store_temp(
                    lookup_keys(
                        requests,
                        partial(_extract_ngrams, order=order),
                        tables,
                        n_replicas,
                    )
                )
                blocks = blocks.join(
                    responses.withColumnRenamed("answers", f"answers_{order}").hint(
                        "merge"
                    ),
                    "block",
                )
            return store(map_blocks(blocks, self.totals.scores, _SCORES_SCHEMA))


def fit_katz_model(
    docs: DataFrame, *, order: int = 3, max_discounted: int = 5, min_count: int = 1
) -> KatzModel:
    """Fit a Katz backoff model on all n-grams up to ``order``, discounting counts up to ``max_discounted``.

    By default, no n-grams are pruned. N-grams of order 3 or higher seen fewer than ``min_count`` times are pruned and
    their full count goes to the backoff mass; they still contribute to discounts and totals. Input rows are not
    deduplicated. A model fitted on empty input has an empty vocabulary and assigns probability 1 to every token.
    """
    if order < 1 or min_count < 1 or not 1 <= max_discounted < MAX_HISTOGRAM_COUNT:
        raise ValueError(
            f"Need order >= 1, min_count >= 1 and 1 <= max_discounted < {MAX_HISTOGRAM_COUNT}."
        )
    spark = docs.sparkSession
    with scratch(spark) as store_temp:
        tokenised = store_temp(_tokenise_documents(docs))
        n_tokens = _count_tokens(tokenised)
        n_shards = choose_shard_count(spark, n_tokens, _tokens_per_shard(docs))
        word_ids, word_counts, vocab_size = _build_vocabulary(
            tokenised, n_shards, store_temp
        )
        blocks = store(_with_word_ids(tokenised, word_ids))
    counts = {
        n: _count_ngrams(blocks, n, n_shards, min_count if n > 2 else 1)
        for n in range(order, 1, -1)
    }
    counts[1] = word_counts

    histograms = {n: table.counts_of_counts() for n, table in counts.items()}
    discounts = {
        n: compute_good_turing_discounts(histogram, max_discounted)
        for n, histogram in histograms.items()
    }
    backoffs = {
        n: _compute_backoff_sums(
            counts[n + 1], counts[n], discounts[n + 1], discounts[n]
        )
        for n in range(1, order)
    }
    discounted_sum = n_tokens * _COUNT_SCALE - sum(
        int(discount) * n_words
        for discount, n_words in zip(discounts[1], histograms[1])
    )
    return KatzModel(
        word_ids,
        counts,
        backoffs,
        _ModelStats(n_tokens, vocab_size, discounted_sum, discounts),
        blocks,
    )
