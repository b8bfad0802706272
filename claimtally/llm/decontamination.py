"""Detect evaluation benchmark contamination in a corpus by running a Wu-Manber search in each task."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_union,
    arrow_udf,
    call_function,
    col,
    concat_ws,
    lit,
    octet_length,
    sort_array,
    xxhash64,
)

from claimtally.llm.arrays import (
    hash_columns,
    to_list_array,
    counts_to_offsets,
    offsets_to_row_indices,
    places,
    records,
    run_length_encode,
    sort_hashes,
)
from claimtally.llm.frames import (
    scratch,
    unique_column_name,
    store,
    text_or_empty,
    with_struct_fields,
)
from claimtally.llm.ordering import with_global_index, with_exclusive_prefix_sum
from claimtally.llm.text import Words, alphanumeric, iter_text_chunks
from claimtally.llm.wu_manber import PatternMatcher
from claimtally.session import temporary_defaults

_SPANS_TYPE = "array<struct<start: long, end: long>>"
_HITS_SCHEMA = (
    f"n_words long, n_hit long, hit_spans {_SPANS_TYPE}, item_ids array<string>"
)
_ITEM_OVERHEAD_BYTES = 16


class _BenchmarkIndex:
    """An inverted index from distinct word windows to the benchmark items that contain them."""

    def __init__(self, items: pa.Table, window: int):
        self._item_ids = items["item_id"].combine_chunks().cast(pa.string())
        words = Words.of(items["text"].combine_chunks(), alphanumeric)
        n_words = np.diff(words.offsets)
        word_hashes = words.hashes()
        offsets = counts_to_offsets(np.maximum(n_words - window + 1, n_words > 0))
        item_idx = offsets_to_row_indices(offsets)
        starts = words.offsets[item_idx] + places(offsets)
        lengths = np.minimum(n_words[item_idx], window)
        window_hashes = lengths
        for offset in range(window):
            window_hashes = hash_columns(
                [window_hashes, word_hashes[starts + np.minimum(offset, lengths - 1)]]
            )
        order, window_hashes = sort_hashes(window_hashes)
        self._items = item_idx[order]
        self._item_offsets = run_length_encode(window_hashes)[1]
        distinct_idx = order[self._item_offsets[:-1]]
        self._patterns = PatternMatcher(
            words, starts[distinct_idx], lengths[distinct_idx]
        )

    def search(self, texts: pa.Array, previous_spans: pa.Array) -> pa.Array:
        """Return one hit record per text. Spans include ``previous_spans``; item ids come from this index only."""
        words = Words.of(texts, alphanumeric)
        positions, patterns = self._patterns.occurrences(words)
        text_idx = np.searchsorted(words.offsets, positions, "right") - 1

        # Pad each text by one position so that spans from adjacent texts are not merged.
        padded_offsets = words.offsets + np.arange(len(words.offsets))
        previous = previous_spans.flatten()
        previous_bases = np.repeat(
            padded_offsets[:-1], previous_spans.value_lengths().to_numpy()
        )
        starts = np.append(
            positions + text_idx, previous.field("start").to_numpy() + previous_bases
        )
        ends = positions + text_idx + self._patterns.lengths[patterns]
        starts, ends = _merge_intervals(
            starts, np.append(ends, previous.field("end").to_numpy() + previous_bases)
        )
        span_offsets = np.searchsorted(starts, padded_offsets)
        span_bases = padded_offsets[offsets_to_row_indices(span_offsets)]
        return records(
            n_words=np.diff(words.offsets),
            n_hit=np.diff(counts_to_offsets(ends - starts)[span_offsets]),
            hit_spans=to_list_array(
                records(start=starts - span_bases, end=ends - span_bases), span_offsets
            ),
            item_ids=self._items_of(text_idx, patterns, len(texts)),
        )

    def _items_of(
        self, text_idx: np.ndarray, patterns: np.ndarray, n_texts: int
    ) -> pa.Array:
        text_idx, patterns = np.divmod(np.unique(text_idx << 32 | patterns), 1 << 32)
        starts = self._item_offsets[patterns]
        offsets = counts_to_offsets(self._item_offsets[patterns + 1] - starts)
        pair_idx = offsets_to_row_indices(offsets)
        text_idx, item_idx = np.divmod(
            np.unique(
                text_idx[pair_idx] << 32
                | self._items[starts[pair_idx] + places(offsets)]
            ),
            1 << 32,
        )
        return to_list_array(
            self._item_ids.take(item_idx),
            np.searchsorted(text_idx, np.arange(n_texts + 1)),
        )


def _merge_intervals(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open intervals and return them in sorted order."""
    starts, ends = np.sort(starts), np.sort(ends)
    gaps = np.flatnonzero(starts[1:] > ends[:-1])
    return np.append(starts[:1], starts[gaps + 1]), np.append(ends[gaps], ends[-1:])


def _build_index_chunks(benchmark: DataFrame, window: int, max_bytes: int) -> DataFrame:
    """Split the benchmark into one or more chunks and return each chunk's pickled index in ``windows``.

    A chunk holds at most ``max_bytes`` of items, plus one additional item.
    """

    def build_index(chunk: pa.Table) -> pa.Table:
        # Standard pickle serialises classes by reference, so use cloudpickle, as Spark does for functions.
        return pa.table(
            {"windows": [cloudpickle.dumps(_BenchmarkIndex(chunk, window))]}
        )

    spark = benchmark.sparkSession
    placeholder = spark.range(0, 1, 1, 1).select(lit(None).cast("string"), lit(""))
    items = (
        benchmark.select(col("item_id").cast("string"), text_or_empty())
        .union(placeholder)
        .toDF("item_id", "text")
    )
    with_sizes = items.withColumn(
        "size", octet_length(concat_ws("", "item_id", "text")) + _ITEM_OVERHEAD_BYTES
    )
    with scratch(spark) as store_temp:
        ranked = with_global_index(
            with_sizes, [xxhash64("item_id", "text")], "position", store_temp
        )
        with_offsets = with_exclusive_prefix_sum(
            ranked, "size", "position", ranked.count(), "before"
        )
        chunks = with_offsets.withColumn(
            "portion", call_function("div", "before", lit(max_bytes))
        ).groupBy("portion")
        with temporary_defaults(spark, {"spark.sql.files.maxRecordsPerFile": "1"}):
            return store(chunks.applyInArrow(build_index, "windows binary"))


def _opened(uri: str) -> pa.NativeFile:
    file_system, path = FileSystem.from_uri(uri)
    return file_system.open_input_file(path)


def _arrow_can_open(uri: str) -> bool:
    try:
        _opened(uri).close()
    except (OSError, pa.ArrowException):
        return False
    return True


def _load_indexes_from_files(uris: list[str]) -> Iterator[_BenchmarkIndex]:
    for uri in uris:
        with _opened(uri) as file:
            for row in pq.ParquetFile(file).iter_batches(
                batch_size=1, use_threads=False
            ):
                yield pickle.loads(row["windows"][0].as_buffer())


def _load_indexes_from_broadcast(shared: Broadcast) -> Iterator[_BenchmarkIndex]:
    yield pickle.loads(shared.value)


def _find_hits(
    indexes: Iterable[_BenchmarkIndex], texts: pa.Array, spans: pa.Array
) -> pa.Array:
    """Search one or more indexes and return one hit record per text, merging in the existing ``spans``."""
    parent_indices, item_ids = [], []
    for index in indexes:
        hits = pa.concat_arrays(
            [index.search(texts[rows], spans[rows]) for rows in iter_text_chunks(texts)]
        )
        n_words, n_hit, spans, items = hits.flatten()
        parent_indices.append(items.value_parent_indices().to_numpy())
        item_ids.append(items.flatten())
    text_idx = np.concatenate(parent_indices)
    offsets = counts_to_offsets(np.bincount(text_idx, minlength=len(texts)))
    items = to_list_array(
        pa.concat_arrays(item_ids).take(np.argsort(text_idx)), offsets
    )
    return records(n_words=n_words, n_hit=n_hit, hit_spans=spans, item_ids=items)


def _search_documents(
    docs: DataFrame,
    load_indexes: Callable[[], Iterator[_BenchmarkIndex]],
    n_chunks: int,
) -> DataFrame:
    def search(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        cached_indexes = list(load_indexes()) if n_chunks == 1 else None
        for texts, spans in batches:
            yield _find_hits(cached_indexes or load_indexes(), texts, spans)

    previous_col = unique_column_name(docs, "earlier_items")
    docs = docs.withColumn(previous_col, col("item_ids"))
    docs = with_struct_fields(
        docs, arrow_udf(search, _HITS_SCHEMA)(text_or_empty(), "hit_spans")
    )
    return docs.withColumn(
        "item_ids", sort_array(array_compact(array_union(previous_col, "item_ids")))
    ).drop(previous_col)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = 13,
    min_percent: int = 5,
    max_bytes: int = 8 << 20,
) -> DataFrame:
    """Add ``n_words``, ``n_hit``, ``hit_spans`` (word offsets, end exclusive), ``item_ids`` and ``contaminated``.

    Words are runs of letters, digits and non-ASCII characters, with ASCII letters lowercased. A window is any
    ``window`` consecutive words of a ``benchmark`` item (``item_id``, ``text``), or the entire item if it is shorter.
    A word is a hit if it falls within a matched window. A document is contaminated if it has hits and they
    make up at least ``min_percent`` percent of its words. ``item_ids`` are deduplicated and sorted as strings.

    Null and empty texts have no words in either input. An item with a null id produces hits but is not listed.

    Documents are never shuffled. Each task builds an index over about ``max_bytes`` of benchmark text and writes it
    to the shared work folder. The documents are then scanned once, with each task loading one index at a time.
    If Arrow cannot open that folder, the fallback broadcasts each index in turn and scans the documents once per index.
    """
    index_chunks = _build_index_chunks(benchmark, window, max_bytes)
    files = index_chunks.inputFiles()
    docs = docs.withColumns(
        {
            "hit_spans": array().cast(_SPANS_TYPE),
            "item_ids": array().cast("array<string>"),
        }
    )
    if _arrow_can_open(files[0]):
        docs = _search_documents(
            docs, partial(_load_indexes_from_files, files), index_chunks.count()
        )
    else:
        for chunk_idx, (pickled_index,) in enumerate(index_chunks.toLocalIterator()):
            broadcast = docs.sparkSession.sparkContext.broadcast(pickled_index)
            docs = _search_documents(
                store(docs) if chunk_idx else docs,
                partial(_load_indexes_from_broadcast, broadcast),
                1,
            )
    n_hit = col("n_hit")
    return docs.withColumn(
        "contaminated", (n_hit > 0) & (100 * n_hit >= min_percent * col("n_words"))
    )
