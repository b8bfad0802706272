"""Line-level deduplication: remove boilerplate shared by many documents, such as menus, notices and licence lines."""

from __future__ import annotations

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    collect_set,
    count_distinct,
    lit,
    posexplode,
    sequence,
    size,
    split,
    struct,
    transform,
)

from claimtally.llm.frames import (
    evaluate_once,
    row_key,
    scratch,
    unique_column_name,
    store,
    text_digest,
    text_or_empty,
    with_struct_fields,
)
from claimtally.llm.text import make_text_udf


def _hash_lines(texts: pa.Array) -> pa.Array:
    """Return a 128-bit hash per normalised line, or null for blank lines. Lowercasing and stripping are ASCII-only."""
    normalised = (
        map(bytes.strip, text.lower().split(b"\n"))
        for text in texts.cast(pa.binary()).to_pylist()
    )
    hashes = [
        [xxhash.xxh3_128_digest(line) if line else None for line in lines]
        for lines in normalised
    ]
    return pa.array(hashes, pa.list_(pa.binary()))


def _rebuild_text(lines: Column, dropped_positions: Column) -> Column:
    retained_positions = array_except(
        sequence(lit(0), size(lines) - 1), dropped_positions
    )
    return struct(
        array_join(
            transform(retained_positions, lambda position: lines[position]), "\n"
        ).alias("text"),
        size(lines).cast("long").alias("n_lines"),
        size(dropped_positions).cast("long").alias("n_dropped"),
    )


def drop_common_lines(docs: DataFrame, min_docs: int = 10) -> DataFrame:
    """Remove from ``text`` every line found in at least ``min_docs`` documents; add ``n_lines`` and ``n_dropped``.

    Lines are split on line feeds and compared after trimming ASCII whitespace and lowercasing ASCII letters.
    Blank lines are always retained, and a null text becomes one blank line. Rows with the same id and text count as
    one document.

    Only hashes and positions are aggregated and joined. Each text is shuffled at most once, to join it with the
    positions to drop.
    """
    key_col = unique_column_name(docs, "row_key")
    dropped_col = unique_column_name(docs, "dropped")
    docs = docs.withColumn(key_col, row_key(text_digest()))
    hashes = make_text_udf(_hash_lines, "array<binary>")(text_or_empty())
    with scratch(docs.sparkSession) as store_temp:
        hashed = store_temp(docs.select(key_col, hashes.alias("hashes")))
        lines = hashed.select(
            key_col, posexplode("hashes").alias("position", "line")
        ).filter(col("line").isNotNull())
        common_lines = (
            lines.groupBy("line")
            .agg(count_distinct(key_col).alias("docs"))
            .filter(col("docs") >= min_docs)
        )
        lines_to_drop = lines.join(store_temp(common_lines), "line", "left_semi")
        positions = store(
            lines_to_drop.groupBy(key_col).agg(
                collect_set("position").alias(dropped_col)
            )
        )
    dropped_positions = coalesce(dropped_col, array().cast("array<int>"))
    rebuilt = evaluate_once(
        split(text_or_empty(), "\n"),
        lambda lines: _rebuild_text(lines, dropped_positions),
    )
    return with_struct_fields(docs.join(positions, key_col, "left"), rebuilt).drop(
        key_col, dropped_col
    )
