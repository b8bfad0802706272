"""Small test corpora and reference implementations of the text operations. All texts are synthetic."""

import random
import re
import string
from itertools import combinations

import pyarrow.parquet as pq
from pyspark.sql.types import StructType

from tests.datasets import arrow_table
from tests.helpers import frame

DOCUMENT_SCHEMA = "doc_id long, text string, source string"
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_SYLLABLES = "ba ce di fo gu ha je ki lo mu né pö ra se ti vo".split()

# Null and blank texts, a null id, a duplicate row, a duplicate id, and characters that only look like whitespace.
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\x0b\x0c"),
    (9004, "\n\n"),
    (None, "A row without an id"),
    (None, None),
    (9005, "The same row twice"),
    (9005, "The same row twice"),
    (9006, "One id with"),
    (9006, "two different texts"),
    (-9007, "ÉCOLE école İ K 😀 a b c\x00d\x1ce\x85f"),
]


def lower(text: str | None) -> str:
    return (text or "").translate(_LOWER)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", lower(text))


def shingles(text: str | None, width: int = 5) -> set[tuple[str, ...]]:
    tokens = words(text)
    return {
        tuple(tokens[start : start + width])
        for start in range(max(len(tokens) - width + 1, bool(tokens)))
    }


def jaccard(left: set, right: set) -> float:
    return len(left & right) / (len(left | right) or 1)


def brute_force_components(
    docs: list[tuple], threshold: float = 0.75, width: int = 5
) -> list[tuple]:
    """Compare all pairs and return each row's ``doc_id``, shingle count and lowest id in its connected component."""
    shingle_sets = [shingles(text, width) for _, text, *_ in docs]
    labels = list(range(len(docs)))
    for i, j in combinations(range(len(docs)), 2):
        if (
            labels[i] != labels[j]
            and jaccard(shingle_sets[i], shingle_sets[j]) >= threshold
        ):
            labels = [labels[i] if label == labels[j] else label for label in labels]
    ids = {
        label: [
            doc[0]
            for doc, doc_label in zip(docs, labels)
            if doc_label == label and doc[0] is not None
        ]
        for label in labels
    }
    return [
        (doc[0], len(shingle_set), min(ids[label], default=None))
        for doc, shingle_set, label in zip(docs, shingle_sets, labels)
    ]


def random_text(rng: random.Random, n_words: int) -> str:
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 5))) for _ in range(n_words)
    )


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    """Apply up to ``n_edits`` random word substitutions, deletions or insertions to the text."""
    tokens = text.split(" ")
    for _ in range(n_edits):
        start = rng.randrange(len(tokens) + 1)
        tokens[start : start + rng.randint(0, 1)] = random_text(
            rng, rng.randint(0, 2)
        ).split()
    return " ".join(tokens)


def corpus(spark, docs: list[tuple], *extra_cols: str):
    """Build an id and text DataFrame in up to three partitions, with dummy ``extra_cols`` to test name collisions."""
    schema = ", ".join(
        ["doc_id long", "text string", *(f"`{name}` string" for name in extra_cols)]
    )
    return frame(
        spark, schema, [(*doc, *["clash"] * len(extra_cols)) for doc in docs]
    ).coalesce(3)


def sort_rows(table_rows) -> list[tuple]:
    return sorted(
        map(tuple, table_rows),
        key=lambda row: [(value is None, value) for value in row],
    )


def write_corpus(
    folder, documents=(), labels=(), benchmark=(), schema: str = DOCUMENT_SCHEMA
) -> str:
    tables = {
        "documents": (schema, documents),
        "labels": ("doc_id long, quality int", labels),
        "benchmark": ("item_id long, text string", benchmark),
    }
    for name, (ddl, table_rows) in tables.items():
        pq.write_table(
            arrow_table(StructType.fromDDL(ddl), table_rows), folder / f"{name}.parquet"
        )
    return str(folder)


def read_rows(folder: str, table: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(f"{folder}/{table}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )
