"""End-to-end tests for corpus queries against reference SQL, where available, and on empty tables."""

from pathlib import Path

import pytest

from claimtally.crosscheck import get_query_sql
from claimtally.llm import queries
from claimtally.llm.minhash import MinHash
from tests.helpers import assert_same_rows, run_duckdb
from tests.llm.corpora import corpus, write_corpus

QUERIES_WITH_SQL = [
    queries.benchmark_contamination,
    queries.near_duplicate_components,
    queries.common_line_removal,
]
QUERIES_WITHOUT_SQL = [
    queries.quality_scores,
    queries.source_mixture,
    queries.secret_findings,
    queries.personal_data_findings,
    queries.language_model_scores,
    queries.balanced_shards,
]


@pytest.mark.parametrize("query", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, medium, query):
    assert_same_rows(query(spark, medium), run_duckdb(medium, get_query_sql(query)))


def test_every_sql_file_has_matching_query():
    sql_files = Path(queries.__file__).parent.glob("sql/*.sql")
    assert {path.stem for path in sql_files} == {
        query.__name__ for query in QUERIES_WITH_SQL
    }


@pytest.mark.parametrize("query", QUERIES_WITH_SQL + QUERIES_WITHOUT_SQL)
def test_empty_tables_produce_no_rows(spark, tmp_path, query):
    assert query(spark, write_corpus(tmp_path)).collect() == []


def test_empty_corpus_produces_no_minhash_groups(spark):
    assert MinHash().groups(corpus(spark, [])).collect() == []
