"""Tests for running corpus queries from the command line."""

from pathlib import Path
from urllib.parse import urlparse

import pytest

from claimtally import OutputFolder
from claimtally.crosscheck import get_query_sql
from claimtally.llm import queries
from claimtally.llm.__main__ import parse_arguments, run
from claimtally.sources.storage import new_work_folder
from tests.helpers import assert_same_rows, run_duckdb


def test_publishes_query_result_and_cleans_up_work_folder(spark, small, tmp_path):
    work_root = Path(urlparse(new_work_folder(spark, "any")).path).parent
    paths_before = set(work_root.glob("*"))
    run(
        spark,
        parse_arguments(["common_line_removal", small, "--output", str(tmp_path)]),
    )
    assert set(work_root.glob("*")) == paths_before
    published_df = OutputFolder(spark, tmp_path).read("common_line_removal")
    assert_same_rows(
        published_df, run_duckdb(small, get_query_sql(queries.common_line_removal))
    )


@pytest.mark.parametrize("name", ["_texts", "mix_sources"])
def test_rejects_helper_names_as_commands(name):
    with pytest.raises(SystemExit):
        parse_arguments([name, "corpus"])
