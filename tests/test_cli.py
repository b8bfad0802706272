import pytest

from claimtally import OutputFolder, cli
from claimtally.registry import queries
from tests.datasets import combine_sales_and_claims, sale, make_sales_and_claims
from tests.helpers import rows


def run(spark, *args):
    return cli.run(spark, cli.parse_arguments([str(arg) for arg in args]))


def test_help_lists_every_query(capsys):
    with pytest.raises(SystemExit):
        cli.parse_arguments(["--help"])
    assert set(queries()) <= set(capsys.readouterr().out.split())


def test_report_accepts_options_and_publishes_csv(spark, dataset, tmp_path):
    future_sale = sale(on="2022-06-16")
    folder = dataset(store_sales=[sale(on="2022-06-15"), future_sale])
    run(
        spark,
        "future_sales",
        folder,
        "--as-of",
        "2022-06-15",
        "--output",
        tmp_path,
        "--format",
        "csv",
    )
    assert rows(OutputFolder(spark, tmp_path).read("future_sales")) == [future_sale]
    assert list(tmp_path.glob("000001/future_sales/*.csv"))


def test_as_of_date_is_required(capsys):
    with pytest.raises(SystemExit):
        cli.parse_arguments(["quarantine_bad_records", "tables"])
    assert "required: --as-of" in capsys.readouterr().err


def test_parses_boolean_flag():
    assert cli.parse_arguments(["load_star_schema", "files", "--by-header"]).by_header
    assert not cli.parse_arguments(["load_star_schema", "files"]).by_header


def test_list_option_accepts_multiple_values(spark, dataset):
    result = run(
        spark,
        "stress_test_results",
        dataset(**combine_sales_and_claims(make_sales_and_claims(10, 4))),
        "--growth-pcts",
        50,
        100,
    )
    assert rows(result) == [(50, 6, 60.0, 2), (100, 8, 80.0, 4)]


def test_stream_publishes_to_output_folder(spark, dataset, tmp_path):
    options = ["--output", tmp_path, "--files-per-batch", 1, "--as-of", "2022-06-15"]
    run(spark, "stream_quality_monitor", dataset(store_sales=[sale()]), *options)
    assert rows(
        OutputFolder(spark, tmp_path).read("store_quality"), "store_id", "rows_seen"
    ) == [("S1", 1)]
