"""Tests for CSV ingestion. All input lines, valid or deliberately malformed, are synthetic."""

import csv
import gzip
import random
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, transform

from claimtally.functions.csv_fields import field_text, split_fields
from claimtally.plans.load import check_csv_headers, read_sales_csv
from claimtally.schema import CATEGORIES, PRODUCTS, SALES, TABLES
from claimtally.sources.deliveries import LINE_SCHEMA, Delivery, parse_records
from tests.datasets import day, header, write_dataset, write_files, write_parquet
from tests.helpers import frame, rows, settings, sorted_rows


def parse_lines(spark, table, lines):
    numbered_lines = [
        ("file.csv", line_number, line) for line_number, line in enumerate(lines, 2)
    ]
    return parse_records(frame(spark, LINE_SCHEMA, numbered_lines), table)


def parse_csv_strictly(line):
    """Parse a line with csv.reader. Return None unless the fields, quoted or unquoted, round-trip to the same line."""
    fields, remaining = next(csv.reader([line])), line + ","
    for field in fields:
        candidates = ['"' + field.replace('"', '""') + '",'] + (
            [] if set(field) & set('",') else [field + ","]
        )
        prefix = next(
            (candidate for candidate in candidates if remaining.startswith(candidate)),
            None,
        )
        if prefix is None:
            return None
        remaining = remaining.removeprefix(prefix)
    return None if remaining else [field or None for field in fields]


def test_split_fields_matches_strict_parser_on_random_lines(spark):
    rng = random.Random(1)
    lines = [
        "".join(rng.choices('""",,a \\é', k=rng.randint(1, 9))) for _ in range(5000)
    ]
    fields = transform(split_fields(col("line")), field_text)
    result = frame(spark, "line string", [(line,) for line in lines]).select(fields)
    assert [value for (value,) in rows(result)] == [
        parse_csv_strictly(line) for line in lines
    ]


def test_large_quoted_field_is_not_truncated(spark):
    records = parse_lines(spark, CATEGORIES, ['C1,"' + 'a"",' * 200_000 + '"'])
    assert rows(records, "category_name", "problem") == [('a",' * 200_000, "too_long")]


def test_parses_and_validates_dates(spark):
    valid = ["2024-02-29", "29-02-2024", "29/02/2024"]
    invalid = [
        "2023-02-29",
        "31/04/2024",
        "02/29/2024",
        "29-02/2024",
        "2024/02/29",
        "1-2-2024",
        "29-02-24",
    ]
    invalid += [
        " 2024-02-29",
        "2024-02-29 ",
        "2024-02-29T10",
        "2024-02",
        "0000-01-01",
        "45123",
        "2024-02-29\u2028",
    ]
    records = parse_lines(
        spark, SALES, [f"R1,{text},S1,P1,1" for text in valid + invalid]
    )
    expected = [(day("2024-02-29"), None)] * len(valid) + [(None, "bad_date")] * len(
        invalid
    )
    assert rows(records, "sale_date", "problem") == expected


def test_parses_and_validates_quantities(spark):
    valid = {
        "0": 0,
        "-3": -3,
        "000000000007": 7,
        "2147483647": 2**31 - 1,
        "-2147483648": -(2**31),
        "": None,
    }
    invalid = ["2147483648", "+1", " 1", "1 ", "1.0", "1e2", "-", "\u0663"]
    records = parse_lines(
        spark, SALES, [f"R1,,S1,P1,{text}" for text in [*valid, *invalid]]
    )
    expected = [(value, None) for value in valid.values()] + [
        (None, "bad_quantity")
    ] * len(invalid)
    assert rows(records, "quantity", "problem") == expected


def test_invalid_prices_are_rejected_instead_of_rounded(spark):
    valid = ["5", "-5.5", "99999999.99"]
    invalid = ["5.", ".5", "5.555", "123456789", "$5", "1e2"]
    records = parse_lines(
        spark, PRODUCTS, [f"P1,,,,{text}" for text in valid + invalid]
    )
    expected = [(Decimal(text), None) for text in valid] + [(None, "bad_price")] * len(
        invalid
    )
    assert rows(records, "price", "problem") == expected


def test_reports_first_error_and_preserves_parsed_values(spark):
    cases = {
        "R1,soon,S1,P1": (None, None, None, "malformed"),
        'R1,,S"1,P1,2': (None, None, None, "malformed"),
        " ": (None, None, None, "malformed"),
        '"",soon,ELEVENCHARS,P1,2': (None, "ELEVENCHARS", 2, "missing_key"),
        "R1,soon,ELEVENCHARS,P1,x": ("R1", "ELEVENCHARS", None, "too_long"),
        "R1,soon,S1,P1,x": ("R1", "S1", None, "bad_date"),
        " ,," + "\U0001f3ec" * 10 + ",,": (" ", "\U0001f3ec" * 10, None, None),
    }
    assert rows(
        parse_lines(spark, SALES, cases), "sale_id", "store_id", "quantity", "problem"
    ) == list(cases.values())


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_line_numbers_are_continuous_across_file_splits(spark, tmp_path, line_end):
    files = {
        "sales.csv": [f"line {n}" if n % 7 else "" for n in range(400)],
        "sales_week 1+2 100%.csv": ["only line"],
        "sales/late.csv": ["x" * 900, "", "after a line longer than a split"],
    }
    write_files(tmp_path, files | {"salesforce.csv": ["not a sales file"]}, line_end)
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "300",
            "spark.sql.files.openCostInBytes": "0",
        },
    ):
        lines = sorted_rows(Delivery(spark, tmp_path).lines(SALES))
    expected = [
        (name.split("/")[-1], n, line)
        for name in files
        for n, line in enumerate(files[name], 1)
    ]
    assert lines == sorted(expected)


def test_handles_compressed_files_and_byte_order_marks(spark, tmp_path):
    content = f"\ufeff{header(SALES)}\nR1,02/01/2021,S1,P1,3".encode()
    (tmp_path / "sales_a.csv.gz").write_bytes(gzip.compress(content))
    (tmp_path / "sales_b.csv").write_bytes(content)
    expected = ("R1", day("2021-01-02"), "S1", "P1", 3, None)
    assert sorted_rows(read_sales_csv(spark, str(tmp_path))) == [
        ("sales_a.csv.gz", *expected),
        ("sales_b.csv", *expected),
    ]


def test_headers_may_vary_in_case_and_spacing_but_not_in_order(spark, tmp_path):
    files = {f"{table.file_stems[-1]}.csv": [header(table)] for table in TABLES}
    files["category.csv"] = [
        "\ufeff Category ID\t,CATEGORY_NAME\u00a0",
        "C1,Phones",
        "",
        "C2",
    ]
    files["stores.csv"] = ["store_name,store_id,city,country"]
    files["warranty.csv"] = ["claim  id,claim_date,sale_id,repair_status"]
    report = check_csv_headers(spark, write_files(tmp_path, files))
    assert sorted_rows(
        report, "file_name", "header_ok", "data_lines", "malformed_lines"
    ) == [
        ("category.csv", True, 2, 1),
        ("products.csv", True, 0, 0),
        ("sales.csv", True, 0, 0),
        ("stores.csv", False, 0, 0),
        ("warranty.csv", False, 0, 0),
    ]


def test_reports_missing_header_for_archived_file_without_first_line(spark, tmp_path):
    folder = write_dataset(tmp_path)
    write_parquet(
        tmp_path / "sales_csv.parquet", LINE_SCHEMA, [("cut.csv", 2, "R1,,,,")]
    )
    assert rows(check_csv_headers(spark, folder)) == [
        ("sales_csv", "cut.csv", None, False, 1, 0)
    ]


def test_reports_missing_header_for_empty_file_in_partial_delivery(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        check_csv_headers(spark, str(tmp_path))
    report = check_csv_headers(
        spark,
        write_files(tmp_path, {"sales.csv": [header(SALES)], "sales_failed.csv": []}),
    )
    assert sorted_rows(report) == [
        ("sales_csv", "sales.csv", header(SALES), True, 0, 0),
        ("sales_csv", "sales_failed.csv", None, False, 0, 0),
    ]
