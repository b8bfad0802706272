import csv
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import raise_error

from claimtally import OutputFolder
from claimtally.sources import storage
from tests.helpers import frame, rows, sorted_rows


@pytest.fixture
def output(spark, tmp_path):
    return OutputFolder(spark, tmp_path / "not" / "there yet")


def test_rerun_overwrites_written_tables_and_preserves_others(spark, output):
    with output.publish(author="first") as edition:
        edition.write_all({"a": spark.range(3), "b": spark.range(1)})
    with output.publish(run=2) as edition:
        edition.write("a", spark.range(7, 8))
    assert rows(output.read("a")) == [(7,)]
    assert rows(output.read("b")) == [(0,)]
    assert output.current().note == {"author": "first", "run": 2}
    assert output.unused_paths() == [
        f"{output.path}/000001/_edition.json",
        f"{output.path}/000001/a",
    ]


def test_writes_are_not_visible_before_commit(spark, output):
    with output.publish() as edition:
        edition.write("a", spark.range(3))
        with pytest.raises(FileNotFoundError):
            output.read("a")
    assert output.read("a").count() == 3


def test_failed_write_leaves_all_tables_unchanged(spark, output):
    with output.publish() as edition:
        edition.write_all({"a": spark.range(1)}, append={"log": spark.range(1)})
    failing_df = spark.range(1).select(
        raise_error("made-up failure").cast("int").alias("id")
    )
    with pytest.raises(Exception, match="made-up failure"), output.publish() as edition:
        edition.write_all(
            {"a": spark.range(5), "b": failing_df}, append={"log": spark.range(5)}
        )
    assert output.current().table_names == ["a", "log"]
    with output.publish() as edition:
        edition.append("log", spark.range(9, 10))
    assert rows(output.read("a")) == [(0,)]
    assert sorted_rows(output.read("log")) == [(0,), (9,)]


def test_csv_output_is_standard_and_round_trips(spark, output):
    names = [
        " padded ",
        'a "quote", and comma',
        "back\\slash",
        "two\nlines",
        "#hash",
        "é",
        "",
        None,
        "null",
    ]
    records = [(name, index / 3 if index else None) for index, name in enumerate(names)]
    with output.publish() as edition:
        edition.write(
            "report",
            frame(spark, "name string, rate double", records).coalesce(1),
            "csv",
        )
    assert rows(output.read("report")) == records
    (csv_path,) = Path(edition.path("report")).glob("*.csv")
    with csv_path.open(newline="", encoding="utf-8") as csv_file:
        assert [row["name"] for row in csv.DictReader(csv_file)] == [
            name or "" for name in names
        ]


def test_marker_file_is_never_overwritten(spark, tmp_path):
    storage.create_text(spark, f"{tmp_path}/marker", "first é")
    with pytest.raises(FileExistsError):
        storage.create_text(spark, f"{tmp_path}/marker", "second")
    assert storage.read_text(spark, f"{tmp_path}/marker") == "first é"


def fake_cluster_session(conf):
    return SimpleNamespace(
        conf=conf,
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )


def test_work_folders_are_under_shared_checkpoint_dir():
    session = fake_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
    first = storage.new_work_folder(session, "x")
    second = storage.new_work_folder(session, "x")
    assert first.startswith("hdfs:///shared/claimtally/x-") and first != second


def test_cluster_never_falls_back_to_local_folder():
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        storage.new_work_folder(fake_cluster_session({}), "x")
