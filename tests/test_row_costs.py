"""Tests for per-row processing overhead in streams and CSV deliveries."""

import re

from claimtally.schema import SALES, WARRANTY
from claimtally.sources.deliveries import Delivery
from claimtally.streaming import matching, monitors, runner
from tests.datasets import (
    combine_sales_and_claims,
    claim,
    header,
    sale,
    make_sales_and_claims,
)
from tests.helpers import frame, physical_plan, rows, settings


def test_batch_id_udf_is_evaluated_once_per_batch(spark):
    sales = frame(spark, SALES.struct, [sale("R1")])
    claims = frame(spark, WARRANTY.struct, [claim("R1")])
    plan = physical_plan(matching._stream_state_updates(sales, claims))
    assert set(re.findall(r"ArrowEvalPython.*\n[^A-Z]*(\w+)", plan)) == {"Range"}


def test_claim_matching_keeps_no_per_sale_state(spark, dataset, tmp_path):
    folder = dataset(**combine_sales_and_claims(make_sales_and_claims(200, 3)))
    assert matching.stream_claim_sale_match(spark, folder, str(tmp_path)).count() == 3
    with settings(spark, runner._STATE_SETTINGS):
        assert (
            spark.read.format("statestore").load(str(tmp_path / "checkpoint")).count()
            == 3
        )


def test_stream_uses_small_input_splits_unless_overridden(spark, dataset, monkeypatch):
    folder = dataset(store_sales=[sale("R1"), sale("R1")])
    split_sizes = []
    original_materialise = runner.materialise
    conf_key = "spark.sql.files.maxPartitionBytes"

    def record_split_size(batch, *args):
        split_sizes.append(batch.sparkSession.conf.get(conf_key))
        return original_materialise(batch, *args)

    monkeypatch.setattr(runner, "materialise", record_split_size)
    for overrides in ({}, {conf_key: "32m"}):
        with settings(spark, overrides):
            assert rows(
                monitors.stream_store_monthly_units(spark, folder), "transactions"
            ) == [(1,)]
    assert split_sizes == ["8m", "32m"]


def test_header_based_parsing_codegen_stays_below_jit_method_limit(
    spark, dataset, capsys
):
    folder = dataset(sales_csv={"a.csv": [header(SALES), "R1,2021-02-01,S1,P1,2"]})
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        Delivery(spark, folder, by_header=True).records(SALES).explain("codegen")
    jit_method_limit_bytes = 8000
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < jit_method_limit_bytes
    )
