import pytest
from pyspark.sql import Window
from pyspark.sql.functions import (
    col,
    desc,
    expr,
    lag,
    row_number,
    spark_partition_id,
    struct,
)

from claimtally.operators.skew import (
    find_hot_keys,
    lookup_join,
    mark_last,
    with_row_number_and_lag,
)
from tests.helpers import assert_same_rows, settings

ROWS = 6000


@pytest.fixture
def many(spark, as_on_a_cluster):
    """Yield skewed rows: a third share a hot key, a sixth have a null key, and a sixth have an unmatched key."""
    key = expr(
        "CASE WHEN id % 6 < 2 THEN 'hot' WHEN id % 6 = 2 THEN NULL WHEN id % 6 = 3 THEN 'stray' "
        "ELSE string(id % 500) END"
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield spark.range(0, ROWS, 1, 8).select(
            key.alias("key"), (col("id") % 5).alias("day"), "id"
        )


@pytest.fixture
def one(spark):
    return spark.range(-1, 600).selectExpr(
        "if(id < 0, 'hot', string(id)) AS key", "id AS partner"
    )


def max_partition_rows(df) -> int:
    pandas_df = df.withColumn("partition", spark_partition_id()).toPandas()
    return pandas_df["partition"].value_counts().max()


def test_hot_keys_are_found(many):
    assert set(find_hot_keys(many, "key")) == {"hot", "stray", None}


def test_hot_keys_are_found_at_default_threshold(spark):
    keys = spark.range(600_000).selectExpr(
        "if(id % 3 = 0, 'hot', string(id % 1000)) AS key"
    )
    assert find_hot_keys(keys, "key") == ["hot"]


@pytest.mark.parametrize("how", ["inner", "left", "right", "left_anti"])
def test_lookup_join_matches_standard_join_without_skew(many, one, how):
    joined = lookup_join(many, one, "key", how, find_hot_keys(many, "key"))
    assert_same_rows(joined, many.join(one, "key", how))
    assert max_partition_rows(joined) < ROWS / 6


@pytest.mark.parametrize("hot_keys", [[], [None], ["hot", "stray"]])
def test_mark_last_matches_standard_window(many, hot_keys):
    window = Window.partitionBy("key").orderBy(desc("day"), desc("id"))
    expected = many.withColumn(
        "is_last", col("key").isNull() | (row_number().over(window) == 1)
    )
    assert_same_rows(mark_last(many, "key", ["day", "id"], hot_keys), expected)


def test_mark_last_distributes_hot_keys_across_partitions(many):
    assert (
        max_partition_rows(
            mark_last(many, "key", ["day", "id"], find_hot_keys(many, "key"))
        )
        < ROWS / 6
    )


def test_row_number_and_lag_match_standard_window_without_skew(many):
    non_null_df = many.dropna()
    window = Window.partitionBy("key").orderBy("day", "id")
    expected = non_null_df.withColumns(
        {
            "number": row_number().over(window),
            "previous": lag(struct("id")).over(window),
        }
    )
    numbered = with_row_number_and_lag(
        non_null_df, "key", ["day", "id"], ["id"], ["hot", "stray"]
    )
    flat_columns = ["key", "id", "number", col("previous.id").alias("previous_id")]
    assert_same_rows(numbered.select(flat_columns), expected.select(flat_columns))
    assert max_partition_rows(numbered) < ROWS / 4
