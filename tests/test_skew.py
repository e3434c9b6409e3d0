"""Tests for operators that mitigate data skew from hot keys."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from riskframe.operators.skew import join_skewed, with_row_numbers
from tests.comparing import collect_rows

NUM_ROWS = 6_000


@pytest.fixture
def rows(spark):
    """Return a skewed DataFrame in which about 75% of rows have key 0."""
    key = F.when(F.col("id") % 4 > 0, 0).otherwise(F.col("id") % 101)
    return spark.range(NUM_ROWS).select(
        key.alias("key"), "id", F.hash("id").alias("value")
    )


def max_partition_rows(df):
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


@pytest.mark.usefixtures("no_broadcasts")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, rows, how):
    rows = rows.withColumn("key", F.nullif("key", F.lit(7)))
    right_df = spark.range(100).select(
        (F.col("id") % 50).cast("int").alias("key"), F.col("id").alias("n")
    )
    salted_df = join_skewed(rows, right_df, ["key"], how, spread_by="id")
    assert collect_rows(salted_df) == collect_rows(rows.join(right_df, "key", how))


@pytest.mark.usefixtures("no_broadcasts")
def test_salted_join_distributes_hot_key_across_partitions(spark, rows):
    right_df = spark.range(101).toDF("key")
    assert max_partition_rows(rows.join(right_df, "key")) > 0.7 * NUM_ROWS
    assert (
        max_partition_rows(join_skewed(rows, right_df, ["key"], spread_by="id"))
        < 0.25 * NUM_ROWS
    )


@pytest.mark.usefixtures("no_broadcasts")
def test_row_numbers_match_window_function(rows):
    window = Window.partitionBy("key")
    expected = rows.select(
        "*", F.row_number().over(window.orderBy("value")), F.count("*").over(window)
    )
    assert collect_rows(with_row_numbers(rows, ["key"], ["value"])) == collect_rows(
        expected
    )
