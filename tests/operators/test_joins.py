"""Tests for joins with null keys and hot keys."""

import pytest
from pyspark.sql import functions as F

from gustline.operators.joins import fits_broadcast, null_safe_join, skew_join
from tests.support.compare import collect_sorted_rows


@pytest.fixture
def rows(spark):
    key = F.when(F.col("id") % 3 == 0, 5).when(F.col("id") % 3 == 1, F.col("id"))
    return spark.range(3000).withColumn("key", key)


@pytest.fixture
def lookup(spark):
    pairs = [(5, "a"), (5, "b"), (None, "c"), (7, "d"), (-1, "e")]
    return spark.createDataFrame(pairs, "key int, value string")


def test_null_safe_join_matches_null_keys(rows, lookup):
    assert (
        null_safe_join(rows, lookup, ["key"], "inner").filter("value = 'c'").count()
        == 1000
    )


@pytest.mark.usefixtures("no_broadcast")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(rows, lookup, how):
    expected = collect_sorted_rows(null_safe_join(rows, lookup, ["key"], how))
    assert collect_sorted_rows(skew_join(rows, lookup, ["key"], how)) == expected


@pytest.mark.usefixtures("no_broadcast")
def test_skew_join_distributes_hot_key_across_partitions(
    spark, rows, lookup, configured
):
    configured(
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "32"}
    )
    joined_df = skew_join(rows, lookup, ["key"], "left_semi")
    partition_sizes_df = (
        joined_df.withColumn("task", F.spark_partition_id()).groupBy("task").count()
    )
    assert partition_sizes_df.agg(F.max("count")).first()[0] < 300


@pytest.mark.usefixtures("no_broadcast")
def test_skew_join_distributes_duplicate_rows_across_partitions(
    spark, lookup, configured
):
    configured(
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "32"}
    )
    duplicates_df = spark.range(3000, numPartitions=30).select(F.lit(7).alias("key"))
    partition_ids_df = skew_join(duplicates_df, lookup, ["key"]).select(
        F.spark_partition_id()
    )
    assert partition_ids_df.distinct().count() > 10


def test_fits_broadcast_accepts_only_small_dataframes(spark):
    assert fits_broadcast(spark.range(1000))
    assert not fits_broadcast(spark.range(10**9))
