"""Tests that skew-aware joins, sorts and windows match native Spark while spreading hot keys across tasks."""

import re
from unittest.mock import Mock

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from feedwright.operators import joins
from feedwright.operators.joins import Lookup, join_on
from feedwright.operators.loads import Upsert
from feedwright.operators.ordering import (
    sort_evenly,
    with_window_columns,
    with_row_number,
)
from tests.support import assert_same_rows, frame

ROW_COUNT = 60_000


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which a third of the rows have key 7 and another third have a null key."""
    key = F.when(F.col("id") % 3 == 0, 7).when(F.col("id") % 3 == 1, F.col("id") % 997)
    return spark.range(ROW_COUNT, numPartitions=32).select(
        "id", key.alias("key"), F.hash("id").alias("time")
    )


def largest_partition_fraction(df):
    sizes = [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def capture_plan(df, capsys):
    df.explain()
    return capsys.readouterr().out


@pytest.mark.parametrize("null_safe", [False, True])
@pytest.mark.parametrize(
    "threshold", ["-1", "5k", "1m"], ids=["nothing fits", "keys fit", "all fits"]
)
def test_lookup_matches_plain_join(spark, skewed, configure, threshold, null_safe):
    configure({"spark.sql.autoBroadcastJoinThreshold": threshold})
    label_rows = [(key, str(key)) for key in range(0, 1500, 3)]
    labels_df = frame(
        spark,
        "key bigint, label string",
        [(None, "none"), (7, "hot"), (7, "again"), *label_rows],
    )
    lookup, join_keys = Lookup(labels_df), ["key"]
    results = {
        "left": lookup.attach(skewed, join_keys, null_safe=null_safe),
        "inner": lookup.attach(skewed, join_keys, "inner", null_safe=null_safe),
        "left_semi": lookup.matching(skewed, join_keys, null_safe),
        "left_anti": lookup.not_matching(skewed, join_keys, null_safe),
    }
    for how, joined_df in results.items():
        assert_same_rows(
            joined_df, join_on(skewed, labels_df, join_keys, how, null_safe)
        )
    assert_same_rows(
        lookup.missing_from(skewed, join_keys, null_safe),
        join_on(labels_df, skewed, join_keys, "left_anti", null_safe),
    )


def test_salting_spreads_duplicate_rows_across_partitions(spark, skewed, as_if_large):
    labels_df = spark.range(997).select(
        F.col("id").alias("key"), F.col("id").alias("label")
    )
    assert (
        largest_partition_fraction(skewed.select("key").join(labels_df, "key", "left"))
        > 0.33
    )
    assert (
        largest_partition_fraction(
            Lookup(labels_df).attach(skewed.select("key"), ["key"])
        )
        < 0.2
    )


def test_lookup_is_broadcast_only_within_threshold(spark, skewed, configure, capsys):
    configure({"spark.sql.autoBroadcastJoinThreshold": "100k"})

    def make_lookup(key_width):
        return Lookup(
            spark.range(100).select(
                F.lpad(F.col("id").cast("string"), key_width, "0").alias("key")
            )
        )

    keys_df = skewed.select(F.col("key").cast("string"))
    assert "BroadcastHashJoin" in capture_plan(
        make_lookup(100).matching(keys_df, ["key"]), capsys
    )
    assert "Broadcast" not in capture_plan(
        make_lookup(5000).matching(keys_df, ["key"]), capsys
    )


def test_large_upsert_samples_hot_keys_once(spark, as_if_large, monkeypatch):
    sampler_spy = Mock(wraps=joins._hot_hashes)
    monkeypatch.setattr(joins, "_hot_hashes", sampler_spy)
    target_df, batch_df = (
        spark.range(start, start + 100).withColumn("value", F.lit(start))
        for start in (0, 50)
    )
    assert Upsert.of_batch(batch_df, ["id"]).merged(target_df).count() == 150
    assert sampler_spy.call_count == 1


def test_upsert_above_broadcast_threshold_shuffles_only_matched_rows(
    spark, configure, capsys
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "20k"})
    target_df = spark.range(ROW_COUNT).select("id", F.lit("old").alias("value"))
    batch_df = spark.range(ROW_COUNT - 1000, ROW_COUNT + 1000).select(
        "id", F.lit("new").alias("value")
    )
    merged_df = Upsert.of_batch(batch_df, ["id"]).merged(target_df)
    assert re.search(
        r"SortMergeJoin.*\n.*Sort.*\n.*Exchange.*\n(.*Project.*\n)*.*LeftSemi",
        capture_plan(merged_df, capsys),
    )
    assert_same_rows(
        merged_df, target_df.where(F.col("id") < ROW_COUNT - 1000).union(batch_df)
    )


def test_with_row_number_matches_global_window(skewed, as_if_large):
    order_by = [F.desc_nulls_first("key"), F.col("time"), F.col("id")]
    expected_df = skewed.withColumn(
        "position", F.row_number().over(Window.orderBy(*order_by))
    )
    assert_same_rows(with_row_number(skewed, "position", order_by), expected_df)
    assert with_row_number(skewed.where("id < 0"), "position", order_by).isEmpty()


def test_sort_evenly_splits_ties_across_partitions(skewed, as_if_large):
    assert largest_partition_fraction(sort_evenly(skewed, ["key"]).checkpoint()) < 0.2


def test_with_window_columns_matches_native_window_functions(skewed, as_if_large):
    sparse_col = F.when(F.col("id") % 9000 == 0, F.col("id"))
    window = Window.partitionBy("key").orderBy("time", "id")
    expected_df = skewed.select(
        "id",
        F.row_number().over(window),
        F.lag("id").over(window),
        F.last(sparse_col, ignorenulls=True).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        ),
    )
    result_df = with_window_columns(
        skewed,
        ["key"],
        ["time", "id"],
        number="number",
        previous={"lag": F.col("id"), "as_of": sparse_col},
    )
    assert_same_rows(result_df.select("id", "number", "lag", "as_of"), expected_df)
