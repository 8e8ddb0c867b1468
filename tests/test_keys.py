"""Tests for joins and deduplication on skewed data with a hot key."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from pressgauge.operators.keys import (
    deduplicate_stream,
    find_hot_keys,
    with_salt,
    tiled_join,
    salted_join,
    get_latest_records,
)
from tests.compare import collect_sorted_tuples


def annotations(spark):
    """Return a skewed DataFrame: one third each of exact duplicates, null keys and unique keys."""
    key_expr = (
        "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 3 = 1 THEN string(id) END AS url"
    )
    return spark.range(0, 3000, numPartitions=12).selectExpr(
        key_expr, "IF(id % 3 = 0, 0, id) AS record"
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_regular_join(spark, how):
    events_df = spark.sql(
        "VALUES ('hot', 'A'), ('hot', 'B'), ('1', 'A'), ('unknown', 'A'), (NULL, 'A') t(url, country)"
    )
    joined_df = salted_join(events_df, annotations(spark), ["url"], how, slice_rows=20)
    assert collect_sorted_tuples(joined_df) == collect_sorted_tuples(
        events_df.join(annotations(spark), "url", how)
    )


def test_duplicate_rows_are_distributed_across_salt_values(spark):
    df = annotations(spark)
    hot_keys_df = find_hot_keys(df, ["url"], slice_rows=20)
    salted_df = with_salt(df, ["url"], hot_keys_df)
    assert hot_keys_df.count() == 1
    assert (
        salted_df.where("url = 'hot'")
        .groupBy("_slice")
        .count()
        .agg(F.max("count"))
        .first()[0]
        < 300
    )


def test_rows_in_single_partition_are_salted_by_id_columns(spark):
    df = spark.range(0, 1000, numPartitions=1).selectExpr("'hot' AS url", "id")
    assert (
        with_salt(df, ["url"], find_hot_keys(df, ["url"], 100), ["id"])
        .select("_slice")
        .distinct()
        .count()
        == 10
    )


@pytest.mark.parametrize(("lefts", "rights"), [(400, 3), (3, 400), (60, 60)])
def test_tiled_join_distributes_hot_key_on_either_side_across_tasks(
    spark, lefts, rights
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.enabled", False)
    left_df = session.range(lefts).selectExpr("'hot' || id % 1 AS url", "id AS a")
    right_df = session.range(rights).selectExpr("'hot' || id % 1 AS url", "id AS b")
    joined_df = tiled_join(left_df, right_df, ["url"], tile_rows=10)
    result_pdf = (
        joined_df.withColumn("task", spark_partition_id()).toArrow().to_pandas()
    )
    assert (
        len(result_pdf)
        == len(result_pdf[["a", "b"]].drop_duplicates())
        == lefts * rights
    )
    assert result_pdf.task.value_counts(normalize=True).max() < 0.35


def test_get_latest_records_groups_null_keys_and_deduplicates_before_shuffle(spark):
    latest_df = get_latest_records(annotations(spark), ["url"], "record")
    assert collect_sorted_tuples(latest_df.where("url IS NULL OR url = 'hot'")) == [
        ("hot", 0),
        (None, 2999),
    ]
    assert "Partial" in latest_df._jdf.queryExecution().executedPlan().toString()


def test_deduplicate_stream_drops_most_duplicates_before_state_store(spark, tmp_path):
    annotations(spark).write.parquet(f"{tmp_path}/feed")
    stream_df = deduplicate_stream(
        spark.readStream.schema("record bigint").parquet(f"{tmp_path}/feed"), "record"
    )
    writer = stream_df.writeStream.trigger(availableNow=True).option(
        "checkpointLocation", f"{tmp_path}/checkpoint"
    )
    query = writer.start(f"{tmp_path}/once")
    query.awaitTermination()
    assert collect_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/once")
    ) == collect_sorted_tuples(annotations(spark).select("record").distinct())
    assert (
        query.recentProgress[0]["stateOperators"][0]["customMetrics"][
            "numDroppedDuplicateRows"
        ]
        < 12
    )
