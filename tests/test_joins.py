import pytest
from pyspark.sql import functions as F

from tabulearn.operators.joins import (
    broadcast_if_small,
    split_broadcast_join,
    salted_join,
)
from tests.compare import assert_same_rows, get_query_plan


def _table_checksum(df):
    return df.agg(F.count("*"), F.bit_xor(F.xxhash64("id", "key", "value"))).first()


def test_salted_join_distributes_hot_key_and_preserves_rows(spark, as_if_large):
    skewed_key = F.when(F.col("id") % 2 == 0, 1).otherwise(F.col("id") % 5000)
    facts_df = spark.range(0, 400_000, numPartitions=32).withColumn("key", skewed_key)
    lookup_df = spark.range(4000).select(
        F.col("id").alias("key"), (-F.col("id")).alias("value")
    )

    joined_df = salted_join(facts_df, lookup_df, "key", rows_per_salt=5000)

    assert joined_df.columns == ["key", "id", "value"]
    assert _table_checksum(joined_df) == _table_checksum(
        facts_df.join(lookup_df, "key")
    )
    partition_sizes = [
        row[1] for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < sum(partition_sizes) / 4


@pytest.mark.parametrize("how", ["inner", "left"])
def test_split_broadcast_join_matches_regular_join(spark, as_if_large, how):
    facts_df = spark.range(200).withColumn("key", F.nullif(F.col("id") % 20, F.lit(3)))
    lookup_df = spark.range(1, 15).select(
        F.col("id").alias("key"), (-F.col("id")).alias("value")
    )
    joined_df = split_broadcast_join(facts_df, lookup_df, "key", F.col("key") < 5, how)
    assert_same_rows(
        joined_df.collect(), facts_df.join(lookup_df, "key", how).collect()
    )


@pytest.mark.parametrize(("rows", "is_broadcast"), [(10, True), (11, False)])
def test_broadcasts_only_within_row_limit(spark, as_if_large, rows, is_broadcast):
    joined_df = spark.range(100).join(
        broadcast_if_small(spark.range(rows), max_rows=10), "id"
    )
    assert ("BroadcastHashJoin" in get_query_plan(joined_df)) == is_broadcast
    assert joined_df.count() == rows
