"""Skew-aware joins between a large fact table and a lookup table that grows with it."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabulearn.runtime import create_local_table

SAMPLE_FRACTION = 0.001
# Target row count per salt. Keys with more rows than this are considered hot.
ROWS_PER_SALT = 100_000
# Keys beyond this limit each hold under 0.1% of the rows and are left to AQE skew handling.
MAX_HOT_KEYS = 1000
MAX_SALTS = 16_384
MAX_BROADCAST_ROWS = 500_000


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Mark a narrow DataFrame for broadcast, or return it unchanged if it exceeds ``max_rows``."""
    head = df.limit(max_rows + 1).toArrow()
    if head.num_rows > max_rows:
        return df
    return F.broadcast(df.sparkSession.createDataFrame(head, df.schema))


def salted_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    join_key: str,
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Perform an inner join, salting hot keys to distribute their rows across tasks.

    Hot keys are detected by sampling the join key. Only their lookup rows are replicated, once
    per salt. Sampling affects the partitioning but never the join result.
    """
    estimated_salts = F.least(
        F.ceil(F.count("*") / (SAMPLE_FRACTION * rows_per_salt)), F.lit(MAX_SALTS)
    )
    hot_keys = (
        fact_df.select(join_key)
        .sample(SAMPLE_FRACTION, seed=0)
        .groupBy(join_key)
        .agg(estimated_salts.cast("int").alias("_salts"))
        .filter(F.col("_salts") > 1)
        .orderBy(F.desc("_salts"))
        .take(MAX_HOT_KEYS)
    )
    if not hot_keys:
        return fact_df.join(lookup_df, join_key)

    key_type = fact_df.schema[join_key].dataType.simpleString()
    hot_keys_df = F.broadcast(
        create_local_table(
            fact_df.sparkSession, hot_keys, f"{join_key} {key_type}, _salts int"
        )
    )
    salt_count = F.coalesce("_salts", F.lit(1))
    # Salting by input partition ID spreads even identical rows and, unlike a random salt, is
    # deterministic across task retries.
    salted_df = fact_df.withColumn("_salt", F.spark_partition_id()).join(
        hot_keys_df, join_key, "left"
    )
    salted_df = salted_df.withColumn("_salt", F.col("_salt") % salt_count).drop(
        "_salts"
    )
    replicated_lookup_df = (
        lookup_df.join(hot_keys_df, join_key, "left")
        .withColumn("_salt", F.explode(F.sequence(F.lit(0), salt_count - 1)))
        .drop("_salts")
    )
    return salted_df.join(replicated_lookup_df, [join_key, "_salt"]).drop("_salt")


def split_broadcast_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    join_key: str,
    is_hot_key: Column,
    how: str = "inner",
) -> DataFrame:
    """Perform an inner or left join on keys with known frequencies, such as words.

    ``is_hot_key`` must select a bounded number of lookup rows covering the most frequent keys.
    These are broadcast, so only fact rows with infrequent keys are shuffled.
    """
    hot_lookup_df = lookup_df.filter(is_hot_key)
    unmatched_df = fact_df.join(
        F.broadcast(hot_lookup_df.select(join_key)), join_key, "left_anti"
    )
    return fact_df.join(F.broadcast(hot_lookup_df), join_key).unionByName(
        unmatched_df.join(lookup_df.filter(~is_hot_key), join_key, how)
    )
