import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tabulearn.operators.ordering import (
    add_row_numbers,
    add_running_totals,
    values_at_ranks,
)
from tests.compare import assert_same_rows

_RNG = np.random.default_rng(0)


def test_row_numbers_are_consecutive_across_partitions(spark, as_if_large):
    df = spark.range(1000).select("id", (F.col("id") % 3).alias("rest"))
    numbered_df, row_count = add_row_numbers(df, [F.desc("rest"), "id"], "number")
    expected = sorted(range(1000), key=lambda value: (-(value % 3), value))
    assert row_count == 1000
    assert numbered_df.rdd.getNumPartitions() == 8
    assert_same_rows(numbered_df.select("number", "id").collect(), enumerate(expected))


def test_running_totals_match_window_sums_per_group(spark, as_if_large):
    group = F.when(F.col("id") % 10 == 0, "small").when(F.col("id") % 10 > 2, "large")
    df = spark.range(2000).select(
        group.alias("group"), "id", (F.col("id") % 7).alias("amount")
    )
    window = Window.partitionBy("group")
    expected_df = df.select(
        "*",
        F.sum("amount").over(window.orderBy(F.desc("id"))),
        F.sum("amount").over(window),
    )
    totals_df = add_running_totals(df, ["group"], [F.desc("id")], ["amount"])
    assert_same_rows(totals_df.collect(), expected_df.collect())
    assert (
        max(
            row[1]
            for row in totals_df.groupBy(F.spark_partition_id()).count().collect()
        )
        < 500
    )


@pytest.mark.parametrize(
    "values",
    [
        [5],
        [7] * 50,
        [-(2**63), -1, 0, 1, 2**63 - 1],
        [*range(3000), 2**62],
        [2**power for power in range(63)] * 2,
        _RNG.integers(-(2**63), 2**63, 20_000).tolist(),
    ],
    ids=["one", "equal", "extremes", "outlier", "powers", "uniform"],
)
def test_order_statistics_are_exact(spark, values):
    def get_ranks(n):
        return [1, n // 3 + 1, n // 2 + 1, n]

    rows = [(index % 2, value) for index, value in enumerate(values)]
    df = spark.createDataFrame(rows, "half int, value bigint")
    groups = {half: sorted(values[half::2]) for half in (0, 1) if values[half::2]}
    assert values_at_ranks(df, F.col("value"), get_ranks, by="half") == {
        half: [sorted_values[rank - 1] for rank in get_ranks(len(sorted_values))]
        for half, sorted_values in groups.items()
    }


def test_out_of_range_rank_raises(spark):
    with pytest.raises(ValueError, match="beyond the last row"):
        values_at_ranks(spark.range(3), F.col("id"), lambda n: [n + 1])
