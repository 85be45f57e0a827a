"""Global row numbers, running totals and order statistics without a whole-table window."""

from collections import defaultdict
from collections.abc import Callable, Hashable, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabulearn.operators.joins import broadcast_if_small
from tabulearn.runtime import materialize, repartition_by_group_index

# ``monotonically_increasing_id`` stores the row number in these low bits, the partition ID above.
_ROW_NUMBER_BITS = 33
HISTOGRAM_BITS = 12


class NumberedRows(NamedTuple):
    table: DataFrame
    row_count: int


def add_row_numbers(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> NumberedRows:
    """Add consecutive 0-based row numbers. ``order_by`` must uniquely identify each row.

    Rows are range-partitioned, sorted and numbered within each partition, then offset by the sizes
    of the preceding partitions. Range bounds come from a sample, so the partitions are materialized
    before they are counted.
    """
    partitioned_df = materialize(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumn(output_col, F.monotonically_increasing_id())
    )
    partition_id = F.shiftright(output_col, _ROW_NUMBER_BITS).cast("int")
    sizes = dict(partitioned_df.groupBy(partition_id).count().collect())
    ordered_sizes = (sizes.get(index, 0) for index in range(max(sizes, default=0) + 1))
    *offsets, row_count = accumulate(ordered_sizes, initial=0)
    row_number = F.lit(offsets)[partition_id] + F.col(output_col) % 2**_ROW_NUMBER_BITS
    return NumberedRows(partitioned_df.withColumn(output_col, row_number), row_count)


def add_running_totals(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[Column | str],
    columns: Sequence[str],
) -> DataFrame:
    """Add each group's cumulative sum as ``running_<column>`` and its total as ``total_<column>``.

    ``order_by`` must be unique within a group. Groups are range-partitioned and each partition is
    summed independently, so a group can be of any size; only its per-partition subtotals are
    combined in a single task.
    """
    # Presorting by ``order_by`` alone is cheap, and saves work in the window's slower sort.
    partitioned_df = materialize(
        df.repartitionByRange(*by, *order_by)
        .sortWithinPartitions(*order_by)
        .withColumn("_range", F.spark_partition_id())
    )
    keys = ["_range", *by]

    group_window = Window.partitionBy(*by)
    preceding_window = group_window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    subtotals_df = partitioned_df.groupBy(*keys).agg(
        *[F.sum(name).alias(name) for name in columns]
    )
    offsets_df = subtotals_df.select(
        # A struct join key keeps the join null-safe on the grouping columns.
        F.struct(*keys).alias("_piece"),
        *[
            F.sum(name).over(preceding_window).alias(f"_before_{name}")
            for name in columns
        ],
        *[F.sum(name).over(group_window).alias(f"total_{name}") for name in columns],
    )

    running_window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    summed_df = (
        repartition_by_group_index(
            partitioned_df, "_range", partitioned_df.rdd.getNumPartitions()
        )
        .withColumns(
            {f"_within_{name}": F.sum(name).over(running_window) for name in columns}
        )
        .withColumn("_piece", F.struct(*keys))
        .join(broadcast_if_small(offsets_df), "_piece")
    )
    running_totals = [
        (F.zeroifnull(f"_before_{name}") + F.col(f"_within_{name}")).alias(
            f"running_{name}"
        )
        for name in columns
    ]
    return summed_df.select(
        *df.columns, *running_totals, *[f"total_{name}" for name in columns]
    )


class _Bin(NamedTuple):
    low: int
    high: int
    rows: int


@dataclass
class _RankSearch:
    """Search state for the ``rank``-th smallest value in the interval [``low``, ``high``]."""

    rank: int
    low: int = -(2**63)
    high: int = 2**63 - 1

    @property
    def is_open(self) -> bool:
        return self.low < self.high

    def narrow(self, bins: Sequence[_Bin]) -> None:
        for low, high, row_count in (bin_ for bin_ in bins if bin_.low >= self.low):
            if self.rank <= row_count:
                self.low = high if self.rank == row_count else low
                self.high = low if self.rank == 1 else high
                return
            self.rank -= row_count
        raise ValueError(
            "A rank lies beyond the last row, or the table changed between passes."
        )


def values_at_ranks(
    df: DataFrame,
    value: Column,
    get_ranks: Callable[[int], Sequence[int]],
    by: str | None = None,
) -> dict[Hashable, list[int]]:
    """Find exact order statistics of a non-null integer column, without sorting or shuffling rows.

    ``get_ranks`` maps a group's row count to the 1-based target ranks. The result maps each group,
    or None without ``by``, to the values at those ranks. Every pass computes a histogram of the
    intervals known to contain them and narrows each by a factor of ``2**HISTOGRAM_BITS``: two or
    three passes for a million rows, and never more than six. Intended for a small number of groups
    and ranks, such as shards and fold boundaries.
    """
    values_df = df.select(
        (F.col(by) if by else F.lit(None).cast("int")).alias("group"),
        value.cast("bigint").alias("value"),
    )
    shift = 64 - HISTOGRAM_BITS
    histogram = _compute_histogram(values_df, shift)
    searches_by_group = {
        group: [
            _RankSearch(rank) for rank in get_ranks(sum(bin_.rows for bin_ in bins))
        ]
        for group, bins in histogram.items()
    }
    pending = [
        (group, search)
        for group, searches in searches_by_group.items()
        for search in searches
    ]
    while True:
        for group, search in pending:
            search.narrow(histogram[group])
        pending = [(group, search) for group, search in pending if search.is_open]
        if not pending:
            return {
                group: [search.low for search in searches]
                for group, searches in searches_by_group.items()
            }
        max_width = max(search.high - search.low for _, search in pending)
        shift = max(0, max_width.bit_length() - HISTOGRAM_BITS)
        in_search_range = F.lit(False)
        for low, high in {(search.low, search.high) for _, search in pending}:
            in_search_range |= F.col("value").between(low, high)
        histogram = _compute_histogram(values_df.filter(in_search_range), shift)


def _compute_histogram(
    values_df: DataFrame, shift: int
) -> Mapping[Hashable, list[_Bin]]:
    """Return each group's non-empty bins of width ``2**shift`` in ascending order."""
    counts_df = values_df.groupBy(
        "group", F.shiftright("value", shift).alias("bin")
    ).agg(
        F.min("value").alias("low"),
        F.max("value").alias("high"),
        F.count("*").alias("rows"),
    )
    bins = defaultdict(list)
    for row in counts_df.toArrow().sort_by("low").to_pylist():
        bins[row["group"]].append(_Bin(row["low"], row["high"], row["rows"]))
    return bins
