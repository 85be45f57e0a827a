"""Spatial partitioning that co-locates nearby queries and candidates in the same task.

A bounded sample is used to partition space into *regions*, and the region map is sent to every
task. Each region is a single *cell* unless it has too many candidates for one task. Oversized
regions are subdivided on the executors using per-region samples. The resulting cell maps and
bounding boxes stay in DataFrames, so the cell count scales with the candidate count without limit.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tabulearn.functions.draws import random_fraction
from tabulearn.operators.joins import broadcast_if_small
from tabulearn.operators.neighbours.cell_map import NODES_SCHEMA, CellMap
from tabulearn.operators.neighbours.tasks import (
    Boxes,
    Points,
    QueryRouter,
    Search,
    columns_to_points,
)
from tabulearn.runtime import (
    create_local_table,
    materialize,
    repartition_by_group_index,
)

type Task = Callable[[pa.Table, pa.Table], pa.Table]

MIN_SAMPLE = 1024
MIN_SAMPLE_PER_CELL = 32
# Compensates for duplicate points and for rounding the cell count up to a power of two.
OVERSAMPLING = 4
MAX_LANDMARKS = 65_536
_PIECE_SCHEMA = StructType().add("piece", "integer")


@dataclass(frozen=True)
class Sizing:
    """Size targets and limits for spatial partitioning.

    ``rows_per_cell`` is the target number of candidates per cell. ``rows_per_task`` approximately
    caps the queries and, separately, the candidates in a task, regardless of skew.
    ``max_sample_values`` caps the sample used to fit the regions, which limits the number of
    regions but not the number of cells.
    """

    rows_per_cell: int = 200_000
    rows_per_task: int = 500_000
    min_cells: int = 8
    max_sample_values: int = 2**24


@dataclass(frozen=True)
class Cells:
    """Materialised queries and candidates with their ``region`` and ``cell`` assignments.

    ``divided`` holds each subdivided region's ``first_cell`` and subcell count (``pieces``), and
    ``boxes`` holds the subcells' bounding boxes. Both are None if no region is subdivided.
    """

    search: Search
    sizing: Sizing
    router: QueryRouter
    placed: DataFrame
    cell_count: int
    row_count: int
    divided: DataFrame | None = None
    boxes: DataFrame | None = None

    @property
    def queries(self) -> DataFrame:
        return (
            self.placed.filter("is_query")
            .drop("is_query")
            .withColumn("reach", F.lit(math.inf))
        )

    @property
    def candidates(self) -> DataFrame:
        return self.placed.filter(~F.col("is_query")).drop("is_query")

    def visit(
        self, queries_df: DataFrame, task_fn: Task, extra_fields: StructType
    ) -> DataFrame:
        """Run ``task_fn(queries, candidates)`` per cell, returning queries plus ``extra_fields``."""
        return self._meet(queries_df, self.candidates, "cell", task_fn, extra_fields)

    def route(self, queries_df: DataFrame) -> DataFrame:
        """Replicate each query to every ``cell`` in its ``region`` within its ``radius``."""
        if self.divided is None:
            return queries_df.withColumn("cell", F.col("region"))
        axes = self.search.axes
        across_groups = self.search.across

        def find_nearby_subcells(queries: pa.Table, bounds: pa.Table) -> pa.Table:
            boxes = Boxes.of(bounds, "piece", bounds["pieces"][0].as_py(), axes)
            query_idx, subcell_ids = boxes.near(
                Points.of(queries, axes), queries["radius"].to_numpy(), across_groups
            )
            return queries.take(query_idx).append_column("piece", pa.array(subcell_ids))

        return self._into_pieces(queries_df, self.boxes, find_nearby_subcells)

    def divide_further(
        self, oversized_regions: dict[int, int], min_points: int
    ) -> "Cells":
        """Subdivide regions, given as {region: candidate count}, using per-region samples."""
        axes = self.search.axes
        cell_count = self.cell_count
        split_plans = []
        rows_per_cell = min(self.sizing.rows_per_cell, self.sizing.rows_per_task / 2)
        for region, size in oversized_regions.items():
            num_subcells = 1 << (math.ceil(size / rows_per_cell) - 1).bit_length()
            split_plans.append(
                (
                    region,
                    cell_count,
                    num_subcells,
                    OVERSAMPLING * min_points * num_subcells / size,
                )
            )
            cell_count += num_subcells
        schema = "region int, first_cell int, pieces int, share double"
        split_plans_df = F.broadcast(
            create_local_table(self.placed.sparkSession, split_plans, schema)
        )
        candidates_df = self.candidates.join(split_plans_df, "region")

        def fit_cell_map(sample: pa.Table) -> pa.Table:
            points = Points.of(sample, axes).coordinates
            num_subcells = sample["pieces"][0].as_py()
            nodes = CellMap.fit(points, num_subcells, min_points).nodes()
            return nodes.append_column(
                "region", pa.repeat(sample["region"][0], len(nodes))
            )

        def assign_subcells(rows: pa.Table, nodes: pa.Table) -> pa.Table:
            subcell_ids = CellMap.from_nodes(nodes).locate(
                Points.of(rows, axes).coordinates
            )
            return rows.append_column("piece", pa.array(subcell_ids))

        sample_df = candidates_df.filter(
            random_fraction("id", 0, "pieces") < F.col("share")
        )
        cell_maps_df = sample_df.groupBy("region").applyInArrow(
            fit_cell_map, f"{NODES_SCHEMA}, region int"
        )
        refined = replace(self, cell_count=cell_count, divided=split_plans_df)
        refined = replace(
            refined,
            placed=refined._into_pieces(
                self.placed.drop("cell"), cell_maps_df, assign_subcells
            ),
        )
        subcell_id = (F.col("cell") - F.col("first_cell")).alias("piece")
        by_subcell = refined.candidates.join(split_plans_df, "region").groupBy(
            "region", "pieces", subcell_id
        )
        return replace(
            refined,
            boxes=materialize(by_subcell.agg(*_min_max_aggregates(axes, F.lit(True)))),
        )

    def _into_pieces(
        self, df: DataFrame, region_metadata_df: DataFrame, task_fn: Task
    ) -> DataFrame:
        """Add ``cell``. In subdivided regions, ``task_fn`` assigns subcells from region metadata."""
        unsplit_df = df.join(self.divided, "region", "left_anti").withColumn(
            "cell", F.col("region")
        )
        assigned_df = self._meet(
            df.join(self.divided, "region"),
            region_metadata_df,
            "region",
            task_fn,
            _PIECE_SCHEMA,
        )
        cell_id = (F.col("first_cell") + F.col("piece")).alias("cell")
        return materialize(
            unsplit_df.unionByName(assigned_df.select(*df.columns, cell_id))
        )

    def _meet(
        self,
        df: DataFrame,
        shared_df: DataFrame,
        group_key: str,
        task_fn: Task,
        extra_fields: StructType,
    ) -> DataFrame:
        """Apply ``task_fn`` in a salted cogroup, replicating ``shared_df`` for each salt."""
        extra_tasks = self.row_count // self.sizing.rows_per_task
        # Skip the per-group counts when the entire dataset fits in a single task.
        salt_count = (
            F.ceil(F.count("*") / self.sizing.rows_per_task).cast("int").alias("slices")
        )
        salt_counts_df = (
            broadcast_if_small(df.groupBy(group_key).agg(salt_count))
            if extra_tasks
            else None
        )

        def salt_and_repartition(input_df: DataFrame, salt: Column) -> DataFrame:
            salted_df = (
                input_df.join(salt_counts_df, group_key)
                if extra_tasks
                else input_df.withColumn("slices", F.lit(1))
            )
            salted_df = salted_df.withColumn("slice", salt)
            # Both sides share lineage, so re-alias columns to avoid ambiguous references in cogroup.
            aliased_cols = [F.col(name).alias(name) for name in input_df.columns]
            tasks_df = salted_df.select(
                (F.col(group_key) + F.col("slice")).alias("task"), *aliased_cols
            )
            return repartition_by_group_index(
                tasks_df, "task", self.cell_count + extra_tasks
            )

        left_df = salt_and_repartition(
            df, F.pmod(F.xxhash64("id"), "slices").cast("int")
        )
        right_df = salt_and_repartition(
            shared_df, F.explode(F.sequence(F.lit(0), F.col("slices") - 1))
        )
        schema = StructType([*left_df.schema, *extra_fields]).toNullable()
        return (
            left_df.groupBy("task", group_key)
            .cogroup(right_df.groupBy("task", group_key))
            .applyInArrow(lambda left, right: task_fn(left, right), schema)
            .drop("task")
        )


def partition_into_cells(
    queries_df: DataFrame, candidates_df: DataFrame, search: Search, sizing: Sizing
) -> Cells:
    """Assign queries and candidates, both with (id, label, group, axes), to regions and cells."""
    row_count = candidates_df.count()
    target_cells = max(sizing.min_cells, math.ceil(row_count / sizing.rows_per_cell))
    min_points = max(MIN_SAMPLE_PER_CELL, 2 * search.k)
    target_sample_size = max(MIN_SAMPLE, OVERSAMPLING * min_points * target_cells)
    sample_size = min(target_sample_size, sizing.max_sample_values // len(search.axes))
    sample = _sample_candidates(candidates_df, row_count, sample_size, search.axes)

    region_map = CellMap.fit(sample.coordinates, target_cells, min_points)
    region_udf = F.arrow_udf(
        lambda *axes: pa.array(region_map.locate(columns_to_points(axes))), "int"
    )
    assigned_df = materialize(
        queries_df.withColumn("is_query", F.lit(True))
        .unionByName(
            _limit_duplicate_points(candidates_df, search).withColumn(
                "is_query", F.lit(False)
            )
        )
        .withColumn("region", region_udf(*search.axes))
    )
    is_candidate = ~F.col("is_query")
    count_exprs = F.count("*").alias("rows"), F.count_if(is_candidate).alias(
        "candidates"
    )
    region_stats = (
        assigned_df.groupBy("region")
        .agg(*count_exprs, *_min_max_aggregates(search.axes, is_candidate))
        .toArrow()
    )
    region_sizes = zip(
        region_stats["region"].to_pylist(),
        region_stats["candidates"].to_pylist(),
        strict=True,
    )
    oversized_regions = {
        region: size
        for region, size in sorted(region_sizes)
        if size > sizing.rows_per_task
    }

    router = QueryRouter(
        search,
        Boxes.of(region_stats, "region", len(region_map), search.axes),
        is_divided=np.isin(np.arange(len(region_map)), list(oversized_regions)),
        landmarks=sample[:MAX_LANDMARKS],
    )
    assigned_df = assigned_df.withColumn("cell", F.col("region"))
    cells = Cells(
        search,
        sizing,
        router,
        assigned_df,
        len(region_map),
        sum(region_stats["rows"].to_pylist()),
    )
    return (
        cells.divide_further(oversized_regions, min_points)
        if oversized_regions
        else cells
    )


def _sample_candidates(
    candidates_df: DataFrame, row_count: int, sample_size: int, axes: list[str]
) -> Points:
    """Return a reproducible, randomly ordered sample close to but not above ``sample_size``."""
    random_value = random_fraction("id", 0, "cells")
    sample_df = (
        candidates_df.filter(random_value < sample_size / max(row_count, 1))
        .orderBy(random_value)
        .limit(sample_size)
    )
    return Points.of(sample_df.select("group", *axes).toArrow(), axes)


def _limit_duplicate_points(candidates_df: DataFrame, search: Search) -> DataFrame:
    """Keep the k lowest IDs per point and group, since other duplicates can never be neighbours.

    Spark also applies the limit before the shuffle, so heavily duplicated points do not cause skew.
    """
    window = Window.partitionBy(
        F.xxhash64(*search.axes), *search.axes, "group"
    ).orderBy("id")
    ranked_df = candidates_df.withColumn("copy", F.row_number().over(window))
    return ranked_df.filter(F.col("copy") <= search.k).drop("copy")


def _min_max_aggregates(axes: list[str], is_candidate: Column) -> list[Column]:
    return [
        agg_fn(F.when(is_candidate, F.col(name))).alias(f"{prefix}_{name}")
        for name in (*axes, "group")
        for prefix, agg_fn in (("least", F.min), ("greatest", F.max))
    ]
