"""Nearest-neighbour joins by Euclidean distance.

Both joins return a ``neighbours`` array of (squared_distance, id, label) for each query, sorted by
ascending distance and then by id. Keys must be unique and features finite.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StructType

from tabulearn.operators.neighbours.cells import Cells, Sizing, partition_into_cells
from tabulearn.operators.neighbours.tasks import Search
from tabulearn.runtime import materialize

DEFAULT_SIZING = Sizing()
DEFAULT_SLACK = 2.0
_QUERY_COLUMNS = ["id", "label", "group"]


def find_nearest_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    *,
    key: str,
    features: Sequence[str],
    label: str,
    within: str | None = None,
    across: str | None = None,
    sizing: Sizing = DEFAULT_SIZING,
) -> DataFrame:
    """Find the exact k nearest candidates of every query, or all if there are fewer.

    ``within`` names an integer shard column, to search only the query's own shard; ``across`` names
    a fold column, to search only the other folds. The result has one row per query, with its key,
    label, the shard or fold column if given, and ``neighbours``.

    Each query is first searched in its own cell. The k-th distance found there becomes its search
    radius, and only the other cells within that radius are searched next: usually none or one.
    The cost is therefore O(n log n) rather than O(queries * candidates).
    """
    if within and across:
        raise ValueError("Give either within or across, not both.")
    group_col = within or across
    search = _build_search(features, k, across=bool(across))
    queries, candidates = (
        _standardize_columns(df, key, features, label, group_col)
        for df in (queries, candidates)
    )
    neighbours_df = _search_cells(
        partition_into_cells(queries, candidates, search, sizing)
    )
    if group_col:
        return neighbours_df.toDF(key, label, group_col, "neighbours")
    return neighbours_df.drop("group").toDF(key, label, "neighbours")


def find_approximate_neighbours(
    points: DataFrame,
    k: int,
    *,
    key: str,
    features: Sequence[str],
    slack: float = DEFAULT_SLACK,
    sizing: Sizing = DEFAULT_SIZING,
) -> DataFrame:
    """Find k approximate nearest neighbours of every row, excluding the row itself.

    Cells that cannot improve a row's k-th distance by a factor of ``slack`` are pruned, so far
    fewer cells are searched. On any data, each returned neighbour is at most ``slack`` times as far
    as the true neighbour of the same rank. Rows with too few neighbours in their own cell fall back
    to exact search. Reported distances are always exact.
    """
    if slack < 1:
        raise ValueError(f"slack must be at least 1, not {slack}")
    df = _standardize_columns(points, key, features, None, None)
    search = replace(_build_search(features, k + 1), radius_share=slack**-2)
    neighbours_df = _search_cells(partition_into_cells(df, df, search, sizing))
    non_self = F.filter("neighbours", lambda neighbour: neighbour["id"] != F.col("id"))
    return neighbours_df.select(
        F.col("id").alias(key), F.slice(non_self, 1, k).alias("neighbours")
    )


def explode_neighbours(df: DataFrame, key: str) -> DataFrame:
    """Return one row per query and neighbour, with its 1-based rank (``place``) and distance."""
    return df.select(
        key, F.posexplode("neighbours").alias("position", "neighbour")
    ).select(
        F.col(key).alias("query_id"),
        (F.col("position") + 1).alias("place"),
        F.col("neighbour.id").alias("neighbour_id"),
        F.col("neighbour.label").alias("neighbour_label"),
        F.sqrt("neighbour.squared_distance").alias("distance"),
    )


def _build_search(features: Sequence[str], k: int, across: bool = False) -> Search:
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}")
    return Search([f"x{axis}" for axis in range(len(features))], k, across)


def _standardize_columns(
    df: DataFrame,
    key: str,
    features: Sequence[str],
    label: str | None,
    group_col: str | None,
) -> DataFrame:
    return df.select(
        F.col(key).alias("id"),
        (F.col(label) if label else F.lit(0)).alias("label"),
        (F.col(group_col) if group_col else F.lit(0)).alias("group"),
        *[
            F.col(name).cast("double").alias(f"x{axis}")
            for axis, name in enumerate(features)
        ],
    )


def _build_result_schema(cells: Cells) -> StructType:
    neighbour_schema = StructType().add("squared_distance", DoubleType())
    for name in ("id", "label"):
        neighbour_schema.add(name, cells.candidates.schema[name].dataType)
    return StructType().add("neighbours", ArrayType(neighbour_schema))


def _search_cells(cells: Cells) -> DataFrame:
    routing_schema = (
        _build_result_schema(cells)
        .add("radius", "double")
        .add("regions", ArrayType(IntegerType()))
    )
    local_df = materialize(cells.visit(cells.queries, cells.router.run, routing_schema))

    exploded_df = local_df.withColumns(
        {"home": F.col("cell"), "region": F.explode("regions")}
    )
    routed_df = cells.route(exploded_df.drop("cell", "neighbours", "regions")).filter(
        "cell != home"
    )
    remote_df = cells.visit(routed_df, cells.search.run, _build_result_schema(cells))

    is_final = F.size("regions") == 0
    partial_df = local_df.filter(~is_final).unionByName(
        remote_df, allowMissingColumns=True
    )
    final_df = local_df.filter(is_final).select(*_QUERY_COLUMNS, "neighbours")
    return final_df.unionByName(_merge_top_k(partial_df, cells.search.k))


def _merge_top_k(partial_df: DataFrame, k: int) -> DataFrame:
    """Merge each query's per-task neighbour lists and keep the k nearest."""
    merged = F.sort_array(F.flatten(F.collect_list("neighbours")))
    return partial_df.groupBy(*_QUERY_COLUMNS).agg(
        F.slice(merged, 1, k).alias("neighbours")
    )
