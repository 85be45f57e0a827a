"""Runtime helpers for multi-step jobs: scratch storage, concurrency and local DataFrames."""

import re
import sys
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from urllib.parse import urlparse

import pyarrow as pa
from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
MAX_CONCURRENT_STEPS = 8
MAX_PARTITIONS = 65_536
# Parquet options for megabyte-sized rows, so that writers and readers buffer only a few at a time.
LARGE_ROW_PARQUET_OPTIONS = {
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "100",
}


def get_scratch_dir(spark: SparkSession) -> str:
    """Return this application's scratch directory under ``spark.checkpoint.dir``.

    Local sessions fall back to a temporary directory. On a cluster the setting is required,
    because data on an executor's local disk does not survive executor loss.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    current_dir = sc.getCheckpointDir()
    if configured_dir:
        if (
            current_dir is None
            or urlparse(configured_dir).path.rstrip("/") + "/" not in current_dir
        ):
            sc.setCheckpointDir(configured_dir)
    elif current_dir is None:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tabulearn-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the scratch directory."""
    return f"{get_scratch_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(table: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to the scratch directory, preserving partitioning and row order."""
    get_scratch_dir(table.sparkSession)
    return table.checkpoint()


def persist_as_parquet(table: DataFrame, prefix: str) -> DataFrame:
    """Write a DataFrame to the scratch directory as Parquet and read it back.

    Unlike a checkpoint, the result is compressed, supports column pruning, and gives the planner
    size statistics.
    """
    return _write_and_read_parquet(table, new_scratch_path(table.sparkSession, prefix))


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Callable[..., DataFrame]]:
    """Yield a function like ``persist_as_parquet`` whose tables are deleted on exit.

    The function also accepts Parquet options. Within the context, Spark removes shuffle files
    when each query ends instead of waiting for garbage collection.
    """
    scratch_paths = []

    def persist(table: DataFrame, prefix: str, **options: str) -> DataFrame:
        scratch_paths.append(new_scratch_path(spark, prefix))
        return _write_and_read_parquet(table, scratch_paths[-1], **options)

    previous_setting = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield persist
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, previous_setting)
        for path in map(spark._jvm.org.apache.hadoop.fs.Path, scratch_paths):
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def repartition_by_group_index(
    table: DataFrame, index_col: str, num_groups: int
) -> DataFrame:
    """Partition groups indexed 0 to ``num_groups - 1`` evenly, avoiding hash partitioning skew."""
    return table.repartitionById(
        min(max(int(num_groups), 1), MAX_PARTITIONS), index_col
    )


def run_concurrently[Item, Result](
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = MAX_CONCURRENT_STEPS,
) -> list[Result]:
    """Apply ``func`` to each item in a thread pool, so that their Spark jobs run concurrently."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]


def create_local_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame of known size from small driver-side data, like centroids or weights."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def register_module_by_value(module_name: str) -> None:
    """Register a module to be pickled by value, so executors do not need it installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def _write_and_read_parquet(table: DataFrame, path: str, **options: str) -> DataFrame:
    table.write.options(**options).parquet(path, compression="zstd")
    return table.sparkSession.read.schema(table.schema).parquet(path)
