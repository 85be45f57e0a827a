"""Parquet streaming sources and sinks, and helpers for running streaming queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tabulearn.session import STATE_SETTINGS
from tabulearn.sources.tables import table_path

# Cap the micro-batch size so that a failure reprocesses one batch, not the whole backlog.
DEFAULT_BATCH_LIMIT = {"maxBytesPerTrigger": str(256 * 2**30)}
# By default Spark skips a new file whose modification time is a week behind the newest one.
MAX_FILE_AGE = "36500d"


def read_file_stream(
    spark: SparkSession,
    data_dir: str,
    name: str,
    schema: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a table's Parquet files as a stream, in arrival order.

    Subdirectories such as ``load=1`` are read recursively, without inferring partition columns.
    """
    limit = (
        {"maxFilesPerTrigger": files_per_batch}
        if files_per_batch
        else DEFAULT_BATCH_LIMIT
    )
    # The file source rejects a path to a single file, but accepts a glob matching only that file.
    path = table_path(data_dir, f"{{{name}}}")
    reader = spark.readStream.schema(schema).options(maxFileAge=MAX_FILE_AGE, **limit)
    return reader.parquet(path, recursiveFileLookup=True)


def build_append_writer(
    df: DataFrame, path: str, checkpoint_dir: str
) -> DataStreamWriter:
    """Build a stream writer that appends to a Parquet table with exactly-once semantics."""
    return df.writeStream.format("parquet").options(
        path=path, checkpointLocation=checkpoint_dir
    )


def start(spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
    """Start a streaming query, using the RocksDB state store unless one is already configured.

    The query copies the session config at startup, so the original config is restored immediately.
    """
    unset_keys = [key for key in STATE_SETTINGS if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, STATE_SETTINGS[key])
    try:
        return writer.start()
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def run_available_now(spark: SparkSession, writer: DataStreamWriter) -> None:
    """Process all data available since the writer's last checkpoint, then stop.

    To keep a stream running instead, pass its writer to ``start``.
    """
    query = start(spark, writer.trigger(availableNow=True))
    try:
        query.awaitTermination()
    finally:
        query.stop()
