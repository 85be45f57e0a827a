"""SparkSession creation and default configuration."""

from pyspark.sql import SparkSession

# The streams have no watermarks, so their state is unbounded and must be able to exceed the heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

SETTINGS = {
    "spark.ui.enabled": "false",
    # Delete checkpoint files once no DataFrame references them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column expression slows down building large plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # By default, Spark falls back to sort-based aggregation at 128 sketches per task (about ten
    # years of monthly groups), which would sort every word.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "1024",
    **STATE_SETTINGS,
}


def create_session(app_name: str = "tabulearn") -> SparkSession:
    """Get or create a session. Master, memory and parallelism are left to ``spark-submit``.

    These settings do not affect results, so the jobs also run in an externally created session.
    """
    return SparkSession.builder.appName(app_name).config(map=SETTINGS).getOrCreate()
