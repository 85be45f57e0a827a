"""Persistence for job artifacts such as fitted models, vocabularies and reports."""

from pyspark.ml.util import MLWritable
from pyspark.sql import DataFrame


def save_artifacts(output_dir: str, **artifacts: DataFrame | MLWritable) -> None:
    """Write DataFrames as Parquet, and models in Spark ML format, to ``output_dir/<name>``.

    Fails if a path already exists; nothing is overwritten.
    """
    for name, artifact in artifacts.items():
        if isinstance(artifact, DataFrame):
            artifact.write.parquet(f"{output_dir}/{name}")
        else:
            artifact.save(f"{output_dir}/{name}")
