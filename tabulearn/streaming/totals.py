"""A Parquet table of running totals that supports streaming upserts."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulearn.runtime import create_local_table
from tabulearn.sources.tables import read_parquet_or_empty

_GENERATION_SCHEMA = "generation bigint"


@dataclass(frozen=True)
class TotalsTable:
    """An append-only, merge-on-read table of running totals.

    Each batch appends new totals for the keys it changed, and reads return the latest row per key.
    Retries are idempotent because a replayed batch appends identical rows. The first batch of each
    ``generation`` writes a compacted snapshot and then records the generation in a commit log.
    Only the last two generations are ever listed or read, and older ones may be expired.
    """

    spark: SparkSession
    path: str
    key_schema: str
    totals: Sequence[str]
    batches_per_generation: int = 32

    def read(self) -> DataFrame:
        """Return the current totals for each key."""
        commit_log = read_parquet_or_empty(
            self.spark, f"{self.path}/complete", _GENERATION_SCHEMA
        )
        (last_committed,) = commit_log.agg(F.max("generation")).first()
        # The next generation may have been written but not yet recorded in the commit log.
        return self._latest(self._versions((last_committed or 0) + 1)).drop("batch_id")

    def upsert(self, updates: DataFrame, batch_id: int) -> None:
        """Upsert totals for the keys in ``updates``. Usable with ``foreachBatch`` in update mode."""
        df = updates.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        generation, batch_offset = divmod(batch_id, self.batches_per_generation)
        should_compact = generation and not batch_offset
        if should_compact:
            df = self._latest(df.unionByName(self._versions(generation)))
        df.write.mode("append").parquet(f"{self.path}/generation={generation}")
        if should_compact:
            commit_entry = create_local_table(
                self.spark, [(generation,)], _GENERATION_SCHEMA
            )
            commit_entry.write.mode("append").parquet(f"{self.path}/complete")

    def add(self, increments: DataFrame, batch_id: int) -> None:
        """Add a batch's increments to the totals from earlier batches and upsert the result."""
        versions = self._versions(batch_id // self.batches_per_generation)
        previous_totals = self._latest(versions.filter(F.col("batch_id") < batch_id))
        new_totals = (
            increments.withColumn("batch_id", F.lit(batch_id))
            .unionByName(previous_totals)
            .groupBy(*self._keys(previous_totals))
            .agg(
                F.max("batch_id").alias("batch_id"),
                *[F.sum(c).alias(c) for c in self.totals],
            )
        )
        self.upsert(new_totals.filter(F.col("batch_id") == batch_id), batch_id)

    def _versions(self, generation: int) -> DataFrame:
        """Read a generation, which may be partially written, and the complete one before it."""
        value_schema = ", ".join(
            f"{name} bigint" for name in (*self.totals, "batch_id")
        )
        schema = f"{self.key_schema}, {value_schema}"
        previous_df, current_df = (
            read_parquet_or_empty(
                self.spark, f"{self.path}/generation={generation_id}", schema
            )
            for generation_id in (generation - 1, generation)
        )
        return previous_df.unionByName(current_df)

    def _keys(self, versions: DataFrame) -> list[str]:
        return [
            name for name in versions.columns if name not in (*self.totals, "batch_id")
        ]

    def _latest(self, versions: DataFrame) -> DataFrame:
        return versions.groupBy(*self._keys(versions)).agg(
            *[F.max_by(name, "batch_id").alias(name) for name in self.totals],
            F.max("batch_id").alias("batch_id"),
        )
