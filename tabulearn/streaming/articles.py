"""Streaming jobs over incoming articles.

Each class stores its tables and checkpoints under ``output_dir`` and resumes from its checkpoint
when restarted with the same directory. Rows can arrive months late and must not be dropped, so
there are no watermarks.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tabulearn.operators.articles import (
    audit,
    clean,
    is_parse_error,
    is_valid,
    filter_valid_articles,
)
from tabulearn.operators.stop_words import StopWords
from tabulearn.operators.words import occurrences
from tabulearn.runtime import materialize
from tabulearn.sources.tables import ARTICLES_SCHEMA, read_parquet_or_empty
from tabulearn.streaming.totals import TotalsTable


class WordCounts:
    """Maintains running word counts. Each micro-batch upserts only the words it contains."""

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        self._checkpoint = f"{output_dir}/checkpoints/word_counts"
        self._table = TotalsTable(
            spark, f"{output_dir}/word_counts", "word string", ["counts"]
        )

    def writer(self, articles: DataFrame, stop_words: StopWords) -> DataStreamWriter:
        words = occurrences(filter_valid_articles(articles), stop_words)
        counts = words.groupBy("word").agg(F.count("*").alias("counts"))
        return _build_totals_writer(counts, self._table, self._checkpoint)

    def read(self) -> DataFrame:
        return self._table.read()


class DailyErrors:
    """Counts parse errors and redirects per revision date. Late rows update that date's totals."""

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        self._checkpoint = f"{output_dir}/checkpoints/daily_errors"
        totals = ["total_rows", "parse_errors", "redirects"]
        self._table = TotalsTable(
            spark, f"{output_dir}/daily_errors", "revised_day date", totals
        )

    def writer(self, articles: DataFrame) -> DataStreamWriter:
        day = F.col("revised_at").cast("date").alias("revised_day")
        daily_counts = audit(articles.dropna(subset="revised_at"), day).select(
            "revised_day",
            "total_rows",
            "parse_errors",
            F.col("with_redirect").alias("redirects"),
        )
        return _build_totals_writer(daily_counts, self._table, self._checkpoint)

    def read(self) -> DataFrame:
        error_rate = F.col("parse_errors") / F.col("total_rows")
        return self._table.read().withColumn("error_share", error_rate)


class CleanArticles:
    """Deduplicates article versions, stores the valid ones and quarantines parse errors.

    Each micro-batch is deduplicated (map-side first) and then anti-joined against existing IDs.
    This also makes retries idempotent, so the two output tables are the only state. The lookup
    reads only their ID column, filtered to the batch's ID range.
    """

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        self._spark, self._folder = spark, output_dir

    def writer(self, articles: DataFrame) -> DataStreamWriter:
        writer = articles.filter(
            is_valid() | is_parse_error()
        ).writeStream.foreachBatch(self.add)
        return writer.option(
            "checkpointLocation", f"{self._folder}/checkpoints/versions"
        )

    def add(self, batch_df: DataFrame, batch_id: int) -> None:
        deduped_df = materialize(batch_df.dropDuplicates(["article_id"]))
        min_id, max_id = deduped_df.agg(
            F.min("article_id"), F.max("article_id")
        ).first()
        outputs = {
            "articles": clean(deduped_df),
            "quarantine": deduped_df.filter(is_parse_error()),
        }
        for name, df in outputs.items():
            path = f"{self._folder}/{name}"
            existing_ids = read_parquet_or_empty(
                batch_df.sparkSession, path, "article_id bigint"
            )
            ids_in_range = existing_ids.filter(
                F.col("article_id").between(min_id, max_id)
            )
            df.join(ids_in_range, "article_id", "left_anti").write.mode(
                "append"
            ).parquet(path)

    def read(self) -> DataFrame:
        schema = "article_id bigint, title string, date_text string, text string"
        return read_parquet_or_empty(self._spark, f"{self._folder}/articles", schema)

    def read_quarantine(self) -> DataFrame:
        return read_parquet_or_empty(
            self._spark, f"{self._folder}/quarantine", ARTICLES_SCHEMA
        )


def _build_totals_writer(
    totals: DataFrame, table: TotalsTable, checkpoint_dir: str
) -> DataStreamWriter:
    writer = totals.writeStream.outputMode("update").foreachBatch(table.upsert)
    return writer.option("checkpointLocation", checkpoint_dir)
