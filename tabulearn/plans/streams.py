"""Streaming jobs that incrementally update output tables as files arrive in the data directory.

Each run processes the files added since the last run with the same ``state_dir``, then returns the
output table. Without ``state_dir``, it starts with empty state in the shared checkpoint directory.
"""

from pyspark.sql import DataFrame, SparkSession

from tabulearn.operators.examples import FLOWER_FEATURES, select_labelled_flowers
from tabulearn.operators.stop_words import StopWords
from tabulearn.operators.training import repartition_deterministically
from tabulearn.operators.trees import TreeClassifier, decision_tree
from tabulearn.plans.articles import CLEAN_ARTICLES_SQL
from tabulearn.runtime import new_scratch_path
from tabulearn.sources.tables import (
    ARTICLES_SCHEMA,
    FLOWERS_SCHEMA,
    MODEL_SCORES_SCHEMA,
    read_flowers,
    read_stop_words,
)
from tabulearn.streaming.articles import CleanArticles, DailyErrors, WordCounts
from tabulearn.streaming.files import run_available_now, read_file_stream
from tabulearn.streaming.models import FlowerScoring, MonthlyAccuracy


def stream_word_counts(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    files_per_batch: int | None = None,
    stop_word_file: str | None = None,
) -> DataFrame:
    """Incrementally update the word frequency table as articles arrive."""
    word_counts = WordCounts(spark, state_dir or new_scratch_path(spark, "word-counts"))
    articles = read_file_stream(
        spark, data_dir, "articles", ARTICLES_SCHEMA, files_per_batch
    )
    stop_words = StopWords(read_stop_words(spark, data_dir, stop_word_file))
    run_available_now(spark, word_counts.writer(articles, stop_words))
    return word_counts.read()


def stream_clean_articles(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Clean, deduplicate and write incoming article versions, quarantining parse errors."""
    clean_articles = CleanArticles(
        spark, state_dir or new_scratch_path(spark, "clean-articles")
    )
    articles = read_file_stream(
        spark, data_dir, "articles", ARTICLES_SCHEMA, files_per_batch
    )
    run_available_now(spark, clean_articles.writer(articles))
    return clean_articles.read()


def stream_daily_errors(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Track the daily parse error rate and redirect count, handling out-of-order rows."""
    daily_errors = DailyErrors(
        spark, state_dir or new_scratch_path(spark, "daily-errors")
    )
    articles = read_file_stream(
        spark, data_dir, "articles", ARTICLES_SCHEMA, files_per_batch
    )
    run_available_now(spark, daily_errors.writer(articles))
    return daily_errors.read()


def stream_model_accuracy(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Track each model's accuracy per month as its predictions arrive."""
    monthly_accuracy = MonthlyAccuracy(
        spark, state_dir or new_scratch_path(spark, "model-accuracy")
    )
    scores = read_file_stream(
        spark, data_dir, "model_scores", MODEL_SCORES_SCHEMA, files_per_batch
    )
    run_available_now(
        spark, monthly_accuracy.writer(scores, read_flowers(spark, data_dir))
    )
    return monthly_accuracy.read()


def stream_flower_scoring(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Classify incoming flowers with a decision tree that is trained and saved on the first run."""

    def train_classifier() -> TreeClassifier:
        training_data = repartition_deterministically(
            select_labelled_flowers(read_flowers(spark, data_dir)), "flower_id"
        )
        return decision_tree(FLOWER_FEATURES).fit(training_data)

    scoring = FlowerScoring(
        spark, state_dir or new_scratch_path(spark, "flower-scoring")
    )
    flowers = read_file_stream(
        spark, data_dir, "flowers", FLOWERS_SCHEMA, files_per_batch
    )
    run_available_now(
        spark, scoring.writer(flowers, scoring.stored_classifier(train_classifier))
    )
    return scoring.read()


# DuckDB reference queries for the final tables, used by the tests to verify job output.

CLEAN_VERSIONS_SQL = f"SELECT DISTINCT * FROM ({CLEAN_ARTICLES_SQL})"

DAILY_ERRORS_SQL = """
SELECT revised_at::DATE AS revised_day, count(*) AS total_rows,
       count(*) FILTER (title = '<PARSE ERROR>') AS parse_errors,
       count(redirect_title) AS redirects, parse_errors / total_rows AS error_share
FROM articles WHERE revised_at IS NOT NULL GROUP BY revised_day
"""

MONTHLY_ACCURACY_SQL = """
SELECT model_name, date_trunc('month', scored_at)::DATE AS month_start,
       count(*) FILTER (prediction = label - 1) AS correct, count(*) AS total,
       correct / total AS accuracy
FROM model_scores JOIN flowers USING (flower_id)
WHERE NOT isnan(label) AND NOT isnan(prediction) AND scored_at IS NOT NULL
GROUP BY model_name, month_start
"""
