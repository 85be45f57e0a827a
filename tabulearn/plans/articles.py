"""Jobs that audit, clean and tokenize the raw article dump.

A row is a valid article if its title and text are non-null and it is not a parse error or redirect.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulearn.functions.text import tokenize
from tabulearn.operators.articles import audit, clean, is_parse_error
from tabulearn.sources.tables import read_articles


def article_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the dump's parse errors, redirects and valid articles."""
    return audit(read_articles(spark, data_dir))


def parse_error_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records that failed to parse, with their raw text."""
    errors = read_articles(spark, data_dir).filter(is_parse_error())
    return errors.select("article_id", F.col("title").alias("bad_title"), "text")


def clean_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid articles with formatted dates and lowercase text."""
    return clean(read_articles(spark, data_dir))


def first_articles(spark: SparkSession, data_dir: str, rows: int = 5) -> DataFrame:
    """Return a deterministic preview of the valid articles with the lowest IDs."""
    return (
        clean_articles(spark, data_dir).drop("text").orderBy("article_id").limit(rows)
    )


def tokenize_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the text of every row, including invalid articles, into lowercase tokens."""
    articles = read_articles(spark, data_dir)
    return articles.select("article_id", tokenize(F.col("text")).alias("tokens"))


# DuckDB reference queries that the tests use to verify the job results.

VALID_ARTICLES_SQL = """
SELECT * FROM articles
WHERE title <> '<PARSE ERROR>' AND redirect_title IS NULL AND text IS NOT NULL
"""

ARTICLE_AUDIT_SQL = f"""
SELECT count(*) AS total_rows,
       count(*) FILTER (title = '<PARSE ERROR>') AS parse_errors,
       parse_errors / nullif(total_rows, 0) AS error_share,
       count(redirect_title) AS with_redirect,
       total_rows - with_redirect AS without_redirect,
       (SELECT count(*) FROM ({VALID_ARTICLES_SQL})) AS valid_rows
FROM articles
"""

PARSE_ERROR_ROWS_SQL = """
SELECT article_id, title AS bad_title, text FROM articles WHERE title = '<PARSE ERROR>'
"""

CLEAN_ARTICLES_SQL = f"""
SELECT article_id, title, strftime(revised_at, '%m/%d/%Y') AS date_text, lower(text) AS text
FROM ({VALID_ARTICLES_SQL})
"""

FIRST_ARTICLES_SQL = f"""
SELECT article_id, title, date_text FROM ({CLEAN_ARTICLES_SQL}) ORDER BY article_id LIMIT 5
"""

ARTICLE_TOKENS_SQL = """
SELECT article_id, regexp_extract_all(lower(text), '[a-z0-9_]+') AS tokens FROM articles
"""
