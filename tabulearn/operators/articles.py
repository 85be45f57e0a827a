"""Validate and clean a raw article dump. All functions also support streaming DataFrames."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabulearn.functions.dates import format_date
from tabulearn.functions.text import lower_case

# Sentinel title that the dump reader assigns to records it cannot parse.
PARSE_ERROR_TITLE = "<PARSE ERROR>"


def is_parse_error() -> Column:
    return F.col("title") == PARSE_ERROR_TITLE


def is_redirect() -> Column:
    return F.col("redirect_title").isNotNull()


def is_valid() -> Column:
    """Match rows with a non-null title and text that are neither parse errors nor redirects."""
    return (
        ~is_parse_error() & F.col("redirect_title").isNull() & F.col("text").isNotNull()
    )


def filter_valid_articles(articles: DataFrame) -> DataFrame:
    return articles.filter(is_valid())


def clean(articles: DataFrame) -> DataFrame:
    """Filter to valid rows, format the revision date as a string and lower-case the text."""
    return filter_valid_articles(articles).select(
        "article_id",
        "title",
        format_date(F.col("revised_at")).alias("date_text"),
        lower_case(F.col("text")).alias("text"),
    )


def audit(articles: DataFrame, *by: Column | str) -> DataFrame:
    """Count parse errors, redirects and valid rows in one pass, overall or per group."""
    row_count = F.count("*")
    error_count = F.count_if(is_parse_error())
    return articles.groupBy(*by).agg(
        row_count.alias("total_rows"),
        error_count.alias("parse_errors"),
        F.try_divide(error_count, row_count).alias("error_share"),
        F.count_if(is_redirect()).alias("with_redirect"),
        F.count_if(~is_redirect()).alias("without_redirect"),
        F.count_if(is_valid()).alias("valid_rows"),
    )
