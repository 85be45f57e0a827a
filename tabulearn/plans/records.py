"""Jobs that load, validate and filter flat and nested records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tabulearn.artifacts import save_artifacts
from tabulearn.sources.tables import read_table
from tabulearn.sources.validation import apply_schema

PAGE_EDITS_SCHEMA = (
    StructType()
    .add("title", "string", nullable=False, metadata={"language": "English"})
    .add("number_of_edits", "long")
    .add("redacted", "boolean")
)


def load_page_edits(
    spark: SparkSession, data_dir: str, artifact_dir: str | None = None
) -> DataFrame:
    """Load the page edit counts, apply the declared schema and return the valid rows.

    Artifact: the ``rejected`` rows, each with its rejection reason.
    """
    valid, rejected = apply_schema(
        read_table(spark, data_dir, "page_edits"), PAGE_EDITS_SCHEMA
    )
    if artifact_dir:
        save_artifacts(artifact_dir, rejected=rejected)
    return valid


def rejected_page_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the page edit rows that fail schema validation, each with its rejection reason."""
    return apply_schema(
        read_table(spark, data_dir, "page_edits"), PAGE_EDITS_SCHEMA
    ).rejected


def people_over_thirty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select people older than 30, preserving the nested address struct."""
    people = read_table(spark, data_dir, "people")
    return people.filter(F.col("age") > 30).select(
        "person_id", "name", "age", "address"
    )


def people_in_country(
    spark: SparkSession, data_dir: str, country: str = "USA"
) -> DataFrame:
    """List the names of people whose ``address.country`` exactly matches ``country``."""
    people = read_table(spark, data_dir, "people")
    return people.filter(F.col("address.country") == country).select("name")


def people_average_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the mean age, the total row count and the number of non-null ages."""
    return read_table(spark, data_dir, "people").agg(
        F.count("*").alias("total_rows"),
        F.count("age").alias("known_ages"),
        F.avg("age").alias("average_age"),
    )


# DuckDB reference queries, used by the tests to verify job output.

ADMITTED_PAGE_EDITS_SQL = """
SELECT title, number_of_edits, redacted FROM page_edits WHERE title IS NOT NULL
"""

REJECTED_PAGE_EDITS_SQL = """
SELECT *, 'title is null' AS reason FROM page_edits WHERE title IS NULL
"""

PEOPLE_OVER_THIRTY_SQL = (
    "SELECT person_id, name, age, address FROM people WHERE age > 30"
)

PEOPLE_IN_COUNTRY_SQL = "SELECT name FROM people WHERE address.country = 'USA'"

AVERAGE_AGE_SQL = """
SELECT count(*) AS total_rows, count(age) AS known_ages, avg(age) AS average_age FROM people
"""
