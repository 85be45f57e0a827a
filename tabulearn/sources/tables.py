"""Input table readers. Each table is a file or directory at ``<data_dir>/<name>.parquet``."""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import UserDefinedType

from tabulearn.functions.vectors import ml_vector_to_sparse
from tabulearn.runtime import create_local_table

ARTICLES_SCHEMA = "article_id bigint, title string, redirect_title string, revised_at timestamp_ntz, text string"
STOP_WORDS_SCHEMA = "word string"
FLOWERS_SCHEMA = (
    "flower_id bigint, label double, "
    "features struct<size: int, indices: array<int>, vals: array<double>>"
)
SPECIMENS_SCHEMA = "specimen_id bigint, target int, measures array<double>"
VECTOR_ENTRIES_SCHEMA = "vector_id bigint, idx int, val double"
MODEL_SCORES_SCHEMA = (
    "flower_id bigint, model_name string, scored_at timestamp_ntz, "
    "raw_scores array<double>, prediction double"
)


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession, data_dir: str, name: str, schema: str | None = None
) -> DataFrame:
    """Read a table with the given schema, or infer it from the Parquet files if omitted."""
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(table_path(data_dir, name))


def read_parquet_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a Parquet table, returning an empty DataFrame if the path does not exist."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return create_local_table(spark, [], schema)


def read_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw article dump with an inferred schema, since extra columns vary by dump."""
    return read_table(spark, data_dir, "articles")


def read_flowers(
    spark: SparkSession, data_dir: str, name: str = "flowers"
) -> DataFrame:
    """Read a flowers table, converting Spark ML or MLlib feature vectors to sparse structs."""
    flowers = read_table(spark, data_dir, name)
    if isinstance(flowers.schema["features"].dataType, UserDefinedType):
        return flowers.withColumn("features", ml_vector_to_sparse(F.col("features")))
    return flowers


def read_specimens(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "specimens", SPECIMENS_SCHEMA)


def read_vector_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "vector_entries", VECTOR_ENTRIES_SCHEMA)


def read_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "model_scores", MODEL_SCORES_SCHEMA)


def read_word_list(spark: SparkSession, path: str) -> DataFrame:
    """Read a text file as one ``word`` per line. Lines are neither trimmed nor case-folded."""
    return spark.read.text(path).toDF("word")


def read_stop_words(
    spark: SparkSession, data_dir: str, text_file: str | None = None
) -> DataFrame:
    """Read stop words from ``text_file`` if given, otherwise from the ``stop_words`` table."""
    if text_file:
        return read_word_list(spark, text_file)
    return read_table(spark, data_dir, "stop_words", STOP_WORDS_SCHEMA)
