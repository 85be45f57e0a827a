import pytest
from pyspark.ml import linalg
from pyspark.mllib import linalg as older_linalg
from pyspark.sql.types import StructType

from tabulearn.plans.features import bucket_features
from tabulearn.plans.records import PAGE_EDITS_SCHEMA, load_page_edits
from tabulearn.plans.vectors import labeled_examples, vector_element_sql
from tabulearn.plans.words import stop_word_list
from tabulearn.sources.validation import apply_schema


def test_page_edits_have_declared_nullability_and_metadata(spark, awkward_dir):
    schema = load_page_edits(spark, awkward_dir).schema
    assert schema == PAGE_EDITS_SCHEMA
    assert not schema["title"].nullable
    assert schema["title"].metadata == {"language": "English"}


def test_rejected_rows_report_first_validation_error(spark):
    df = spark.createDataFrame(
        [("1", "2.5"), (None, "many"), ("2", "many"), ("3", None), ("x", None)],
        "id string, weight string",
    )
    schema = StructType().add("id", "long", False).add("weight", "double", False)
    valid_df, rejected_df = apply_schema(df, schema)
    assert valid_df.schema == schema
    assert valid_df.collect() == [(1, 2.5)]
    assert [row.reason for row in rejected_df.collect()] == [
        "id is null",
        "weight is not a double",
        "weight is null",
        "id is not a bigint",
    ]


@pytest.mark.parametrize(
    "vectors", [linalg.Vectors, older_linalg.Vectors], ids=["ml", "mllib"]
)
def test_reads_flowers_with_vector_column(spark, tmp_path, vectors):
    rows = [
        (1, 2.0, vectors.sparse(3, {1: 0.7})),
        (2, 1.0, vectors.dense(-1, 0)),
        (3, 1.0, None),
    ]
    flowers_df = spark.createDataFrame(rows, ["flower_id", "label", "features"])
    flowers_df.write.parquet(str(tmp_path / "flowers.parquet"))

    def run_job(job):
        return sorted(job(spark, str(tmp_path)).collect())

    assert run_job(labeled_examples) == [(1, 1, [0, 0.7, 0]), (2, 0, [-1, 0])]
    assert run_job(vector_element_sql) == [(1, 0, 0.7), (2, -1, 0), (3, None, None)]
    assert run_job(bucket_features) == [(1, 2, 3, [2, 3]), (2, 0, 2, [0, 2])]


def test_stop_word_lines_are_read_verbatim(spark, tmp_path):
    path = tmp_path / "stop.txt"
    path.write_bytes("the\nThe\n the\n\ncafé\r\nthe".encode())
    words = [
        row.word for row in stop_word_list(spark, str(tmp_path), str(path)).collect()
    ]
    assert sorted(words) == ["", " the", "The", "café", "the"]
