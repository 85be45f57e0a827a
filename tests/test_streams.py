import os
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tabulearn.operators.examples import select_valid_flowers
from tabulearn.plans import streams, words
from tabulearn.sources.tables import read_flowers
from tabulearn.streaming.articles import CleanArticles
from tabulearn.streaming.models import FlowerScoring
from tabulearn.streaming.totals import TotalsTable
from tests.compare import assert_matches_sql, assert_same_rows
from tests.tables import EDGE_CASE_ROWS, read_rows, write_table

STREAMING_AGGREGATION_CASES = [
    (streams.stream_word_counts, "articles", words.WORD_COUNTS_SQL),
    (streams.stream_daily_errors, "articles", streams.DAILY_ERRORS_SQL),
    (streams.stream_model_accuracy, "model_scores", streams.MONTHLY_ACCURACY_SQL),
]


@pytest.fixture
def folders(tmp_path):
    """A data folder that holds only the static tables so far, and a state folder."""
    for name in ("stop_words", "flowers"):
        write_table(tmp_path / "data", name, EDGE_CASE_ROWS[name])
    return str(tmp_path / "data"), str(tmp_path / "state")


@pytest.mark.parametrize(
    ("job", "table", "sql"),
    STREAMING_AGGREGATION_CASES,
    ids=[job.__name__ for job, *_ in STREAMING_AGGREGATION_CASES],
)
def test_totals_survive_late_rows_restarts_and_a_crash(
    spark, folders, monkeypatch, job, table, sql
):
    data_dir, state_dir = folders
    rows = EDGE_CASE_ROWS[table]
    write_table(data_dir, table, rows[1::2])
    assert_matches_sql(job(spark, data_dir, state_dir), sql, data_dir)

    write_table(data_dir, table, rows[0::2])
    write_table(data_dir, table, [])
    write_table(data_dir, table, rows[:3])
    upsert = TotalsTable.upsert

    def store_then_crash(*arguments):
        upsert(*arguments)
        raise OSError("lost before the batch was committed")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="lost"
    ):
        patch.setattr(TotalsTable, "upsert", store_then_crash)
        job(spark, data_dir, state_dir, files_per_batch=1)

    assert_matches_sql(
        job(spark, data_dir, state_dir, files_per_batch=1), sql, data_dir
    )
    assert_matches_sql(job(spark, data_dir, state_dir), sql, data_dir)


def test_copies_are_stored_once_however_late_they_arrive(spark, folders):
    data_dir, state_dir = folders
    rows = EDGE_CASE_ROWS["articles"]
    for arriving in (rows[:8], rows[8:], rows[::-1]):
        write_table(data_dir, "articles", arriving)
        stored = streams.stream_clean_articles(spark, data_dir, state_dir)
        assert_matches_sql(stored, streams.CLEAN_VERSIONS_SQL, data_dir)
    parse_errors = "SELECT DISTINCT * FROM articles WHERE title = '<PARSE ERROR>'"
    assert_matches_sql(
        CleanArticles(spark, state_dir).read_quarantine(), parse_errors, data_dir
    )


def test_a_cleaning_batch_that_is_run_again_adds_nothing(spark, folders, monkeypatch):
    data_dir, state_dir = folders
    write_table(data_dir, "articles", EDGE_CASE_ROWS["articles"])
    add = CleanArticles.add

    def store_then_crash(*arguments):
        add(*arguments)
        raise OSError("lost before the batch was committed")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="lost"
    ):
        patch.setattr(CleanArticles, "add", store_then_crash)
        streams.stream_clean_articles(spark, data_dir, state_dir)
    stored = streams.stream_clean_articles(spark, data_dir, state_dir)
    assert_matches_sql(stored, streams.CLEAN_VERSIONS_SQL, data_dir)


@pytest.mark.parametrize(
    ("job", "table", "sql"),
    [
        *STREAMING_AGGREGATION_CASES,
        (streams.stream_clean_articles, "articles", streams.CLEAN_VERSIONS_SQL),
        (
            streams.stream_flower_scoring,
            "flowers",
            "SELECT flower_id, label FROM flowers",
        ),
    ],
    ids=[
        "word counts",
        "daily errors",
        "model accuracy",
        "clean articles",
        "flower scoring",
    ],
)
def test_files_may_arrive_in_new_partition_folders(spark, tmp_path, job, table, sql):
    data_dir = str(tmp_path / "data")
    state_dir = str(tmp_path / "state")
    for name in {"stop_words", "flowers"} - {table}:
        write_table(data_dir, name, EDGE_CASE_ROWS[name])
    for load in (0, 1):
        write_table(
            data_dir, table, EDGE_CASE_ROWS[table][load::2], f"site=a/load={load}"
        )
        stored = job(spark, data_dir, state_dir).drop("scorable", "predicted_label")
        assert_matches_sql(stored, sql, data_dir)


def test_a_probe_flower_counts_each_time_that_it_is_scored(spark, folders):
    data_dir, state_dir = folders
    rows = EDGE_CASE_ROWS["model_scores"]
    write_table(data_dir, "model_scores", [*rows, *rows[:1] * 5000])
    stored = streams.stream_model_accuracy(spark, data_dir, state_dir)
    assert_matches_sql(stored, streams.MONTHLY_ACCURACY_SQL, data_dir)
    assert max(row.total for row in stored.collect()) > 5000


def test_state_is_kept_in_rocksdb_in_any_session(spark, folders):
    data_dir, state_dir = folders
    write_table(data_dir, "articles", EDGE_CASE_ROWS["articles"])
    streams.stream_word_counts(spark, data_dir, state_dir)
    assert list(Path(state_dir).rglob("*.changelog"))
    assert "RocksDB" not in spark.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )


def test_a_file_with_an_old_modification_time_still_counts(spark, folders):
    data_dir, state_dir = folders
    write_table(data_dir, "articles", EDGE_CASE_ROWS["articles"])
    streams.stream_daily_errors(spark, data_dir, state_dir)
    write_table(data_dir, "articles", EDGE_CASE_ROWS["articles"])
    os.utime(f"{data_dir}/articles.parquet/part-1.parquet", (10**9, 10**9))
    stored = streams.stream_daily_errors(spark, data_dir, state_dir)
    assert_matches_sql(stored, streams.DAILY_ERRORS_SQL, data_dir)


def test_old_generations_are_not_needed(spark, tmp_path):
    table = TotalsTable(
        spark, str(tmp_path), "name string", ["total"], batches_per_generation=2
    )
    for batch_id in (0, 1, 2, 2, 3, 4, 4):
        rows = [("every", 1), (f"only {batch_id}", 10)]
        table.add(spark.createDataFrame(rows, "name string, total bigint"), batch_id)
    for file in (tmp_path / "generation=0").glob("*.parquet"):
        file.write_text("made unreadable on purpose, so that reading it would fail")
    expected = [("every", 5), *[(f"only {batch_id}", 10) for batch_id in range(5)]]
    assert_same_rows(table.read().collect(), expected)


def test_scoring_resumes_with_the_stored_model(spark, sample_dir, tmp_path):
    data_dir = str(tmp_path / "data")
    state_dir = str(tmp_path / "state")
    first = read_rows(sample_dir, "flowers")
    write_table(data_dir, "flowers", first)
    early = streams.stream_flower_scoring(spark, data_dir, state_dir).toPandas()
    training = early[early.scorable & early.label.isin([1, 2, 3])]
    assert (training.label == training.predicted_label).mean() > 0.9

    # The same flowers again, all mislabelled: a model fitted anew would predict otherwise.
    offset = 10**9
    write_table(
        data_dir,
        "flowers",
        [(key + offset, 3.0, features) for key, _, features in first],
    )
    write_table(data_dir, "flowers", [(-1, 1.0, None)])
    stored = streams.stream_flower_scoring(
        spark, data_dir, state_dir, files_per_batch=1
    )
    result = stored.toPandas().set_index("flower_id", verify_integrity=True)
    assert len(result) == 2 * len(first) + 1
    assert result.scorable.equals(result.predicted_label.notna())
    again = result.predicted_label[early.flower_id + offset].reset_index(drop=True)
    assert again.equals(early.predicted_label)

    classifier = FlowerScoring(spark, state_dir).stored_classifier(train=pytest.fail)
    in_batch = classifier.classify(select_valid_flowers(read_flowers(spark, data_dir)))
    assert_same_rows(
        stored.where("scorable").drop("scorable").collect(),
        in_batch.select("flower_id", "label", "predicted_label").collect(),
    )
