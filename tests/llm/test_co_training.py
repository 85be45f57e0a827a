import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tabulearn.llm import views
from tabulearn.llm.co_training import CoTrainingSettings, fit_quality_model
from tests.llm.samples import generate_prose

SCHEMA = "doc_id bigint, text string, source string, lang string, good int"
LABELS_SCHEMA = "doc_id bigint, quality int"


def _make_corpus(num_docs):
    """Generate documents where low-quality rows have separate sources and one of two ciphers.

    The substitution ciphers change the words but not the layout, so the feature views
    provide independent signals.
    """
    ciphers = [str.maketrans("aeiou", "xqzwj"), str.maketrans("klmrtnsd", "hcyhcyhc")]
    rng, rows = random.Random(0), []
    for doc_id in range(num_docs):
        text = generate_prose(doc_id, rng.randrange(60, 200))
        is_good = doc_id % 4 > 1
        source = rng.choice(["library", "journal"] if is_good else ["mill", "farm"])
        text = text if is_good else text.translate(ciphers[doc_id % 4])
        rows.append((doc_id, text, source, rng.choice(["en", None]), int(is_good)))
    return rows


@pytest.fixture(scope="module")
def corpus(spark):
    return spark.createDataFrame(_make_corpus(800), SCHEMA).coalesce(3)


def _fit_and_score(corpus, labels_df, **settings):
    model = fit_quality_model(
        corpus, labels_df, settings=CoTrainingSettings(**settings)
    )
    return model, model.score(corpus).toPandas().sort_values(
        "doc_id", ignore_index=True
    )


def test_co_training_learns_patterns_missing_from_labelled_data(corpus):
    labels_df = corpus.where("doc_id < 120 AND doc_id % 4 != 1").selectExpr(
        "doc_id", "good quality"
    )
    _, baseline = _fit_and_score(corpus, labels_df, exchanges=0)
    model, co_trained = _fit_and_score(corpus, labels_df, per_exchange=100)
    uses_second_cipher = co_trained.doc_id % 4 == 1
    assert min(model.pseudo_labels.values()) > 100
    assert np.mean(baseline.content_score[uses_second_cipher] < 0.5) < 0.5
    assert np.mean(co_trained.content_score[uses_second_cipher] < 0.5) > 0.95
    assert np.mean(co_trained.kept == co_trained.good) > 0.99


def test_scores_are_calibrated_under_noisy_labels(corpus):
    is_flipped = F.pmod(F.xxhash64("doc_id"), 5) == 0
    noisy_label = (
        F.when(is_flipped, 1 - F.col("good")).otherwise(F.col("good")).alias("quality")
    )
    _, scored = _fit_and_score(
        corpus, corpus.where("doc_id < 500").select("doc_id", noisy_label), exchanges=0
    )
    held_out_means = scored[scored.doc_id >= 500].groupby("good").quality_score.mean()
    assert list(held_out_means) == pytest.approx([0.2, 0.8], abs=0.08)


def test_training_sample_is_bounded_and_independent_of_partitioning(corpus):
    labels_df = corpus.selectExpr("doc_id", "good quality")
    settings = {"max_labelled": 100, "exchanges": 1, "per_exchange": 2000}
    model, scored = _fit_and_score(corpus, labels_df, **settings)
    _, rescored = _fit_and_score(
        corpus.repartition(5), labels_df.union(labels_df), **settings
    )
    assert 500 < model.pseudo_labels["content"] <= 700
    np.testing.assert_allclose(rescored.quality_score, scored.quality_score, atol=1e-5)


@pytest.mark.parametrize(
    ("labels", "learns"),
    [
        ([], False),
        (
            [(4, 0), (6, 0), (11, None), (11, 7), (None, 1), (99, 1), (8, 0), (8, 1)],
            False,
        ),
        ([(6, 0), (10, 0), (11, 1), (-7, 1)], True),
    ],
    ids=["no labels", "one usable class", "both classes"],
)
def test_handles_edge_case_rows_and_labels(spark, odd_documents, labels, learns):
    df = odd_documents.withColumns(
        {"kept": F.lit("x"), "id": F.lit(None).cast("string")}
    )
    labels_df = spark.createDataFrame(labels, LABELS_SCHEMA).coalesce(1)
    scored = fit_quality_model(df, labels_df, categories=["id"]).score(df).toPandas()
    assert len(scored) == df.count() and scored.quality_score.between(0, 1).all()
    assert list(scored.kept) == list(scored.quality_score >= 0.5)
    assert (scored.quality_score == 0.5).all() != learns


def test_handles_empty_input_without_categorical_columns(spark, no_documents):
    model = fit_quality_model(
        no_documents, spark.createDataFrame([(1, 1)], LABELS_SCHEMA), categories=[]
    )
    assert model.score(no_documents).collect() == []


def test_long_text_features_are_independent_of_slice_size(monkeypatch):
    texts = pa.array([generate_prose(0, 900), "", generate_prose(1, 30)], pa.binary())
    buckets = pa.array([[], [], []], pa.list_(pa.int32()))
    expected = views.describe(texts, buckets)
    monkeypatch.setattr(views, "SLICE_BYTES", 100)
    assert views.describe(texts, buckets) == expected
