from math import nan

import numpy as np
import pytest

from tabulearn.catalog import JOBS
from tabulearn.plans import features, scoring
from tabulearn.sources.tables import read_flowers
from tests.compare import assert_same_rows, get_query_plan, query
from tests.tables import make_sparse_vector, write_table


def test_unlabelled_flowers_get_rule_bounds_and_class_probabilities(spark, filled_dir):
    measured = query(filled_dir, features.MEASURED_FLOWERS_SQL).set_index("flower_id")
    train = measured[measured.label.isin([1, 2, 3])]
    points = train[list("abcd")].to_numpy()
    rows = scoring.stored_model_scoring(spark, filled_dir).collect()
    unlabelled_ids = query(
        filled_dir, "SELECT flower_id FROM flowers WHERE label IS NULL"
    ).flower_id
    assert sorted(row.flower_id for row in rows) == sorted(unlabelled_ids)
    for flower_id, prediction, probabilities, lower, upper in rows:
        if flower_id not in measured.index:
            assert (prediction, probabilities, lower, upper) == (None,) * 4
            continue
        feature_vector = measured.loc[flower_id, list("abcd")].to_numpy()
        assert ((lower < feature_vector) & (feature_vector <= upper)).all()
        rule_labels = train.label[((lower < points) & (points <= upper)).all(axis=1)]
        assert probabilities == pytest.approx(
            [np.mean(rule_labels == label) for label in (1, 2, 3)]
        )
        assert probabilities[int(prediction) - 1] == max(probabilities)


def test_predictions_are_null_without_training_rows(spark, tmp_path, empty_dir):
    write_table(
        tmp_path,
        "flowers",
        [(1, None, make_sparse_vector(0.1, 0.2, 0.3, 0.4)), (2, 1.0, None)],
    )
    assert scoring.stored_model_scoring(spark, str(tmp_path)).collect() == [
        (1, *[None] * 4)
    ]
    assert scoring.stored_model_scoring(spark, empty_dir).collect() == []


@pytest.mark.parametrize(
    ("job", "artifact", "when_trained", "when_loaded"),
    [
        ("decision_tree", "model", "predicted_label", "predicted_label"),
        ("random_forest", "model", "probabilities", "probabilities"),
        ("logistic_one_hot", "chain", "probability", "probabilities[1]"),
        ("logistic_bucketed", "chain", "prediction + 1", "predicted_label"),
        ("kmeans_clusters", "centres", "cluster", "cluster"),
    ],
)
def test_saved_models_score_unlabelled_table(
    spark, awkward_dir, tmp_path, job, artifact, when_trained, when_loaded
):
    trained_df = JOBS[job](spark, awkward_dir, artifact_dir=tmp_path)
    expected = trained_df.selectExpr("flower_id", when_trained).collect()
    write_table(
        tmp_path,
        "flowers",
        [(-1, None, None), (-2, None, make_sparse_vector(nan, 0.0, 0.0, 0.0))],
    )
    input_df = read_flowers(spark, awkward_dir).join(
        trained_df.select("flower_id"), "flower_id"
    )
    input_df = input_df.unionByName(read_flowers(spark, tmp_path)).drop("label")
    input_df.withColumnRenamed("flower_id", "leaf").write.parquet(
        f"{tmp_path}/others.parquet"
    )

    scored_df = scoring.score_with_model(
        spark, tmp_path, f"{tmp_path}/{artifact}", table="others"
    )
    assert "hashpartitioning" not in get_query_plan(scored_df)
    actual = scored_df.selectExpr("leaf", when_loaded).collect()
    assert_same_rows(actual, [*expected, (-1, None), (-2, None)])
