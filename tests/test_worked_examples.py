"""Check job output against hand-computed results on small synthetic tables."""

from datetime import date, datetime
from math import nan, sqrt

import pytest

from tabulearn.catalog import JOBS
from tests.compare import assert_same_rows
from tests.tables import make_sparse_vector, write_table

MARCH = datetime(2024, 3, 7, 23, 30)
APRIL = datetime(2024, 4, 1)
LAKE_ARTICLE = (1, "Lake", None, MARCH, "The REED, reed & x1y ox")

INPUT_TABLES = {
    "articles": [
        LAKE_ARTICLE,
        LAKE_ARTICLE,
        (2, "Lake", None, None, "Café fern"),
        (3, "<PARSE ERROR>", None, MARCH, "Oops"),
        (4, "Pond", "Lake", APRIL, None),
    ],
    "stop_words": [("the",), ("the",), ("Fern",)],
    "page_edits": [("Lake", 4, False), ("Lake", 9, None), (None, 1, True)],
    "people": [
        (1, "Ada", 30, ("Ely", "USA")),
        (2, "Bo", 40, ("Rye", "usa")),
        (3, "Cy", None, None),
    ],
    "flowers": [
        (1, 1.0, make_sparse_vector(-1.0, 0.0, 0.0, 0.0)),
        (2, 2.0, (4, [1], [-3.0])),
        (3, 2.0, make_sparse_vector(1.0, 3.0, 0.0, 0.0)),
        (4, None, make_sparse_vector(0.75, 1.0, 0.0, 0.0)),
        (5, 3.0, None),
    ],
    "specimens": [
        (1, 0, [0.0, 0.0, 0.0, 0.0]),
        (2, 1, [3.0, 4.0, 0.0, 0.0]),
        (3, 1, [6.0, 8.0, 0.0, 0.0]),
        (4, None, [3.0, 4.0, 0.0, 12.0]),
        (5, 1, [nan]),
    ],
    "vector_entries": [
        (1, 7, 1.0),
        (1, 7, 2.0),
        (1, 2, 4.0),
        (2, 7, -1.0),
        (3, 5000, 9.0),
    ],
    "model_scores": [
        (1, "m", MARCH, [0.0, 0.5], 0.0),
        (2, "m", MARCH, [0.0, 0.5], 0.0),
        (3, "m", APRIL, [0.0, 0.9], 1.0),
        (99, "m", APRIL, [0.0, 0.1], 1.0),
    ],
}

CLEANED_ARTICLES = [
    (1, "Lake", "03/07/2024", "the reed, reed & x1y ox"),
    (2, "Lake", None, "café fern"),
]
WORD_COUNTS = [("reed", 4), ("caf", 1), ("fern", 1)]
# Sample standard deviations of the sepal lengths (-1, 0, 1, 0.75) and widths (0, -3, 3, 1).
LENGTH_DEVIATION = sqrt((2.5625 - 4 * 0.1875**2) / 3)
WIDTH_DEVIATION = 2.5

EXPECTED = {
    "load_page_edits": [("Lake", 4, False), ("Lake", 9, None)],
    "people_over_thirty": [(2, "Bo", 40, ("Rye", "usa"))],
    "people_in_country": [("Ada",)],
    "people_average_age": [(3, 2, 35.0)],
    "article_audit": [(5, 1, 0.2, 1, 4, 3)],
    "parse_error_rows": [(3, "<PARSE ERROR>", "Oops")],
    "clean_articles": [*CLEANED_ARTICLES, CLEANED_ARTICLES[0]],
    "first_articles": [row[:3] for row in (CLEANED_ARTICLES[0], *CLEANED_ARTICLES)],
    "tokenize_articles": [
        *[(1, ["the", "reed", "reed", "x1y", "ox"])] * 2,
        (2, ["caf", "fern"]),
        (3, ["oops"]),
        (4, None),
    ],
    "stop_word_list": [("the",), ("Fern",)],
    "remove_words": [
        *[(1, "Lake", ["reed", "reed"], 2)] * 2,
        (2, "Lake", ["caf", "fern"], 2),
    ],
    "word_occurrences": [*[(1, "reed")] * 4, (2, "caf"), (2, "fern")],
    "article_word_counts": WORD_COUNTS,
    "word_counts_sql": WORD_COUNTS,
    "top_words_sql": [(1, "reed", 4), (2, "caf", 1), (3, "fern", 1)],
    "article_word_totals": [(3, 6, 3)],
    "page_vocabulary": [("Lake", 3, 6, 3, 9)],
    "page_top_words": [
        ("Lake", 1, "reed", 4),
        ("Lake", 2, "caf", 1),
        ("Lake", 3, "fern", 1),
    ],
    "word_removal_report": [
        ("short", 2, 1, 1 / 6),
        ("stop_word", 2, 1, 1 / 6),
        ("digit_or_underscore", 2, 1, 1 / 6),
        ("kept", 6, 3, 0.5),
    ],
    "token_pattern_comparison": [
        ("reed", 4, 4),
        ("caf", 1, 0),
        ("café", 0, 1),
        ("fern", 1, 1),
    ],
    "article_word_vectors": [(1, 3, [0], [2]), (2, 3, [1, 2], [1, 1])],
    "article_vocabulary": [(0, "reed", 2), (1, "caf", 1), (2, "fern", 1)],
    "array_elements": [
        *[(key, 4, *measures) for key, _, measures in INPUT_TABLES["specimens"][:4]],
        (5, 1, nan, None, None, None),
    ],
    "elementwise_sum": [(0, 4, 12.0), (1, 4, 16.0), (2, 4, 0.0), (3, 4, 12.0)],
    "apply_user_function": [
        (1, 0.0, [0.0, 0.0], 0.0),
        (2, 3.0, [3.0, 4.0], 5.0),
        (3, 6.0, [6.0, 8.0], 10.0),
        (4, 3.0, [3.0, 4.0], 13.0),
        (5, None, None, None),
    ],
    "user_function_sql": [
        (0, 1, 1, 0.0, 0.0, 0.0),
        (1, 3, 2, 7.5, 10.0, 4.5),
        (None, 1, 1, 13.0, 13.0, 3.0),
    ],
    "vector_element_sql": [
        (1, -1.0, 0.0),
        (2, 0.0, -3.0),
        (3, 1.0, 3.0),
        (4, 0.75, 1.0),
        (5, None, None),
    ],
    "labeled_examples": [
        (1, 0.0, [-1.0, 0.0, 0.0, 0.0]),
        (2, 1.0, [0.0, -3.0, 0.0, 0.0]),
        (3, 1.0, [1.0, 3.0, 0.0, 0.0]),
    ],
    "sparse_from_entries": [
        (1, 5000, [2, 7], [4.0, 3.0]),
        (2, 5000, [7], [-1.0]),
        (3, 5000, [], []),
    ],
    "vector_dot_norm": [(1, 25.0, 5.0, 22.0), (2, 1.0, 1.0, -2.0), (3, 0.0, 0.0, 0.0)],
    "sparse_feature_summary": [
        (2, 1, 4 / 3, sqrt(16 / 3), 0.0, 4.0),
        (7, 2, 2 / 3, sqrt(13 / 3), -1.0, 3.0),
    ],
    "describe_flowers": [
        ("label", 3, 2 / 3, sqrt(1 / 3), 0.0, 1.0),
        ("sepal_length", 4, 0.1875, LENGTH_DEVIATION, -1.0, 1.0),
        ("sepal_width", 4, 0.25, WIDTH_DEVIATION, -3.0, 3.0),
    ],
    "class_counts": [(None, 1), (0.0, 1), (1.0, 2), (2.0, 1)],
    "standard_scale": [
        (1, -1.1875 / LENGTH_DEVIATION, -0.1),
        (2, -0.1875 / LENGTH_DEVIATION, -1.3),
        (3, 0.8125 / LENGTH_DEVIATION, 1.1),
        (4, 0.5625 / LENGTH_DEVIATION, 0.3),
    ],
    "normalize_rows": [
        (1, -1.0, 0.0, 1.0, 1.0),
        (2, 0.0, -1.0, 3.0, 1.0),
        (3, sqrt(0.1), sqrt(0.9), sqrt(10), 1.0),
        (4, 0.6, 0.8, 1.25, 1.0),
    ],
    "bucket_features": [
        (1, 0, 2, [0.0, 2.0]),
        (2, 2, 0, [2.0, 0.0]),
        (3, 3, 3, [3.0, 3.0]),
        (4, 3, 3, [3.0, 3.0]),
    ],
    "one_hot_features": [
        (1, [1.0, 0.0, 0.0, 0.0, 0.0, 1.0]),
        (2, [0.0, 0.0, 1.0, 1.0, 0.0, 0.0]),
        (3, [0.0] * 6),
        (4, [0.0] * 6),
    ],
    "fit_then_apply_features": [
        (4, 0.75, 1 / 3, [0.75, 1 / 3, 0.0, 0.0, 0.0, 0.0, 0.0, 1.0])
    ],
    "polynomial_expand": [
        (1, [-1.0, 1.0, 0.0, 0.0, 0.0] + [0.0] * 9),
        (2, [0.0, 0.0, -3.0, 0.0, 9.0] + [0.0] * 9),
        (3, [1.0, 1.0, 3.0, 3.0, 9.0] + [0.0] * 9),
        (4, [0.75, 0.5625, 1.0, 0.75, 1.0] + [0.0] * 9),
    ],
    "index_labels": [
        (1, 1.0, 1),
        (2, 2.0, 0),
        (3, 2.0, 0),
        (4, None, None),
        (5, 3.0, 2),
    ],
    "kfold_assign": [(1, 0), (2, 1), (3, 2), (4, 3), (5, 4)],
    "range_shards": [(1, 0, 1), (2, 1, 1), (3, 2, 1), (4, 3, 1), (5, 4, 1)],
    "kmeans_assign": [(1, 0, 0.5), (2, 1, 7.5625), (3, 2, 6.5), (4, 2, 0.3125)],
    "knn_join": [(4, 1, 2, 1, 12.0), (4, 2, 1, 0, 13.0), (4, 3, 3, 1, 13.0)],
    # Votes tie for specimens 2 and 3, so the smaller label is predicted. For k = 1, only specimen 3 is correct.
    "knn_cross_validate": [(0, 0, 1, 0.0), (1, 0, 1, 0.0), (2, 0, 1, 0.0)],
    "knn_tune": [
        (1, 1, 3, 1 / 3, True),
        *[(k, 0, 3, 0.0, False) for k in range(2, 11)],
    ],
    "knn_label_missing": [(4, 2.0, 2)],
    "attach_predictions": [
        (1, "m", 0.0, 0.0, 1),
        (2, "m", 1.0, 0.0, 0),
        (3, "m", 1.0, 1.0, 1),
    ],
    "model_accuracy": [("m", 2, 3, 2 / 3)],
    "model_accuracy_sql": [("m", 2, 3, 2 / 3)],
    "confusion_counts": [
        ("m", 0.0, 0.0, 1, 1.0, 0.5),
        ("m", 1.0, 0.0, 1, 0.5, 0.5),
        ("m", 1.0, 1.0, 1, 0.5, 1.0),
    ],
    "weighted_f1": [("m", 3, 2 / 3)],
    "roc_curve": [("m", 0.9, 1, 0, 0.5, 0.0), ("m", 0.5, 2, 1, 1.0, 1.0)],
    "roc_auc": [("m", 2, 1, 0.75)],
    "stream_word_counts": WORD_COUNTS,
    "stream_clean_articles": CLEANED_ARTICLES,
    "stream_daily_errors": [
        (date(2024, 3, 7), 3, 1, 0, 1 / 3),
        (date(2024, 4, 1), 1, 0, 1, 0.0),
    ],
    "stream_model_accuracy": [
        ("m", date(2024, 3, 1), 1, 2, 0.5),
        ("m", date(2024, 4, 1), 1, 1, 1.0),
    ],
}


@pytest.fixture(scope="module")
def worked_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("worked")
    for name, rows in INPUT_TABLES.items():
        write_table(data_dir, name, rows)
    return str(data_dir)


@pytest.mark.parametrize("name", EXPECTED)
def test_job_returns_expected_rows(spark, worked_dir, name):
    assert_same_rows(JOBS[name](spark, worked_dir).collect(), EXPECTED[name])
