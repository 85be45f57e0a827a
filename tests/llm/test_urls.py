import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tabulearn.llm.jobs import URL_RULES
from tabulearn.llm.linear import SparseRows, fit_logistic, hashed_ngrams, sigmoid
from tabulearn.llm.urls import ALLOW, BLOCK, Rule, fit_url_model, classify_urls
from tests.compare import get_query_plan

LABELLED_URLS_SCHEMA = "url string, blocked int"


def _make_labelled_urls(seed, count):
    """Generate synthetic labelled URLs. Blocked URLs have a spam keyword in the host or path."""
    rng, rows = random.Random(seed), []
    benign_words = ["garden", "news", "recipe", "school", "travel"]
    spam_words = ["casino", "pills", "betting"]
    for _ in range(count):
        parts = rng.choices(benign_words, k=2)
        is_blocked = rng.random() < 0.3
        if is_blocked:
            parts[rng.randrange(2)] = rng.choice(spam_words)
        host_prefix = "".join(rng.choices("abcdefghiklmnoprstu", k=6))
        url = f"https://{host_prefix}{parts[0]}.example/{parts[1]}/{rng.randrange(999)}"
        rows.append((url, int(is_blocked)))
    return rows


@pytest.fixture(scope="module")
def model(spark):
    rows = [*_make_labelled_urls(0, 400), (None, 1), ("https://casino.example/", None)]
    return fit_url_model(
        spark.createDataFrame(rows, LABELLED_URLS_SCHEMA).coalesce(2), max_labelled=300
    )


def test_classifies_unseen_hosts_accurately(spark, model):
    classified_df = classify_urls(
        spark.createDataFrame(
            _make_labelled_urls(1, 400), LABELLED_URLS_SCHEMA
        ).coalesce(2),
        model,
    )
    assert "Exchange" not in get_query_plan(classified_df)
    assert (
        np.mean(
            [(row.verdict == BLOCK) == row.blocked for row in classified_df.collect()]
        )
        > 0.97
    )


def test_parses_urls_and_applies_longest_matching_rule(spark, model):
    expected = [
        (
            "HTTP://Www.Example.NET/en/Page?x=/y#z",
            "www.example.net",
            "/en/Page",
            "example.net/en/",
        ),
        (
            "http://casino.example.net/en/",
            "casino.example.net",
            "/en/",
            "example.net/en/",
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/"),
        ("http://myexample.net/en/", "myexample.net", "/en/", "net/"),
        ("http://net/", "net", "/", "net/"),
        ("http://garden.net", "garden.net", "", None),
        ("http://garden.net?to=/a", "garden.net", "", None),
        ("http://planet/", "planet", "/", None),
        ("http://garden.net:80/", "garden.net:80", "/", None),
        ("http://example.com/de/", "example.com", "/de/", "example.com/de/"),
        ("http://example.com/de", "example.com", "/de", None),
        ("x://ÄB.org/fr/a://b\nc", "Äb.org", "/fr/a://b\nc", "org/fr/"),
        ("http://a.org/" + "x" * 300_000, "a.org", "/" + "x" * 300_000, None),
        ("example.net/en/", "", "", None),
        ("", "", "", None),
        (None, "", "", None),
        (None, "", "", None),
    ]
    df = spark.createDataFrame([row[:1] for row in expected], "url string").coalesce(1)
    df = df.withColumns({"host": F.lit(1), "verdict": F.lit(2)})
    classified_rows = classify_urls(df, model, URL_RULES).collect()
    assert [
        (row.url, row.host, row.path, row.rule) for row in classified_rows
    ] == expected
    verdict_by_rule = {rule.name: rule.verdict for rule in URL_RULES}
    for row in classified_rows:
        assert row.verdict == verdict_by_rule.get(
            row.rule, BLOCK if row.block_probability > 0.5 else ALLOW
        )


def test_handles_empty_input_and_rejects_invalid_rules(spark):
    empty_df = spark.createDataFrame([], LABELLED_URLS_SCHEMA).coalesce(1)
    empty_model = fit_url_model(empty_df)
    assert classify_urls(empty_df, empty_model).collect() == []
    classified_df = classify_urls(
        spark.range(1).select(F.lit("http://casino.example/").alias("url")), empty_model
    )
    assert classified_df.select("block_probability", "verdict").first() == (0.5, ALLOW)
    with pytest.raises(ValueError, match="verdict"):
        classify_urls(empty_df, empty_model, [Rule("deny", "net")])


def test_ignores_labels_not_castable_to_boolean(spark):
    valid_rows = [("http://casino.example/", "true"), ("http://school.example/", "0")]
    models = [
        fit_url_model(
            spark.createDataFrame(rows, "url string, blocked string").coalesce(1)
        )
        for rows in (valid_rows, [*valid_rows, ("http://garden.example/", "maybe")])
    ]
    assert models[0].weights.any() and np.array_equal(
        models[0].weights, models[1].weights
    )


def test_ngrams_respect_row_boundaries_and_hash_by_content():
    row_indices, hashes = hashed_ngrams(
        pa.array([b"abcab", b"", b"ab", b"cabc"]), 3, 18
    )
    assert list(row_indices) == [0, 0, 0, 3, 3]
    assert len(set(hashes)) == 3 and list(hashes[3:]) == [hashes[2], hashes[0]]


def test_fit_logistic_converges_for_dense_and_sparse_features():
    rng = np.random.default_rng(0)
    dense = (rng.normal(size=(500, 6)) * (rng.random((500, 6)) < 0.5)).astype(
        np.float32
    )
    labels = (rng.random(500) < sigmoid(dense @ np.arange(6) - 1)).astype(float)
    for features in (
        dense,
        SparseRows(*dense.nonzero(), dense[dense != 0], dense.shape),
    ):
        fitted_model = fit_logistic(features, labels, penalty=2.0)
        residuals = sigmoid(fitted_model.log_odds(features)) - labels
        assert np.abs(dense.T @ residuals + 2.0 * fitted_model.weights).max() < 0.05
