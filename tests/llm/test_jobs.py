"""Integration tests for the jobs and the corpus pipeline on realistic sample data."""

import html
import re
import runpy

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tabulearn.llm import jobs
from tabulearn.runtime import persist_as_parquet
from tabulearn.sources.tables import read_table
from tests.llm.samples import EDGE_CASE_ROWS


def _read_table(data_dir, table_name):
    return pd.read_parquet(f"{data_dir}/{table_name}.parquet")


def test_main_text_matches_article_element(spark, sample_dir):
    def extract_article_text(page_html):
        body = re.search("<article>(.*)</article>", page_html, re.DOTALL)[1]
        blocks = (html.unescape(block).split() for block in re.split("<[^>]*>", body))
        return "\n".join(" ".join(words) for words in blocks if words)

    results = (
        jobs.page_main_texts(spark, sample_dir)
        .toPandas()
        .merge(_read_table(sample_dir, "pages"))
    )
    assert len(results) == len(_read_table(sample_dir, "pages"))
    assert list(results.text) == list(map(extract_article_text, results.html))
    assert list(results.n_chars) == list(results.text.str.len())


def test_embedding_neighbours_meet_recall_target(spark, sample_dir):
    embeddings = _read_table(sample_dir, "embeddings").set_index("vec_id").sort_index()
    vectors = np.stack(embeddings.embedding).astype(float)
    results = jobs.embedding_neighbours(spark, sample_dir).toPandas()
    scores = pd.DataFrame(vectors @ vectors.T, embeddings.index, embeddings.index)
    expected = {
        (query_id, neighbour_id)
        for query_id in embeddings.index[embeddings.index % 20 == 0]
        for neighbour_id in scores[query_id].drop(query_id).nlargest(20).index
    }
    assert len(results) == len(expected)
    assert len(
        expected & set(zip(results.query_id, results.vec_id, strict=True))
    ) >= 0.99 * len(expected)


def test_context_improves_held_out_likelihood(spark, sample_dir):
    scored = jobs.document_likelihoods(spark, sample_dir).toPandas()
    training = scored[~scored.held_out]
    held_out = scored[scored.held_out]
    assert set(scored.train_tokens) == {training.n_tokens.sum()}
    assert training.n_known.equals(training.n_tokens)
    assert held_out.n_known.sum() < held_out.n_tokens.sum()
    assert held_out.base_score.sum() < held_out.score.sum() < 0


def test_classifier_is_accurate_on_held_out_labels(spark, sample_dir, tmp_path):
    labels = _read_table(sample_dir, "labels")
    labels[::2].to_parquet(tmp_path / "labels.parquet", index=False)
    _read_table(sample_dir, "documents").to_parquet(tmp_path / "documents.parquet")
    held_out = (
        jobs.document_quality_scores(spark, str(tmp_path))
        .toPandas()
        .merge(labels[1::2])
    )
    retention_rates = held_out.groupby("quality").kept.mean()
    assert retention_rates[0] < 0.1 and retention_rates[1] > 0.98


def test_url_labels_are_read_from_data_dir(spark, sample_dir, tmp_path):
    pages = _read_table(sample_dir, "pages")
    pages.to_parquet(tmp_path / "pages.parquet")
    pages["blocked"] = pages.url.str.contains("://[^/]*-")
    pages[["url", "blocked"]].to_parquet(tmp_path / "url_labels.parquet")
    results = (
        jobs.page_url_verdicts(spark, str(tmp_path), rules=[]).toPandas().merge(pages)
    )
    assert len(results) == len(pages) and list(results.verdict == "block") == list(
        results.blocked
    )


@pytest.mark.parametrize(
    "job",
    [
        jobs.document_rule_verdicts,
        jobs.bpe_round_trip,
        jobs.near_duplicate_documents,
        jobs.document_token_counts,
    ],
    ids=lambda job: job.__name__,
)
def test_job_returns_one_row_per_document(spark, sample_dir, job):
    results = job(spark, sample_dir).toPandas()
    assert sorted(results.doc_id) == sorted(_read_table(sample_dir, "documents").doc_id)


def test_cli_writes_training_sequences(spark, sample_dir, tmp_path, monkeypatch):
    arguments = [
        "run",
        "training_sequences",
        sample_dir,
        "--output",
        f"{tmp_path}/out.parquet",
    ]
    monkeypatch.setattr("sys.argv", ["tabulearn.llm", *arguments])
    monkeypatch.setattr("tabulearn.__main__.create_session", lambda _: spark)
    runpy.run_module("tabulearn.llm", run_name="__main__")
    sequence_lengths = _read_table(tmp_path, "out").token_ids.str.len() // 4
    assert sequence_lengths.max() == 1024 and sequence_lengths.mean() > 1000
    assert (
        sequence_lengths.sum()
        == jobs.packed_documents(spark, sample_dir).toPandas().length.sum()
    )


def test_pipeline_packs_deduplicated_high_quality_documents(spark, sample_dir):
    packed = corpus_pipeline.run(spark, sample_dir).toPandas()
    documents = _read_table(sample_dir, "documents").merge(
        _read_table(sample_dir, "labels"), how="left"
    )
    documents["is_packed"] = documents.doc_id.isin(packed.doc_id)
    assert documents.text[documents.is_packed].is_unique
    retention_rates = documents.groupby("quality").is_packed.mean()
    assert retention_rates[0] < 0.05 and retention_rates[1] > 0.85
    assert packed.sequence_id.nunique() <= 1.05 * packed.length.sum() / 1024


@pytest.mark.parametrize(
    "rows", [[*EDGE_CASE_ROWS, EDGE_CASE_ROWS[-1]], []], ids=["odd rows", "no rows"]
)
def test_stages_handle_edge_cases_and_preserve_conflicting_columns(
    spark, sample_dir, tmp_path, rows
):
    read_table(spark, sample_dir, "labels").limit(0).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    null_string = F.lit(None).cast("string")
    conflicting_names = ["kept", "reason", "quality_score", "fingerprint", "length"]
    extra_columns = dict.fromkeys(conflicting_names, F.lit("mine"))
    docs_df = spark.createDataFrame(rows, "doc_id bigint, text string").coalesce(2)
    docs_df = docs_df.withColumns(
        {"lang": null_string, "source": null_string, **extra_columns}
    )
    *filter_stages, (_, pack_stage) = corpus_pipeline.STAGES
    for name, stage in filter_stages:
        filtered_df = persist_as_parquet(stage(spark, docs_df, str(tmp_path)), name)
        assert filtered_df.dtypes == docs_df.dtypes and set(
            filtered_df.collect()
        ) <= set(docs_df.collect())
        docs_df = filtered_df
    first_chunks = (
        pack_stage(spark, docs_df, str(tmp_path)).where("piece = 0").collect()
    )
    assert sorted(row.doc_id for row in first_chunks) == ([-7, 11] if rows else [])
