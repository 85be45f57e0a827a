"""Tests for the physical plan properties that determine whether a job scales."""

import re
from functools import partial

import pytest

from tabulearn import catalog
from tabulearn.plans.words import article_word_counts
from tests.compare import get_query_plan
from tests.tables import EDGE_CASE_ROWS, write_table

# Materializing the word lists would hide the source scan from the final plan.
JOBS = catalog.JOBS | {
    "article_word_counts": partial(article_word_counts, store_lists=False)
}

# Maximum number of shuffles for each job that must run entirely in the JVM.
SHUFFLE_BUDGET = {
    "load_page_edits": 0,
    "clean_articles": 0,
    "first_articles": 0,
    "tokenize_articles": 0,
    "remove_words": 0,
    "vector_element_sql": 0,
    "labeled_examples": 0,
    "standard_scale": 0,
    "fit_then_apply_features": 0,
    "index_labels": 0,
    "weighted_split": 0,
    "exact_split": 0,
    "kfold_assign": 0,
    "kmeans_assign": 0,
    "article_audit": 1,
    "top_words_sql": 1,
    "describe_flowers": 1,
    "article_word_counts": 2,
    "article_word_totals": 2,
    "page_top_words": 2,
    "word_removal_report": 2,
    "approx_vocabulary_size": 2,
    "approx_frequent_words": 2,
    "sparse_from_entries": 2,
}


@pytest.mark.parametrize("name", SHUFFLE_BUDGET)
def test_plan_has_single_scan_no_python_and_bounded_shuffles(
    spark, awkward_dir, as_if_large, name
):
    plan = get_query_plan(JOBS[name](spark, awkward_dir), "simple")
    assert plan.count("FileScan") == 1
    assert plan.count("Exchange") <= SHUFFLE_BUDGET[name]
    assert plan.count("regexp_extract_all") <= 1
    assert not re.search("Python|InArrow|InPandas|Join", plan)


@pytest.mark.parametrize(
    ("name", "pushed", "read"),
    [
        (
            "people_in_country",
            "EqualTo(address.country,USA)",
            "name:string,address:struct<country:string>",
        ),
        (
            "article_word_counts",
            "IsNull(redirect_title)",
            "title:string,redirect_title:string,text:string",
        ),
        (
            "parse_error_rows",
            "EqualTo(title,<PARSE ERROR>)",
            "article_id:bigint,title:string,text:string",
        ),
    ],
)
def test_predicate_pushdown_and_column_pruning(spark, awkward_dir, name, pushed, read):
    plan = get_query_plan(JOBS[name](spark, awkward_dir))
    assert pushed in re.search("PushedFilters: .*", plan).group()
    assert f"ReadSchema: struct<{read}>" in plan


def test_word_filters_run_after_aggregation(spark, awkward_dir):
    plan = get_query_plan(JOBS["article_word_counts"](spark, awkward_dir), "simple")
    assert plan.rindex("RLIKE") < plan.index("HashAggregate")


def test_page_top_words_applies_partial_limit_before_shuffle(spark, awkward_dir):
    plan = get_query_plan(JOBS["page_top_words"](spark, awkward_dir), "simple")
    shuffle_by_title = r"Exchange hashpartitioning\(title#\d+, \d+\)"
    assert re.search(rf"{shuffle_by_title}.*\n.*WindowGroupLimit.*Partial", plan)


@pytest.mark.parametrize(
    ("name", "table"),
    [
        *[
            (name, "specimens")
            for name in JOBS
            if "knn_" in name and name != "knn_label_missing"
        ],
        ("knn_label_missing", "flowers"),
        ("shard_profile", "specimens"),
        ("logistic_comparison", "flowers"),
    ],
)
def test_multi_pass_jobs_read_source_once(spark, tmp_path, monkeypatch, name, table):
    write_table(tmp_path, table, EDGE_CASE_ROWS[table])
    original_checkpoint = type(spark.range(0)).checkpoint

    def checkpoint_then_corrupt_source(df):
        checkpointed_df = original_checkpoint(df)
        (tmp_path / f"{table}.parquet" / "part-0.parquet").write_text(
            "made unreadable on purpose"
        )
        return checkpointed_df

    monkeypatch.setattr(
        type(spark.range(0)), "checkpoint", checkpoint_then_corrupt_source
    )
    assert JOBS[name](spark, str(tmp_path)).collect()


def test_downstream_queries_reuse_materialized_word_lists(
    spark, awkward_dir, as_if_large
):
    for df in (article_word_counts(spark, awkward_dir), spark.table("article_words")):
        plan = get_query_plan(df, "simple")
        assert plan.count("FileScan") == 1 and plan.count("Exchange") <= 2
        assert not re.search("regexp_extract_all|Python|Join", plan)
