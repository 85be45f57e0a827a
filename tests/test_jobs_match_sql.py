"""Compare each SQL-expressible job with its reference query on realistic, edge-case and empty data."""

import pytest

from tabulearn.plans import (
    articles,
    clustering,
    evaluation,
    features,
    neighbours,
    records,
    splits,
    streams,
    topics,
    vectors,
    words,
)
from tests.compare import assert_matches_sql

EXPECTED_SQL_BY_JOB = {
    records.load_page_edits: records.ADMITTED_PAGE_EDITS_SQL,
    records.rejected_page_edits: records.REJECTED_PAGE_EDITS_SQL,
    records.people_over_thirty: records.PEOPLE_OVER_THIRTY_SQL,
    records.people_in_country: records.PEOPLE_IN_COUNTRY_SQL,
    records.people_average_age: records.AVERAGE_AGE_SQL,
    articles.article_audit: articles.ARTICLE_AUDIT_SQL,
    articles.parse_error_rows: articles.PARSE_ERROR_ROWS_SQL,
    articles.clean_articles: articles.CLEAN_ARTICLES_SQL,
    articles.first_articles: articles.FIRST_ARTICLES_SQL,
    articles.tokenize_articles: articles.ARTICLE_TOKENS_SQL,
    words.stop_word_list: words.STOP_WORD_LIST_SQL,
    words.remove_words: words.WORD_LISTS_SQL,
    words.article_word_counts: words.WORD_COUNTS_SQL,
    words.word_occurrences: words.WORD_OCCURRENCES_SQL,
    words.word_counts_sql: words.WORD_COUNTS_SQL,
    words.top_words_sql: words.TOP_WORDS_SQL,
    words.article_word_totals: words.WORD_TOTALS_SQL,
    words.page_vocabulary: words.PAGE_VOCABULARY_SQL,
    words.page_top_words: words.PAGE_TOP_WORDS_SQL,
    words.word_removal_report: words.WORD_REMOVAL_REPORT_SQL,
    words.token_pattern_comparison: words.COUNTS_BY_PATTERN_SQL,
    topics.article_word_vectors: topics.WORD_VECTORS_SQL,
    topics.article_vocabulary: topics.VOCABULARY_SQL,
    vectors.array_elements: vectors.ARRAY_ELEMENTS_SQL,
    vectors.elementwise_sum: vectors.ELEMENTWISE_SUM_SQL,
    vectors.apply_user_function: vectors.LEADING_MEASURES_AND_NORM_SQL,
    vectors.vector_element_sql: vectors.SEPAL_ELEMENTS_SQL,
    vectors.user_function_sql: vectors.NORMS_BY_SPECIES_SQL,
    vectors.labeled_examples: vectors.LABELED_EXAMPLES_SQL,
    vectors.sparse_from_entries: vectors.SPARSE_VECTORS_SQL,
    vectors.vector_dot_norm: vectors.DOT_PRODUCTS_SQL,
    vectors.sparse_feature_summary: vectors.POSITION_SUMMARY_SQL,
    features.describe_flowers: features.FLOWER_SUMMARY_SQL,
    features.class_counts: features.CLASS_COUNTS_SQL,
    features.standard_scale: features.STANDARD_SCALE_SQL,
    features.normalize_rows: features.UNIT_VECTORS_SQL,
    features.bucket_features: features.SEPAL_BUCKETS_SQL,
    features.one_hot_features: features.SEPAL_INDICATORS_SQL,
    features.fit_then_apply_features: features.UNLABELLED_FEATURES_SQL,
    features.polynomial_expand: features.MONOMIALS_SQL,
    features.index_labels: features.LABEL_INDEX_SQL,
    splits.kfold_assign: splits.CONSECUTIVE_FOLDS_SQL,
    splits.range_shards: splits.RANGE_SHARDS_SQL,
    clustering.kmeans_assign: clustering.NEAREST_CENTRE_SQL,
    neighbours.knn_join: neighbours.NEAREST_LABELLED_SQL,
    neighbours.knn_cross_validate: neighbours.ACCURACY_BY_FOLD_SQL,
    neighbours.knn_tune: neighbours.ACCURACY_BY_K_SQL,
    neighbours.knn_label_missing: neighbours.MISSING_LABELS_SQL,
    evaluation.attach_predictions: evaluation.PAIRED_PREDICTIONS_SQL,
    evaluation.model_accuracy: evaluation.MODEL_ACCURACY_SQL,
    evaluation.model_accuracy_sql: evaluation.MODEL_ACCURACY_SQL,
    evaluation.confusion_counts: evaluation.CONFUSION_COUNTS_SQL,
    evaluation.weighted_f1: evaluation.WEIGHTED_F1_SQL,
    evaluation.roc_curve: evaluation.ROC_CURVE_SQL,
    evaluation.roc_auc: evaluation.ROC_AREA_SQL,
    streams.stream_word_counts: words.WORD_COUNTS_SQL,
    streams.stream_clean_articles: streams.CLEAN_VERSIONS_SQL,
    streams.stream_daily_errors: streams.DAILY_ERRORS_SQL,
    streams.stream_model_accuracy: streams.MONTHLY_ACCURACY_SQL,
}


@pytest.mark.parametrize("job", EXPECTED_SQL_BY_JOB, ids=lambda job: job.__name__)
def test_job_matches_sql(spark, any_dir, job):
    assert_matches_sql(job(spark, any_dir), EXPECTED_SQL_BY_JOB[job], any_dir)
