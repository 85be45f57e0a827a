"""Jobs that convert valid articles to word-count vectors and cluster them into topics.

Articles are deduplicated, and each distinct word in the corpus maps to one vector index.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulearn.artifacts import save_artifacts
from tabulearn.functions.vectors import normalize
from tabulearn.operators import sparse_kmeans
from tabulearn.operators.sparse_kmeans import InitSampleLimits
from tabulearn.operators.stop_words import StopWords
from tabulearn.operators.vocabulary import (
    Vocabulary,
    count_words,
    build_vocabulary,
    vectorize,
)
from tabulearn.operators.words import with_words
from tabulearn.plans.articles import VALID_ARTICLES_SQL
from tabulearn.plans.words import KEPT_TOKENS_SQL, read_corpus
from tabulearn.runtime import new_scratch_path


class Topics(NamedTuple):
    """Output tables of topic clustering.

    ``members`` holds the cluster assignments (article_id, word_count, cluster), ``centres`` the
    cluster centres (cluster, word, weight) and ``vocabulary`` the word indices (idx, word, counts).
    """

    members: DataFrame
    centres: DataFrame
    vocabulary: DataFrame


def build_version_word_lists(
    articles: DataFrame, stop_words: StopWords, *keep: Column
) -> DataFrame:
    """Tokenize distinct article versions, returning ``article_id``, ``words`` and ``keep`` columns."""
    return with_words(
        articles.select("article_id", *keep, "text").distinct(), stop_words
    )


def fit_topics(
    word_lists: DataFrame,
    k: int = 3,
    seed: int = 5,
    max_iterations: int = 20,
    **options: object,
) -> Topics:
    """Run k-means on word counts, normalized to unit length so that long articles do not dominate.

    ``options`` are passed to ``sparse_kmeans.cluster``.
    """
    vectors, vocabulary, vocab_size = vectorize(word_lists, "article_id")
    normalized = _normalize_vectors(vectors.filter(F.size("indices") > 0))
    assignments, centres = sparse_kmeans.cluster(
        normalized, "article_id", vocab_size, k, seed, max_iterations, **options
    )
    weights = centres.join(vocabulary, "idx").select(
        F.posexplode("weights").alias("cluster", "weight"), "word"
    )
    return Topics(
        assignments.select("article_id", "word_count", "cluster"),
        weights.filter(F.col("weight") != 0).select("cluster", "word", "weight"),
        vocabulary,
    )


def assign_topics(
    word_lists: DataFrame, model_dir: str, **options: object
) -> DataFrame:
    """Assign each article to the nearest cluster centre of a saved model.

    Replaces ``words`` with ``known_words``, ``unknown_words`` and ``cluster``. The cluster is null
    for articles with no in-vocabulary words. ``options`` are passed to ``sparse_kmeans.assign``.
    """
    vocabulary, weights = (
        word_lists.sparkSession.read.parquet(f"{model_dir}/{name}")
        for name in ("vocabulary", "centres")
    )
    vocab_size, (max_cluster_id,) = (
        vocabulary.count(),
        weights.agg(F.max("cluster")).first(),
    )
    weight_exprs = [
        F.sum(F.when(F.col("cluster") == cluster_id, F.col("weight")).otherwise(0.0))
        for cluster_id in range((max_cluster_id or 0) + 1)
    ]
    centres = weights.groupBy("word").agg(F.array(*weight_exprs).alias("weights"))
    centres = centres.join(vocabulary, "word").select("idx", "weights")
    vectors = count_words(
        word_lists.withColumn("all_words", F.size("words")),
        "article_id",
        Vocabulary(vocabulary, vocab_size),
    )
    assignments = sparse_kmeans.assign(
        _normalize_vectors(vectors), "article_id", vocab_size, centres, **options
    )
    known_word_count = F.col("word_count")
    return assignments.select(
        *word_lists.drop("words").columns,
        known_word_count.alias("known_words"),
        (F.col("all_words") - known_word_count).alias("unknown_words"),
        F.when(known_word_count > 0, F.col("cluster")).alias("cluster"),
    )


def article_word_vectors(
    spark: SparkSession,
    data_dir: str,
    stop_word_file: str | None = None,
    artifact_dir: str | None = None,
) -> DataFrame:
    """Convert each valid article to a sparse word-count vector for use as model input.

    Artifact: the ``vocabulary``, with each word's vector index.
    """
    word_lists = build_version_word_lists(*read_corpus(spark, data_dir, stop_word_file))
    vectors, vocabulary, _ = vectorize(word_lists, "article_id")
    if artifact_dir:
        save_artifacts(artifact_dir, vocabulary=vocabulary)
    return vectors


def article_vocabulary(
    spark: SparkSession, data_dir: str, stop_word_file: str | None = None
) -> DataFrame:
    """List every distinct word with its index in the word-count vectors."""
    return build_vocabulary(
        build_version_word_lists(*read_corpus(spark, data_dir, stop_word_file))
    ).table


def article_clusters(
    spark: SparkSession,
    data_dir: str,
    stop_word_file: str | None = None,
    k: int = 3,
    artifact_dir: str | None = None,
    sample_per_cluster: int = InitSampleLimits.per_cluster,
) -> DataFrame:
    """Cluster articles into topics, skipping those with no words.

    Centres are initialized from a sample of ``sample_per_cluster`` articles per topic. Artifacts:
    ``centres`` (one weight per cluster and word) and ``vocabulary``.
    """
    word_lists = build_version_word_lists(*read_corpus(spark, data_dir, stop_word_file))
    topics = fit_topics(
        word_lists, k, starting_sample=InitSampleLimits(sample_per_cluster)
    )
    if artifact_dir:
        save_artifacts(
            artifact_dir, centres=topics.centres, vocabulary=topics.vocabulary
        )
    return topics.members


def article_cluster_centres(
    spark: SparkSession, data_dir: str, stop_word_file: str | None = None, k: int = 3
) -> DataFrame:
    """Return the word weights of each topic's cluster centre."""
    return fit_topics(
        build_version_word_lists(*read_corpus(spark, data_dir, stop_word_file)), k
    ).centres


def assign_article_topics(
    spark: SparkSession,
    data_dir: str,
    model_dir: str,
    stop_word_file: str | None = None,
) -> DataFrame:
    """Assign each article to a topic using the model artifacts saved in ``model_dir``."""
    word_lists = build_version_word_lists(*read_corpus(spark, data_dir, stop_word_file))
    return assign_topics(word_lists, model_dir)


def new_article_topics(
    spark: SparkSession,
    data_dir: str,
    stop_word_file: str | None = None,
    k: int = 3,
    new_from: str = "2024-01-01",
    artifact_dir: str | None = None,
) -> DataFrame:
    """Fit and save a model on older articles, then assign topics to all articles without refitting.

    Training uses the articles revised before ``new_from``. ``unknown_words`` measures vocabulary
    drift in newer ones. Artifacts: ``centres`` and ``vocabulary``.
    """
    is_old = (F.col("revised_at") < F.lit(new_from).cast("timestamp_ntz")).eqNullSafe(
        True
    )
    corpus = read_corpus(spark, data_dir, stop_word_file)
    word_lists = build_version_word_lists(*corpus, is_old.alias("is_old"))
    topics = fit_topics(word_lists.filter("is_old"), k)
    model_dir = artifact_dir or new_scratch_path(spark, "topics")
    save_artifacts(model_dir, centres=topics.centres, vocabulary=topics.vocabulary)
    return assign_topics(word_lists, model_dir)


def _normalize_vectors(vectors: DataFrame) -> DataFrame:
    word_count = F.aggregate("counts", F.lit(0), lambda acc, count: acc + count)
    normalized = normalize(F.col("counts").cast("array<double>"))
    return vectors.withColumns({"word_count": word_count, "vals": normalized}).drop(
        "size", "counts"
    )


# DuckDB reference queries, used by the tests to verify job output.

ARTICLE_WORD_ENTRIES_SQL = f"""
SELECT article_id, word, count(DISTINCT position)::INT AS occurrences
FROM ({KEPT_TOKENS_SQL}) GROUP BY article_id, word
"""

VOCABULARY_SQL = f"""
SELECT (row_number() OVER (ORDER BY sum(occurrences) DESC, word) - 1)::INT AS idx, word,
       sum(occurrences)::BIGINT AS counts
FROM ({ARTICLE_WORD_ENTRIES_SQL}) GROUP BY word
"""

WORD_VECTORS_SQL = f"""
WITH vocabulary AS ({VOCABULARY_SQL}),
lists AS (
    SELECT article_id, list(idx ORDER BY idx) AS numbers, list(occurrences ORDER BY idx) AS amounts
    FROM ({ARTICLE_WORD_ENTRIES_SQL}) JOIN vocabulary USING (word) GROUP BY article_id
)
SELECT article_id, (SELECT count(*) FROM vocabulary)::INT AS size,
       coalesce(numbers, []) AS indices, coalesce(amounts, []) AS counts
FROM (SELECT DISTINCT article_id FROM ({VALID_ARTICLES_SQL})) LEFT JOIN lists USING (article_id)
"""
