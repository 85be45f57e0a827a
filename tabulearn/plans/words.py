"""Word count jobs over valid articles.

A word is a token of at least three letters, without digits or underscores, that is not a stop
word. Stop words come from the ``stop_words`` table or, if given, from ``stop_word_file``, a text
file with one per line.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulearn.artifacts import save_artifacts
from tabulearn.operators import words
from tabulearn.operators.articles import filter_valid_articles
from tabulearn.operators.stop_words import StopWords
from tabulearn.plans.articles import VALID_ARTICLES_SQL
from tabulearn.runtime import new_scratch_path
from tabulearn.sources.tables import read_articles, read_stop_words, read_table

# Splits on any character other than a Unicode letter, mark, decimal digit or underscore.
UNICODE_SEPARATOR = r"[^\p{L}\p{M}\p{Nd}_]+"

WORD_COUNTS_QUERY = """
SELECT word, count(*) AS counts FROM word_occurrences GROUP BY word ORDER BY counts DESC, word
"""

TOP_WORDS_QUERY = """
SELECT row_number() OVER (ORDER BY counts DESC, word) AS place, word, counts
FROM (
    SELECT word, count(*) AS counts FROM word_occurrences
    GROUP BY word ORDER BY counts DESC, word LIMIT 5
)
ORDER BY place
"""


def read_corpus(
    spark: SparkSession, data_dir: str, stop_word_file: str | None = None
) -> tuple[DataFrame, StopWords]:
    """Read the valid articles and the stop words."""
    stop_words = StopWords(read_stop_words(spark, data_dir, stop_word_file))
    return filter_valid_articles(read_articles(spark, data_dir)), stop_words


def stop_word_list(
    spark: SparkSession, data_dir: str, stop_word_file: str | None = None
) -> DataFrame:
    """Return the distinct stop words, without trimming or case folding."""
    return read_stop_words(spark, data_dir, stop_word_file).distinct()


def remove_words(
    spark: SparkSession, data_dir: str, stop_word_file: str | None = None
) -> DataFrame:
    """Return each valid article's filtered words in their original order, and its word count."""
    return _build_word_lists(*read_corpus(spark, data_dir, stop_word_file))


def word_occurrences(
    spark: SparkSession, data_dir: str, stop_word_file: str | None = None
) -> DataFrame:
    """Return one row per word occurrence, with its article ID."""
    return words.occurrences(
        *read_corpus(spark, data_dir, stop_word_file), keep=["article_id"]
    )


def article_word_counts(
    spark: SparkSession,
    data_dir: str,
    stop_word_file: str | None = None,
    artifact_dir: str | None = None,
    store_lists: bool = True,
) -> DataFrame:
    """Return word counts for the valid articles, most frequent first.

    The per-article word lists are persisted, so later queries can use the ``article_words`` view
    without tokenizing again. With ``artifact_dir``, they are saved as the ``article_words``
    artifact. For a one-off count, disable ``store_lists``; unless ``artifact_dir`` is set, the
    view then reads from the raw dump.
    """
    articles, stop_words = read_corpus(spark, data_dir, stop_word_file)
    word_lists = _build_word_lists(articles, stop_words)
    if artifact_dir or store_lists:
        output_dir = artifact_dir or new_scratch_path(spark, "word-lists")
        save_artifacts(output_dir, article_words=word_lists)
        word_lists = spark.read.schema(word_lists.schema).parquet(
            f"{output_dir}/article_words"
        )
        counts = words.count_words_in_lists(word_lists)
    else:
        counts = words.word_counts(articles, stop_words)
    word_lists.createOrReplaceTempView("article_words")
    return counts.orderBy(F.desc("counts"), "word")


def top_words_sql(
    spark: SparkSession,
    data_dir: str,
    stop_word_file: str | None = None,
    question: str = TOP_WORDS_QUERY,
) -> DataFrame:
    """Run a SQL query on word occurrences. The default returns the five most frequent words.

    The query can use the view ``word_occurrences`` and the function ``remove_words``.
    """
    articles, stop_words = read_corpus(spark, data_dir, stop_word_file)
    occurrences = words.occurrences(articles, stop_words, keep=["article_id"])
    occurrences.createOrReplaceTempView("word_occurrences")
    stop_words.register_remove_words()
    return spark.sql(question)


def word_counts_sql(
    spark: SparkSession, data_dir: str, stop_word_file: str | None = None
) -> DataFrame:
    """Compute word counts with Spark SQL, most frequent first."""
    return top_words_sql(spark, data_dir, stop_word_file, WORD_COUNTS_QUERY)


def article_word_totals(
    spark: SparkSession, data_dir: str, stop_word_file: str | None = None
) -> DataFrame:
    """Return the corpus's valid article count, total word count and exact vocabulary size."""
    totals = words.word_totals(*read_corpus(spark, data_dir, stop_word_file))
    return totals.withColumnRenamed("documents", "valid_rows")


def page_vocabulary(
    spark: SparkSession, data_dir: str, stop_word_file: str | None = None
) -> DataFrame:
    """Return the version, total word, distinct word and edit counts for each page."""
    totals = words.word_totals(
        *read_corpus(spark, data_dir, stop_word_file), by=["title"]
    )
    edits = (
        read_table(spark, data_dir, "page_edits")
        .groupBy("title")
        .agg(F.max("number_of_edits").alias("number_of_edits"))
    )
    return totals.withColumnRenamed("documents", "valid_rows").join(
        edits, "title", "left"
    )


def page_top_words(
    spark: SparkSession,
    data_dir: str,
    stop_word_file: str | None = None,
    places: int = 5,
) -> DataFrame:
    """Return the top ``places`` words by frequency for each page, across its stored versions."""
    return words.top_words(
        *read_corpus(spark, data_dir, stop_word_file), "title", places
    )


def word_removal_report(
    spark: SparkSession, data_dir: str, stop_word_file: str | None = None
) -> DataFrame:
    """Report the count and fraction of tokens removed by each filter rule."""
    return words.removal_report(*read_corpus(spark, data_dir, stop_word_file))


def token_pattern_comparison(
    spark: SparkSession,
    data_dir: str,
    stop_word_file: str | None = None,
    separator: str = UNICODE_SEPARATOR,
) -> DataFrame:
    """Compare word counts between the default token pattern and a custom separator.

    The default is ASCII-only, so it tokenizes "über" as "ber". The comparison shows which words
    it splits or drops. ``separator`` is any Java regular expression.
    """
    separators = {"default_counts": None, "custom_counts": separator}
    return words.count_words_by_pattern(
        *read_corpus(spark, data_dir, stop_word_file), separators
    )


def approx_vocabulary_size(
    spark: SparkSession, data_dir: str, stop_word_file: str | None = None
) -> DataFrame:
    """Estimate the vocabulary size per month and overall, without shuffling any words."""
    corpus = read_corpus(spark, data_dir, stop_word_file)
    return words.estimate_monthly_vocabulary(*corpus, timestamp="revised_at")


def approx_frequent_words(
    spark: SparkSession,
    data_dir: str,
    stop_word_file: str | None = None,
    min_share: float = 0.001,
) -> DataFrame:
    """Use a sketch to find heavy hitters in the corpus, such as unlisted stop words."""
    return words.estimate_frequent_words(
        *read_corpus(spark, data_dir, stop_word_file), min_share
    )


def _build_word_lists(articles: DataFrame, stop_words: StopWords) -> DataFrame:
    tokenized_df = words.with_words(articles, stop_words)
    return tokenized_df.select(
        "article_id", "title", "words", F.size("words").alias("word_count")
    )


# Equivalent DuckDB queries, used by the tests as reference results.

STOP_WORD_LIST_SQL = "SELECT DISTINCT word FROM stop_words"

TOKEN_OUTCOMES_SQL = f"""
SELECT *, CASE WHEN length(word) < 3 THEN 'short'
               WHEN word IN (SELECT word FROM stop_words) THEN 'stop_word'
               WHEN regexp_matches(word, '[0-9_]') THEN 'digit_or_underscore'
               ELSE 'kept' END AS outcome
FROM (
    SELECT article_id, title, revised_at, unnest(tokens) AS word,
           generate_subscripts(tokens, 1) AS position
    FROM (SELECT *, regexp_extract_all(lower(text), '[a-z0-9_]+') AS tokens
          FROM ({VALID_ARTICLES_SQL}))
)
"""

KEPT_TOKENS_SQL = f"SELECT * FROM ({TOKEN_OUTCOMES_SQL}) WHERE outcome = 'kept'"

WORD_OCCURRENCES_SQL = f"SELECT article_id, word FROM ({KEPT_TOKENS_SQL})"

WORD_LISTS_SQL = f"""
WITH lists AS (
    SELECT article_id, list(word ORDER BY position) AS kept
    FROM (SELECT DISTINCT article_id, position, word FROM ({KEPT_TOKENS_SQL}))
    GROUP BY article_id
)
SELECT article_id, title, coalesce(kept, []) AS words, len(words)::INT AS word_count
FROM ({VALID_ARTICLES_SQL}) LEFT JOIN lists USING (article_id)
"""

WORD_COUNTS_SQL = (
    f"SELECT word, count(*) AS counts FROM ({KEPT_TOKENS_SQL}) GROUP BY word"
)

TOP_WORDS_SQL = f"""
SELECT (row_number() OVER (ORDER BY counts DESC, word))::INT AS place, word, counts
FROM ({WORD_COUNTS_SQL}) ORDER BY place LIMIT 5
"""

WORD_TOTALS_SQL = f"""
SELECT (SELECT count(*) FROM ({VALID_ARTICLES_SQL})) AS valid_rows,
       count(*) AS total_words, count(DISTINCT word) AS distinct_words
FROM ({KEPT_TOKENS_SQL})
"""

PAGE_VOCABULARY_SQL = f"""
WITH versions AS (SELECT title, count(*) AS valid_rows FROM ({VALID_ARTICLES_SQL}) GROUP BY title),
used AS (
    SELECT title, count(*) AS total, count(DISTINCT word) AS different
    FROM ({KEPT_TOKENS_SQL}) GROUP BY title
),
edits AS (SELECT title, max(number_of_edits) AS number_of_edits FROM page_edits GROUP BY title)
SELECT title, valid_rows, coalesce(total, 0) AS total_words,
       coalesce(different, 0) AS distinct_words, number_of_edits
FROM versions LEFT JOIN used USING (title) LEFT JOIN edits USING (title)
"""

PAGE_TOP_WORDS_SQL = f"""
SELECT title, (row_number() OVER (PARTITION BY title ORDER BY counts DESC, word))::INT AS place,
       word, counts
FROM (SELECT title, word, count(*) AS counts FROM ({KEPT_TOKENS_SQL}) GROUP BY title, word)
QUALIFY place <= 5
"""

WORD_REMOVAL_REPORT_SQL = f"""
SELECT outcome, count(word) AS tokens, count(DISTINCT word) AS distinct_tokens,
       count(word) / nullif(sum(count(word)) OVER (), 0) AS share
FROM (SELECT unnest(['short', 'stop_word', 'digit_or_underscore', 'kept']) AS outcome)
LEFT JOIN ({TOKEN_OUTCOMES_SQL}) USING (outcome)
GROUP BY outcome
"""

COUNTS_BY_PATTERN_SQL = rf"""
WITH valid AS ({VALID_ARTICLES_SQL}),
tokens AS (
    SELECT unnest(regexp_extract_all(lower(text), '[a-z0-9_]+')) AS word, false AS is_custom
    FROM valid
    UNION ALL
    SELECT unnest(regexp_extract_all(lower(text), '[\pL\pM\p{{Nd}}_]+')), true FROM valid
)
SELECT word, count(*) FILTER (NOT is_custom) AS default_counts,
       count(*) FILTER (is_custom) AS custom_counts
FROM tokens
WHERE length(word) >= 3 AND NOT regexp_matches(word, '[0-9_]')
  AND word NOT IN (SELECT word FROM stop_words)
GROUP BY word
"""
