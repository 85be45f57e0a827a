import re
from itertools import islice, product
from string import ascii_lowercase

import pytest
from pyspark.ml.feature import RegexTokenizer
from pyspark.sql import functions as F

from tabulearn.functions.text import (
    extract_candidate_words,
    lower_case,
    remove_words,
    tokenize,
)
from tabulearn.operators import words as operators
from tabulearn.operators.stop_words import StopWords
from tabulearn.plans import articles, words
from tabulearn.sources.tables import read_articles, read_stop_words
from tests.compare import assert_same_rows, get_query_plan, query
from tests.tables import read_rows, write_table


@pytest.mark.parametrize(
    ("text", "tokens"),
    [
        (None, None),
        ("", []),
        ("?!", []),
        ("Über café_2", ["ber", "caf", "_2"]),
        ("\N{KELVIN SIGN}ilo İzmir", ["kilo", "i", "zmir"]),
    ],
)
def test_tokenize(spark, text, tokens):
    assert spark.range(1).select(tokenize(F.lit(text))).first()[0] == tokens


def test_lower_case_ignores_default_locale(spark):
    locale_class = spark.sparkContext._jvm.java.util.Locale
    original_locale = locale_class.getDefault()
    locale_class.setDefault(locale_class.forLanguageTag("tr-TR"))
    try:
        (lowered,) = spark.range(1).select(lower_case(F.lit("IRIS ΟΔΟΣ"))).first()
    finally:
        locale_class.setDefault(original_locale)
    assert lowered == "iris οδος"


@pytest.mark.parametrize(("separator", "pattern"), [(None, r"\W+"), (r"\s", r"\s")])
def test_tokenize_matches_regex_tokenizer(spark, sample_dir, separator, pattern):
    text_df = read_articles(spark, sample_dir).select("text").dropna()
    tokenized_df = RegexTokenizer(
        inputCol="text", outputCol="tokens", pattern=pattern
    ).transform(text_df)
    assert tokenized_df.filter(
        F.col("tokens") != tokenize(F.col("text"), separator)
    ).isEmpty()


@pytest.mark.parametrize("stop_words", [[], ["los", "it's", "back\\", "${env:HOME}"]])
@pytest.mark.parametrize("max_inline_words", [0, 10])
def test_word_removal_implementations_match(
    spark, sample_dir, stop_words, max_inline_words
):
    stop_words_df = spark.createDataFrame(
        [(word,) for word in stop_words], "word string"
    )
    StopWords(stop_words_df, max_inline_words).register_remove_words()
    text = F.col("text")
    variants = F.array(
        remove_words(tokenize(text), stop_words),
        F.call_function("remove_words", tokenize(text)),
        F.filter(extract_candidate_words(text), lambda word: ~word.isin(stop_words)),
    )
    assert (
        read_articles(spark, sample_dir)
        .filter(F.size(F.array_distinct(variants)) > 1)
        .isEmpty()
    )


@pytest.mark.parametrize(
    "operator",
    [
        operators.occurrences,
        operators.word_totals,
        operators.removal_report,
        operators.word_counts,
        operators.with_words,
    ],
)
def test_inlined_and_non_inlined_stop_words_give_same_result(
    spark, awkward_dir, operator
):
    documents, inlined = words.read_corpus(spark, awkward_dir)
    non_inlined = StopWords(read_stop_words(spark, awkward_dir), max_inline_words=2)
    assert inlined.is_inline and not non_inlined.is_inline
    assert_same_rows(
        operator(documents, non_inlined).collect(),
        operator(documents, inlined).collect(),
    )


@pytest.mark.parametrize("kind", ["repeated", "distinct"])
def test_large_stop_word_lists_work_in_sql_and_aggregate_before_shuffle(
    spark, sample_dir, tmp_path, as_if_large, kind
):
    repeated = read_rows(sample_dir, "stop_words") * 60
    distinct = [
        ("".join(word),) for word in islice(product(ascii_lowercase, repeat=4), 50_000)
    ]
    stop_word_rows = repeated if kind == "repeated" else distinct
    write_table(tmp_path, "stop_words", [("abcd",), *stop_word_rows])
    write_table(tmp_path, "articles", [(1, "Lake", None, None, "abcd reed abcd")])
    sql = """
        SELECT word, remove_words(array('abcd', word, NULL, 'a_b', word)), remove_words(NULL)
        FROM word_occurrences
    """
    result = words.top_words_sql(spark, str(tmp_path), question=sql)
    assert result.collect() == [("reed", ["reed", "reed"], None)]

    plan = get_query_plan(words.page_top_words(spark, str(tmp_path)), "simple")
    assert "Join" not in plan and ("ArrowEvalPython" in plan) == (kind == "distinct")
    assert re.search(r"partial_count", plan[plan.rindex("Exchange") :].splitlines()[1])


def test_rejects_stop_word_list_exceeding_max_bytes(spark, awkward_dir):
    with pytest.raises(ValueError, match="max_bytes is 100"):
        StopWords(
            read_stop_words(spark, awkward_dir), max_inline_words=2, max_bytes=100
        )


def test_token_pattern_comparison_accepts_custom_separator(spark, tmp_path):
    write_table(tmp_path, "articles", [(1, "Lake", None, None, "Über well-fed café")])
    write_table(tmp_path, "stop_words", [("café",)])
    result = words.token_pattern_comparison(spark, str(tmp_path), separator=" ")
    default_pattern_rows = [(word, 1, 0) for word in ("ber", "well", "fed", "caf")]
    assert_same_rows(
        result.collect(), [*default_pattern_rows, ("über", 0, 1), ("well-fed", 0, 1)]
    )


def test_empty_stop_word_list_removes_nothing(spark, tmp_path):
    write_table(tmp_path, "articles", [(1, "Lake", None, None, "the reed")])
    write_table(tmp_path, "stop_words", [])
    assert words.remove_words(spark, str(tmp_path)).first().words == ["the", "reed"]
    assert words.article_word_counts(spark, str(tmp_path)).collect() == [
        ("reed", 1),
        ("the", 1),
    ]


def test_word_counts_use_stop_word_file_and_sort_by_descending_frequency(
    spark, tmp_path
):
    write_table(
        tmp_path, "articles", [(1, "Lake", None, None, "reed the fern moss fern the")]
    )
    (tmp_path / "stop.txt").write_text("the\n")
    counts = words.article_word_counts(spark, str(tmp_path), str(tmp_path / "stop.txt"))
    assert counts.collect() == [("fern", 2), ("moss", 1), ("reed", 1)]
    assert spark.table("article_words").first().words == [
        "reed",
        "fern",
        "moss",
        "fern",
    ]


def test_previews_and_rankings_are_sorted(spark, awkward_dir):
    preview_rows = articles.first_articles(spark, awkward_dir).collect()
    assert [row.article_id for row in preview_rows] == [-4, 9, 9, 11, 12]
    top_words = words.top_words_sql(spark, awkward_dir).collect()
    assert [row.place for row in top_words] == [1, 2, 3, 4, 5]


def test_top_words_sql_accepts_custom_query(spark, awkward_dir):
    sql = """
        SELECT remove_words(array('the', 'reed', 'a_b')), count(*)
        FROM word_occurrences WHERE word = 'lake'
    """
    assert words.top_words_sql(spark, awkward_dir, question=sql).first() == (
        ["reed"],
        4,
    )


def test_approx_vocabulary_size_is_within_tolerance(spark, any_dir):
    exact = query(
        any_dir,
        f"""
        SELECT if(grouping(month) = 1, 'all', month) AS period, count(*) AS total,
               count(DISTINCT word) AS different
        FROM (SELECT strftime(revised_at, '%Y-%m') AS month, word
              FROM ({words.KEPT_TOKENS_SQL}))
        GROUP BY ROLLUP (month) HAVING period IS NOT NULL
        """,
    ).set_index("period")
    estimates = words.approx_vocabulary_size(spark, any_dir).collect()
    assert sorted(row.period for row in estimates) == sorted(exact.index)
    for period, total_words, distinct_words in estimates:
        assert total_words == exact.total[period]
        assert distinct_words == pytest.approx(exact.different[period], rel=0.05, abs=2)


def test_approx_frequent_words_includes_all_frequent_and_excludes_rare(spark, any_dir):
    exact = query(any_dir, words.WORD_COUNTS_SQL).set_index("word").counts
    total = exact.sum()
    estimates = words.approx_frequent_words(spark, any_dir).collect()
    assert {row.word for row in estimates} >= set(exact.index[exact >= 0.001 * total])
    for word, estimated_count, total_words in estimates:
        assert total_words == total
        assert exact[word] >= 0.0005 * total
        assert abs(estimated_count - exact[word]) <= 0.00025 * total
