import random
import textwrap
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tabulearn.llm.quality_rules import (
    CompressionBand,
    QualityRules,
    apply_quality_rules,
)
from tests.compare import assert_same_rows, get_query_plan
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    generate_base64_noise,
    generate_prose,
    split_words,
)

COUNT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def _reference_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        for offset in range(5)
        if ngram_counts[ngram] > 1
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        sum(line in lines[:index] for index, line in enumerate(lines)),
        len(repeated_positions),
        len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words),
    )


def _get_rejection_reasons(spark, texts, **options):
    df = spark.createDataFrame([(text,) for text in texts], "body string").coalesce(1)
    return [row.reason for row in apply_quality_rules(df, "body", **options).collect()]


def test_counts_match_brute_force(odd_documents):
    results_df = apply_quality_rules(odd_documents)
    expected = [(doc_id, *_reference_counts(text)) for doc_id, text in EDGE_CASE_ROWS]
    assert_same_rows(results_df.select("doc_id", *COUNT_COLUMNS).collect(), expected)
    assert results_df.filter("base_failed AND kept").isEmpty()


def test_accepts_prose_of_varying_lengths(spark):
    english = " ".join((random.__doc__ + textwrap.TextWrapper.__doc__).split())
    texts = [
        english,
        *(
            generate_prose(num_words, num_words)
            for num_words in (10, 25, 60, 200, 900, 5000, 60_000)
        ),
    ]
    assert _get_rejection_reasons(spark, texts) == [None] * len(texts)


def test_compression_bands_reject_text_that_passes_word_count_rules(spark):
    repetitive = " ".join(f"item-number-of-the-catalogue-{i:07}" for i in range(200))
    texts = [
        repetitive,
        generate_base64_noise(0, 6000),
        f"{repetitive} {generate_base64_noise(1, 6000)}",
        generate_prose(0, 3000) + generate_base64_noise(2, 1600),
    ]
    assert _get_rejection_reasons(spark, texts) == [
        "repetitive",
        "incompressible",
        "stray chunks",
        None,
    ]


def test_rejects_short_noise_but_accepts_short_prose_in_any_script(spark):
    # Both the noise and the text of random Chinese characters are synthetic.
    sizes = (300, 511, 600, 1023, 1200, 2000)
    rng = random.Random(0)
    noise = " ".join(textwrap.wrap("".join(generate_base64_noise(0, 2000).split()), 24))
    cjk_chars = [chr(0x4E00 + 7 * rank) for rank in range(2500)]
    weights = [1 / (rank + 3) for rank in range(len(cjk_chars))]
    chinese = " ".join("".join(rng.choices(cjk_chars, weights, k=8)) for _ in range(90))
    texts = [noise[:size] for size in sizes]
    texts += [
        text
        for size in sizes
        for text in (generate_prose(size, 900)[:size], chinese[: size // 3])
    ]
    assert _get_rejection_reasons(spark, texts) == ["incompressible"] * len(sizes) + [
        None
    ] * 2 * len(sizes)
    assert [QualityRules().side(300, 0.92, is_ascii) for is_ascii in (True, False)] == [
        1,
        0,
    ]


def test_thresholds_are_inclusive(spark):
    words = [f"{word}{i}" for i, word in enumerate(split_words(generate_prose(5, 45)))]
    texts = [
        " ".join(words + words[:5]),
        " ".join(words[:-1] + words[:5]),
        " ".join(words[:9]),
    ]
    assert _get_rejection_reasons(spark, texts) == [
        None,
        "repeated words",
        "too few words",
    ]


def test_compression_thresholds_depend_on_text_length():
    rules = QualityRules(
        bands=(CompressionBand(0, 0.5, 0.9), CompressionBand(100, 0.2, 0.6))
    )
    band_positions = [
        rules.side(*case)
        for case in [(99, 0.4), (100, 0.4), (99, 0.7), (100, 0.7), (7, 0.5)]
    ]
    assert band_positions == [-1, 0, 0, 1, 0]
    with pytest.raises(ValueError, match="start at 0"):
        QualityRules(bands=(CompressionBand(5, 0, 1),))


def test_overwrites_conflicting_columns_and_preserves_others(
    odd_documents, no_documents
):
    for df in (odd_documents, no_documents):
        results_df = apply_quality_rules(
            df.withColumns({"kept": F.lit("x"), "extra": F.lit(1)})
        )
        assert dict(results_df.dtypes).items() >= {
            ("kept", "boolean"),
            ("extra", "int"),
        }
        assert len(results_df.collect()) == df.count()


def test_filter_evaluates_udf_once_without_shuffle(odd_documents):
    plan = get_query_plan(apply_quality_rules(odd_documents).filter("kept"), "simple")
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan
