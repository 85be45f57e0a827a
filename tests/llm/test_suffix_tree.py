import math
import random
from collections import Counter, defaultdict
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tabulearn.llm import batches, grams, key_filter, weight_sums
from tabulearn.llm.suffix_tree import TreeSettings, fit_suffix_tree
from tabulearn.runtime import get_scratch_dir
from tests.compare import assert_same_rows
from tests.llm.samples import DOCUMENTS_SCHEMA, EDGE_CASE_ROWS, split_words

START, END = 0, 1


def _make_markov_texts(seed, count):
    """Generate random texts in which the word after "x" depends on the word before "x"."""
    rng = random.Random(seed)
    phrases = ["a x b", "c x d", "e", "f", "g", "h"]
    return [" ".join(rng.choices(phrases, k=rng.randrange(30))) for _ in range(count)]


def _table(spark, texts):
    return spark.createDataFrame(enumerate(texts), DOCUMENTS_SCHEMA).coalesce(3)


class ReferenceSuffixTree:
    """Dictionary-based reference model that defines each context's distribution recursively."""

    def __init__(self, texts, settings):
        self.settings, self.counts = settings, Counter()
        for symbols in map(self.symbols, texts):
            for size in range(1, settings.max_depth + 2):
                self.counts.update(zip(*(symbols[offset:] for offset in range(size))))
        unigram_counts = [
            n
            for ngram, n in self.counts.items()
            if len(ngram) == 1 and ngram != (START,)
        ]
        self.total = sum(unigram_counts) + settings.pseudo_count * (
            len(unigram_counts) + 1
        )
        counts_by_context = defaultdict(dict)
        for ngram, count in self.counts.items():
            if len(ngram) > 1 and count >= max(
                settings.min_count, settings.min_share * sum(unigram_counts)
            ):
                counts_by_context[ngram[:-1]][ngram[-1]] = count
        self.states = {}
        for context in sorted(counts_by_context, key=len):
            self._test(context, counts_by_context[context])

    @staticmethod
    def symbols(text):
        return (START, *split_words(text, lower=True), END)

    def _test(self, context, next_word_counts):
        settings = self.settings
        context_count = self.counts[context]
        backoff_probs = {
            word: self.probability(context[1:], word) for word in next_word_counts
        }
        context_probs = {
            word: (
                count - settings.discount + settings.suffix_weight * backoff_probs[word]
            )
            / (context_count + settings.suffix_weight)
            for word, count in next_word_counts.items()
        }
        backoff_weight = (1 - sum(context_probs.values())) / (
            1 - sum(backoff_probs.values())
        )
        divergence = (context_count - sum(next_word_counts.values())) * math.log(
            backoff_weight
        )
        for word, count in next_word_counts.items():
            divergence += count * math.log(context_probs[word] / backoff_probs[word])
        if divergence >= settings.min_divergence * len(next_word_counts):
            self.states[context] = context_probs, backoff_weight

    def probability(self, context, word):
        while context and context not in self.states:
            context = context[1:]
        if not context:
            return (self.counts[word,] + self.settings.pseudo_count) / self.total
        context_probs, backoff_weight = self.states[context]
        return context_probs.get(word) or backoff_weight * self.probability(
            context[1:], word
        )

    def score(self, text):
        symbols = self.symbols(text)
        depth = self.settings.max_depth
        transitions = [
            (symbols[max(0, n - depth) : n], symbols[n]) for n in range(1, len(symbols))
        ]
        return (
            len(transitions),
            sum(self.counts[word,] > 0 for _, word in transitions),
            sum(math.log10(self.probability((), word)) for _, word in transitions),
            sum(
                math.log10(self.probability(*transition)) for transition in transitions
            ),
        )


@pytest.mark.parametrize(
    "settings",
    [TreeSettings(), TreeSettings(2, min_share=0.004), TreeSettings(0)],
    ids=["default", "only very frequent", "root alone"],
)
def test_scores_match_reference_tree(spark, settings):
    train_texts = [
        *_make_markov_texts(0, 150),
        *(text for _, text in EDGE_CASE_ROWS[1:]),
    ]
    rows = [
        *EDGE_CASE_ROWS,
        (50, "unseen a x d words"),
        *enumerate(_make_markov_texts(1, 10), 60),
    ]
    test_df = spark.createDataFrame(rows, DOCUMENTS_SCHEMA).coalesce(2)
    test_df = test_df.withColumns(
        {"score": F.lit("x"), "row": F.lit(0), "key": F.lit(0)}
    )
    tree = fit_suffix_tree(_table(spark, train_texts), settings=settings)
    reference = ReferenceSuffixTree(train_texts, settings)
    assert tree.states.count() == len(reference.states)
    expected = [(doc_id, *reference.score(text)) for doc_id, text in rows]
    assert_same_rows(tree.score(test_df).collect(), expected)


def test_rare_passage_contexts_are_retained_in_large_corpus(spark):
    train_texts = ["a b " * 1000] * 1000 + ["one rare shared passage"] * 3
    tree = fit_suffix_tree(_table(spark, train_texts))
    reference = ReferenceSuffixTree(train_texts, TreeSettings())
    [scored_row] = tree.score(_table(spark, train_texts[-1:])).collect()
    assert scored_row.score > scored_row.base_score + 15
    assert tree.states.count() == len(reference.states)
    assert_same_rows([scored_row], [(0, *reference.score(train_texts[-1]))])


def test_scores_do_not_depend_on_broadcast_limits(spark, monkeypatch):
    monkeypatch.setattr(key_filter, "MAX_CELLS", 1)
    monkeypatch.setattr(grams, "_BUCKET_TOKENS", 100)
    train_texts = _make_markov_texts(0, 150)
    texts = [*_make_markov_texts(1, 10), "unseen a x d words"]
    tree = fit_suffix_tree(_table(spark, train_texts))
    reference = ReferenceSuffixTree(train_texts, TreeSettings())
    expected = [(doc_id, *reference.score(text)) for doc_id, text in enumerate(texts)]
    for head_rows in (0, 12):
        assert_same_rows(
            tree.score(_table(spark, texts), head_rows=head_rows).collect(), expected
        )


def test_scores_do_not_depend_on_pass_or_bucket_sizes(spark, monkeypatch):
    monkeypatch.setattr(batches, "SLICE_BYTES", 300)
    monkeypatch.setattr(grams, "_MIN_PASS_KEYS", 1)
    monkeypatch.setattr(grams, "_STRETCH_SYMBOLS", 7)
    monkeypatch.setattr(weight_sums, "_BUCKET_WEIGHTS", 3)
    train_texts = _make_markov_texts(0, 150)
    texts = [*_make_markov_texts(1, 40), "unseen a x d words", None]
    tree = fit_suffix_tree(_table(spark, train_texts), settings=TreeSettings(2))
    reference = ReferenceSuffixTree(train_texts, TreeSettings(2))
    expected = [(doc_id, *reference.score(text)) for doc_id, text in enumerate(texts)]
    assert_same_rows(tree.score(_table(spark, texts), head_rows=5).collect(), expected)


def test_scratch_cleanup_keeps_only_model_and_scores(spark):
    scratch_dir = Path(urlparse(get_scratch_dir(spark)).path)
    df = _table(spark, _make_markov_texts(0, 50))
    existing_paths = set(scratch_dir.iterdir())
    tree = fit_suffix_tree(df, settings=TreeSettings(1))
    scores_df = tree.score(df, head_rows=0)
    remaining_prefixes = sorted(
        path.name.rpartition("-")[0]
        for path in set(scratch_dir.iterdir()) - existing_paths
    )
    assert remaining_prefixes == ["tree", "weight-sums"]
    assert len(scores_df.collect()) == 50 and tree.states.collect()


def test_probabilities_sum_to_one_for_every_context():
    reference = ReferenceSuffixTree(_make_markov_texts(0, 200), TreeSettings())
    for context in [(), ("never", "seen"), *reference.states]:
        probs = [
            reference.probability(context, word)
            for word in [*"abcdefghx", END, "unknown"]
        ]
        assert sum(probs) == pytest.approx(1)


def test_context_length_adapts_to_markov_order(spark):
    train_df = _table(spark, _make_markov_texts(0, 600))
    test_df = _table(spark, _make_markov_texts(1, 100))
    deep_tree, shallow_tree = (
        fit_suffix_tree(train_df, settings=TreeSettings(depth)) for depth in (4, 1)
    )
    length_counts = Counter(state.length for state in deep_tree.states.collect())
    assert length_counts[2] == 2 and length_counts[3] + length_counts[4] <= 2
    agg_exprs = [F.sum("base_score"), F.sum("score")]
    base_score, deep_score = deep_tree.score(test_df).agg(*agg_exprs).first()
    assert (
        base_score
        < shallow_tree.score(test_df).agg(*agg_exprs).first()[1]
        < deep_score
        < 0
    )


def test_blocks_preserve_text_boundaries_and_minimum_size(monkeypatch):
    monkeypatch.setattr(batches, "SLICE_BYTES", 100)
    monkeypatch.setattr(grams, "_BLOCK_SYMBOLS", 400)
    texts = pa.array(_make_markov_texts(0, 100), pa.binary())
    blocks = list(
        map(
            np.concatenate,
            grams._iter_symbol_blocks([pa.record_batch([texts], ["text"])]),
        )
    )
    assert len(blocks) > 3
    assert all(block[0] == grams.START and len(block) >= 300 for block in blocks)
    assert [symbol for block in blocks for symbol in block] == list(
        grams.texts_to_symbols(texts)[0]
    )


def test_fit_and_score_handle_empty_input(spark, no_documents):
    tree = fit_suffix_tree(no_documents)
    assert tree.score(no_documents).collect() == []
    assert_same_rows(
        tree.score(_table(spark, ["two words"])).collect(), [(0, 3, 0, 0.0, 0.0)]
    )
