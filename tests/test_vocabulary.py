import tracemalloc

import pyarrow as pa

from tabulearn.operators import vocabulary


def _get_word_count_task(spark, monkeypatch, vocab_size):
    """Return the function `count_words` passes to `mapInArrow` for the vocabulary w0, w1, etc."""
    vocab_df = spark.range(vocab_size).selectExpr(
        "int(id) AS idx", "concat('w', id) AS word"
    )
    documents_df = spark.createDataFrame([], "id bigint, words array<string>")
    captured_funcs = []
    original_map_in_arrow = type(vocab_df).mapInArrow

    def spy_map_in_arrow(df, func, schema):
        captured_funcs.append(func)
        return original_map_in_arrow(df, func, schema)

    monkeypatch.setattr(type(vocab_df), "mapInArrow", spy_map_in_arrow)
    vocabulary.count_words(
        documents_df, "id", vocabulary.Vocabulary(vocab_df, vocab_size)
    )
    return captured_funcs[0]


def test_word_count_memory_is_bounded_for_large_vocabulary_and_batch(
    spark, monkeypatch
):
    count_words = _get_word_count_task(spark, monkeypatch, 500_000)
    batch = pa.record_batch(
        {"id": range(3000), "words": [["w7", "w499999"] * 500] * 3000}
    )
    tracemalloc.start()
    try:
        result = pa.Table.from_batches(count_words([batch]))
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 24 * 2**20
    expected = {"indices": [7, 499_999], "counts": [500, 500], "rare": []}
    assert result.to_pylist() == [{"id": key, **expected} for key in range(3000)]


def test_batch_slicing_preserves_long_empty_and_null_documents(spark, monkeypatch):
    monkeypatch.setattr(vocabulary, "_SLICE_WORDS", 2)
    count_words = _get_word_count_task(spark, monkeypatch, 3)
    documents = [None, ["w2", "other", "w0", "w2"], [], ["w1"]]
    result = pa.Table.from_batches(
        count_words([pa.record_batch({"id": range(4), "words": documents})])
    )
    assert result.to_pydict() == {
        "id": [0, 1, 2, 3],
        "indices": [[], [0, 2], [], [1]],
        "counts": [[], [1, 2], [], [1]],
        "rare": [[], ["other"], [], []],
    }
