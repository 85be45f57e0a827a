import pyarrow as pa
import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tabulearn.llm import batches
from tabulearn.llm.pre_tokens import SPLIT_PATTERN, SpanCache, pattern_borders

EDGE_CASE_CHARACTERS = " \t\n\r\x0b\x1c\x85\u00a0\u2003\u3000'stredvml.,-1²éあ漢«€🙂"


def test_slices_are_size_bounded_and_preserve_all_values(monkeypatch):
    monkeypatch.setattr(batches, "SLICE_BYTES", 10)
    values = [b"skipped", b"abc", b"", b"defgh", b"x" * 25, b"ij", b"klmnopqr", b"s"]
    batch = pa.record_batch([pa.array(values)], ["text"])
    slices = [
        array.to_pylist()
        for array in batches.iter_binary_slices([batch[1:], batch[:0]])
    ]
    assert slices == [values[1:4], values[4:5], values[5:7], values[7:]]


def test_row_filter_preserves_input_columns_on_name_collision(spark):
    df = spark.createDataFrame([(1, "mine"), (2, None)], "number int, kept string")
    filtered_df = batches.apply_row_filter(
        df, lambda input_df: input_df.withColumn("kept", F.col("number") == 1)
    )
    assert (filtered_df.columns, filtered_df.collect()) == (df.columns, [(1, "mine")])


@settings(max_examples=400, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.text(EDGE_CASE_CHARACTERS, max_size=12), min_size=1, max_size=5),
    st.sampled_from([0, 10**6]),
)
def test_span_splitting_preserves_regex_matches(texts, max_bytes):
    def bracket_matches(text: str) -> bytes:
        return "".join(
            f"[{match}]" for match in regex.findall(SPLIT_PATTERN, text)
        ).encode()

    def convert(spans):
        return [bracket_matches(span.decode()) for span in spans]

    cache = SpanCache(pattern_borders, convert, max_bytes)
    for _ in range(2):
        assert cache(pa.array(texts).cast(pa.binary())).to_pylist() == list(
            map(bracket_matches, texts)
        )
