"""Map-side stop-word filtering that avoids shuffling the input."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabulearn.functions.sql import build_in_predicate, register_remove_words
from tabulearn.runtime import register_module_by_value

register_module_by_value(__name__)

MAX_INLINE_WORDS = 10_000
MAX_LIST_BYTES = 2**30
_BYTES_PER_WORD = 80


class StopWords:
    """A stop-word list, built from a DataFrame with one ``word`` per row.

    Up to ``max_inline_words`` distinct words are inlined in the expression as a hash set. Longer
    lists are broadcast to an Arrow UDF instead, with identical results. Their size is estimated
    first, and a list that would need more than ``max_bytes`` of task memory is rejected.
    """

    def __init__(
        self,
        lines: DataFrame,
        max_inline_words: int = MAX_INLINE_WORDS,
        max_bytes: int = MAX_LIST_BYTES,
    ) -> None:
        self._spark = lines.sparkSession
        lines = lines.select("word").dropna()
        first_rows = lines.take(max_inline_words + 1)
        fits_inline = len(first_rows) <= max_inline_words
        stop_words = (
            {row.word for row in first_rows}
            if fits_inline
            else _collect_distinct_words(lines, max_bytes)
        )
        self.is_inline = len(stop_words) <= max_inline_words
        if self.is_inline:
            self._word_is_listed = build_in_predicate("word", stop_words)
        else:
            broadcast_words = self._spark.sparkContext.broadcast(stop_words)
            self._is_listed = F.arrow_udf(
                lambda tokens: _is_stop_word(tokens, broadcast_words.value), "boolean"
            )
            self._unlisted = F.arrow_udf(
                lambda word_lists: _remove_stop_words(
                    word_lists, broadcast_words.value
                ),
                "array<string>",
            )

    def flag(self, df: DataFrame) -> DataFrame:
        """Add an ``is_stop_word`` flag for the ``word`` column. The flag is false for null words."""
        return df.withColumn("is_stop_word", self._has_word()).fillna(
            False, "is_stop_word"
        )

    def remove_rows(self, df: DataFrame) -> DataFrame:
        """Filter out rows whose ``word`` is a stop word."""
        return df.filter(~self._has_word())

    def remove_from_lists(self, df: DataFrame) -> DataFrame:
        """Remove stop words from the ``words`` array column."""
        if self.is_inline:
            return df.withColumn("words", F.expr(self._inline_filter("words")))
        return df.withColumn("words", self._unlisted("words"))

    def register_remove_words(self) -> None:
        """Register the SQL function ``remove_words(tokens)`` using this stop-word list."""
        if self.is_inline:
            register_remove_words(self._spark, self._inline_filter("tokens"))
        else:
            self._spark.udf.register("without_stop_words", self._unlisted)
            register_remove_words(self._spark, "without_stop_words(tokens)")

    def _has_word(self) -> Column:
        return (
            F.expr(self._word_is_listed) if self.is_inline else self._is_listed("word")
        )

    def _inline_filter(self, array_col: str) -> str:
        return f"filter({array_col}, word -> NOT {self._word_is_listed})"


def _collect_distinct_words(lines: DataFrame, max_bytes: int) -> set[str]:
    distinct_df = lines.distinct()
    (estimated_bytes,) = distinct_df.agg(
        F.sum(F.octet_length("word") + _BYTES_PER_WORD)
    ).first()
    if estimated_bytes > max_bytes:
        raise ValueError(
            f"The stop words need {estimated_bytes} bytes per task; max_bytes is {max_bytes}."
        )
    return set(distinct_df.toArrow()["word"].to_pylist())


def _is_stop_word(tokens: pa.Array, stop_words: set[str]) -> pa.Array:
    encoded = tokens.dictionary_encode()
    dictionary_mask = pa.array(
        [word in stop_words for word in encoded.dictionary.to_pylist()], pa.bool_()
    )
    return dictionary_mask.take(encoded.indices)


def _remove_stop_words(word_lists: pa.ListArray, stop_words: set[str]) -> pa.ListArray:
    tokens = word_lists.flatten()
    keep_mask = (
        ~_is_stop_word(tokens, stop_words)
        .fill_null(True)
        .to_numpy(zero_copy_only=False)
    )
    end_offsets = np.cumsum(word_lists.value_lengths().fill_null(0))
    offsets = np.append(0, np.cumsum(keep_mask))[np.append(0, end_offsets)]
    return pa.ListArray.from_arrays(
        offsets, tokens.filter(keep_mask), mask=word_lists.is_null()
    )
