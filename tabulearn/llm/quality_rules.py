"""Heuristic quality filters based on word counts and zstandard compression ratios.

The compression ratio of prose falls in a narrow range. Lower ratios indicate repetitive text, and
higher ratios indicate noise such as encoded binary data. Longer texts compress better because the
compressor has more context, so the thresholds depend on text length.
"""

import math
from bisect import bisect_right
from collections import Counter
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabulearn.llm.batches import apply_arrow_udf, text_bytes, with_struct_fields

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 5
# Whitespace and UTF-8 continuation bytes.
_UNCOUNTED_BYTES = b" \t\n\v\f\r" + bytes(range(0x80, 0xC0))
# Minimum fraction of ASCII bytes for a text to count as mostly ASCII.
MIN_ASCII_FRACTION = 0.95


class CompressionBand(NamedTuple):
    """Accepted range of compressed-to-raw size ratios for texts of at least ``min_bytes``.

    ``ascii_high`` is an additional upper bound for mostly ASCII text.
    """

    min_bytes: int
    low: float
    high: float
    ascii_high: float = math.inf


# Calibrated for compression level 3. The bands allow for two-byte scripts, which compress better
# than Latin text, and for Chinese, which compresses worse. Very short prose is incompressible.
# Short base64 would pass the looser bounds needed for Chinese, so ASCII has its own upper bounds.
PROSE_BANDS = (
    CompressionBand(0, 0.45, math.inf),
    CompressionBand(128, 0.40, math.inf),
    CompressionBand(256, 0.35, 0.98, 0.85),
    CompressionBand(384, 0.35, 0.98, 0.80),
    CompressionBand(512, 0.30, 0.88, 0.75),
    CompressionBand(1024, 0.27, 0.80, 0.70),
    CompressionBand(2048, 0.24, 0.74),
    CompressionBand(4096, 0.20, 0.70),
    CompressionBand(16_384, 0.16, 0.66),
    CompressionBand(262_144, 0.12, 0.62),
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds a document must meet to pass the quality filter.

    ``max_stray_share`` is the maximum fraction of bytes in chunks whose compression ratio falls
    outside the accepted band.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    bands: tuple[CompressionBand, ...] = PROSE_BANDS
    level: int = 3
    chunk_bytes: int = 2048
    max_stray_share: float = 0.3

    def __post_init__(self):
        min_sizes = [band.min_bytes for band in self.bands]
        if min_sizes[:1] != [0] or min_sizes != sorted(set(min_sizes)):
            raise ValueError("The bands must start at 0 bytes and rise.")

    def side(self, size: int, ratio: float, is_ascii: bool = False) -> int:
        """Return -1 if ``ratio`` is below the band for ``size``, 1 if above, and 0 if within."""
        band = self.bands[
            bisect_right(self.bands, size, key=lambda band: band.min_bytes) - 1
        ]
        upper_bound = min(band.high, band.ascii_high) if is_ascii else band.high
        return (ratio > upper_bound) - (ratio < band.low)


_METRICS_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "word_chars": pa.int64(),
        "n_symbols": pa.int64(),
        "n_dup_lines": pa.int64(),
        "n_repeat_words": pa.int64(),
        "compression_ratio": pa.float64(),
        "band_side": pa.int32(),
        "repetitive_share": pa.float64(),
        "incompressible_share": pa.float64(),
    }
)


def apply_quality_rules(
    documents: DataFrame, text: str = "text", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add quality metrics and a pass/fail result to each row, in one pass with no shuffle.

    Words are delimited by ASCII whitespace. The added columns are:

    - ``n_words``, ``word_chars`` (code points in words) and ``n_symbols``;
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line;
    - ``n_repeat_words``: words covered by 5-grams that occur more than once;
    - ``compression_ratio`` of the full text, and its ``band_side``: -1 below, 0 within, 1 above;
    - ``repetitive_share`` and ``incompressible_share``: the fraction of bytes in chunks below and
      above their band. These catch mixes of repetition and noise with a normal overall ratio;
    - ``base_failed``: whether the text has too few words or too many repeated words;
    - ``reason`` (the first failed rule, or null) and ``kept`` (whether all rules passed).

    Null text is treated as empty: its counts are 0, its ratio is null, and it fails the minimum
    word count. Texts are never truncated, values equal to a threshold pass, and duplicate rows get
    identical results. Other columns are preserved, unless an added column overwrites them.
    Empty input returns an empty DataFrame.
    """

    def make_batch_fn():
        compressor = zstandard.ZstdCompressor(
            level=rules.level, write_content_size=False
        )
        return lambda texts: pa.array(
            [
                (
                    *_compute_text_counts(data),
                    *_compute_compression_metrics(data, compressor, rules),
                )
                for data in texts.to_pylist()
            ],
            _METRICS_TYPE,
        )

    too_few_words = F.col("n_words") < rules.min_words
    too_many_repeats = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col(
        "n_words"
    )
    outlier_fraction = F.col("repetitive_share") + F.col("incompressible_share")
    reason = (
        F.when(too_few_words, "too few words")
        .when(too_many_repeats, "repeated words")
        .when(F.col("band_side") < 0, "repetitive")
        .when(F.col("band_side") > 0, "incompressible")
        .when(outlier_fraction > rules.max_stray_share, "stray chunks")
    )
    return with_struct_fields(
        documents, apply_arrow_udf(make_batch_fn, _METRICS_TYPE, text_bytes(text))
    ).withColumns(
        {
            "base_failed": too_few_words | too_many_repeats,
            "reason": reason,
            "kept": reason.isNull(),
        }
    )


def _compute_text_counts(data: bytes) -> tuple[int, int, int, int, int]:
    words = data.split()
    lines = [line for line in data.split(b"\n") if line and not line.isspace()]
    return (
        len(words),
        len(data.translate(None, _UNCOUNTED_BYTES)),
        len(data) - len(data.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        _count_repeated_words(words),
    )


def _count_repeated_words(words: list[bytes]) -> int:
    shifted_words = [words[shift:] for shift in range(REPEAT_WINDOW)]
    ngram_counts = Counter(zip(*shifted_words))
    if len(ngram_counts) == len(shifted_words[-1]):
        return 0
    num_repeated = prev_end = 0
    for end, ngram in enumerate(zip(*shifted_words), REPEAT_WINDOW):
        if ngram_counts[ngram] > 1:
            num_repeated += min(REPEAT_WINDOW, end - prev_end)
            prev_end = end
    return num_repeated


def _compute_compression_metrics(
    data: bytes, compressor, rules: QualityRules
) -> tuple[float | None, int, float, float]:
    if not data:
        return None, 0, 0.0, 0.0
    ratio = len(compressor.compress(data)) / len(data)
    bytes_by_side = Counter()
    for start in range(0, len(data), rules.chunk_bytes):
        chunk = data[start : start + rules.chunk_bytes]
        is_single_chunk = len(chunk) == len(data)
        chunk_ratio = (
            ratio if is_single_chunk else len(compressor.compress(chunk)) / len(chunk)
        )
        bytes_by_side[
            rules.side(len(chunk), chunk_ratio, _is_mostly_ascii(chunk))
        ] += len(chunk)
    fraction_below = bytes_by_side[-1] / len(data)
    fraction_above = bytes_by_side[1] / len(data)
    return (
        ratio,
        rules.side(len(data), ratio, _is_mostly_ascii(data)),
        fraction_below,
        fraction_above,
    )


def _is_mostly_ascii(data: bytes) -> bool:
    return len(data.decode("ascii", "ignore")) >= MIN_ASCII_FRACTION * len(data)
