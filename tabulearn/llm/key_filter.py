"""A Bloom filter over 64-bit hashes, used to drop unmatched keys before a shuffle."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A saturated filter gives more false positives, which costs time, but never false negatives.
MAX_CELLS = 1 << 22
_KEYS_PER_CELL = 5
_BIT_SHIFTS = (46, 52, 58)


def build_bloom_filter(table: DataFrame) -> np.ndarray:
    """Build a Bloom filter over the ``key`` column, setting three bits of a 64-bit cell per key."""
    n_cells = min(1 << (table.count() // _KEYS_PER_CELL).bit_length(), MAX_CELLS)
    mask_expr = " | ".join(
        f"shiftleft(1L, int(shiftright(key, {n}) & 63))" for n in _BIT_SHIFTS
    )
    cell_masks = (
        table.groupBy(F.col("key").bitwiseAND(n_cells - 1).cast("int").alias("cell"))
        .agg(F.bit_or(F.expr(mask_expr)).alias("bits"))
        .toArrow()
    )
    cells = np.zeros(n_cells, np.int64)
    cells[cell_masks["cell"].to_numpy()] = cell_masks["bits"].to_numpy()
    return cells


def required_filter_count(n_keys: int) -> int:
    """Return the number of filters needed to hold ``n_keys`` keys without exceeding capacity."""
    return -(-n_keys // (MAX_CELLS * _KEYS_PER_CELL))


def false_positive_rate(cells: np.ndarray) -> float:
    """Estimate the filter's false positive rate from the number of bits set in each cell."""
    popcount_histogram = np.bincount(
        np.bitwise_count(cells.view(np.uint64)), minlength=65
    )
    return float(
        popcount_histogram @ (np.arange(65) / 64) ** len(_BIT_SHIFTS) / len(cells)
    )


def might_contain(cells: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Test each key for membership. False positives are possible; false negatives are not."""
    key_cells = cells[keys & (len(cells) - 1)]
    is_set = np.ones(len(keys), np.int64)
    bits = np.empty(len(keys), np.int64)
    for shift in _BIT_SHIFTS:
        np.right_shift(keys, shift, out=bits)
        bits &= 63
        is_set &= np.right_shift(key_cells, bits, out=bits)
    return is_set.astype(bool)
