"""Deterministic random values derived from a seeded hash of each row's key.

``rand`` and ``randomSplit`` depend on row order and partitioning, so a rerun or a task retry
can move a row from the test set to the training set. Hashing the key avoids this.
``purpose`` salts the hash, so different purposes give independent values even with the same seed.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_DOUBLE_MANTISSA_BITS = 53


def random_bits(key_col: str, seed: int, purpose: str) -> Column:
    """Return a uniform ``bigint``. The hash is bijective on ``bigint`` keys, so none collide."""
    return F.xxhash64(F.lit(f"{purpose}:{seed}"), key_col)


def random_fraction(key_col: str, seed: int, purpose: str) -> Column:
    """Return a uniform ``double`` in [0, 1)."""
    bits = F.shiftrightunsigned(
        random_bits(key_col, seed, purpose), 64 - _DOUBLE_MANTISSA_BITS
    )
    return bits / float(2**_DOUBLE_MANTISSA_BITS)


def random_bucket(key_col: str, num_buckets: int, seed: int, purpose: str) -> Column:
    """Return a uniform ``int`` from 0 to ``num_buckets - 1``."""
    if num_buckets < 1:
        raise ValueError(f"parts must be at least 1, not {num_buckets}")
    return F.pmod(random_bits(key_col, seed, purpose), F.lit(num_buckets)).cast("int")
