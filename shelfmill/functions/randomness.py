"""Deterministic pseudo-random column expressions.

Each value is a hash of a seed, the row key and a salt that identifies its use. Results are therefore independent of
row order and partitioning, and stable across task retries.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

_MANTISSA_BITS = 53


@dataclass(frozen=True)
class KeyedRandom:
    """Random value generator for rows identified by the `key` columns. Different salts give independent values."""

    seed: int
    key: Sequence[str]

    def uniform(self, salt: str) -> Column:
        """Return a uniformly distributed double in [0, 1)."""
        hash_value = F.xxhash64(F.lit(f"{self.seed}:{salt}"), *self.key)
        return F.shiftrightunsigned(hash_value, 64 - _MANTISSA_BITS) / float(
            2**_MANTISSA_BITS
        )

    def chance(self, salt: str, probability: float) -> Column:
        """Return true with the given probability."""
        return self.uniform(salt) < probability

    def integer(self, salt: str, low: int, high: int | Column) -> Column:
        """Return an integer between `low` and `high`, inclusive."""
        if isinstance(high, int) and high - low >= 2**_MANTISSA_BITS:
            # A range this wide already exceeds double precision, and its width may overflow 64 bits.
            return 2 * self.integer(salt, -(-low // 2), high // 2)
        return F.floor(self.uniform(salt) * (high - low + 1)) + low
