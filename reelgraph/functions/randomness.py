"""Deterministic pseudorandom numbers derived from a seed and a row key.

``rand()`` depends on partitioning and row order, so a retried task could produce different values
from its first attempt. Hashing the key gives the same value on every attempt and every cluster.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_MANTISSA_BITS = 53


def random_bits(seed: int, salt: str, *key_columns: Column | str) -> Column:
    """Generate 64 pseudorandom bits per distinct key; different salts give independent values."""
    return F.xxhash64(F.lit(f"{seed}:{salt}"), *key_columns)


def bits_to_uniform(bits: Column) -> Column:
    """Convert 64 random bits to a double uniformly distributed in [0, 1)."""
    return F.shiftrightunsigned(bits, 64 - _MANTISSA_BITS) * 2.0**-_MANTISSA_BITS


def bits_to_index(bits: Column, size: Column | int) -> Column:
    """Convert 64 random bits to an integer uniformly distributed in [0, size)."""
    return F.pmod(bits, F.lit(size))


def pair_bucket(user_id: Column, item_id: Column) -> Column:
    """Hash a pair to a bucket in 0..99 using the MD5 of ``user:item``, so other engines can reproduce it."""
    digest = F.md5(F.concat(user_id.cast("string"), F.lit(":"), item_id.cast("string")))
    return (F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % 100).cast("int")
