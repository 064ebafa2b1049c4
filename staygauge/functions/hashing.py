"""Randomness derived from row keys, so that it survives retries and repartitioning."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_DOUBLE_BITS = 53


def key_digest(keys: Sequence[str], seed: int) -> Column:
    """The hex MD5 of ``key:...:seed``, which any other tool can reproduce."""
    return F.md5(
        F.concat_ws(":", *[F.col(key).cast("string") for key in keys], F.lit(str(seed)))
    )


def digest_to_uint32(digest: Column) -> Column:
    """The first 32 bits of a hex digest as an unsigned number."""
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def uniform(keys: Sequence[str], purpose: str, seed: int = 0) -> Column:
    """A draw from [0, 1). Draws for different purposes are independent."""
    bits = F.shiftrightunsigned(
        F.xxhash64(F.lit(f"{purpose}:{seed}"), *keys), 64 - _DOUBLE_BITS
    )
    return bits / float(2**_DOUBLE_BITS)
