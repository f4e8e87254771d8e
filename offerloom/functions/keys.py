"""Repeatable ids and random draws. They depend on row content, so retried tasks agree."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from offerloom.functions.numeric import ColumnOrName, as_column

STABLE_HASH_RANGE = 2**32


def stable_hash(seed: int, key: ColumnOrName) -> Column:
    """The first 32 bits of the MD5 of ``seed:key``, which any other system can reproduce."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def surrogate_key(*parts: ColumnOrName) -> Column:
    """A 32-digit hexadecimal id. At most one part may be free text, or ids could coincide."""
    return F.md5(F.concat_ws(":", *[as_column(part).cast("string") for part in parts]))
