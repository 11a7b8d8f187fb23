"""Seeded, partition-independent hash used to split ratings into train and test."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_POW_32 = 4294967296.0


def split_hash(seed: int, *keys: Column) -> Column:
    """A number in [0, 1): the first 8 hex digits of md5('seed:user:item') over 2^32, for the keys user and item.

    Depends only on the keys, so every copy of a (user, item) pair lands on the same
    side, whatever the partitioning or the number of runs.
    """
    digest = F.md5(F.concat(F.lit(str(seed)), *(part for key in keys for part in (F.lit(":"), key))))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") / F.lit(_TWO_POW_32)
