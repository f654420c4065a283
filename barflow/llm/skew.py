"""Salting helpers for aggregating by a skewed key and joining the aggregates back to the rows.

Each row gets one of 64 salts. A key's aggregate row tracks the salts in use in a 64-bit mask and is
replicated only for those. Rare keys therefore add no overhead, while hot keys are split 64 ways.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NUM_SALT_BUCKETS = 64


def with_salt(df: DataFrame, *cols: Column | str) -> DataFrame:
    """Add a ``salt`` column by hashing ``cols``, which should vary within a key."""
    return df.withColumn(
        "salt", F.pmod(F.xxhash64(*cols), F.lit(NUM_SALT_BUCKETS)).cast("int")
    )


def per_key(df: DataFrame, key_cols: Sequence[str], *aggregates: Column) -> DataFrame:
    """Group the salted ``df`` by ``key_cols``, computing ``aggregates`` and the ``salts`` bitmask."""
    return df.groupBy(*key_cols).agg(
        *aggregates, F.expr("bit_or(shiftleft(1L, salt)) AS salts")
    )


def salted_join(
    df: DataFrame, summaries: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Inner join the salted ``df`` to the per-key ``summaries`` on ``key_cols`` and ``salt``."""
    replicas = summaries.withColumn(
        "salt", F.explode(F.sequence(F.lit(1), F.bit_count("salts")))
    )
    # The nth replica's salt is the index of the nth set bit, i.e. the number of digits to its right.
    salt = F.expr("length(substring_index(bin(salts), '1', -salt))")
    return df.join(replicas.withColumn("salt", salt).drop("salts"), [*key_cols, "salt"])
