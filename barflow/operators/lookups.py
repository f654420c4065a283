"""Skew-tolerant joins against lookup tables with one row per symbol."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_THRESHOLD_BYTES = 32 * 1024 * 1024
NUM_SALT_BUCKETS = 64


def estimate_size_bytes(df: DataFrame) -> int:
    """Estimate the broadcast size of ``df`` from its JSON-serialised size."""
    return df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0


def join_on_symbol(
    df: DataFrame,
    lookup_df: DataFrame,
    spread_by: str,
    how: str = "inner",
    broadcast_bytes: int = BROADCAST_THRESHOLD_BYTES,
    known_bytes: int | None = None,
) -> DataFrame:
    """Join a batch or streaming ``df`` to the stored or checkpointed ``lookup_df`` on symbol.

    The lookup table is broadcast if its estimated size is at most ``broadcast_bytes``. Otherwise
    it is replicated ``NUM_SALT_BUCKETS`` times and ``df`` is salted by hashing the ``spread_by``
    column. When calling in a loop, estimate the size once and pass it as ``known_bytes``.
    """
    size_bytes = estimate_size_bytes(lookup_df) if known_bytes is None else known_bytes
    if size_bytes <= broadcast_bytes:
        return df.join(F.broadcast(lookup_df), "symbol", how)
    salted_df = df.withColumn(
        "salt", F.pmod(F.hash(spread_by), F.lit(NUM_SALT_BUCKETS))
    )
    replicated_df = lookup_df.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), F.lit(NUM_SALT_BUCKETS - 1)))
    )
    return salted_df.join(replicated_df, ["symbol", "salt"], how).drop("salt")
