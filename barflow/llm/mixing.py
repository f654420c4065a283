"""Mixing sources to target weights by systematic sampling (Madow, 1949), in SQL functions only.

A source's documents lie end to end on a line, each as long as the number of copies expected of it.
The line is shifted by one random offset, and a document is emitted once for each integer that it
crosses. It so gets its expected copies rounded up or down. Documents lie in order of size, which
keeps a source's words within one document's size of its target.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barflow.llm.ordering import with_position, with_running_sum
from barflow.llm.rows import hash_fraction, row_key, stored, unwrap_docs, wrap_docs
from barflow.llm.skew import salted_join, per_key, with_salt
from barflow.llm.text import split_words

# Sums of decimals are exact, so the copies do not depend on how the rows are partitioned.
_COPIES_TYPE = "decimal(18, 12)"


@dataclass(frozen=True)
class MixConfig:
    """The mix has ``scale`` times the corpus's words, and no source more than ``max_epochs`` times.

    What a source cannot supply is shared among the others by weight. ``seed`` sets the offsets.
    """

    scale: float = 1.0
    max_epochs: int = 3
    seed: int = 0


def assign_cyclic_weights(
    docs: DataFrame, cycle: Sequence[float] = (1, 2, 3)
) -> DataFrame:
    """A ``weight`` for each ``source``: those of ``cycle`` in turn, by code point and null last."""
    sources = with_position(
        docs.select("source").distinct(), F.asc_nulls_last("source")
    )
    numbered = with_running_sum(stored(sources, "sources"), "number", F.lit(1))
    weight = F.lit(list(cycle))[((F.col("number") - 1) % len(cycle)).cast("int")]
    return numbered.select("source", weight.alias("weight"))


def plan_mix(
    docs: DataFrame, weights: DataFrame, recipe: MixConfig = MixConfig()
) -> DataFrame:
    """For each row ``doc_id``, ``source``, its ``size`` in words and the ``copies`` to take.

    ``source_size`` and ``target`` are the words that its source has and should give. ``weights``
    has rows of ``source`` and ``weight``; a source without a positive one gives nothing. Null is a
    source like any other. A null text or one without words has size 0 and is not taken. Repeated
    rows and null ids are documents like the rest. A hash orders equal sizes, so reruns agree.
    Texts count whole, an empty table gives no rows, and other columns play no part.
    """
    plan = _compute_copy_counts(docs, weights, recipe)
    return plan.select(
        "key.doc_id", "origin.source", "size", "source_size", "target", "copies"
    )


def mix_sources(
    docs: DataFrame, weights: DataFrame, recipe: MixConfig = MixConfig()
) -> DataFrame:
    """The rows of ``docs``, each as many times as ``plan_mix`` says."""
    shares = _compute_copy_counts(docs, weights, recipe).groupBy("key")
    shares = shares.agg(F.sum("copies").alias("copies"), F.count("*").alias("rows"))
    taken = wrap_docs(docs, key=row_key("text", "source")).join(
        shares.filter("copies > 0"), "key"
    )
    # Repeated rows have one key, and share its copies evenly.
    turn = F.row_number().over(Window.partitionBy("key").orderBy("key")) - 1
    taken = taken.withColumn(
        "own", F.floor((F.col("copies") + turn) / F.col("rows")).cast("int")
    )
    return unwrap_docs(taken.select("doc", F.explode(F.array_repeat(F.lit(0), "own"))))


def _compute_copy_counts(
    docs: DataFrame, weights: DataFrame, recipe: MixConfig
) -> DataFrame:
    # Inside a struct, a null source equals itself in joins.
    origin = F.struct("source").alias("origin")
    size = F.size(split_words("text")).cast("long").alias("size")
    sizes = stored(
        docs.select(row_key("text", "source").alias("key"), origin, size), "sizes"
    )
    line = with_position(
        sizes, "origin.source", "size", F.xxhash64("key", F.lit(recipe.seed)), "key"
    )
    line = with_salt(stored(line, "mixing-order"), "position")

    given = weights.groupBy(origin).agg(F.sum("weight").cast("double").alias("weight"))
    sources = per_key(line, ["origin"], F.sum("size").alias("source_size"))
    sources = sources.join(given, "origin", "left")
    sources = stored(
        sources.withColumn("weight", F.greatest("weight", F.lit(0.0))), "weights"
    )
    rows = salted_join(line, _with_targets(sources, recipe), ["origin"])

    rate = F.when(F.col("size") > 0, F.col("target") / F.col("source_size")).otherwise(
        0
    )
    expected = rate.cast(_COPIES_TYPE)
    rows = with_running_sum(rows, "reached", expected, group=["origin"])
    end = F.col("reached") + hash_fraction("origin", F.lit(recipe.seed)).cast(
        _COPIES_TYPE
    )
    return rows.withColumn(
        "copies", (F.floor(end) - F.floor(end - expected)).cast("int")
    )


def _with_targets(sources: DataFrame, recipe: MixConfig) -> DataFrame:
    """Raise the words per unit of weight until the sources that are not full make up the rest."""
    most = recipe.max_epochs * F.col("source_size")
    level, full_before = 0.0, -1
    while True:
        is_full = F.col("weight") * level > most
        words, full, full_words, open_weight = sources.agg(
            F.sum("source_size"),
            F.count_if(is_full),
            F.sum(F.when(is_full, most).otherwise(0)),
            F.sum(F.when(~is_full, F.col("weight"))),
        ).first()
        if full <= full_before or not open_weight:
            return sources.withColumn("target", F.least(F.col("weight") * level, most))
        level = (recipe.scale * words - full_words) / open_weight
        full_before = full
