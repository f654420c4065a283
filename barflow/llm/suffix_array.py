"""A distributed suffix array with longest common prefixes (LCP) over multiple symbol sequences.

Suffixes are ranked by their first ``HEAD_LENGTH`` symbols, then by prefix doubling: each pass ranks
pairs of ranks, doubling the compared length (Manber and Myers, 1993; Flick and Aluru, 2015). Fully
ranked sequences are excluded from later passes, so only long sequences need many passes.

Each suffix stores in ``ranks`` its rank from every pass that covered more of it. These arrays sort
in suffix order, and the ranks that two suffixes share determine their LCP within a factor of two.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barflow.llm.ordering import with_position, with_previous
from barflow.llm.rows import stored
from barflow.llm.skew import salted_join, per_key, with_salt

HEAD_LENGTH = 16


@dataclass(frozen=True)
class SuffixArray:
    """Ranked suffixes and their deduplicated suffix array entries.

    ``suffixes`` holds the input rows plus ``ranks``, ``salt`` and ``remaining`` (the suffix length).

    ``entries`` has one row per distinct suffix, with its sort order in ``position``. It includes
    ``ranks``, ``salts``, ``remaining``, ``copies`` (the occurrence count), the lowest ``address``,
    ``previous_ranks`` (the preceding entry's ranks) and ``lcp`` (the LCP length with that entry).
    """

    suffixes: DataFrame
    entries: DataFrame


def build_suffix_array(
    symbols: DataFrame, traits: Sequence[str] = (), head: int = HEAD_LENGTH
) -> SuffixArray:
    """Build a suffix array from (``sequence``, ``address``, ``symbol``) rows.

    Addresses must be unique, and consecutive within a sequence. ``traits`` lists extra columns to
    carry over to the entries; their values must be equal for equal suffixes.
    """
    suffixes, num_passes = _rank_suffixes(symbols, head)
    distinct = per_key(
        suffixes,
        ["ranks", "head", "remaining", *traits],
        F.min("address").alias("address"),
        F.count("*").alias("copies"),
    )
    entries = stored(with_position(distinct, "ranks"), "suffix-order")
    entries = _with_lcp(
        entries, suffixes.filter(F.col("length") > head), head, num_passes
    )
    return SuffixArray(suffixes, stored(entries, "suffix-entries"))


def _rank_suffixes(symbols: DataFrame, head: int) -> tuple[DataFrame, int]:
    window = Window.partitionBy("sequence").orderBy("address")
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    suffixes = symbols.withColumns(
        {
            "head": F.collect_list("symbol").over(window.rowsBetween(0, head - 1)),
            "length": F.count("*").over(unbounded_window),
            "remaining": F.max("address").over(unbounded_window) - F.col("address") + 1,
        }
    )
    suffixes = stored(with_salt(suffixes, "address"), "suffixes")
    max_length = suffixes.agg(F.max("length")).first()[0] or 0
    active = _rank_by_prefix(suffixes, F.col("head")).withColumn(
        "ranks", F.array("rank")
    )
    finished, prefix_length = [], head
    while prefix_length < max_length:
        active = stored(active, "suffix-ranks")
        finished.append(active.filter(F.col("length") <= prefix_length))
        rank_pair = F.array("rank", F.lead("rank", prefix_length, -1).over(window))
        active = _rank_by_prefix(
            active.filter(F.col("length") > prefix_length), rank_pair
        )
        extended_ranks = F.when(
            F.col("remaining") > prefix_length, F.array_append("ranks", F.col("rank"))
        )
        active = active.withColumn("ranks", extended_ranks.otherwise(F.col("ranks")))
        prefix_length *= 2
    return (
        stored(reduce(DataFrame.unionByName, finished, active), "ranked"),
        len(finished) + 1,
    )


def _rank_by_prefix(suffixes: DataFrame, prefix: Column) -> DataFrame:
    """Add a ``rank`` column that orders ``suffixes`` by ``prefix``. Only distinct prefixes are sorted."""
    df = suffixes.withColumn("prefix", prefix).drop("rank")
    ranks = with_position(per_key(df, ["prefix"]), "prefix").withColumnRenamed(
        "position", "rank"
    )
    return salted_join(df, ranks, ["prefix"]).drop("prefix")


def _with_lcp(
    entries: DataFrame, suffixes: DataFrame, head: int, num_passes: int
) -> DataFrame:
    """Add the LCP length between each entry and its predecessor.

    Each iteration skips the prefix that the ranks show to be equal, then looks up and compares the
    remaining suffixes. Each skip is at most half the previous one, so ``num_passes`` iterations suffice.
    """
    suffix = F.struct("address", "remaining", "ranks", "head")
    pairs = with_previous(entries.withColumn("one", suffix), "other", F.col("one"))
    pairs = pairs.withColumns({"previous_ranks": F.col("other.ranks"), "lcp": F.lit(0)})
    pairs = stored(_extend_lcp(pairs.drop("head"), head), "suffix-pairs")

    active_pairs = pairs.filter("goes_on")
    for _ in range(num_passes if num_passes > 1 else 0):
        for side in ("one", "other"):
            suffix_lookup = suffixes.select(
                F.col("address").alias(f"{side}_at"), suffix.alias(side)
            )
            active_pairs = active_pairs.join(suffix_lookup, f"{side}_at")
        active_pairs = _extend_lcp(active_pairs, head, F.col("goes_on"))
    return (
        pairs.filter("NOT goes_on")
        .unionByName(active_pairs)
        .drop("one_at", "other_at", "goes_on")
    )


def _extend_lcp(
    pairs: DataFrame, head: int, is_active: Column | None = None
) -> DataFrame:
    """Increment ``lcp`` by the known common prefix length of the suffixes ``one`` and ``other``."""
    left, right = F.col("one"), F.col("other")
    is_active = right.isNotNull() if is_active is None else is_active
    levels = F.col("levels")
    min_remaining = F.least(left["remaining"], right["remaining"])
    matched_length = F.least((head * F.pow(2, levels - 1)).cast("long"), min_remaining)
    skip = F.when(levels > 0, matched_length).otherwise(
        _common_prefix_length(left["head"], right["head"])
    )
    df = pairs.withColumn(
        "levels", _common_prefix_length(left["ranks"], right["ranks"])
    )
    df = df.withColumn("skip", F.when(is_active, skip).otherwise(0))
    should_continue = is_active & (levels > 0) & (F.col("skip") < min_remaining)
    offset = F.when(should_continue, F.col("skip")).otherwise(0)
    updates = {
        "lcp": F.col("lcp") + F.col("skip"),
        "goes_on": should_continue,
        "one_at": left["address"] + offset,
        "other_at": right["address"] + offset,
    }
    return df.withColumns(updates).drop("one", "other", "levels", "skip")


def _common_prefix_length(left: Column, right: Column) -> Column:
    matches = F.zip_with(left, right, lambda x, y: x.eqNullSafe(y))
    return F.array_position(F.array_append(matches, False), False) - 1
