"""Document fingerprints by consistent weighted sampling (Ioffe, 2010), using only SQL functions.

A fingerprint is a sequence of samples. The probability that two fingerprints match on a sample
equals the generalised Jaccard similarity of their weighted terms: the sum of the per-term minimum
weights divided by the sum of the per-term maximum weights.

For each sample, a term of weight S draws r and c from Gamma(2, 1) and b from [0, 1), seeded by the
term alone. With t = floor(ln S / r + b), the term minimizing c / exp(r (t - b + 1)) is selected.
Taking r = -ln(u v) and b = -ln(u) / r for uniform u and v gives the same distribution and reduces
the value to c v (u v)^t. The minimum value identifies both the term and t, so only a plain ``min``
aggregation is needed.

That minimum is exponentially distributed, with the document's total weight as its rate. Most draws
are so far above it that they can be pruned with a lower bound that needs no logarithms. About once
in nine million samples the minimum is pruned too, and the sample equals that of an empty text.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barflow.functions.once import pushdown_barrier
from barflow.llm.text import index_range, split_words

NUM_SAMPLES = 64

# Two different samples collide with probability 1 / 65,536.
_HEX_DIGITS_PER_SAMPLE = 4
_SAMPLE_PATTERN = "." * _HEX_DIGITS_PER_SAMPLE
# The minimum exceeds this multiple of its mean about once in nine million samples.
_PRUNING_THRESHOLD = 16.0


def compute_text_fingerprints(
    docs: DataFrame, keys: Sequence[str] = ("doc_id",), samples: int = NUM_SAMPLES
) -> DataFrame:
    """Return ``keys`` and the ``fingerprint`` of ``text``, weighting words by term frequency.

    Rows with equal keys, including nulls, form one document that uses each word's maximum count,
    so duplicate rows have no effect. Null texts and texts without words share one fingerprint.
    Words are counted within each row, and only one row per document is shuffled.
    Texts are not truncated, empty input returns no rows, and other columns are ignored.
    """
    hashes = F.transform(split_words("text"), lambda word: F.xxhash64(word))
    df = docs.select(*_alias_keys(keys), pushdown_barrier(hashes).alias("terms"))
    key_aliases = df.columns[:-1]
    df = df.withColumn("terms", pushdown_barrier(F.sort_array("terms")))
    terms, starts = F.col("terms"), F.col("starts")
    run_starts = F.filter(
        index_range(F.size(terms)), lambda i: (i == 0) | (terms[i] != terms[i - 1])
    )
    df = df.withColumn("starts", pushdown_barrier(run_starts))
    df = df.select("*", F.posexplode_outer(starts).alias("run", "start"))
    run_end = F.coalesce(F.get(starts, F.col("run") + 1), F.size(terms))
    terms_df = df.select(
        *key_aliases,
        F.get(terms, "start").alias("term"),
        (run_end - F.col("start")).alias("weight"),
        F.size(terms).alias("words"),
    )
    result_df = compute_weighted_fingerprints(
        terms_df, key_aliases, samples, total_weight=F.col("words")
    )
    return result_df.toDF(*keys, "fingerprint")


def compute_weighted_fingerprints(
    terms_df: DataFrame,
    keys: Sequence[str],
    samples: int = NUM_SAMPLES,
    total_weight: Column | float = 0.0,
) -> DataFrame:
    """Return ``keys`` and ``fingerprint`` from rows of ``keys``, ``term`` and a real ``weight``.

    Terms with null or non-positive weights are ignored. Duplicate terms use their maximum weight.
    Passing each document's ``total_weight``, or a lower bound on it, allows most draws to be pruned.
    """
    weight = F.greatest(F.col("weight").cast("double"), F.lit(0.0))
    draws_df = terms_df.select(
        *_alias_keys(keys),
        F.xxhash64("term").alias("seed"),
        weight.alias("weight"),
        F.lit(total_weight).cast("double").alias("total"),
    )
    draws_df = draws_df.withColumn(
        "sample", F.explode(F.sequence(F.lit(0), F.lit(samples - 1)))
    )
    lower_bound, value = _draw_sample(
        F.col("seed").bitwiseXOR(F.col("sample")), F.col("weight")
    )
    is_absent = F.col("weight") == 0
    total = F.col("total")
    candidates_df = draws_df.filter(
        is_absent
        | (
            (lower_bound * total < _PRUNING_THRESHOLD)
            & (value * total < _PRUNING_THRESHOLD)
        )
    ).withColumn("value", F.when(~is_absent, value))

    min_exprs = ", ".join(
        f"min(if(sample = {sample}, value, NULL))" for sample in range(samples)
    )
    minima_df = candidates_df.groupBy(draws_df.columns[: len(keys)]).agg(
        F.expr(f"array({min_exprs}) AS least")
    )
    # Encode in a separate step so the aggregate keeps codegen, which does not support lambdas.
    fingerprint = pushdown_barrier(
        F.array_join(F.transform("least", _encode_sample), "")
    )
    return minima_df.withColumn("least", fingerprint).toDF(*keys, "fingerprint")


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the fraction of matching samples in two fingerprints, or null if either is null."""
    samples = [
        F.regexp_extract_all(column, F.lit(_SAMPLE_PATTERN), 0)
        for column in (left, right)
    ]
    matches = F.array_remove(F.zip_with(*samples, lambda x, y: x == y), False)
    return F.array_size(matches) * _HEX_DIGITS_PER_SAMPLE / F.length(left)


def _alias_keys(keys: Sequence[str]) -> list[Column]:
    """Alias the key columns to avoid name collisions with intermediate columns."""
    return [F.col(name).alias(f"key_{index}") for index, name in enumerate(keys)]


def _draw_sample(seed: Column, weight: Column) -> tuple[Column, Column]:
    """Return a cheap lower bound on a term's value for one sample, and the exact value."""

    def draw_uniform(source: Column, bit_offset: int, num_bits: int) -> Column:
        hash_bits = F.shiftright(F.xxhash64(source), bit_offset).bitwiseAND(
            (1 << num_bits) - 1
        )
        return (hash_bits + 0.5) * 2.0**-num_bits

    u = draw_uniform(F.bitwise_not(seed), 0, 30)
    v = draw_uniform(seed, 0, 26)
    exp_neg_c = draw_uniform(seed, 26, 19) * draw_uniform(seed, 45, 19)
    t_is_zero = (weight >= 1) & (weight * v < 1)
    t = F.floor(F.log(u / weight) / F.log(u * v))
    lower_bound = (1 - exp_neg_c) * v * F.when(t_is_zero, 1.0).otherwise(u / weight)
    return lower_bound, -F.log(exp_neg_c) * v * F.when(t_is_zero, 1.0).otherwise(
        (u * v) ** t
    )


def _encode_sample(value: Column) -> Column:
    truncated_hash = F.pmod(F.xxhash64(value), F.lit(16**_HEX_DIGITS_PER_SAMPLE))
    return F.lower(F.lpad(F.hex(truncated_hash), _HEX_DIGITS_PER_SAMPLE, "0"))
