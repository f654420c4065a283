"""Secret detection in text, using only Spark SQL functions.

Regexes match well-known credential formats. For the rest, two first-order character Markov models
are trained on labelled tokens, one on random strings and one on ordinary identifiers. A long token
is flagged if it is significantly more likely under the random model. Scanning requires no shuffle.
"""

import math
import string
from collections import Counter
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barflow.functions.once import bind
from barflow.llm.rows import with_struct_fields
from barflow.llm.text import index_range, find_matches, null_to_empty

# Patterns for credential assignments, access key IDs and long hex digests.
ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS_KEY_PATTERN = r"AKIA[A-Z0-9]{12,}"
HEX_DIGEST_PATTERN = r"[0-9a-f]{32,}"
MIN_ASSIGNED_CHARS = 8

PATTERN_KINDS = ("assign", "access", "hex")
KINDS = (*PATTERN_KINDS, "random")
MIN_TOKEN_CHARS = 16
THRESHOLD = 0.5

ALPHABET = string.ascii_letters + string.digits + "+/_-"
# Excludes separators and placeholders such as "xxxxxxxx", which are neither identifier-like nor random.
_MIN_DISTINCT_BIGRAMS = 8
_SMOOTHING = 0.02


@dataclass(frozen=True)
class RandomnessModel:
    """Log-likelihood ratios of random versus ordinary tokens for each bigram over ``ALPHABET``.

    Each of the 4,356 values is ln P(second | first, random) - ln P(second | first, ordinary).
    """

    log_ratios: tuple[float, ...]

    def randomness(self, token: Column) -> Column:
        """Return the mean log-likelihood ratio per bigram, or null if too few bigrams are distinct."""
        # Spark constant-folds this expression; sending one literal per value would take seconds.
        ratios = F.split(F.lit(" ".join(map(repr, self.log_ratios))), " ").cast(
            "array<double>"
        )

        def mean_ratio(bigrams: Column) -> Column:
            total = F.aggregate(
                bigrams, F.lit(0.0), lambda acc, bigram: acc + ratios[bigram]
            )
            has_enough_distinct = (
                F.size(F.array_distinct(bigrams)) >= _MIN_DISTINCT_BIGRAMS
            )
            return F.when(has_enough_distinct, total / F.size(bigrams))

        return bind(_bigram_ids(token), mean_ratio)


def train_randomness_model(samples: DataFrame) -> RandomnessModel:
    """Train a model from the character bigram counts of all (``token``, ``is_random``) rows.

    Rows containing a null and characters outside ``ALPHABET`` are ignored. Transitions from a
    character unseen in a class are uniform, so a model trained on no samples detects no secrets.
    """
    bigrams = samples.select(
        "is_random", F.explode(_bigram_ids(F.col("token"))).alias("step")
    )
    count_rows = bigrams.dropna().groupBy("is_random", "step").count().collect()
    counts = Counter(
        {(is_random, bigram): count for is_random, bigram, count in count_rows}
    )
    totals = Counter()
    for (is_random, bigram), count in counts.items():
        totals[is_random, bigram // len(ALPHABET)] += count

    def log_probability(is_random: bool, bigram: int) -> float:
        total = totals[is_random, bigram // len(ALPHABET)]
        probability = (counts[is_random, bigram] + 1) / (total + len(ALPHABET))
        return math.log((1 - _SMOOTHING) * probability + _SMOOTHING / len(ALPHABET))

    all_bigrams = range(len(ALPHABET) ** 2)
    ratios = (
        log_probability(True, bigram) - log_probability(False, bigram)
        for bigram in all_bigrams
    )
    return RandomnessModel(tuple(round(ratio, 4) for ratio in ratios))


def scan_secrets(
    docs: DataFrame,
    model: RandomnessModel,
    threshold: float = THRESHOLD,
    min_token_chars: int = MIN_TOKEN_CHARS,
) -> DataFrame:
    """Add a ``secrets`` column with the ``kind``, ``start`` and exclusive ``end`` of each finding.

    Findings are sorted by start, then in ``KINDS`` order; different kinds may overlap. Kind ``random``
    marks tokens of at least ``min_token_chars`` characters that score at least ``threshold``.
    Null and empty texts have no findings, and duplicate rows get the same result.
    Texts are not truncated, empty input returns no rows, and an existing output column is overwritten.
    """
    text = null_to_empty("text")

    def has_min_value_length(match: Column) -> Column:
        return (
            F.length(F.regexp_extract(match["value"], ASSIGNMENT_PATTERN, 2))
            >= MIN_ASSIGNED_CHARS
        )

    tokens = find_matches(text, f"[A-Za-z0-9+/_-]{{{min_token_chars},}}")
    findings = (
        F.filter(find_matches(text, ASSIGNMENT_PATTERN), has_min_value_length),
        find_matches(text, ACCESS_KEY_PATTERN),
        find_matches(text, HEX_DIGEST_PATTERN),
        F.filter(tokens, lambda token: model.randomness(token["value"]) >= threshold),
    )
    spans = F.sort_array(
        F.concat(
            *[_to_ranked_spans(matches, rank) for rank, matches in enumerate(findings)]
        )
    )
    return with_struct_fields(
        docs, F.struct(F.transform(spans, _to_named_span).alias("secrets"))
    )


def _bigram_ids(token: Column) -> Column:
    """Encode each pair of adjacent characters as an integer ID."""
    alphabet_indices = F.transform(
        F.split(token, ""), lambda char: F.instr(F.lit(ALPHABET), char) - 1
    )

    def encode_bigrams(char_ids: Column) -> Column:
        positions = index_range(F.size(char_ids) - 1)
        valid_positions = F.filter(
            positions, lambda i: F.least(char_ids[i], char_ids[i + 1]) >= 0
        )
        return F.transform(
            valid_positions, lambda i: char_ids[i] * len(ALPHABET) + char_ids[i + 1]
        )

    return bind(alphabet_indices, encode_bigrams)


def _to_ranked_spans(matches: Column, rank: int) -> Column:
    def to_span(match: Column) -> Column:
        start = match["start"].alias("start")
        end = match["end"].alias("end")
        return F.struct(start, F.lit(rank).alias("rank"), end)

    return F.transform(matches, to_span)


def _to_named_span(span: Column) -> Column:
    kind = F.lit(list(KINDS))[span["rank"]].alias("kind")
    return F.struct(kind, span["start"].alias("start"), span["end"].alias("end"))
