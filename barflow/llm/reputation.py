"""Empirical Bayes reputation scoring for web hosts.

The model is hierarchical: a host's bad-page rate has a beta prior centred on its registered domain's
rate, the domain's on its public suffix's rate, and the suffix's on the global rate. The prior
strength at each level is estimated from the data. Hosts with few labels shrink towards related
hosts, while hosts with many labels stay close to their observed rate.
"""

from collections.abc import Sequence
from itertools import pairwise
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barflow.functions.once import pushdown_barrier
from barflow.llm.rows import stored
from barflow.llm.skew import salted_join, per_key, with_salt
from barflow.sources.jobs import run_concurrently

CONFIDENCE = 0.95
# Common two-label public suffixes. For all other hosts, the suffix is the last label.
TWO_LABEL_SUFFIXES = (
    "ac.uk",
    "co.in",
    "co.jp",
    "co.kr",
    "co.nz",
    "co.uk",
    "co.za",
    "com.ar",
    "com.au",
    "com.br",
    "com.cn",
    "com.mx",
    "com.tr",
    "com.vn",
    "gov.uk",
    "org.uk",
)
# Bounds on the prior strength, as a pseudo-count of pages.
MIN_STRENGTH, MAX_STRENGTH = 2.0, 1000.0

_LEVELS = ("world", "suffix", "domain", "site")
_IP_ADDRESS_PATTERN = r"^([\d.]+|\[.*\])$"


def compute_host_reputation(
    sites: DataFrame,
    outcomes: DataFrame,
    confidence: float = CONFIDENCE,
    suffixes: Sequence[str] = TWO_LABEL_SUFFIXES,
) -> DataFrame:
    """Add the posterior bad-page rate to ``sites``, which has one row per hostname in ``site``.

    ``bad_rate`` is the posterior mean, and ``bad_rate_low`` is the one-sided lower credible bound at
    ``confidence``. ``outcomes`` has one row per labelled page, with ``site`` and ``is_bad`` columns.
    If there are no labelled pages, the posterior is uniform.
    """
    labels_df = outcomes.filter(F.col("site") != "").select(
        "site", pushdown_barrier(F.col("is_bad"))
    )
    labels_df = labels_df.toDF("site", "is_bad").unionByName(sites.select("site"), True)
    counts_df = labels_df.groupBy("site").agg(
        F.count("is_bad").cast("double").alias("site_pages"),
        F.count_if("is_bad").cast("double").alias("site_bad"),
    )
    counts_df = stored(
        counts_df.withColumns(_host_hierarchy(F.col("site"), suffixes)), "host-outcomes"
    )
    prior_strengths = run_concurrently(
        counts_df.sparkSession,
        lambda pair: _estimate_prior_strength(counts_df, *pair),
        list(pairwise(_LEVELS)),
    )

    total_pages, total_bad = counts_df.agg(
        F.sum("site_pages"), F.sum("site_bad")
    ).first()
    df = hosts_df = with_salt(counts_df, "site")
    for level in ("domain", "suffix"):
        agg_exprs = [
            F.sum(f"site_{metric}").alias(f"{level}_{metric}")
            for metric in ("pages", "bad")
        ]
        df = salted_join(df, per_key(hosts_df, [level], *agg_exprs), [level])
    df = df.withColumns(
        {"world_pages": F.lit(total_pages or 0.0), "world_bad": F.lit(total_bad or 0.0)}
    )

    # Exclude each child's own pages from its prior to avoid double counting.
    mean, strength = F.lit(0.5), MIN_STRENGTH
    for (parent, child), child_strength in zip(pairwise(_LEVELS), prior_strengths):
        sibling_bad = F.col(f"{parent}_bad") - F.col(f"{child}_bad")
        sibling_pages = F.col(f"{parent}_pages") - F.col(f"{child}_pages")
        mean = (strength * mean + sibling_bad) / (strength + sibling_pages)
        strength = child_strength
    df = df.withColumn("alpha", strength * mean + F.col("site_bad"))
    alpha = F.col("alpha")
    concentration = strength + F.col("site_pages")
    lower_bound = beta_lower_bound(alpha, concentration - alpha, confidence)
    posterior_df = df.select(
        "site",
        (alpha / concentration).alias("bad_rate"),
        lower_bound.alias("bad_rate_low"),
    )
    return sites.join(posterior_df, "site")


def beta_lower_bound(alpha: Column, beta: Column, confidence: float) -> Column:
    """Return the value that Beta(alpha, beta) exceeds with probability ``confidence``.

    Uses Paulson's (1942) approximation, which treats the cube roots of gamma variables as normal.
    If a parameter is too small for the approximation, the bound is conservative (too low).
    """
    if not 0.5 <= confidence < 1:
        raise ValueError("confidence must be at least 0.5 and below 1")
    z = NormalDist().inv_cdf(confidence)
    beta = F.greatest(beta, F.lit(0.5))
    a = 1 / (9 * F.greatest(alpha, F.lit(1 / 9)))
    b = 1 / (9 * beta)
    slack = F.greatest((1 - a) ** 2 - z * z * a, F.lit(0.0))
    root = slack / ((1 - a) * (1 - b) + z * F.sqrt(a * (1 - b) ** 2 + b * slack))
    return 1 - beta / (alpha * root**3 + beta)


def _host_hierarchy(site: Column, suffixes: Sequence[str]) -> dict[str, Column]:
    """Return a host's parent levels. Each IP address is its own domain, under one shared suffix."""
    tld, last_two, last_three = (
        F.substring_index(site, ".", -num_labels) for num_labels in (1, 2, 3)
    )
    is_ip = site.rlike(_IP_ADDRESS_PATTERN)
    has_two_label_suffix = last_two.isin(list(suffixes))
    return {
        "domain": F.when(is_ip, site)
        .when(has_two_label_suffix, last_three)
        .otherwise(last_two),
        "suffix": F.when(is_ip, "[ip]")
        .when(has_two_label_suffix, last_two)
        .otherwise(tld),
        "world": F.lit(0),
    }


def _estimate_prior_strength(counts_df: DataFrame, parent: str, child: str) -> float:
    """Estimate the beta prior's alpha + beta by the method of moments (Kleinman, 1973).

    More overdispersion among siblings, relative to binomial variance, implies a weaker prior.
    Returns ``MIN_STRENGTH`` if there are no siblings to compare.
    """
    children = counts_df.filter(F.col("site_pages") > 0).groupBy(parent, child)
    children = children.agg(
        F.sum("site_pages").alias("pages"), F.sum("site_bad").alias("bad")
    )
    pages = F.sum("pages")
    bad_pages = F.sum("bad")
    dof = F.count("*") - 1
    sum_of_squares = F.sum(F.col("bad") ** 2 / F.col("pages")) - bad_pages**2 / pages
    variance = bad_pages / pages * (1 - bad_pages / pages)
    moments_df = children.groupBy(parent).agg(
        (sum_of_squares - variance * dof).alias("excess"),
        (variance * (pages - F.sum(F.col("pages") ** 2) / pages - dof)).alias("room"),
    )
    excess, max_excess = moments_df.agg(F.sum("excess"), F.sum("room")).first()
    if not max_excess or max_excess < 1e-6:
        return MIN_STRENGTH
    return (
        min(max(max_excess / excess - 1, MIN_STRENGTH), MAX_STRENGTH)
        if excess > 0
        else MAX_STRENGTH
    )
