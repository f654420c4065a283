"""URL-based page filtering using manual rules, with host reputation as the fallback."""

import re
import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barflow.functions.once import bind
from barflow.llm.reputation import CONFIDENCE, compute_host_reputation
from barflow.llm.rows import unwrap_docs, wrap_docs
from barflow.llm.skew import salted_join, per_key, with_salt
from barflow.llm.text import null_to_empty

ALLOW, BLOCK = "allow", "block"
MAX_BAD_RATE = 0.5

# Words that mark a page as spam.
SPAM_WORDS = (
    "adult",
    "bets",
    "casino",
    "jackpot",
    "pills",
    "porn",
    "spam",
    "viagra",
    "xxx",
)

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_MARKUP_PATTERN = r"(?is)<(script|style)\b.*?(</\1>|\z)|<[^<>]*>|&#?\w+;"
_JUNK_CHAR_PATTERN = r"[#*$%&|!]"
_MAX_JUNK_RATIO = 0.05


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for ``host`` and its subdomains, limited to the path prefix ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self):
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"verdict must be {ALLOW} or {BLOCK}")

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


def extract_host(url: Column | str) -> Column:
    """Extract the host (after the first ``://``, up to ``/``, ``?`` or ``#``), lowercasing A-Z."""
    host = F.regexp_extract(null_to_empty(url), _HOST_AND_PATH_PATTERN, 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def extract_path(url: Column | str) -> Column:
    """Extract the URL path, excluding the query string and fragment."""
    return F.regexp_extract(null_to_empty(url), _HOST_AND_PATH_PATTERN, 2)


def classify_urls(
    pages: DataFrame,
    labels: DataFrame,
    rules: Sequence[UrlRule] = (),
    max_bad_rate: float = MAX_BAD_RATE,
    confidence: float = CONFIDENCE,
) -> DataFrame:
    """Add ``host``, ``path`` and ``verdict`` to ``pages``, which must have ``page_id`` and ``url``.

    The longest matching rule sets the verdict and is named in ``rule``; ties go to the first in
    ``rules``. If none matches, the verdict comes from host reputation, learned from the (``url``,
    ``is_bad``) rows in ``labels``. ``bad_rate`` is the host's expected fraction of bad pages, and a
    page is blocked if the lower bound ``bad_rate_low`` exceeds ``max_bad_rate``. Blocking by
    reputation therefore requires evidence from the host itself or from its domain.

    A URL that is null or lacks ``://`` has an empty host and path, and is blocked. Label rows with
    no host or label are ignored, and duplicates are each counted. Every page gets one output row.
    Empty input returns no rows, and existing output columns are overwritten.
    """
    parsed = wrap_docs(pages, host=extract_host("url"), path=extract_path("url"))
    parsed = with_salt(
        parsed.withColumn("site", _normalize_host(F.col("host"))),
        "doc.page_id",
        "doc.url",
    )
    site_labels = labels.select(
        _normalize_host(extract_host("url")).alias("site"), "is_bad"
    )
    reputation = compute_host_reputation(
        per_key(parsed, ["site"]), site_labels, confidence
    )

    matched_rule = F.lit(None).cast("struct<name: string, verdict: string>")
    for rule in reversed(sorted(rules, key=lambda rule: -len(rule.name))):
        rule_struct = F.struct(
            F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias("verdict")
        )
        matched_rule = F.when(
            rule.fits(F.col("host"), F.col("path")), rule_struct
        ).otherwise(matched_rule)
    is_bad_host = (F.col("site") == "") | (F.col("bad_rate_low") > max_bad_rate)
    return unwrap_docs(
        salted_join(parsed, reputation, ["site"]).withColumn("rule", matched_rule),
        host=F.col("host"),
        path=F.col("path"),
        rule=F.col("rule.name"),
        verdict=F.coalesce("rule.verdict", F.when(is_bad_host, BLOCK).otherwise(ALLOW)),
        bad_rate=F.col("bad_rate"),
        bad_rate_low=F.col("bad_rate_low"),
    )


def label_pages_by_content(
    pages: DataFrame, spam_words: Sequence[str] = SPAM_WORDS
) -> DataFrame:
    """Generate heuristic (``url``, ``is_bad``) labels for crawled pages without manual labels.

    A page is bad if the visible text of its ``html`` contains any of ``spam_words`` or has a high
    ratio of symbols such as ``#`` and ``|``. The label is null if ``html`` is null.
    """
    spam_pattern = (
        r"(?i)\b(" + ("|".join(map(re.escape, spam_words)) or "(?!)") + r")\b"
    )

    def is_bad(text: Column) -> Column:
        is_junk = F.regexp_count(
            text, F.lit(_JUNK_CHAR_PATTERN)
        ) > _MAX_JUNK_RATIO * F.length(text)
        return is_junk | text.rlike(spam_pattern)

    return pages.select(
        "url",
        bind(F.regexp_replace("html", _MARKUP_PATTERN, " "), is_bad).alias("is_bad"),
    )


def _normalize_host(host: Column) -> Column:
    """Strip the user info, port and trailing dot, since they do not identify a different site."""
    return F.regexp_replace(F.substring_index(host, "@", -1), r"\.?(:\d*)?\z", "")
