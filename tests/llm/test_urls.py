"""Tests for URL rules and host reputation. All URLs are fictitious."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from barflow.llm.queries import URL_RULES
from barflow.llm.reputation import beta_lower_bound
from barflow.llm.urls import label_pages_by_content, classify_urls
from tests.llm.corpus import (
    collect_dicts,
    frame,
    has_clashing_columns,
    with_clashing_columns,
)


def make_outcomes_df(spark, **counts):
    rows = [
        (f"https://{host.replace('_', '.')}/{page}", page < num_bad)
        for host, (num_bad, num_pages) in counts.items()
        for page in range(num_pages)
    ]
    return frame(spark, [*rows, (None, True), ("https://a.test/", None)], "url is_bad")


def test_applies_longest_matching_rule_and_handles_edge_case_urls(spark):
    long_path = "/" + "x" * 100_000
    expected = [
        (
            "https://A.Example.ORG/es/1?x",
            "a.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        (
            "http://example.org/en/12#/",
            "example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        ("http://myexample.org/es/", "myexample.org", "/es/", "org/", "allow"),
        ("http://example.org?/es/", "example.org", "", None, "allow"),
        ("x://É.com/de/a://b", "É.com", "/de/a://b", "com/de/", "block"),
        ("http://a.com/DE/", "a.com", "/DE/", None, "allow"),
        ("http://a.com/DE/", "a.com", "/DE/", None, "allow"),
        ("http://a.com:80" + long_path, "a.com:80", long_path, None, "allow"),
        ("example.org/es/", "", "", None, "block"),
        ("", "", "", None, "block"),
        (None, "", "", None, "block"),
    ]
    pages = with_clashing_columns(
        frame(spark, [(None, row[0]) for row in expected], "page_id url")
    )

    result = collect_dicts(classify_urls(pages, make_outcomes_df(spark), URL_RULES))

    columns = ["url", "host", "path", "rule", "verdict"]
    actual = [tuple(row[column] for column in columns) for row in result]
    assert sorted(actual, key=str) == sorted(expected, key=str)
    assert all(has_clashing_columns(row) and row["bad_rate"] == 0.5 for row in result)


def test_host_inherits_domain_prior_until_it_has_enough_observations(spark):
    counts = {f"h{i}_fine_co_uk": (i % 3, 30) for i in range(12)}
    counts |= {f"h{i}_junk_co_uk": (28 + i % 3, 30) for i in range(4)}
    counts |= {
        "once_fine_co_uk": (1, 1),
        "turned_fine_co_uk": (20, 22),
        "other_test": (1, 50),
    }
    hosts = ["new.fine.co.uk", "once.fine.co.uk", "new.co.uk", "new.junk.co.uk"]
    hosts += ["h1.junk.co.uk", "me@turned.fine.co.uk.:8080"]
    pages = frame(spark, enumerate(f"http://{host}/" for host in hosts), "page_id url")

    result = sorted(classify_urls(pages, make_outcomes_df(spark, **counts)).collect())

    (
        unseen_good,
        one_bad_page,
        unseen_domain,
        unseen_bad,
        known_bad,
        bad_in_good_domain,
    ) = result
    assert unseen_good.bad_rate < one_bad_page.bad_rate < 0.5
    assert unseen_good.bad_rate < unseen_domain.bad_rate < 0.5 < unseen_bad.bad_rate
    assert [row.verdict for row in (unseen_good, one_bad_page, unseen_domain)] == [
        "allow"
    ] * 3
    assert [row.verdict for row in (known_bad, bad_in_good_domain)] == ["block"] * 2
    assert all(0 <= row.bad_rate_low < row.bad_rate for row in result)


def test_blocks_unseen_hosts_of_uniformly_bad_domain(spark):
    counts = {f"h{i}_fine_test": (2, 20) for i in range(5)}
    counts |= {f"h{i}_junk_test": (18, 20) for i in range(5)}
    pages = frame(
        spark, enumerate(["x://new.fine.test", "x://new.junk.test"]), "page_id url"
    )

    result = sorted(classify_urls(pages, make_outcomes_df(spark, **counts)).collect())

    assert [row.verdict for row in result] == ["allow", "block"]


def test_lower_bound_approximates_beta_quantile(spark):
    shapes = [
        (a, b) for a in (0.01, 0.5, 1.0, 3.0, 40.0, 1e6) for b in (1.0, 2.5, 60.0, 1e7)
    ]
    df = spark.createDataFrame(shapes, "a double, b double")

    result = df.withColumn(
        "low", beta_lower_bound(F.col("a"), F.col("b"), 0.95)
    ).collect()

    rng = np.random.default_rng(0)
    for a, b, lower_bound in result:
        assert lower_bound == pytest.approx(
            np.quantile(rng.beta(a, b, 200_000), 0.05), abs=0.01
        )


def test_labels_pages_by_visible_text(spark):
    labels = {
        "<p>A quiet page &amp; no more.</p><script>casino(!1 && !0 || '###')</script>": False,
        "<p>Visit our <b>Casino</b></p>": True,
        "<p>win### big$$$</p>": True,
        "": False,
        None: None,
    }
    pages = frame(spark, [(html, html) for html in labels], "url html")

    assert dict(label_pages_by_content(pages).collect()) == labels
