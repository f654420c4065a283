"""Tests for secret scanning. All credentials in this file are fake."""

import random
import re
import string

import pytest

from barflow.llm.secret_samples import generate_labelled_tokens
from barflow.llm.secrets import ASSIGNMENT_PATTERN, scan_secrets, train_randomness_model
from tests.llm.corpus import (
    collect_dicts,
    frame,
    has_clashing_columns,
    make_edge_case_documents,
    make_sentence,
    with_clashing_columns,
)

IDENTIFIERS = """
    AbstractSingletonProxyFactoryBean getElementsByTagName MAXIMUM_RETRY_ATTEMPTS
    internationalization background-color-primary src/main/resources/templates
    calculate_monthly_interest NullPointerException 2024/03/15/weekly-report
    -------------------- xxxxxxxxxxxxxxxxxxxx Donaudampfschifffahrtsgesellschaft
""".split()


@pytest.fixture(scope="module")
def model(spark):
    docs = frame(
        spark,
        [
            *((i, make_sentence(i, 30)) for i in range(1500)),
            *make_edge_case_documents(),
        ],
    )
    return train_randomness_model(generate_labelled_tokens(with_clashing_columns(docs)))


def reference_secret_matches(text):
    rules = [(ASSIGNMENT_PATTERN, 2, 8), ("AKIA[A-Z0-9]+", 0, 16), ("[0-9a-f]+", 0, 32)]
    matches = [
        (match.start(), rule_index, match.end())
        for rule_index, (pattern, group, min_length) in enumerate(rules)
        for match in re.finditer(pattern, text, re.ASCII)
        if len(match[group]) >= min_length
    ]
    return [
        (("assign", "access", "hex")[rule_index], start, end)
        for start, rule_index, end in sorted(matches)
    ]


def test_pattern_findings_match_reference_regex_search(spark, model):
    rng = random.Random(0)
    fragments = [
        "Token",
        "api_key",
        "secret",
        "=",
        ": '",
        " ",
        "😀",
        "AKIA",
        "ABCD12",
        "0123abcd" * 2,
    ]
    texts = ["".join(rng.choices(fragments, k=30)) for _ in range(200)]
    texts += ["token=secret = abcdefghij", "toKen=abcdefghij", ("f" * 32 + " ") * 5000]
    rows = [*enumerate(texts), *make_edge_case_documents()]

    result = collect_dicts(
        scan_secrets(with_clashing_columns(frame(spark, rows)), model)
    )

    assert len(result) == len(rows) and all(map(has_clashing_columns, result))
    assert {finding["kind"] for row in result for finding in row["secrets"]} >= {
        "assign",
        "access",
        "hex",
    }
    for row in result:
        pattern_findings = [
            tuple(finding.values())
            for finding in row["secrets"]
            if finding["kind"] != "random"
        ]
        assert pattern_findings == reference_secret_matches(row["text"] or "")


def test_model_distinguishes_unseen_keys_from_unseen_identifiers(spark, model):
    rng = random.Random(1)
    alphabets = [string.ascii_letters, string.ascii_uppercase, string.ascii_lowercase]
    keys = [
        "".join(rng.choices(alphabet + string.digits, k=28))
        for alphabet in alphabets * 100
    ]
    tokens = [*IDENTIFIERS, make_sentence("long", 6).replace(" ", "").strip("."), *keys]

    result = scan_secrets(
        frame(spark, [(0, f"é {token} x") for token in tokens]), model
    ).collect()

    flagged = {
        row.text[finding.start : finding.end]
        for row in result
        for finding in row.secrets
    }
    assert flagged <= set(keys)
    assert len(flagged) >= 0.97 * len(keys)


def test_training_labels_determine_which_tokens_are_flagged(spark):
    positive = "abcdefghijklmnopqrst"
    negative = "tsrqponmlkjihgfedcba"
    rows = [(positive, True), (negative, False)] * 50 + [
        (None, True),
        (negative, None),
        ("é é", True),
    ]
    samples_df = spark.createDataFrame(rows, "token string, is_random boolean")
    docs = frame(spark, [(0, f"{positive} {negative}")])

    for training_df, expected in (
        (samples_df, [("random", 0, 20)]),
        (samples_df.limit(0), []),
    ):
        assert (
            scan_secrets(docs, train_randomness_model(training_df)).first().secrets
            == expected
        )
