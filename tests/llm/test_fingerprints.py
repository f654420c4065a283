"""Test that weighted fingerprint collision rates match the generalised Jaccard similarity."""

import random
from collections import Counter
from statistics import mean

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from barflow.llm.fingerprints import (
    NUM_SAMPLES,
    fingerprint_similarity,
    compute_text_fingerprints,
    compute_weighted_fingerprints,
)
from tests.llm.corpus import (
    frame,
    make_edge_case_documents,
    make_sentence,
    with_clashing_columns,
)


def jaccard(left, right):
    return (Counter(left) & Counter(right)).total() / (
        Counter(left) | Counter(right)
    ).total()


def signature_similarity(left, right):
    return mean(left[i : i + 4] == right[i : i + 4] for i in range(0, len(left), 4))


def test_collision_rate_matches_generalised_jaccard_similarity(spark):
    cases = [
        ({"a": 1.0}, {"a": 2.0}),
        ({"a": 1.0, "b": 9.0}, {"a": 9.0, "b": 1.0}),
        ({"a": 0.02, "b": 0.5}, {"a": 0.3, "b": 0.4, "c": 0.1}),
        ({"a": 500.0, "b": 1.0, "c": -1.0}, {"a": 450.0, "c": 0.0}),
        ({"a": 3.0}, {"b": 3.0}),
    ]
    trials = range(500)
    rows = [
        (case, trial, side, f"{term}{trial}", weight)
        for case, pair in enumerate(cases)
        for trial in trials
        for side, weights in enumerate(pair)
        for term, weight in weights.items()
    ]
    terms = spark.createDataFrame(
        rows, "pair int, trial int, side int, term string, weight double"
    )

    result = compute_weighted_fingerprints(
        terms, ["pair", "trial", "side"], samples=16
    ).collect()

    fingerprints = {row[:3]: row.fingerprint for row in result}
    for case, pair in enumerate(cases):
        collision_rate = mean(
            signature_similarity(
                fingerprints[case, trial, 0], fingerprints[case, trial, 1]
            )
            for trial in trials
        )
        assert collision_rate == pytest.approx(jaccard(*pair), abs=0.02)


def test_text_fingerprints_are_weighted_by_term_frequency(spark):
    words = make_sentence("text", 400).split()
    shuffled = random.Random(0).sample(words, len(words))
    variants = [
        shuffled,
        words * 2,
        words[:200] + make_sentence("new", 200, "ii").split(),
        ["none"],
    ]
    rows = [
        *enumerate(map(" ".join, [words, *variants])),
        (0, " ".join(words)),
        *make_edge_case_documents(),
    ]

    fingerprints = dict(
        compute_text_fingerprints(with_clashing_columns(frame(spark, rows))).collect()
    )

    assert fingerprints.keys() == {doc_id for doc_id, _ in rows}
    assert {len(fingerprint) for fingerprint in fingerprints.values()} == {
        4 * NUM_SAMPLES
    }
    assert fingerprints[0] == fingerprints[1]
    assert (
        fingerprints[9000]
        == fingerprints[9001]
        == fingerprints[9002]
        != fingerprints[9003]
    )
    for doc_id, variant in enumerate(variants, 1):
        assert signature_similarity(
            fingerprints[0], fingerprints[doc_id]
        ) == pytest.approx(jaccard(words, variant), abs=0.2)


def test_candidate_pruning_does_not_change_fingerprints(spark):
    terms = spark.range(4000).selectExpr(
        "id % 20 AS doc", "id AS term", "99 / (1 + id) AS weight"
    )
    terms = terms.withColumn("sum", F.sum("weight").over(Window.partitionBy("doc")))

    with_pruning = compute_weighted_fingerprints(
        terms, ["doc"], total_weight=F.col("sum")
    )

    assert dict(with_pruning.collect()) == dict(
        compute_weighted_fingerprints(terms, ["doc"]).collect()
    )


def test_similarity_is_fraction_of_matching_samples(spark):
    reference = F.lit("0000111122223333")
    candidates = ["0000111122223333", "0000111f2222f333", "1111222233330000", None]

    similarities = spark.range(1).select(
        [
            fingerprint_similarity(reference, F.lit(candidate).cast("string"))
            for candidate in candidates
        ]
    )

    assert tuple(similarities.first()) == (1.0, 0.5, 0.0, None)


def test_empty_input_returns_no_fingerprints(spark):
    assert compute_text_fingerprints(frame(spark, []), samples=2).collect() == []
