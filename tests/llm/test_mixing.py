"""Tests for mixing sources to their target sizes with systematic sampling."""

import math
import random
from collections import Counter

import pytest

from barflow.llm.mixing import MixConfig, assign_cyclic_weights, mix_sources, plan_mix
from tests.llm.corpus import (
    collect_dicts,
    frame,
    has_clashing_columns,
    make_edge_case_documents,
    with_clashing_columns,
)

COLUMN_NAMES = "doc_id text source"


def make_weights_df(spark, weights):
    return spark.createDataFrame(list(weights.items()), "source string, weight int")


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(0)
    sources = rng.choices(["hot", "b", "c", None], [10, 3, 2, 1], k=800)
    rows = [(i, "w " * rng.randint(0, 300), source) for i, source in enumerate(sources)]
    rows += [(*row, "odd") for row in make_edge_case_documents()] + [
        (5000, "the same row", "b")
    ] * 5
    return with_clashing_columns(frame(spark, rows, COLUMN_NAMES))


@pytest.fixture(scope="module")
def weights(spark):
    return make_weights_df(spark, {"hot": 1, "b": 2, "c": 1, "odd": 1, None: 3})


@pytest.fixture(scope="module")
def plan(docs, weights):
    return collect_dicts(plan_mix(docs, weights))


def test_cyclic_weights_follow_code_point_order_with_nulls_last(spark):
    sources = ["B", "a", "s10", "s2", "é", None]
    docs = frame(spark, [(0, "", source) for source in sources * 2], COLUMN_NAMES)

    assert dict(assign_cyclic_weights(docs).collect()) == dict(
        zip(sources, [1, 2, 3, 1, 2, 3])
    )


def test_redistributes_excess_budget_from_capped_sources(spark):
    sizes = {"a": 10, "b": 100, "c": 790, "empty": 0, "unweighted": 100}
    docs = frame(
        spark,
        [(0, "w " * size, source) for source, size in sizes.items()],
        COLUMN_NAMES,
    )

    plan = plan_mix(
        docs, make_weights_df(spark, {"a": 3, "b": 1, "c": 1, "empty": 5})
    ).collect()

    targets = {"a": 30, "b": 300, "c": 670, "empty": 0, "unweighted": 0}
    assert {row.source: row.target for row in plan} == pytest.approx(targets)
    assert {row.source: row.source_size for row in plan} == sizes
    assert sorted(row.copies for row in plan if row.source != "c") == [0, 0, 3, 3]


def test_copy_counts_round_sampling_rate_and_approximate_source_targets(docs, plan):
    assert len(plan) == docs.count()
    for source in {row["source"] for row in plan}:
        source_rows = [row for row in plan if row["source"] == source and row["size"]]
        rate = source_rows[0]["target"] / source_rows[0]["source_size"]
        sampled_size = sum(row["size"] * row["copies"] for row in source_rows)
        assert {row["copies"] for row in source_rows} <= {
            math.floor(rate),
            math.ceil(rate),
        } - {4}
        assert (
            abs(sum(row["copies"] for row in source_rows) - rate * len(source_rows)) < 1
        )
        assert abs(sampled_size - source_rows[0]["target"]) <= max(
            row["size"] for row in source_rows
        )
    assert {row["copies"] for row in plan if not row["size"]} == {0}


def test_mix_matches_plan_regardless_of_partitioning(set_conf, docs, weights, plan):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", False)
    set_conf("spark.sql.shuffle.partitions", 7)

    mixed = collect_dicts(mix_sources(docs, weights))

    planned_counts = Counter(
        row["doc_id"] for row in plan for _ in range(row["copies"])
    )
    assert Counter(row["doc_id"] for row in mixed) == planned_counts
    assert all(map(has_clashing_columns, mixed))


def test_different_seed_samples_different_documents(docs, weights, plan):
    reseeded_plan = collect_dicts(plan_mix(docs, weights, MixConfig(seed=1)))

    assert sorted(reseeded_plan, key=str) != sorted(plan, key=str)
