"""Tests for the suffix array and line deduplication against brute-force references."""

import random
from collections import Counter
from itertools import pairwise
from os.path import commonprefix

import pytest

from barflow.llm.lines import dedupe_lines
from barflow.llm.suffix_array import build_suffix_array
from tests.llm.corpus import (
    collect_dicts,
    frame,
    has_clashing_columns,
    make_edge_case_documents,
    make_paragraphs,
    with_clashing_columns,
)


@pytest.fixture
def many_blocks(set_conf):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", False)
    set_conf("spark.sql.shuffle.partitions", 5)


def reference_line_removals(texts, min_chars, or_a_word=False):
    seen, removals = set(), []
    for lines in (text.split("\n") for text in texts):
        removals.append(set())
        for start in range(len(lines)):
            for end in range(start + 1, len(lines) + 1):
                run = "\n".join(lines[start:end])
                if (
                    len(run) + 1 >= min_chars or (or_a_word and run.strip())
                ) and run in seen:
                    removals[-1].update(range(start, end))
                seen.add(run)
    return removals


def test_suffix_array_matches_naive_sort(spark, many_blocks):
    rng = random.Random(0)
    sequences = [
        rng.choices([-5, 3, 3, 3, 8], k=length) for length in (1, 2, 3, 4, 9, 16, 30)
    ]
    sequences += [[3] * 31, sequences[-1], sequences[-1][:23] + [9]]
    positions = [
        (seq_id, offset)
        for seq_id, seq in enumerate(sequences)
        for offset in range(len(seq))
    ]
    suffixes = {
        100 * seq_id + offset: tuple(sequences[seq_id][offset:])
        for seq_id, offset in positions
    }
    rows = [
        (address // 100, address, suffix[0]) for address, suffix in suffixes.items()
    ]
    symbols_df = spark.createDataFrame(rows, "sequence long, address long, symbol long")

    entries = (
        build_suffix_array(symbols_df, head=2).entries.orderBy("position").collect()
    )

    expected = sorted(Counter(suffixes.values()).items())
    assert [(suffixes[row.address], row.copies) for row in entries] == expected
    adjacent_pairs = pairwise([(), *(suffix for suffix, _ in expected)])
    assert [row.lcp for row in entries] == [
        len(commonprefix(pair)) for pair in adjacent_pairs
    ]


def test_removed_lines_match_brute_force(spark, many_blocks):
    rng = random.Random(1)
    pool = ["", "", "a", "é😀", "ccc", "a longer line", "another long line"]
    texts = [
        "\n".join(
            rng.choices([*pool, f"only here {i}", f"{i}"], k=rng.choice([1, 3, 8, 25]))
        )
        for i in range(80)
    ]

    result = collect_dicts(dedupe_lines(frame(spark, enumerate(texts)), min_chars=12))

    removals = reference_line_removals(texts, 12)
    assert len(result) == len(texts) and sum(map(bool, removals)) > 30
    for row in result:
        lines, removed = texts[row["doc_id"]].split("\n"), removals[row["doc_id"]]
        runs = [range(run["start"], run["end"]) for run in row["removed_runs"]]
        assert [i for run in runs for i in run] == sorted(removed)
        assert all(prev.stop < curr.start for prev, curr in pairwise(runs))
        assert row["removed_lines"] == len(removed)
        assert row["text"] == "\n".join(
            line for i, line in enumerate(lines) if i not in removed
        )


def test_removes_all_non_blank_duplicate_runs_by_default(spark, many_blocks):
    rng = random.Random(2)
    pool = ["", "", " \t", "a", "é😀", "Home", "All rights reserved."]
    texts = [
        "one\n\nuno\nHome",
        "two\n\ndos\nHome",
        "x" + "\n" * 41 + "y",
        "v" + "\n" * 41 + "w",
    ]
    texts += [
        "\n".join(
            rng.choice([*pool, *[f"{i} {line}"] * 4]) for line in range(1 + i % 12)
        )
        for i in range(60)
    ]

    result = dict(
        dedupe_lines(frame(spark, enumerate(texts))).select("doc_id", "text").collect()
    )

    assert [result[i] for i in range(4)] == [texts[0], "two\n\ndos", texts[2], "v\nw"]
    for doc_id, removed in enumerate(
        reference_line_removals(texts, 40, or_a_word=True)
    ):
        lines = texts[doc_id].split("\n")
        assert result[doc_id] == "\n".join(
            line for i, line in enumerate(lines) if i not in removed
        )


def test_reports_longest_repeat_and_handles_edge_case_documents(spark):
    run = make_paragraphs("run", 21)
    texts = [f"{run}\nend", f"start\n{run}\nother", run]
    rows = [
        (1, texts[0]),
        (1, texts[0]),
        (2, texts[1]),
        (None, texts[2]),
        *make_edge_case_documents(),
    ]

    result = collect_dicts(dedupe_lines(with_clashing_columns(frame(spark, rows))))

    expected = [
        (1, texts[0], 21),
        (1, texts[0], 21),
        (2, "start\nother", 21),
        (None, "", 21),
    ]
    expected += [(*row, 0) for row in make_edge_case_documents()]
    actual = [(row["doc_id"], row["text"], row["longest_repeat"]) for row in result]
    assert sorted(actual, key=str) == sorted(expected, key=str)
    assert all(map(has_clashing_columns, result))
