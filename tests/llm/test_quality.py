"""Tests for line cleaning on handcrafted cases and text statistics against brute force."""

import random
import re
from collections import Counter

import pytest

from barflow.llm.quality import clean_lines, with_text_statistics
from tests.llm.corpus import (
    collect_dicts,
    frame,
    has_clashing_columns,
    make_edge_case_documents,
    make_paragraphs,
    with_clashing_columns,
)

MENU = "Home | About us | Contact | Shop."
NOTICE = "All Rights Reserved."
SPAM_TEXT = "BUY!! NOW!! ###"


def reference_statistics(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(ngrams)
    covered = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(8)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(char in "#*$%&|<>" for char in text),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(covered),
    }


def test_statistics_match_brute_force(spark):
    rng = random.Random(0)
    fragments = ["a ", "a ", "a ", "b ", "#\n", "\n", "😀<\r", "ab\x0b"]
    texts = ["".join(rng.choices(fragments[: 2 + i % 7], k=i)) for i in range(150)]
    rows = [*enumerate(texts), (500, "again " * 30_000), *make_edge_case_documents()]

    result = collect_dicts(
        with_text_statistics(with_clashing_columns(frame(spark, rows)))
    )

    assert len(result) == len(rows) and all(map(has_clashing_columns, result))
    for row in result:
        assert reference_statistics(row["text"] or "").items() <= row.items()


def test_removes_low_quality_lines_and_rejects_documents_over_loss_threshold(spark):
    body = make_paragraphs("body", 5)
    texts = [
        "\n".join([MENU, body, "", "no full stop", SPAM_TEXT, NOTICE]),
        f"Hello.\n{MENU}",
    ]

    result = sorted(clean_lines(frame(spark, enumerate(texts))).collect())

    assert [row.text for row in result] == [body + "\n", "Hello."]
    assert [row[2:5] for row in result] == [(1, 1, 2), (1, 0, 0)]
    assert [row.kept for row in result] == [True, False]
    assert result[1].lost_share == pytest.approx(1 - 6 / len(texts[1]))


def test_clean_text_is_unchanged(spark):
    texts = [
        'She said: "Is it true? Yes!"',
        "The choice is a | b | c, whichever of them suits the reader best, on any day of the week.",
        make_paragraphs("long", 4).replace("\n", " ")
        + " Their terms of use were never read.",
        "今日は晴れです。明日は雨",
    ]

    result = sorted(clean_lines(frame(spark, enumerate(texts))).collect())

    assert [(row.text, row.kept) for row in result] == [(text, True) for text in texts]


def test_handles_edge_case_documents(spark):
    result = collect_dicts(
        clean_lines(with_clashing_columns(frame(spark, make_edge_case_documents())))
    )

    assert len(result) == len(make_edge_case_documents()) and all(
        map(has_clashing_columns, result)
    )
    results_by_id = {
        row["doc_id"]: (row["text"], row["lost_share"], row["kept"]) for row in result
    }
    assert [results_by_id[doc_id] for doc_id in (9000, 9001)] == [
        (None, 0, False),
        ("", 0, False),
    ]
    assert all(
        results_by_id[doc_id][1:] == (0, True) for doc_id in (9006, 9020, 9021, None)
    )
