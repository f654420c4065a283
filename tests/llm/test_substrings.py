"""Tests for content-defined chunking and substring deduplication."""

import numpy as np
import pytest

from barflow.llm.chunking import (
    GEAR_TABLE,
    compute_chunk_digests,
    find_chunk_ends,
    compute_gear_hashes,
)
from barflow.llm.substrings import CHUNK_RADIUS, dedupe_substrings
from tests.llm.corpus import (
    collect_dicts,
    frame,
    has_clashing_columns,
    make_edge_case_documents,
    make_sentence,
    with_clashing_columns,
)

DATA = make_sentence("chunks", 500).encode()


def test_chunk_boundaries_match_bytewise_reference_hash():
    hashes = [0]
    for byte in DATA:
        hashes.append((2 * hashes[-1] + int(GEAR_TABLE[byte])) % 2**32)
    starts = range(1, len(DATA) - 49)

    boundaries = {
        min(range(start, start + 50), key=hashes.__getitem__) for start in starts
    }

    assert compute_gear_hashes(DATA).tolist() == hashes[1:]
    assert find_chunk_ends(DATA, 50).tolist() == [*sorted(boundaries), len(DATA)]


def test_insertion_changes_only_nearby_chunks():
    before = compute_chunk_digests(DATA, CHUNK_RADIUS)[2]

    after = compute_chunk_digests(DATA[:500] + b"inserted" + DATA[500:], CHUNK_RADIUS)[
        2
    ]

    assert len(before) > 60 and len(np.setdiff1d(before, after)) <= 5


def test_short_repeating_pattern_does_not_produce_tiny_chunks():
    assert len(find_chunk_ends(b"ab" * 50_000, CHUNK_RADIUS)) < 10


@pytest.mark.parametrize("rows_per_batch", [2, 10_000])
def test_removes_only_later_occurrences_of_duplicate_passages(
    spark, set_conf, rows_per_batch
):
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", rows_per_batch)
    passages = [
        make_sentence(("passage", i), 52, ["aa", "cy"][i % 2]) for i in range(20)
    ]
    passages.append("".join(map(chr, range(0x4E00, 0x4E00 + 150))))
    sentence = make_sentence("sentence", 12)
    texts = [
        " ".join(
            [
                make_sentence(i, 5 + i),
                passages[i % 21],
                make_sentence(-i, 40, "ii"),
                sentence,
                str(i),
            ]
        )
        for i in range(63)
    ]

    result = collect_dicts(dedupe_substrings(frame(spark, enumerate(texts))))

    for row in result:
        text = texts[row["doc_id"]]
        passage = passages[row["doc_id"] % 21]
        if row["doc_id"] < 21:
            assert (row["text"], row["removed_chars"], row["removed_spans"]) == (
                text,
                0,
                [],
            )
            continue
        ((start, end),) = [span.values() for span in row["removed_spans"]]
        assert (row["text"], row["removed_chars"]) == (
            text[:start] + text[end:],
            end - start,
        )
        assert text[start:end] in passage + " "
        assert len(text[start:end].encode()) >= len(passage.encode()) - 2 * (
            CHUNK_RADIUS + 18
        )


def test_removes_all_51_word_duplicates_including_short_repeating_patterns(spark):
    # Synthetic spam: each repeated word or phrase appears in two documents, in different contexts.
    patterns = [
        "go",
        "spam",
        "жизнь",
        "buy it now",
        *(make_sentence(i, i) for i in range(1, 12)),
    ]
    passages = [
        " ".join([pattern] * repeats) for repeats in (90, 70) for pattern in patterns
    ]
    passages += [make_sentence("plain", 80)] * 2
    texts = [
        f"{make_sentence(i, 9, 'ii')} {passage} {make_sentence(i, 9, 'cy')}"
        for i, passage in enumerate(passages)
    ]

    rows_by_id = {
        row["doc_id"]: row
        for row in collect_dicts(dedupe_substrings(frame(spark, enumerate(texts))))
    }

    seen = set()
    for doc_id, text in enumerate(texts):
        words, duplicate_indices = text.split(), set()
        for start in range(len(words) - 50):
            if (ngram := tuple(words[start : start + 51])) in seen:
                duplicate_indices.update(range(start, start + 51))
            seen.add(ngram)
        expected = " ".join(
            word for i, word in enumerate(words) if i not in duplicate_indices
        )
        actual = rows_by_id[doc_id]["text"]
        assert bool(rows_by_id[doc_id]["removed_spans"]) == bool(duplicate_indices)
        assert len(actual.encode()) <= len(expected.encode()) + 2 * (CHUNK_RADIUS + 18)
        assert actual.startswith(make_sentence(doc_id, 9, "ii")) and actual.endswith(
            make_sentence(doc_id, 9, "cy")
        )
        assert set(expected.split()) <= set(actual.split())


def test_handles_edge_case_documents(spark):
    text = make_sentence("whole", 60)
    passage = make_sentence("inside", 100)
    duplicates = [
        (1, text),
        (1, text),
        (2, text),
        (2, text),
        (None, text),
        (3, f"{passage} {passage}"),
    ]

    result = collect_dicts(
        dedupe_substrings(
            with_clashing_columns(frame(spark, duplicates + make_edge_case_documents()))
        )
    )

    assert all(map(has_clashing_columns, result))
    (deduped_text,) = [row["text"] for row in result if row["doc_id"] == 3]
    assert (
        deduped_text.startswith(passage)
        and len(deduped_text) < len(passage) + 2 * CHUNK_RADIUS
    )
    expected = [
        (1, text),
        (1, text),
        (2, ""),
        (2, ""),
        (None, ""),
        *make_edge_case_documents(),
    ]
    other_rows = [(row["doc_id"], row["text"]) for row in result if row["doc_id"] != 3]
    assert sorted(other_rows, key=str) == sorted(expected, key=str)
