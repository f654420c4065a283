"""Tests for each stage of the corpus pipeline."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from barflow.llm.rows import stored
from barflow.llm.tables import DOCUMENTS_DDL
from tests.llm.corpus import (
    collect_dicts,
    frame,
    has_clashing_columns,
    make_edge_case_documents,
    make_paragraphs,
    make_sentence,
    with_clashing_columns,
)

FOOTER = make_sentence("footer", 12)
EXACT_COPY = 100
SHOUTED_COPY = 101
WITH_FOOTER = 102


@pytest.fixture(scope="module")
def after(spark) -> dict[str, list[dict]]:
    """Return the output rows of each stage, keyed by stage name."""
    rows = [
        (i, make_paragraphs(i, 3, lang), lang, lang)
        for i, lang in enumerate(["aa", "ii"] * 20)
    ]
    rows += [
        (50, f"{make_paragraphs(50, 2)}\n{FOOTER}", "aa", "aa"),
        (EXACT_COPY, rows[0][1], "aa", "aa"),
        (SHOUTED_COPY, rows[0][1].upper(), "aa", "aa"),
        (WITH_FOOTER, f"{make_paragraphs(102, 2)}\n{FOOTER}", "aa", "aa"),
        *[(*row, None, None) for row in make_edge_case_documents()],
    ]
    docs = frame(spark, rows, "doc_id text lang source")
    docs = with_clashing_columns(
        docs.withColumn("n_chars", F.length("text").cast("long"))
    )
    results = {"nothing": collect_dicts(docs)}
    for name, stage in corpus_pipeline.STAGES:
        input_docs = docs
        docs = stored(stage(spark, docs, ""), name)
        assert name == "packing" or docs.dtypes == input_docs.dtypes
        results[name] = collect_dicts(docs)
    return results


def ids(rows: list[dict]) -> Counter:
    return Counter(row["doc_id"] for row in rows)


def test_language_id_drops_unidentified_documents(after):
    dropped = ids(after["nothing"]) - ids(after["language_id"])

    assert {9000, 9001, 9002, 9004, 9005} <= dropped.keys() <= set(range(9000, 9006))


def test_line_dedup_removes_duplicate_lines_and_fully_duplicated_documents(after):
    texts = {row["doc_id"]: row["text"] for row in after["line_dedup"]}

    assert ids(after["language_id"]) - ids(after["line_dedup"]) == {EXACT_COPY: 1}
    assert texts[50].endswith(FOOTER) and texts[WITH_FOOTER] == make_paragraphs(102, 2)
    assert all(row["n_chars"] == len(row["text"]) for row in after["line_dedup"])


def test_near_dedup_keeps_one_document_per_group(after):
    assert ids(after["line_dedup"]) - ids(after["near_dedup"]) == {
        SHOUTED_COPY: 1,
        9020: 1,
    }


def test_source_mix_upsamples_small_sources_at_most_three_times(after):
    copies = ids(after["source_mix"])

    assert {copies[doc_id] for doc_id in range(40)} == {3} == {max(copies.values())}
    assert all(map(has_clashing_columns, after["source_mix"]))


def test_packing_includes_every_document_copy(after):
    first_segments = [segment for segment in after["packing"] if segment["start"] == 0]

    assert ids(first_segments) == ids(after["source_mix"])
    assert sum(segment["length"] for segment in after["packing"]) == sum(
        segment["doc_tokens"] for segment in first_segments
    )


def test_line_dedup_keeps_null_and_empty_texts(spark):
    rows = [(1, None, None, None, None), (2, "", "aa", "aa", 0)]

    deduped_df = corpus_pipeline.line_dedup(
        spark, spark.createDataFrame(rows, DOCUMENTS_DDL), ""
    )

    assert sorted(deduped_df.collect()) == rows


def test_line_dedup_removes_short_duplicate_footer(spark):
    rows = [(1, "one\nImprint", "aa", "aa", 11), (2, "two\nImprint", "aa", "aa", 11)]

    deduped_df = corpus_pipeline.line_dedup(
        spark, spark.createDataFrame(rows, DOCUMENTS_DDL), ""
    )

    assert sorted(deduped_df.collect()) == [rows[0], (2, "two", "aa", "aa", 3)]


def test_empty_corpus_passes_through_all_stages(spark, tmp_path):
    spark.createDataFrame([], DOCUMENTS_DDL).write.parquet(
        f"{tmp_path}/documents.parquet"
    )

    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
