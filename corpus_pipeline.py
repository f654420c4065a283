"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the SparkSession, the previous stage's output and the data directory. All stages
but the last preserve their input columns, including extra columns of any name. Every stage
processes the full text of each document and returns no rows for empty input.

Usage: python corpus_pipeline.py DATA_FOLDER NEW_OUTPUT_FOLDER
"""

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow.llm.language import filter_by_language_score, train_language_model
from barflow.llm.lines import dedupe_lines
from barflow.llm.mixing import assign_cyclic_weights, mix_sources
from barflow.llm.packing import pack_documents
from barflow.llm.rows import stored, unwrap_docs, wrap_docs
from barflow.llm.simhash import drop_near_duplicates
from barflow.llm.tables import read_documents
from barflow.llm.text import WORD_PATTERN
from barflow.session import build_session


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents written mainly in one of the languages learned from the ``lang`` labels.

    Texts that are null, empty or have no letters are dropped. A null ``lang`` does not exclude a
    document, but if all labels are null, no language is learned and the result is empty.
    Duplicate rows are kept or dropped together.
    """
    return filter_by_language_score(docs, train_language_model(docs))


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate line sequences, keeping the first occurrence, and update ``n_chars``.

    A document is dropped if this removes all of its words. All others are kept, including null and
    empty texts and duplicate rows.
    """
    wrapped = wrap_docs(docs, doc_id=F.col("doc_id"), text=F.col("text"))
    # The text is already a top-level column, so clear the nested copy to avoid shuffling it twice.
    deduped = dedupe_lines(
        wrapped.withColumn("doc", F.col("doc").withField("text", F.lit("")))
    )
    is_unchanged = F.col("removed_lines") == 0
    text = F.col("text")
    n_chars = F.when(is_unchanged, F.col("doc.n_chars")).otherwise(F.length(text))
    return unwrap_docs(
        deduped.filter(is_unchanged | text.rlike(WORD_PATTERN)),
        text=text,
        n_chars=n_chars,
    )


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the lowest ID in each cluster of near duplicates.

    Null and empty texts form a single cluster. Duplicate rows are also clustered together.
    """
    return drop_near_duplicates(docs, shingle_words=4, radius=4)


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample rows to source weights that cycle through 1, 2 and 3, with the null source last.

    Upsampled rows keep their ``doc_id``. Null and empty texts contribute no words and are dropped.
    """
    return mix_sources(docs, assign_cyclic_weights(docs))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, including duplicates, into sequences that keep related documents adjacent.

    A null or empty text yields only the end-of-document token. The result has one row per document
    chunk, with its position and token IDs.
    """
    return pack_documents(docs).withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("language_id", language_id),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("source_mix", source_mix),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result to shared storage."""
    df = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        df = stored(stage(spark, df, sf_dir), name)
    return df


if __name__ == "__main__":
    if len(sys.argv) != 3:
        sys.exit(__doc__)
    run(build_session("corpus pipeline"), sys.argv[1]).write.parquet(sys.argv[2])
