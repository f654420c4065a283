"""Queries that run each operator with default settings on a full table in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow.llm.language import identify_languages, train_language_model
from barflow.llm.lines import dedupe_lines
from barflow.llm.mixing import assign_cyclic_weights, plan_mix
from barflow.llm.quality import clean_lines, with_text_statistics
from barflow.llm.secret_samples import generate_labelled_tokens
from barflow.llm.secrets import PATTERN_KINDS, scan_secrets, train_randomness_model
from barflow.llm.simhash import find_near_duplicate_groups
from barflow.llm.substrings import dedupe_substrings
from barflow.llm.tables import read_documents, read_pages
from barflow.llm.urls import (
    ALLOW,
    BLOCK,
    UrlRule,
    label_pages_by_content,
    classify_urls,
)

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
URL_RULES = (
    UrlRule(ALLOW, "org", "/"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the lowest id in its near-duplicate group."""
    groups_df = find_near_duplicate_groups(read_documents(spark, data_dir))
    return groups_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    docs = read_documents(spark, data_dir).withColumn("held_out", is_held_out)
    predictions_df = identify_languages(
        docs, train_language_model(docs.filter(~F.col("held_out")))
    )
    return predictions_df.select(
        "doc_id", "held_out", "lang_pred", "score", "lang_spans"
    )


def line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics, line removal metrics and quality filter result."""
    cleaned_df = clean_lines(with_text_statistics(read_documents(spark, data_dir)))
    n_words = F.col("n_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
    return cleaned_df.select(
        *[
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ],
        base_failed.alias("base_failed"),
        (F.col("kept") & ~base_failed).alias("kept"),
        *["navigation_lines", "boilerplate_lines", "punctuation_lines", "lost_share"],
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's detected secret spans, with counts and a digest of pattern matches."""
    docs = read_documents(spark, data_dir)
    scanned_df = scan_secrets(
        docs, train_randomness_model(generate_labelled_tokens(docs))
    )

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda finding: finding["kind"].isin(*kinds))

    def format_spans(findings: Column) -> Column:
        spans = F.transform(
            findings, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])
        )
        return F.array_join(spans, ",")

    return scanned_df.select(
        "doc_id",
        *[
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ],
        F.sha2(format_spans(filter_by_kind(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove substrings that occur earlier in the corpus from each document."""
    deduped_df = dedupe_substrings(read_documents(spark, data_dir))
    return deduped_df.select("doc_id", "text", "removed_chars", "removed_spans")


def url_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page using the URL rules or its host's reputation in the crawl."""
    pages_df = read_pages(spark, data_dir)
    classified_df = classify_urls(
        pages_df.select("page_id", "url"), label_pages_by_content(pages_df), URL_RULES
    )
    return classified_df.drop("url")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count, with source weights cycling through 1, 2 and 3."""
    docs = read_documents(spark, data_dir)
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    plan_df = plan_mix(docs, assign_cyclic_weights(docs))
    return plan_df.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove runs of lines that occur earlier in the corpus from each document."""
    deduped_df = dedupe_lines(read_documents(spark, data_dir))
    return deduped_df.select(
        "doc_id", "text", "removed_lines", "removed_runs", "longest_repeat"
    )
