"""Readers for the corpus tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from barflow.operators.spreading import is_scan_skewed, repartition_across_cores

DOCUMENTS_DDL = "doc_id long, text string, lang string, source string, n_chars long"
PAGES_DDL = "page_id long, url string, html string"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, repartitioning if needed to use all cores."""
    return _ensure_parallelism(
        spark.read.schema(DOCUMENTS_DDL).parquet(f"{data_dir}/documents.parquet")
    )


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the crawled web pages table, repartitioning if needed to use all cores."""
    return _ensure_parallelism(
        spark.read.schema(PAGES_DDL).parquet(f"{data_dir}/pages.parquet")
    )


def _ensure_parallelism(df: DataFrame) -> DataFrame:
    return repartition_across_cores(df, df.columns[0]) if is_scan_skewed(df) else df
