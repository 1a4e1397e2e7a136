"""Schemas and reader for the corpus tables."""

from pyspark.sql import DataFrame, SparkSession

from ringledger.sources.tables import read_file, table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from ``data_dir`` using its predefined schema."""
    return read_file(spark, table_path(data_dir, name), SCHEMAS[name])
