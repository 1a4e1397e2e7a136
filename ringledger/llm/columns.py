"""Column expressions shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def null_to_empty(col_name: str) -> Column:
    """Cast a column to string and replace nulls with ''."""
    return F.coalesce(F.col(col_name).cast("string"), F.lit(""))


def split_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def content_hash(text: Column) -> Column:
    """Return the text's SHA-256 truncated to 16 bytes; collisions are negligible in any corpus."""
    return F.substring(F.unhex(F.sha2(text, 256)), 1, 16)


def document_key(*content_cols: Column) -> Column:
    """Build an (id, content hash) key that distinguishes documents with null or duplicate ids."""
    return F.struct(
        F.col("doc_id").cast("long").alias("id"),
        F.xxhash64(*content_cols).alias("hash"),
    )


def wrap_with_key(df: DataFrame, key: Column, key_name: str) -> DataFrame:
    """Select the key and nest all input columns in a ``row`` struct to avoid name collisions."""
    return df.select(key.alias(key_name), F.struct("*").alias("row"))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating the value only once per row.

    The optimizer may inline a plain column expression, which inside an array function would be
    re-evaluated for every element.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]
