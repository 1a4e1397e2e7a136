"""Map-side token counting: there is no shuffle, and only the counts leave the Python worker."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringledger.llm.columns import null_to_empty
from ringledger.llm.vocabulary import BATCH_BYTES, SEGMENT_CHARS, Vocabulary


def token_count(
    text: Column,
    vocabulary: Vocabulary,
    batch_bytes: int = BATCH_BYTES,
    segment_chars: int = SEGMENT_CHARS,
) -> Column:
    """Return the token count of each text, excluding special tokens; null and '' count as 0.

    Long texts are split at points that do not affect tokenization. The segments are encoded in
    batches of about ``batch_bytes``, so a tokenizer call costs the same regardless of text length.
    """

    @F.arrow_udf("long")
    def compute_token_counts(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = vocabulary.encoder()
        for array in arrays:
            counts = np.zeros(len(array), np.int64)
            texts = enumerate(value.as_py() or "" for value in array)
            for row_index, token_ids in encoder.encode(
                texts, batch_bytes, segment_chars
            ):
                counts[row_index] += len(token_ids)
            yield pa.array(counts)

    return compute_token_counts(text)


def count_tokens(
    documents: DataFrame, vocabulary: Vocabulary, limit: int = 4096
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, ``n_tokens`` and ``over_limit`` for each input row.

    Duplicate rows and null ids are preserved, null text is treated as empty, and text is never
    truncated. Other columns are ignored, and empty input yields no rows.
    """
    text = null_to_empty("text")
    counts = documents.select(
        "doc_id",
        F.octet_length(text).cast("long").alias("n_bytes"),
        token_count(text, vocabulary).alias("n_tokens"),
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)
