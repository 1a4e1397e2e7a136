"""Write web pages to dictionary-compressed WARC archives and read them back.

Each task writes its own archives and trains a separate dictionary on each archive's records::

    <folder>/archives/<name>.warc.zst
    <folder>/index/                     Parquet: the archive, offset and length of each record
"""

import string
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from ringledger.llm.batching import batch_by_weight, rows_of
from ringledger.llm.columns import null_to_empty
from ringledger.llm.files import content_addressed_name, open_file, write_file
from ringledger.llm.warc_format import WarcRecord, compress_archive, read_records
from ringledger.operators.partitioning import join_lookup
from ringledger.storage.filesystem import Folder
from ringledger.storage.workspace import materialize_lookup, written

INDEX_SCHEMA = "page_id long, url string, archive string, offset long, length long"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_READ_BATCH_BYTES = 4 << 20
_RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.string(),
        "url": pa.string(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "original_id": pa.string(),
        "payload": pa.binary(),
    }
)
_HEADER_FIELDS = (
    "Page-ID",
    "WARC-Target-URI",
    "WARC-Type",
    "WARC-Record-ID",
    "WARC-Refers-To",
)


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    min_revisit_bytes: int = 100,
    archive_bytes: int = 64 << 20,
    dictionary_bytes: int = 110 << 10,
    level: int = 3,
) -> DataFrame:
    """Write one record per row of ``page_id``, ``url`` and ``html``; return the written index.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the lowest ``page_id``
    gets the response record and the others get revisit records. Null ids sort last, and rows with
    the same id and payload get the same record type and id. Null HTML becomes an empty payload. A
    missing URL becomes ``about:blank``, and invalid URL characters are percent-encoded.
    ``archive_bytes`` limits an archive's uncompressed size; a larger page gets its own archive.
    Other columns are ignored, and empty input produces no archives.
    """
    folder = Folder(pages.sparkSession, folder).absolute()
    date = captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = null_to_empty("html").cast("binary")
    captures = pages.select(
        F.col("page_id").cast("long"),
        F.col("url").cast("string"),
        F.sha2(payload, 256).alias("digest"),
        F.length(payload).alias("size"),
        payload.alias("payload"),
    )
    canonical_page = F.min(
        F.struct(F.isnull("page_id").alias("unnamed"), "page_id", "url")
    )
    duplicates = (
        captures.where(F.col("size") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(canonical_page.alias("first"), F.count("*").alias("copies"))
        .where("copies > 1")
    )
    is_revisit = "first IS NOT NULL AND NOT first.page_id <=> page_id"
    record_inputs = join_lookup(
        captures, materialize_lookup(duplicates), ["digest"]
    ).selectExpr(
        "page_id",
        "url",
        "digest",
        "size",
        f"IF({is_revisit}, X'', payload) AS payload",
        f"IF({is_revisit}, first, NULL) AS original",
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoded = (
            (*row[:2], _build_record(date, *row).encode()) for row in rows_of(batches)
        )
        for chunk in batch_by_weight(encoded, lambda item: len(item[2]), archive_bytes):
            page_ids, urls, records = zip(*chunk)
            content, offsets = compress_archive(records, dictionary_bytes, level)
            name = f"{content_addressed_name(content)}.warc.zst"
            write_file(f"{folder}/archives/{name}", content)
            yield pa.record_batch(
                {
                    "page_id": pa.array(page_ids, pa.int64()),
                    "url": pa.array(urls, pa.string()),
                    "archive": pa.repeat(name, len(records)),
                    "offset": offsets[:-1],
                    "length": np.diff(offsets),
                }
            )

    return written(
        record_inputs.mapInArrow(write_partition, INDEX_SCHEMA), f"{folder}/index"
    )


def read_archives(index: DataFrame, folder: str) -> DataFrame:
    """Read all records from the archives listed in the index.

    A revisit record has an empty ``payload``, and its ``original_id`` is the ``record_id`` of the
    original response. Reading fails if an archive has fewer records than the index lists.
    """
    spark = index.sparkSession
    folder = Folder(spark, folder).absolute()

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name, remaining in rows_of(batches):
            with open_file(f"{folder}/archives/{name}") as file:
                for chunk in batch_by_weight(
                    read_records(file), lambda r: len(r.block), _READ_BATCH_BYTES
                ):
                    fields = [
                        [record.fields.get(key) for record in chunk]
                        for key in _HEADER_FIELDS
                    ]
                    yield pa.record_batch(
                        [*fields, [record.payload for record in chunk]], _RECORD_SCHEMA
                    )
                    remaining -= len(chunk)
            if remaining > 0:
                raise ValueError(f"{name} lacks {remaining} of its records")

    archives = index.groupBy("archive").count()
    # Set the partition count explicitly: each row is tiny but expands to a whole archive, so
    # Spark's size-based partitioning would create too few tasks.
    num_partitions = max(archives.count(), 1)
    records = archives.repartition(num_partitions).mapInArrow(
        read_partition, from_arrow_schema(_RECORD_SCHEMA)
    )
    return records.withColumn("page_id", F.col("page_id").cast("long"))


def compute_payload_digests(records: DataFrame) -> DataFrame:
    """Compute the size and SHA-256 of each record's full payload from the archived bytes.

    A revisit record inherits both from the original response, whose ``page_id`` is in ``refers_to``.
    """
    digests = materialize_lookup(
        records.select(
            "page_id",
            "record_type",
            F.coalesce("original_id", "record_id").alias("response_id"),
            F.length("payload").cast("long").alias("payload_bytes"),
            F.sha2("payload", 256).alias("payload_digest"),
        )
    )
    responses = digests.where("record_type = 'response'").selectExpr(
        "response_id", "page_id AS response_page", "payload_bytes", "payload_digest"
    )
    references = digests.select("page_id", "record_type", "response_id")
    return join_lookup(references, responses.distinct(), ["response_id"]).selectExpr(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "IF(record_type = 'revisit', response_page, NULL) AS refers_to",
    )


def _build_record(
    date: str,
    page_id: int | None,
    url: str | None,
    digest: str,
    size: int,
    payload: bytes,
    original: dict | None,
) -> WarcRecord:
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _build_record_id(date, page_id, digest),
        "WARC-Date": date,
        "WARC-Target-URI": _encode_target_uri(url),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http; msgtype=response",
    }
    if page_id is not None:
        fields["Page-ID"] = str(page_id)
    if original:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _build_record_id(date, original["page_id"], digest),
            "WARC-Refers-To-Target-URI": _encode_target_uri(original["url"]),
            "WARC-Refers-To-Date": date,
        }
    return WarcRecord(fields, _HTTP_HEADER_TEMPLATE % size + payload)


def _build_record_id(date: str, page_id: int | None, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{date}/{page_id}/{digest}').urn}>"


def _encode_target_uri(url: str | None) -> str:
    return quote(url or "about:blank", safe=string.punctuation)
