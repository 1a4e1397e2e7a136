"""Archives follow the Zstandard WARC format and round-trip every payload."""

import hashlib
import struct
from datetime import UTC, datetime

import pytest
import zstandard

from ringledger.llm import queries
from ringledger.llm.plain_sql import ARCHIVED_PAGES_SQL
from ringledger.llm.tables import SCHEMAS
from ringledger.llm.warc import compute_payload_digests, read_archives, write_archives
from ringledger.llm.warc_format import read_records
from tests.llm.support import assert_matches_sql, random_text, with_conflicting_columns
from tests.support import to_multiset, make_df

CAPTURED_AT = datetime(2026, 1, 4, 12, tzinfo=UTC)


def archive(spark, output_dir, rows: list[tuple], **options):
    pages_df = with_conflicting_columns(
        make_df(spark, SCHEMAS["pages"], rows)
    ).coalesce(1)
    return write_archives(pages_df, str(output_dir), CAPTURED_AT, **options)


def test_query_matches_sql(spark, sample_dir):
    assert_matches_sql(
        queries.archived_pages(spark, sample_dir),
        sample_dir,
        "pages",
        ARCHIVED_PAGES_SQL,
    )


def test_archive_starts_with_dictionary_and_has_one_frame_per_record(spark, tmp_path):
    rows = [
        (n, f"http://a.test/{n}", f"<html>{random_text(0, 40)} {random_text(n, 9)}")
        for n in range(300)
    ]
    index = archive(spark, tmp_path, rows).collect()
    path = tmp_path / "archives" / index[0].archive
    content = path.read_bytes()
    magic, size = struct.unpack_from("<II", content)
    assert magic == 0x184D2A5D and index[0].offset == 8 + size
    dictionary = zstandard.ZstdCompressionDict(
        zstandard.decompress(content[8 : 8 + size])
    )
    size_without_dictionary = 0
    for entry in index:
        frame = content[entry.offset : entry.offset + entry.length]
        header = zstandard.get_frame_parameters(frame)
        assert header.dict_id == dictionary.dict_id() != 0 and header.has_checksum
        record = zstandard.ZstdDecompressor(dictionary).decompress(frame)
        assert record.startswith(b"WARC/1.1\r\nWARC-Type: response\r\n")
        assert record.endswith(rows[entry.page_id][2].encode() + b"\r\n\r\n")
        size_without_dictionary += len(zstandard.compress(record))
    assert len(content) < size_without_dictionary / 2
    with path.open("rb") as file:
        assert (
            next(read_records(file, index[7].offset)).fields["WARC-Target-URI"]
            == index[7].url
        )


def test_revisit_records_and_edge_case_rows(spark, tmp_path):
    # The synthetic URL and payload imitate WARC headers to try to confuse the parser.
    adversarial_payload = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n" + random_text(
        0, 200_000
    )
    at_threshold = "é" * 50
    below_threshold = "x" * 99
    cases = [
        ((9, "http://a.test/é x\r\nWARC-Type: revisit", adversarial_payload), None),
        *[((3, "u", at_threshold), None)] * 2,
        ((5, None, at_threshold), 3),
        ((None, "u", at_threshold), 3),
        *(
            ((n, "", html), None)
            for n, html in enumerate([below_threshold, below_threshold, None, ""], 10)
        ),
    ]
    index_df = archive(spark, tmp_path, [row for row, _ in cases], archive_bytes=1500)
    records_df = read_archives(index_df, str(tmp_path))
    expected = []
    for (page_id, _, html), original_id in cases:
        payload = (html or "").encode()
        record_type = "revisit" if original_id else "response"
        expected.append(
            (
                page_id,
                len(payload),
                hashlib.sha256(payload).hexdigest(),
                record_type,
                original_id,
            )
        )
    assert to_multiset(compute_payload_digests(records_df)) == to_multiset(expected)
    assert records_df.filter(
        "record_type = 'revisit' AND length(payload) > 0"
    ).isEmpty()


def test_truncated_archive_raises(spark, tmp_path):
    index_df = archive(
        spark, tmp_path, [(n, "u", random_text(n, 30)) for n in range(3)]
    )
    last_entry = index_df.collect()[-1]
    path = tmp_path / "archives" / last_entry.archive
    path.write_bytes(path.read_bytes()[: last_entry.offset])
    with pytest.raises(Exception, match="lacks 1 of its records"):
        read_archives(index_df, str(tmp_path)).collect()


def test_empty_table(spark, tmp_path):
    assert compute_payload_digests(
        read_archives(archive(spark, tmp_path, []), str(tmp_path))
    ).isEmpty()
