"""Tests for reading files from disk. All content, including the invalid bytes, is synthetic."""

import gzip
from datetime import date
from pathlib import Path

import pytest

from ringledger.operators.profiles import parse_msisdn_lists
from ringledger.plans import porting
from ringledger.sources import folders
from ringledger.sources.folders import LdifFolder, TextFolder
from tests.support import to_multiset, write_files

DAY = date(2026, 1, 4)


@pytest.mark.parametrize("split_bytes", [23, 200, 10**6])
def test_block_order_is_independent_of_split_size(
    spark, tmp_path, settings, split_bytes
):
    blocks = [f"a: {n}\nb: {'x' * (n * 7 % 40)}" for n in range(40)]
    text = "\n\n".join(blocks)
    files = {
        "lf.ldif": text,
        "crlf.ldif": text.replace("\n", "\r\n"),
        "packed.ldif.gz": text,
    }
    files["mixed.ldif"] = text.replace("\n", "\r\n", 61)
    settings({"spark.sql.files.maxPartitionBytes": str(split_bytes)})
    settings({"spark.sql.files.openCostInBytes": "0"})

    rows = LdifFolder(spark, write_files(tmp_path, files)).read(files).collect()

    for name in files:
        body_by_block_no = {
            row.block_no: row.body for row in rows if row.file_name == name
        }
        assert [
            body_by_block_no[n].replace("\r", "") for n in sorted(body_by_block_no)
        ] == blocks


def test_atypical_file_start_does_not_affect_block_splitting(spark, tmp_path):
    entries = [f"dn: {n}\r\na: b" for n in range(40_000)]
    files = {
        "long_header.ldif": "# comment\r\n" * 7000 + "\r\n\r\n".join(entries),
        "changes_midway.ldif": "\n\n".join(entries).replace("\n\n", "\r\n\r\n", 20_000),
    }
    blocks_df = LdifFolder(spark, write_files(tmp_path, files)).read(files)
    assert to_multiset(blocks_df.groupBy("file_name").count()) == to_multiset(
        (name, len(entries)) for name in files
    )


def test_small_export_reports_uncompressed_size(warehouse, tmp_path, caplog):
    export = "MSISDN: 20110\nNPREFIX: QPI\n\n" * 10
    drop_dir = write_files(
        tmp_path / "drop", {"MNP_20260104.ldif.gz": export, "_MNP.ldif": export}
    )
    Path(drop_dir, "MNP_20260103.ldif.gz").write_bytes(
        gzip.compress(export.encode())[:20]
    )
    folder = LdifFolder(warehouse.spark, drop_dir)

    assert to_multiset(folder.listing().select("size_bytes")) == to_multiset(
        [(280,), (20,)]
    )
    assert porting.fill_gaps(warehouse, folder) == [DAY]
    assert "hidden files: ['_MNP.ldif']" in caplog.text


def test_line_numbers_are_stable_across_scans(spark, tmp_path, settings):
    lines_df = folders.read_lines(
        spark, write_files(tmp_path, {"a.txt": "\n".join("abcdefgh")})
    )
    first_scan = to_multiset(lines_df.select("line_no", "line_text"))
    settings({"spark.sql.files.maxPartitionBytes": "4"})
    assert to_multiset(lines_df.select("line_no", "line_text")) == first_scan


def test_special_characters_in_file_names_are_treated_literally(spark, tmp_path):
    files = {
        name: name for name in ("a b+c%20.txt", "é[1]*.txt", "é1.txt", "{x,y}.txt")
    }
    folder = TextFolder(
        spark, write_files(tmp_path / "in [2]", files | {"_hidden": "x"})
    )

    assert to_multiset(folder.listing()) == to_multiset(
        (name, len(name.encode())) for name in files
    )
    assert to_multiset(
        folder.read(files).select("file_name", "line_text")
    ) == to_multiset(files.items())


def test_only_invalid_utf8_bytes_are_dropped(spark, tmp_path):
    line = b"a\xff\xfe%r\xc3" + "\ufffdé".encode() + b"\xe2\x82"
    lines_df = folders.read_lines(spark, write_files(tmp_path, {"a.txt": line}))
    assert lines_df.first().line_text == "a%r\ufffdé"


def test_missing_folder_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        LdifFolder(spark, str(tmp_path / "absent"))


def test_msisdn_lists_are_trimmed_and_deduplicated(spark, tmp_path):
    path = write_files(tmp_path, {"a.txt": " 2011\r\n\n2011\n+2012\t\n"})
    msisdns_df = parse_msisdn_lists(folders.read_number_lists(spark, path), "list_name")
    assert to_multiset(msisdns_df) == to_multiset(
        [("a.txt", "2011"), ("a.txt", "+2012")]
    )


def test_switch_logs_are_read_as_whole_files(spark, tmp_path):
    logs = {"a.log": "<c7gsp;\r\n\r\nEND\n", "b.log": "x"}
    assert to_multiset(
        folders.read_switch_logs(spark, write_files(tmp_path, logs))
    ) == to_multiset(logs.items())
