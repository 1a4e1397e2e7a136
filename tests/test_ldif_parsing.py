"""Test LDIF parsing on hand-written entries. All numbers and malformed base64 are synthetic."""

import base64
from datetime import date

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ringledger.functions.file_names import parse_file_date
from ringledger.functions.ldif_arrow import dialled_numbers, little_endian_numbers
from ringledger.operators.porting_ldif import parse_porting_records
from ringledger.operators.subscriber_ldif import parse_subscriber_records
from ringledger.schemas import LDIF_BLOCKS
from ringledger.sources.tables import read_table
from tests.support import to_multiset, make_df

DAY = date(2026, 1, 4)
MAPPING_ATTRIBUTE = "EpsIndMappingContextId"

# Case name -> (LDIF lines for each entry of a subscription, attribute, expected merged value).
MERGE_CASES = {
    "first entry wins": (["TICK: 215", "TICK: 201"], "tick", "215"),
    "a later entry fills an empty value": (["TICK:", "TICK: 201"], "tick", "201"),
    "an empty value wins within an entry": (["TICK:\nTICK: 201"], "tick", None),
    "names are case-sensitive": (["tick: 215"], "tick", None),
    "comments are skipped": (["#TICK: 1\n  TICK\t:  2 \r"], "tick", "2"),
    "a line of spaces ends the entry": (["CSP: 1\n \nTICK: 215"], "tick", None),
    "folded lines are not joined": (["IMPI: abc\n def"], "impi", "abc"),
    "other base64 stays encoded": (["IMPI:: YWJj"], "impi", ": YWJj"),
    "the last healthy mapping wins": (
        [
            f"{MAPPING_ATTRIBUTE}: 7$1\n{MAPPING_ATTRIBUTE}: 15$2008300586\n{MAPPING_ATTRIBUTE}: 15$1008300586\n{MAPPING_ATTRIBUTE}: 8$1"
        ],
        MAPPING_ATTRIBUTE.lower(),
        "15$1008300586",
    ),
    "a healthy mapping does not cross entries": (
        [f"{MAPPING_ATTRIBUTE}: 7$1", f"{MAPPING_ATTRIBUTE}: 15$2008300586"],
        MAPPING_ATTRIBUTE.lower(),
        "7$1",
    ),
    "the first value that decodes wins": (
        ["CFUT10FNUM:: KQIRAAAAEA", "CFUT10FNUM:: KQ==", "CFUT10FNUM:: KQIRAAAAEA=="],
        "cfut10fnum",
        "201100000001",
    ),
    "the charging class is little-endian": (["SCHAR:: AgE="], "schar", "258"),
}


@pytest.fixture(scope="module")
def merged(spark):
    blocks = [
        (f"{case}.ldif", block_no, f"dn: mscId={case}\nMSISDN: 2011\n{lines}")
        for case, (entries, _, _) in MERGE_CASES.items()
        for block_no, lines in enumerate(entries, start=-1)
    ]
    records_df = parse_subscriber_records(
        make_df(spark, LDIF_BLOCKS, blocks[::-1]), F.lit(DAY)
    )
    return {row.mscid: row for row in records_df.collect()}


@pytest.mark.parametrize("case", MERGE_CASES)
def test_merge_rule(merged, case):
    _, attribute, expected = MERGE_CASES[case]
    assert merged[case][attribute] == expected


def test_parsing_is_independent_of_batch_size_and_partitioning(
    spark, odd_dir, settings
):
    blocks_df = read_table(spark, odd_dir, "ldif_blocks")
    expected = to_multiset(parse_subscriber_records(blocks_df, F.lit(DAY)))
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "1"})
    assert (
        to_multiset(parse_subscriber_records(blocks_df.repartition(5), F.lit(DAY)))
        == expected
    )


def test_porting_parser_keeps_last_attribute_value(spark):
    bodies = [
        "NPREFIX:: QPE=\nSUBSTYPE: 3\nMSISDN: 201000000007",
        "NPREFIX:: QPI=\r\n \r\nNPREFIX:: QPQ=\r\nMSISDN: 201100000008",
        "NPREFIX: QPM=\nMSISDN: 2012\nMSISDN: 2015::x",
        "NPREFIX:: QPM=\nMSISDN: 201",
        "NPREFIX:: QPM=\nNPREFIX:\nMSISDN: 201500000009",
    ]
    blocks_df = make_df(
        spark, LDIF_BLOCKS, [("MNP_20260104.ldif", *row) for row in enumerate(bodies)]
    )
    assert to_multiset(
        parse_porting_records(blocks_df).select("prefix", "nprefix", "substype")
    ) == to_multiset([("2010", "QPE", "3"), ("2011", "QPQ", ""), ("2012", "QPM=", "")])


def test_parse_file_date(spark):
    expected_dates = {
        "UDC_31_202601040541.ldif": DAY,
        "MNP_1234567_20240229.ldif": date(2024, 2, 29),
        "MNP_20250229_20260104.ldif": None,
        "MNP_00000101.ldif": None,
        "manual.ldif": None,
    }
    file_names_df = make_df(
        spark, "file_name string", [(name,) for name in expected_dates]
    )
    assert (
        dict(file_names_df.select("file_name", parse_file_date()).collect())
        == expected_dates
    )


@given(st.lists(st.from_regex(r"[0-9]{0,20}", fullmatch=True)))
def test_dialled_numbers_round_trip(numbers):
    padded = [number + "f" * (len(number) % 2) for number in numbers]
    payloads = (b"\x91" + bytes.fromhex(digits[::-1])[::-1] for digits in padded)
    encoded = pa.array(
        [f": {base64.b64encode(payload).decode()}" for payload in payloads], pa.string()
    )
    assert dialled_numbers(encoded).to_pylist() == [digits or None for digits in padded]


@pytest.mark.parametrize("zeros", [0, 19, 20, 5000])
def test_decodes_charging_classes_of_any_length(zeros):
    payload = (10**zeros).to_bytes(zeros + 1, "little")
    encoded = pa.array([base64.b64encode(payload).decode()])
    assert little_endian_numbers(encoded).to_pylist() == ["1" + "0" * zeros]


@pytest.mark.parametrize("text", ["", ":", "AgE", "AgE==", "A===", "====", "Ag==Ag=="])
def test_malformed_base64_decodes_to_null(text):
    encoded = pa.array(["AgE=", text, "AgE="])
    assert dialled_numbers(encoded).to_pylist() == ["10", None, "10"]
    assert little_endian_numbers(encoded).to_pylist() == ["258", None, "258"]
