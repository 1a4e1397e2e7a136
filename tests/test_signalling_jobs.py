"""Test the signalling register jobs. Switch names, codes and requests are synthetic."""

from pathlib import Path

import pytest

from ringledger.operators import register, reservations, title_audit
from ringledger.plans import signalling
from ringledger.schemas import AUDIT_SHEET, SWITCH_LOGS, TEXT_LINES
from ringledger.sources.sheet import read_audit_sheet
from ringledger.sources.tables import read_table
from tests.support import to_multiset, make_df, read_csv

TITLE = "201179000001"
OTHER_TITLE = "201179000002"
MML_EXPORT = [
    (
        "a.txt",
        1,
        f"""ADD SCCPGT:GTNM="XBNODE", ADDR=K'{TITLE}, SPC="H'A0", GTGNM="G1";""",
    ),
    ("a.txt", 2, """ADD SCCPGTG:GTGNM="G1", OPC="H'1F";"""),
    ("a.txt", 3, """ADD CNACLD:PFX=K'20, RSNAME="R1";"""),
    ("a.txt", 4, "/* MOC = OTHER */"),
    ("a.txt", 5, """ADD CNACLD:PFX=K'21, RSNAME="R2";"""),
    ("b.txt", 1, f"""ADD SCCPGTG:GTGNM="G1", OPC="H'{"F" * 20}";"""),
]
SWITCH_LOG = f"""
<c7gsp;
0 1 4 {TITLE} 7
0 1 4 {OTHER_TITLE} 8
END
<c7gcp:gtrc=all;
GTRC PRIO SHARE SP
7    1    50    2-9
     2    50    2-10
END
<c7spp:sp=all;
2-10 OWNSP xbnode
END
"""


def test_audit_sources_persist_between_runs(spark, warehouse, tmp_path):
    sheet_df = make_df(
        spark, AUDIT_SHEET, [{"row_no": 2, "gt": f"{TITLE}.0", "gt_node": " XbNode"}]
    )
    exports_df = make_df(spark, TEXT_LINES, MML_EXPORT)
    logs_df = make_df(spark, SWITCH_LOGS, [("c.log", SWITCH_LOG)])

    assert signalling.audit_titles(warehouse, str(tmp_path / "none")).isEmpty()
    signalling.audit_titles(warehouse, str(tmp_path / "first"), sheet_df, exports_df)
    report_df = signalling.audit_titles(
        warehouse, str(tmp_path / "second"), logs=logs_df
    )

    exported_rows = read_csv(tmp_path / "second")
    assert [
        (row["gt"], row["log_pc"], row["audit_result"]) for row in exported_rows
    ] == [
        (TITLE, "2-10", "OK"),
        (OTHER_TITLE, "", "Missing in Audit CSV; Missing in Huawei"),
    ]
    point_codes_df = warehouse.configured_titles.read().select(
        "spc_as_pc", "grp_opc_as_pc"
    )
    assert to_multiset(point_codes_df) == to_multiset([("3-160", "3-31")])
    assert to_multiset(warehouse.uploads.read().drop("uploaded_at")) == to_multiset(
        [
            ("sheet", "", 1),
            ("exports", "a.txt", 1),
            ("exports", "b.txt", 0),
            ("logs", "c.log", 3),
        ]
    )
    filter_cases = {
        ("OK", None): [TITLE],
        ("any", None): [OTHER_TITLE],
        ("Missing in Ericsson", None): [],
        (None, "bnOD"): [TITLE],
        (None, "X.N"): [],
    }
    for (issue, search_text), expected_titles in filter_cases.items():
        filtered_df = title_audit.filter_report(report_df, issue, search_text)
        assert [row.gt for row in filtered_df.collect()] == expected_titles
    with pytest.raises(ValueError, match="unknown issue"):
        title_audit.filter_report(report_df, "Missing")


def test_prefix_routes_are_exported_per_file(spark, tmp_path, caplog):
    signalling.export_prefix_routes(
        make_df(spark, TEXT_LINES, MML_EXPORT), str(tmp_path / "routes")
    )
    assert read_csv(tmp_path / "routes" / "file_name=a.txt") == [
        {"pfx": "K'20", "rsname": "R1"}
    ]
    assert read_csv(tmp_path / "routes-none") == [{"file_name": "b.txt"}]
    assert "1 exports have no prefix routes" in caplog.text


def test_exported_routes_preserve_source_file_order(spark, odd_dir, tmp_path):
    lines_df = read_table(spark, odd_dir, "mml_lines").filter(
        "file_name LIKE 'export%'"
    )
    routes = sorted(
        signalling.export_prefix_routes(lines_df, str(tmp_path / "routes")).collect()
    )
    exported_rows = [
        (row["pfx"], row["rsname"]) for row in read_csv(tmp_path / "routes")
    ]
    assert exported_rows == [(row.pfx, row.rsname) for row in routes]


def test_invalid_global_title_cells_are_rejected_and_logged(spark, warehouse, caplog):
    rows = [
        {"row_no": n, "gt": gt}
        for n, gt in enumerate([*["tbd"] * 50, TITLE, " ", None])
    ]
    assert (
        signalling.upload_sheet(warehouse, make_df(spark, AUDIT_SHEET, rows)).count()
        == 1
    )
    assert to_multiset(warehouse.rejected_titles.read()) == to_multiset(
        (n, "tbd") for n in range(50)
    )
    assert "50 title cells hold no number" in caplog.text


def test_reservations_match_sequential_request_replay(spark, warehouse, odd_dir):
    register_df = register.parse_audit_sheet(read_table(spark, odd_dir, "audit_sheet"))
    requests_df = read_table(spark, odd_dir, "reservation_log")
    available_df = reservations.get_available_codes(register_df, requests_df.limit(0))
    available_codes = {
        (row.kind, row.code): row.row_no for row in available_df.collect()
    }
    previous_values = {(row.kind, row.row_no): row[3:] for row in register_df.collect()}
    expected = {}
    for request in sorted(
        set(requests_df.collect()), key=lambda row: (row.requested_at, row.request_id)
    ):
        code_key = request.kind, request.code
        if request.request_type == "undo":
            expected.pop(code_key, None)
        elif (
            request.request_type == "reserve"
            and request.assigned_name
            and code_key in available_codes
        ):
            expected.setdefault(
                code_key,
                (
                    request.request_id,
                    *previous_values[request.kind, available_codes[code_key]],
                ),
            )

    first_result = to_multiset(
        signalling.apply_requests(warehouse, register_df, requests_df)
    )
    assert (
        to_multiset(
            signalling.apply_requests(
                warehouse, register_df, requests_df.union(requests_df)
            )
        )
        == first_result
    )
    reservations_df = warehouse.reservations.read().select(
        "request_id", "previous_status", "previous_node", "previous_remark"
    )
    assert expected and to_multiset(reservations_df) == to_multiset(expected.values())


def test_audit_sheet_round_trips_through_csv(spark, odd_dir, tmp_path):
    register_df = register.parse_audit_sheet(read_table(spark, odd_dir, "audit_sheet"))
    sheet_df = signalling.export_sheet(register_df, str(tmp_path / "sheet"))
    (csv_path,) = Path(tmp_path, "sheet").glob("*.csv")

    reloaded_df = register.parse_audit_sheet(read_audit_sheet(spark, str(csv_path)))

    assert to_multiset(register.to_sheet_layout(reloaded_df)) == to_multiset(sheet_df)
