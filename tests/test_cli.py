"""End-to-end tests for the CLI. All file content is synthetic."""

from pathlib import Path

import pytest

from ringledger.cli.main import build_parser, main
from tests.support import (
    make_porting_export,
    read_csv,
    make_subscriber_entry,
    write_files,
)

NUMBER = "201100000003"
HEALTHY_PROFILE = {
    "TICK": "215",
    "EpsProfileId": "512",
    "EpsIndMappingContextId": "15$2008300586",
    "IMPI": "a",
}
INPUTS = {
    "drop": {
        "UDC_31_202601030541.ldif.gz": make_subscriber_entry(
            "a", MSISDN=NUMBER, TICK="215"
        ),
        "UDC_31_202601040541.ldif.gz": make_subscriber_entry(
            "a", MSISDN=NUMBER, IMSI="001", **HEALTHY_PROFILE
        ),
        "MNP_31_202601040451.ldif": make_porting_export((NUMBER, "QPE")),
    },
    "nodes": {
        f"{node}.txt": f"enumDn\tnaptrTxt\n{NUMBER}\t!a!\n"
        for node in ("SIPW", "KIPW", "YIPW")
    },
    "switches": {"a.txt": """ADD CNACLD:PFX=K'20, RSNAME="R1";"""},
    "uploads": {
        "rules.csv": "rule_no,rule_kind,vlr_prefix,rule_label\n1,country,195,Land\n",
        "numbers.txt": f"{NUMBER}\n",
        "sheet.csv": (
            "2-PC,Status,,3-PC,Status,,GT,Status,Node,Comment\n2-1,Not defined,,,,,201179000001\n"
        ),
        "requests.csv": (
            "request_id,requested_at,request_type,kind,code,assigned_name,remark,requested_by\n"
            "1,2026-01-04T09:00:00,reserve,2-PC,2-1,STP9,,user\n"
        ),
    },
}

# Each case is (command line, result column, expected values).
COMMANDS = [
    ("status", "dataset", ["mnp", "udc", "udc"]),
    (
        "inventory --drop {}/drop --run-date 2026-01-04",
        "decision",
        ["already_stored", "load", "other_day"],
    ),
    ("served verify", "verdict", ["equal", "equal"]),
    ("served migrate", "verdict", ["equal", "equal"]),
    ("show --table volte_summary", "cnt_healthy", ["1"]),
    ("sync-routing", "total_volte", ["1"]),
    ("history", "subs_to_date", ["1", "1"]),
    ("lookup profile --numbers {}/uploads/numbers.txt", "imsi", ["001"]),
    ("lookup bulk --numbers {}/uploads/numbers.txt --day 2026-01-03", "imsi", [""]),
    (
        "lookup porting --numbers {}/uploads/numbers.txt",
        "current_status",
        ["Ported OUT to Orange"],
    ),
    ("lookup porting-history --numbers {}/uploads/numbers.txt", "nprefix", ["QPE"]),
    ("lookup health --numbers {}/uploads/numbers.txt", "ipw_status", ["OK"]),
    ('search --criteria {"ticks":["215"]} --summary', "matches", ["1"]),
    ("volte-issues --day 2026-01-03", "udc_issue", ["No EPS Profile"]),
    ("prefix-routes --exports {}/switches --to {}/routes", "rsname", ["R1"]),
    (
        "reserve --requests {}/uploads/requests.csv --to {}/sheet",
        "assigned_name",
        ["STP9"],
    ),
    ("score --model {}/model", "msisdn", [NUMBER]),
    ("query volte_health", "healthy", ["0", "1"]),
    ("query volte_health --day 2026-01-03", "healthy", ["0"]),
    ("query mnp_period_summary --end 2026-01-03", "total_out", ["0"] * 4),
    ("query mnp_daily_delta --start 2026-01-04", "operator_name", ["Orange"]),
    ("query kpi_stream", "volte_subs", ["1", "1"]),
    ("repair-routing --to {}/orders", "action", []),
    ("expired-files --drop {}/drop --run-date 2026-02-04", "dataset", ["mnp"]),
    (
        "audit-feeds --drop {}/drop --run-date 2026-01-04 --subscriber-days 0 --porting-days 0",
        "status",
        ["loaded", "missing", "missing", "missing"],
    ),
]


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("installation")
    for subdir, files in INPUTS.items():
        write_files(root / subdir, files)

    def run_command(line: str, warehouse: Path = root / "tables") -> None:
        main(
            [
                arg.replace("{}", str(root))
                for arg in f"{line} --warehouse {warehouse}".split()
            ]
        )

    run_command("served init")
    run_command("first-load --drop {}/drop --run-date 2026-01-03")
    run_command(
        "daily-run --drop {}/drop --rules {}/uploads/rules.csv --run-date 2026-01-04"
    )
    run_command("audit-routing --exports {}/nodes --run-date 2026-01-04")
    run_command("audit-titles --sheet {}/uploads/sheet.csv --to {}/titles")
    run_command("train --day 2026-01-03 --model {}/model")
    return run_command


@pytest.mark.parametrize(("line", "column", "expected"), COMMANDS)
def test_command_result(run, tmp_path, line, column, expected):
    run(f"{line} --out {tmp_path}/out")
    assert sorted(row[column] for row in read_csv(tmp_path / "out")) == expected


@pytest.mark.parametrize(
    ("line", "table", "rows"),
    [
        ("ingest-day --drop {}/drop --run-date 2026-01-04", "udc_snapshots", 1),
        ("backfill --drop {}/drop --run-date 2026-01-04", "udc_snapshots", 2),
        ("stream subscribers --path {}/drop", "udc_snapshots", 2),
        ("catch-up --drop {}/drop", "udc_history", 2),
        ("load-porting --drop {}/drop --reload", "mnp_details", 1),
        ("load-routing --exports {}/nodes --run-date 2026-01-04", "ipw_records", 3),
        (
            "report --rules {}/uploads/rules.csv --run-date 2026-01-04 --keep-days 1",
            "reports",
            40,
        ),
    ],
)
def test_command_writes_table_to_custom_location(run, tmp_path, line, table, rows):
    location_option = f"--location {table}={tmp_path}/table"
    run(f"{line} {location_option}")
    run(f"show --table {table} {location_option} --out {tmp_path}/out")
    assert len(read_csv(tmp_path / "out")) == rows


def test_pruned_partitions_are_listed_as_obsolete(run, tmp_path, capsys):
    run("backfill --drop {}/drop --run-date 2026-01-04", warehouse=tmp_path)
    run("prune --run-date 2026-01-04 --subscriber-days 0", warehouse=tmp_path)
    run("obsolete", warehouse=tmp_path)
    (obsolete_dir,) = capsys.readouterr().out.splitlines()
    assert [path.name for path in Path(obsolete_dir).iterdir()] == [
        "cdrtime=2026-01-03"
    ]


def test_dashboard_exports_lists_and_validates_dates(run, tmp_path, caplog):
    line = "dashboard --rules {}/uploads/rules.csv"
    run(f"{line} --day 2026-01-03 --to {tmp_path}/lists")
    assert [row["msisdn"] for row in read_csv(tmp_path / "lists" / "volte_issues")] == [
        NUMBER
    ]
    run(
        f"{line} --day 2020-01-01 --end 2020-01-01 --to {tmp_path}/none --out {tmp_path}/out"
    )
    assert {row["panel"] for row in read_csv(tmp_path / "out")} == {
        "mnp_period_summary"
    }
    assert (
        "no rows of 2020-01-01" in caplog.text
        and "from 2019-12-25 to 2020-01-01" in caplog.text
    )
    with pytest.raises(ValueError, match="before it starts"):
        run(f"{line} --start 2026-01-05 --to {tmp_path}/never")


def test_missing_option_raises_usage_error(capsys):
    with pytest.raises(SystemExit):
        build_parser().parse_args(["daily-run", "--warehouse", "tables"])
    assert "--drop, --rules, --run-date" in capsys.readouterr().err
