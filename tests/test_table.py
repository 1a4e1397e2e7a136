"""Test partition overwrites and file deletion rules for stored tables."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from ringledger.plans.retention import expire_partitions
from ringledger.session import tune_for_write
from ringledger.storage.exports import export_csv
from ringledger.storage.filesystem import Folder
from ringledger.storage.table import Table
from ringledger.storage.warehouse import Warehouse
from tests.support import SimulatedJobFailure, to_multiset, make_df, make_snapshot_df

SCHEMA = "day date, note string"
ONE, TWO, THREE = (date(2026, 1, day) for day in (1, 2, 3))
INITIAL_ROWS = [(ONE, "a"), (TWO, "b"), (TWO, "b")]


def reopen_table(table: Table, schema: str = SCHEMA) -> Table:
    """Return a new Table instance for the same path to simulate a later run."""
    return Table(table.spark, table.path, schema, "day")


def list_day_partitions(table: Table) -> list[str]:
    return sorted(path.name for path in Path(table.path).rglob("day=*"))


@pytest.fixture
def table(spark, tmp_path):
    seeded_table = Table(spark, str(tmp_path / "a table [1]"), SCHEMA, "day")
    seeded_table.overwrite(make_df(spark, SCHEMA, INITIAL_ROWS))
    return seeded_table


def test_create_preserves_existing_table(spark, table, tmp_path):
    new_table = Table(spark, str(tmp_path / "fresh"), SCHEMA, "day")
    assert not new_table.exists()
    new_table.create()
    table.create()
    assert new_table.exists() and new_table.read().isEmpty()
    assert new_table.read().dtypes == table.read().dtypes
    assert to_multiset(table.read()) == to_multiset(INITIAL_ROWS)


def test_replace_leaves_other_partitions_untouched(spark, table):
    original_files = table.read([ONE]).inputFiles()
    assert table.replace(make_df(spark, SCHEMA, [(TWO, "c"), (THREE, None)])) == [
        TWO,
        THREE,
    ]
    assert to_multiset(table.read()) == to_multiset(
        [(ONE, "a"), (TWO, "c"), (THREE, None)]
    )
    assert table.read([ONE]).inputFiles() == original_files


def test_replace_can_clear_a_partition(spark, table):
    table.replace(make_df(spark, SCHEMA, []), also=[TWO])
    assert table.partitions() == [ONE]


def test_append_and_overwrite(spark, table):
    table.append(make_df(spark, SCHEMA, [(ONE, "z")]), batch=4)
    assert to_multiset(table.read([ONE, THREE])) == to_multiset(
        [(ONE, "a"), (ONE, "z")]
    )
    table.overwrite(make_df(spark, SCHEMA, [(THREE, "c")]))
    assert (table.partitions(), table.notes()) == ([THREE], {"batch": 4})


def test_failure_before_commit_leaves_table_unchanged(spark, table, stop_before_commit):
    stop_before_commit(table)
    with pytest.raises(SimulatedJobFailure):
        table.replace(make_df(spark, SCHEMA, [(TWO, "c"), (THREE, "d")]))
    assert to_multiset(reopen_table(table).read()) == to_multiset(INITIAL_ROWS)
    assert len(table.obsolete()) == 1


def test_rerun_does_not_duplicate_rows_for_external_readers(spark, table):
    reopen_table(table).replace(make_df(spark, SCHEMA, INITIAL_ROWS))
    parquet_df = spark.read.parquet(table.path.replace("[1]", "*")).select(
        "day", "note"
    )
    assert to_multiset(parquet_df) == to_multiset(INITIAL_ROWS)
    assert sorted(pq.read_table(table.path)["note"].to_pylist()) == ["a", "b", "b"]


@pytest.mark.parametrize("done", range(1, 7))
def test_next_job_completes_interrupted_partition_swap(spark, table, monkeypatch, done):
    original_rename = Folder.rename
    allowed_renames = iter(range(done))

    def rename_or_fail(folder, *names):
        if next(allowed_renames, None) is None:
            raise SimulatedJobFailure
        original_rename(folder, *names)

    monkeypatch.setattr("ringledger.storage.table.SWAP_SECONDS", 0)
    with monkeypatch.context() as patch, pytest.raises(SimulatedJobFailure):
        patch.setattr(Folder, "rename", rename_or_fail)
        table.replace(
            make_df(spark, SCHEMA, [(TWO, "c"), (THREE, "d")]), also=[ONE], batch=1
        )
    assert to_multiset(reopen_table(table).read()) == to_multiset(
        [(TWO, "c"), (THREE, "d")]
    )
    assert reopen_table(table).notes() == {"batch": 1}


def test_only_wide_writes_are_tuned_in_an_isolated_session(spark, table):
    conf_key = "spark.sql.codegen.hugeMethodLimit"
    narrow_df = table.read()
    wide_df = tune_for_write(make_snapshot_df(spark, [{}]))
    assert tune_for_write(narrow_df) is narrow_df
    assert (
        wide_df._jdf.sparkSession().conf().get(conf_key),
        spark.conf.get(conf_key),
    ) == ("3000", "65535")


def test_added_column_is_null_in_existing_files(table):
    assert to_multiset(
        reopen_table(table, f"{SCHEMA}, extra string").read([ONE])
    ) == to_multiset([(ONE, "a", None)])


def test_refresh_recomputes_only_changed_partitions(spark, table, tmp_path):
    derived_table = Table(spark, str(tmp_path / "derived"), SCHEMA, "day")

    def exclude_note_a(df):
        return df.filter("note <> 'a'")

    assert derived_table.refresh_from(table, exclude_note_a) == [ONE, TWO]
    assert derived_table.refresh_from(table, exclude_note_a) == []
    derived_table.replace(make_df(spark, SCHEMA, [(ONE, "written by hand")]))
    assert derived_table.refresh_from(table, exclude_note_a) == [ONE]
    table.replace(make_df(spark, SCHEMA, [(TWO, "a")]))
    assert derived_table.refresh_from(table, exclude_note_a) == [TWO]
    assert derived_table.partitions() == []


def test_expiry_deletes_partitions_written_by_current_run(table):
    retained_paths = table.locations([TWO])
    assert expire_partitions(table, THREE, keep_days=1) == [ONE]
    assert expire_partitions(table, THREE, keep_days=1) == []
    assert (list_day_partitions(table), table.locations(), table.obsolete()) == (
        [f"day={TWO}"],
        retained_paths,
        [],
    )


def test_expiry_soft_deletes_partitions_written_by_earlier_runs(spark, table):
    reopened_table = reopen_table(table)
    expire_partitions(reopened_table, THREE, keep_days=1)
    assert [path.name for path in Path(table.path).glob("day=*")] == [f"day={TWO}"]
    (obsolete_path,) = reopened_table.obsolete()
    assert pq.read_table(f"{obsolete_path}/day={ONE}")["note"].to_pylist() == ["a"]


def test_drop_preserves_files_from_concurrent_writer(spark, table):
    reopen_table(table).append(make_df(spark, SCHEMA, [(ONE, "x")]))
    files = {path.name for path in Path(table.path).rglob("part-*")}
    table.drop([ONE])
    assert {path.name for path in Path(table.path).rglob("part-*")} == files


def test_export_fails_if_path_exists(table, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        export_csv(table.read(), str(tmp_path))


def test_warehouse_supports_per_table_path_overrides(spark, tmp_path):
    assert Warehouse(spark, "root", udc_served=str(tmp_path)).served.path == str(
        tmp_path
    )
    with pytest.raises(ValueError, match="unknown table"):
        Warehouse(spark, "root", udc_serfed=str(tmp_path))
