"""Tests for checkpoint and scratch storage, with and without a shared directory."""

from pathlib import Path
from unittest.mock import Mock

import pytest

from ringledger.storage.workspace import (
    checkpoint_reliably,
    scratch,
    get_checkpoint_root,
    work_folder,
)


def make_mock_session(master: str, checkpoint_dir: str | None) -> Mock:
    spark = Mock()
    spark.conf.get.return_value = checkpoint_dir
    spark.sparkContext.master = master
    spark.sparkContext.getCheckpointDir.return_value = None
    return spark


def test_work_paths_are_unique_and_under_checkpoint_dir():
    spark = make_mock_session("yarn", "hdfs:///shared/")
    first_path, second_path = (work_folder(spark, "job") for _ in range(2))
    assert first_path != second_path and first_path.startswith("hdfs:///shared/job-")


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_session_requires_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_root(make_mock_session(master, None))


def test_local_session_defaults_to_temp_checkpoint_dir():
    spark = make_mock_session("local[2]", None)
    root = get_checkpoint_root(spark)
    assert Path(root).is_dir()
    spark.sparkContext.setCheckpointDir.assert_called_once_with(root)


def test_checkpoint_is_unaffected_by_source_changes(spark, tmp_path):
    source_path = tmp_path / "numbers.txt"
    source_path.write_text("2011")
    checkpointed_df = checkpoint_reliably(spark.read.text(str(source_path)))
    source_path.write_text("2012")
    assert checkpointed_df.first().value == "2011"


def test_scratch_tables_are_deleted_on_context_exit(spark):
    with scratch(spark, "test") as materialize:
        scratch_df = materialize(spark.range(3))
        data_file = Path(scratch_df.inputFiles()[0].removeprefix("file://"))
        assert scratch_df.count() == 3 and data_file.exists()
    assert not data_file.parents[1].exists() and data_file.parents[2].exists()
