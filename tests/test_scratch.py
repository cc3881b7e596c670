from pathlib import Path
from unittest.mock import Mock

import pytest

from ledgerflow import scratch


def mock_session_without_checkpoint_dir(master: str) -> Mock:
    session = Mock()
    session.conf.get.return_value = None
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_intermediate_tables_use_configured_scratch_dir(spark):
    scratch_dir = scratch.shared_folder(spark)
    assert (
        spark.conf.get(scratch.SHARED_FOLDER_SETTING, scratch_dir).rstrip("/")
        == scratch_dir
    )
    assert scratch.new_scratch_path(spark, "a").startswith(scratch_dir)
    assert scratch.new_scratch_path(spark, "a") != scratch.new_scratch_path(spark, "a")
    assert scratch.written(spark.range(5), "five").count() == 5


def test_cluster_session_requires_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.shared_folder(mock_session_without_checkpoint_dir("yarn"))


def test_local_session_creates_checkpoint_dir():
    session = mock_session_without_checkpoint_dir("local[2]")
    scratch_dir = scratch.shared_folder(session)
    assert Path(scratch_dir).is_dir()
    session.sparkContext.setCheckpointDir.assert_called_once_with(scratch_dir)
