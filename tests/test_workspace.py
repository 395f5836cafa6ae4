"""Checkpoint directory selection. Sessions are mocked because tests can't start a cluster."""

from unittest.mock import Mock

import pytest

from weighbridge.sources import workspace


def make_mock_session(master: str, checkpoint_dir: str | None) -> Mock:
    spark = Mock()
    spark.conf.get.return_value = checkpoint_dir
    spark.sparkContext.master = master
    spark.sparkContext.getCheckpointDir.return_value = None
    return spark


def test_uses_configured_checkpoint_dir():
    spark = make_mock_session("yarn", "hdfs:///shared/")
    assert workspace.new_folder(spark, "prices").startswith("hdfs:///shared/prices-")
    spark.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared/")


def test_cluster_requires_configured_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.ensure_checkpoint_dir(make_mock_session("yarn", None))


def test_local_mode_falls_back_to_temp_dir(tmp_path, monkeypatch):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    spark = make_mock_session("local[4]", None)
    workspace.ensure_checkpoint_dir(spark)
    (checkpoint_dir,) = tmp_path.iterdir()
    spark.sparkContext.setCheckpointDir.assert_called_once_with(str(checkpoint_dir))
