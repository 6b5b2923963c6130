"""Where jobs write: the shared checkpoint folder, never a machine-local one on a cluster."""

from __future__ import annotations

import pytest

from unifeed.session import new_work_dir, shared_root


class _Conf:
    def __init__(self, value):
        self.value = value

    def get(self, key, default=None):
        return self.value if key == "spark.checkpoint.dir" else default


class _Context:
    def __init__(self, master):
        self.master = master

    def getCheckpointDir(self):
        return None


class _Session:
    """A stand-in for a session, made up for the test."""

    def __init__(self, master, checkpoint_dir=None):
        self.conf = _Conf(checkpoint_dir)
        self.sparkContext = _Context(master)


def test_cluster_session_without_shared_folder_is_refused():
    with pytest.raises(RuntimeError):
        shared_root(_Session("yarn"))


def test_configured_folder_is_used():
    assert shared_root(_Session("yarn", "hdfs://nn/ckpt/")) == "hdfs://nn/ckpt"
    assert new_work_dir(_Session("yarn", "hdfs://nn/ckpt"), "t").startswith("hdfs://nn/ckpt/unifeed/t-")


def test_local_session_gets_a_scratch_folder(spark):
    assert shared_root(spark)
