"""Shared-folder resolution: read from the session, never a local folder on a cluster."""

from __future__ import annotations

import pytest

from shoplane.session import run_dir, shared_dir


class _Context:
    def __init__(self, master, current=None):
        self.master = master
        self.current = current

    def getCheckpointDir(self):
        return self.current

    def setCheckpointDir(self, path):
        self.current = path


class _Conf:
    def __init__(self, values):
        self.values = values

    def get(self, key, default=None):
        return self.values.get(key, default)


class _Session:
    """A stand-in exposing only what the folder lookup reads."""

    def __init__(self, master, conf=None, current=None):
        self.sparkContext = _Context(master, current)
        self.conf = _Conf(conf or {})


def test_cluster_without_setting_fails():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_dir(_Session("yarn"))


def test_setting_is_read_from_the_session():
    session = _Session("yarn", {"spark.checkpoint.dir": "hdfs://shared/ckpt/"})
    assert shared_dir(session) == "hdfs://shared/ckpt"
    assert session.sparkContext.current == "hdfs://shared/ckpt/"
    assert run_dir(session, "job").startswith("hdfs://shared/ckpt/shoplane-runs/job/")


def test_existing_checkpoint_folder_wins():
    session = _Session("yarn", {"spark.checkpoint.dir": "hdfs://other"}, current="hdfs://shared/ckpt")
    assert shared_dir(session) == "hdfs://shared/ckpt"
