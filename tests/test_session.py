"""The shared-folder rule and the broadcast size check."""

from __future__ import annotations

import pytest

from tidewater.session import checkpoint_root


class _Conf:
    def get(self, key, default=None):
        return default


class _Context:
    def __init__(self, master):
        self.master = master
        self.folder = None

    def getCheckpointDir(self):
        return self.folder

    def setCheckpointDir(self, folder):
        self.folder = "file:" + folder


class _Session:
    def __init__(self, master):
        self.conf = _Conf()
        self.sparkContext = _Context(master)


def test_cluster_session_without_shared_folder_is_refused():
    with pytest.raises(RuntimeError):
        checkpoint_root(_Session("yarn"))


def test_local_session_gets_a_scratch_folder():
    session = _Session("local[2]")
    root = checkpoint_root(session)
    assert root.startswith("file:/") and session.sparkContext.getCheckpointDir() == root


def test_session_setting_wins(spark):
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    assert checkpoint_root(spark) == configured.rstrip("/")
