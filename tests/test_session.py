"""Where checkpoints go."""

import os
import subprocess
import sys

import pytest

from tidelog.session import checkpoint_root


class _Conf:
    def __init__(self, values):
        self.values = values

    def get(self, key, default=None):
        return self.values.get(key, default)

    def set(self, key, value):
        self.values[key] = value


class _Context:
    def __init__(self, master, ckpt=None):
        self.master = master
        self.ckpt = ckpt

    def getCheckpointDir(self):
        return self.ckpt

    def setCheckpointDir(self, d):
        self.ckpt = d


class _Session:
    # a stand-in for a session on a cluster, made up for the test
    def __init__(self, master, conf=None, ckpt=None):
        self.conf = _Conf(dict(conf or {}))
        self.sparkContext = _Context(master, ckpt)


def test_cluster_without_a_shared_folder_is_an_error():
    with pytest.raises(RuntimeError):
        checkpoint_root(_Session("spark://cluster:7077"))


def test_configured_folder_is_used_and_registered():
    s = _Session("spark://cluster:7077", conf={"spark.checkpoint.dir": "hdfs:///shared/ckpt"})
    assert checkpoint_root(s) == "hdfs:///shared/ckpt"
    assert s.sparkContext.getCheckpointDir() == "hdfs:///shared/ckpt"


def test_local_sessions_get_a_fresh_folder():
    s = _Session("local[2]")
    d = checkpoint_root(s)
    assert d and s.sparkContext.getCheckpointDir() == d == checkpoint_root(s)


def test_plain_session_without_the_setting():
    """A real session in a process of its own, where nothing names a folder."""
    code = """
from pyspark.sql import SparkSession
from tidelog.session import checkpoint_root
s = SparkSession.builder.master("local[1]").config("spark.ui.enabled", "false").getOrCreate()
assert checkpoint_root(s) == checkpoint_root(s)
assert s.range(3).checkpoint().count() == 3
"""
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    subprocess.run([sys.executable, "-c", code], cwd=root, check=True, timeout=300)
