"""The shared folder comes from the session and is never guessed."""

from __future__ import annotations

import pytest

from sellermargin.session import RECOMMENDED_CONF, scratch_path, shared_dir


class _Conf:
    def __init__(self, values):
        self.values = values

    def get(self, key, default=None):
        return self.values.get(key, default)


class _Context:
    def __init__(self, checkpoint_dir=None):
        self.checkpoint_dir = checkpoint_dir

    def getCheckpointDir(self):
        return self.checkpoint_dir

    def setCheckpointDir(self, path):
        self.checkpoint_dir = path


class _Session:
    def __init__(self, conf, checkpoint_dir=None):
        self.conf = _Conf(conf)
        self.sparkContext = _Context(checkpoint_dir)


def test_unset_checkpoint_dir_is_an_error():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_dir(_Session({}))


def test_setting_is_used_and_passed_to_the_context():
    session = _Session({"spark.checkpoint.dir": "hdfs://cluster/shared/"})
    assert shared_dir(session) == "hdfs://cluster/shared"
    assert session.sparkContext.getCheckpointDir() == "hdfs://cluster/shared/"
    first, second = scratch_path(session, "job"), scratch_path(session, "job")
    assert first.startswith("hdfs://cluster/shared/sellermargin/job-") and first != second


def test_recommended_settings_keep_adaptive_skew_handling():
    assert RECOMMENDED_CONF["spark.sql.adaptive.enabled"] == "true"
    assert RECOMMENDED_CONF["spark.sql.adaptive.skewJoin.enabled"] == "true"
    assert "spark.sql.requireAllClusterKeysForCoPartition" not in RECOMMENDED_CONF
