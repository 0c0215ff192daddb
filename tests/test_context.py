"""Where jobs write: the shared folder named by the session, or a fallback."""

import pytest

from regionlens import context


class _Conf:
    def __init__(self, values):
        self.values = values

    def get(self, key, default=None):
        return self.values.get(key, default)


class _Context:
    def __init__(self, folder=None):
        self.folder = folder
        self.applicationId = "app-test"

    def getCheckpointDir(self):
        return self.folder

    def setCheckpointDir(self, folder):
        self.folder = f"file:{folder}/0000-uuid"


class _Session:
    """A stand-in session exposing only what the folder lookup reads."""

    def __init__(self, conf, folder=None):
        self.conf = _Conf(conf)
        self.sparkContext = _Context(folder)


def test_setting_wins():
    assert context.shared_dir(_Session({"spark.checkpoint.dir": "hdfs://nn/shared/"})) == "hdfs://nn/shared"


def test_context_folder_is_used_without_setting():
    session = _Session({}, "hdfs://nn/ckpt/1234-uuid")
    assert context.shared_dir(session) == "hdfs://nn/ckpt"


def test_fallback_folder_is_made_once_and_set():
    session = _Session({"spark.master": "local[2]"})
    first = context.shared_dir(session)
    assert session.sparkContext.getCheckpointDir().startswith(f"file:{first}")
    assert context.shared_dir(session) == f"file:{first}"


def test_a_cluster_without_a_shared_folder_is_an_error():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        context.shared_dir(_Session({"spark.master": "yarn"}))
