"""The shared folder for intermediate tables."""

from types import SimpleNamespace

import pytest

from tillroll.session import TABLE_ROOT_KEY, checkpoint_dir


def session(master, **settings):
    """A stand-in for a session on a cluster, which tests can't start."""
    chosen = []
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: chosen[-1] if chosen else None, setCheckpointDir=chosen.append)
    conf = {"spark.sql.warehouse.dir": "file:/here/warehouse"} | settings
    return SimpleNamespace(sparkContext=context, conf=SimpleNamespace(get=lambda key, default=None: conf.get(key, default)))


def test_a_cluster_must_name_a_shared_folder():
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        checkpoint_dir(session("spark://host:7077"))
    assert checkpoint_dir(session("yarn", **{"spark.checkpoint.dir": "/shared/steps"})) == "/shared/steps"
    assert checkpoint_dir(session("yarn", **{TABLE_ROOT_KEY: "/shared/tables"})) == "/shared/tables/_checkpoints"
    assert checkpoint_dir(session("local[2]")) == "/here/warehouse/_checkpoints"
