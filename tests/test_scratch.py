"""Tests for the storage location and cleanup of intermediate tables."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from reelgraph import storage
from reelgraph.scratch import RollingScratch, Scratch, materialize, get_shared_folder


def fake_cluster_session(master: str = "yarn", **conf: str):
    """Return a SparkSession stub with only the attributes that ``get_shared_folder`` reads."""
    return SimpleNamespace(
        conf=conf,
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )


def test_cluster_uses_configured_checkpoint_dir():
    assert (
        get_shared_folder(
            fake_cluster_session(**{"spark.checkpoint.dir": "hdfs:///checkpoints/"})
        )
        == "hdfs:///checkpoints"
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_without_checkpoint_dir_raises(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(fake_cluster_session(master))


def test_local_mode_falls_back_to_default_dir():
    assert get_shared_folder(fake_cluster_session("local[2]")) == get_shared_folder(
        fake_cluster_session("local")
    )


def test_scratch_context_removes_only_its_own_tables(spark):
    outer_df = materialize(spark.range(5))
    with Scratch(spark) as scratch:
        assert scratch.path.startswith(get_shared_folder(spark))
        assert all(
            Path(scratch.path).name in file
            for file in materialize(spark.range(3)).inputFiles()
        )
    assert not storage.exists(spark, scratch.path)
    assert outer_df.count() == 5


def test_rolling_scratch_keeps_only_latest_and_explicitly_retained_iterations(spark):
    with Scratch(spark):
        rolling_scratch = RollingScratch(spark)
        scopes = []
        for iteration in range(3):
            with rolling_scratch.next_pass() as scratch:
                materialize(spark.range(1))
            scopes.append(rolling_scratch.lend() if iteration == 0 else scratch)
        assert [storage.exists(spark, scratch.path) for scratch in scopes] == [
            True,
            False,
            True,
        ]
