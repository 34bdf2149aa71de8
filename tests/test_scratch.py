"""Test the storage location and cleanup of intermediate results."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from reeltally.sources.scratch import Workspace, materialize, shared_folder


def create_stub_session(master, conf):
    checkpoint_dirs = []
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=context, conf=conf), checkpoint_dirs


def test_uses_configured_checkpoint_dir():
    session, checkpoint_dirs = create_stub_session(
        "yarn", {"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert [shared_folder(session)] == checkpoint_dirs == ["hdfs:///shared"]


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(create_stub_session(master, {})[0])


def test_local_session_creates_checkpoint_dir():
    session, checkpoint_dirs = create_stub_session("local[2]", {})
    assert Path(shared_folder(session)).is_dir() and checkpoint_dirs


def test_workspace_cleanup_deletes_only_its_own_tables(spark):
    with Workspace(spark) as workspace:
        temporary = workspace.save(spark.range(3))
        materialized = materialize(temporary)
    assert not any(
        Path(urlparse(file).path).exists() for file in temporary.inputFiles()
    )
    assert materialized.count() == 3
    assert all(
        urlparse(shared_folder(spark)).path in file
        for file in materialized.inputFiles()
    )
