"""Tests for working directories under the shared checkpoint directory."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from loanloom.errors import SetupError
from loanloom.runtime.workspace import (
    discard_working_folders,
    materialize,
    shared_folder,
)


def make_stub_session(master, settings):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=settings, sparkContext=context)


def test_cluster_requires_checkpoint_dir():
    configured_session = make_stub_session(
        "yarn", {"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert shared_folder(configured_session) == "hdfs:///shared"
    with pytest.raises(SetupError, match="spark.checkpoint.dir"):
        shared_folder(make_stub_session("yarn", {}))


def test_cleanup_removes_only_current_run_directories(spark):
    materialized_df = materialize(spark.range(3), "numbers")
    working_dir = Path(materialized_df.inputFiles()[0].removeprefix("file://")).parent
    assert working_dir.is_relative_to(shared_folder(spark).removeprefix("file:"))
    discard_working_folders(spark)
    assert working_dir.parent.exists() and not working_dir.exists()
