"""Tests for resolving the work directory used for intermediate data."""

import os
import subprocess
import sys
from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.tables import list_data_files
from tidegauge.session import (
    CHECKPOINT_DIR_KEY,
    WORK_DIR_ENV_VAR,
    materialize,
    new_work_dir,
)


def test_intermediate_data_is_written_to_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY)
    initial_files = list_data_files(checkpoint_dir)
    materialized_df = materialize(spark.range(3))
    assert (
        list_data_files(checkpoint_dir) - initial_files and materialized_df.count() == 3
    )
    assert new_work_dir(spark, "job").startswith(f"{checkpoint_dir}/job-")


def test_cluster_session_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        new_work_dir(SimpleNamespace(conf={}, sparkContext=context), "job")


def test_local_session_falls_back_to_warehouse_dir(monkeypatch):
    monkeypatch.delenv(WORK_DIR_ENV_VAR, raising=False)
    context = SimpleNamespace(master="local[2]", getCheckpointDir=lambda: None)
    conf = {"spark.sql.warehouse.dir": "file:/tables"}
    session = SimpleNamespace(conf=conf, sparkContext=context)
    assert new_work_dir(session, "job").startswith("file:/tables/work.d/job-")


def test_local_run_without_spark_config_uses_work_dir_env_var(awkward, tmp_path):
    command = ["query", "--name", "feed_daily_report", "--source", awkward]
    command += ["--as-of", "2025-01-03 11:00"]
    result = subprocess.run(
        [sys.executable, "-m", "tidegauge", *command],
        cwd=Path(__file__).parents[1],
        env={
            **os.environ,
            "SPARK_CONF_DIR": str(tmp_path),
            WORK_DIR_ENV_VAR: str(tmp_path),
        },
        capture_output=True,
        text=True,
        timeout=300,
    )
    assert "Feed report for 2025-01-02" in result.stdout, result.stderr
    assert any(tmp_path.glob("feed-report-*"))
