"""The command line, in a process whose tasks cannot import this package."""

import os
import subprocess
import sys
from pathlib import Path

import pyarrow.parquet as pq

from tidegauge.session import WORK_DIR_ENV_VAR

# Only the submitting process learns where the package is.
LAUNCHER = f"""
import runpy, sys
sys.path.insert(0, {str(Path(__file__).parents[2])!r})
runpy.run_module("tidegauge.llm", run_name="__main__")
"""


def test_a_query_runs_although_tasks_cannot_import_the_package(sample, tmp_path):
    command = [
        "exact_duplicates",
        "--source",
        sample(0.001),
        "--output",
        f"{tmp_path}/out",
    ]
    finished = subprocess.run(
        [sys.executable, "-c", LAUNCHER, *command],
        cwd=tmp_path,
        env={**os.environ, "PYTHONPATH": "", WORK_DIR_ENV_VAR: str(tmp_path)},
        capture_output=True,
        text=True,
        timeout=300,
    )
    assert finished.returncode == 0, finished.stderr
    assert sum(pq.read_table(tmp_path / "out")["kept"].to_pylist()) == 189
