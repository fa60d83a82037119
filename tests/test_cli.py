"""The command-line runner saves a job's result as Parquet."""

from __future__ import annotations

import os
import subprocess
import sys

import pyarrow.parquet as pq


def test_cli_saves_a_job_result(sf001, tmp_path):
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    out = tmp_path / "class_counts"
    env = {**os.environ, "PYTHONPATH": repo}
    subprocess.run([sys.executable, "-m", "folia", "class_counts", sf001, str(out)], check=True, env=env,
                   cwd=str(tmp_path), capture_output=True, timeout=600)
    table = pq.read_table(str(out))
    assert table.column_names == ["label", "n"] and table.num_rows > 0


def test_cli_rejects_unknown_jobs(sf001, tmp_path):
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = {**os.environ, "PYTHONPATH": repo}
    done = subprocess.run([sys.executable, "-m", "folia", "no_such_job", sf001, str(tmp_path / "x")],
                          env=env, cwd=str(tmp_path), capture_output=True, timeout=600)
    assert done.returncode != 0 and b"unknown job" in done.stderr
