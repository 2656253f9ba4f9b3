"""Tests for the jobs' command-line entry point and documentation."""

import os
import subprocess
import sys
from pathlib import Path

import pyarrow.parquet as pq

import marketlens
from marketlens.llm.__main__ import JOBS
from tests.llm.texts import write_corpus

PACKAGE_DIR = Path(marketlens.__file__).parent


def test_cli_runs_job_without_package_installed_on_workers(tmp_path):
    source = write_corpus(tmp_path, documents=[{"doc_id": 1, "text": "the"}])
    script = f"import sys; sys.path.append({str(PACKAGE_DIR.parent)!r}); from marketlens.llm.__main__ import main; main()"
    command = [sys.executable, "-c", script, "token_counts", source, "counts"]
    subprocess.run(
        command,
        cwd=tmp_path,
        env=os.environ | {"PYTHONPATH": ""},
        check=True,
        timeout=300,
    )
    assert pq.read_table(tmp_path / "counts")["n_tokens"].to_pylist() == [1]


def test_every_job_is_documented():
    readme = (PACKAGE_DIR / "llm" / "README.md").read_text(encoding="utf-8")
    assert [job for job in JOBS if f"`{job.__name__}`" not in readme] == []
