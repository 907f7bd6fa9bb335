"""The command line runs a job end to end in its own process."""

from __future__ import annotations

import os
import subprocess
import sys

from tests.conftest import data_dir


def test_report_command_writes_text(tmp_dir):
    out = os.path.join(tmp_dir, "carrier")
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    cmd = [sys.executable, "-m", "adlens", "--master", "local[2]", "report", "carrier",
           os.path.join(data_dir("sf0.001"), "adlog.parquet"), out]
    subprocess.run(cmd, cwd=root, check=True, timeout=300, capture_output=True)
    lines = []
    for name in os.listdir(out):
        if name.startswith("part-"):
            with open(os.path.join(out, name), encoding="utf-8") as fh:
                lines += fh.read().splitlines()
    assert lines and all(line.startswith("(") and len(line.split(")")[-1].split(",")) == 10
                         for line in lines)
