"""The batch command: exports and counts on success, status 1 on missing input."""

from __future__ import annotations

import subprocess
import sys
from pathlib import Path

from tests import census_rows

REPO = Path(__file__).resolve().parents[1]


def _run(*args: str) -> subprocess.CompletedProcess:
    return subprocess.run([sys.executable, "-m", "rollcall", *args], cwd=REPO, capture_output=True,
                          text=True, timeout=600)


def test_cli_writes_exports_and_fails_on_missing_column(spark, scratch):
    census_rows.write_tables(spark, f"{scratch}/in")
    ok = _run("--input", f"{scratch}/in", "--output", f"{scratch}/out")
    assert ok.returncode == 0, ok.stderr[-2000:]
    assert "district_policy_indicators:" in ok.stdout and "elapsed:" in ok.stdout
    assert (Path(scratch) / "out" / "cohort_transitions_state_district").is_dir()

    spark.read.parquet(f"{scratch}/in/enroll1.parquet").drop("c5_g").write.parquet(f"{scratch}/bad/enroll1.parquet")
    for name in ("profile1", "facility", "teacher", "state_anemia"):
        spark.read.parquet(f"{scratch}/in/{name}.parquet").write.parquet(f"{scratch}/bad/{name}.parquet")
    bad = _run("--input", f"{scratch}/bad", "--output", f"{scratch}/out2")
    assert bad.returncode == 1
    assert "c5_g" in bad.stderr


def test_cli_reads_one_folder_per_year(spark, scratch):
    from pyspark.sql import functions as F

    census_rows.write_tables(spark, f"{scratch}/in")
    for name in ("profile1", "facility", "teacher", "enroll1"):
        df = spark.read.parquet(f"{scratch}/in/{name}.parquet")
        for year, folder in (("2023-24", "y23"), ("2024-25", "y24")):
            df.where(F.col("ac_year") == year).write.parquet(f"{scratch}/{folder}/{name}_parquet")
    run = _run("--base-input", f"{scratch}/y23", "--next-input", f"{scratch}/y24",
               "--lookup", f"{scratch}/in", "--output", f"{scratch}/out")
    assert run.returncode == 0, run.stderr[-2000:]
    whole = _run("--input", f"{scratch}/in", "--output", f"{scratch}/out_whole")
    counts = [line for line in run.stdout.splitlines() if " rows -> " in line]
    counts_whole = [line for line in whole.stdout.splitlines() if " rows -> " in line]
    assert [c.split(" -> ")[0] for c in counts] == [c.split(" -> ")[0] for c in counts_whole]
    assert len(counts) == 3
    assert _run("--output", f"{scratch}/x").returncode == 2
