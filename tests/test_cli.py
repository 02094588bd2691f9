"""The command-line runner lists every job and writes a job's result."""

from __future__ import annotations

import tempfile

from support import tables_dir
from paylens import cli


def test_catalogue_has_the_jobs():
    names = set(cli.available_jobs())
    assert {"merchants_mart", "full_refresh", "streaming_transaction_dedup", "customer_rfm"} <= names


def test_runs_a_job_to_parquet(spark):
    out = tempfile.mkdtemp(prefix="paylens-cli-") + "/behavior"
    assert cli.main(["payment_behavior_mart", tables_dir("sf0.001"), "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0
