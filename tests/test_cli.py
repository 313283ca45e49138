"""The command-line runner writes a job's result as Parquet."""

from __future__ import annotations

import os

import pytest

from tripgrid.__main__ import main


def test_runner_writes_job_result(spark, data_dir, scratch):
    out = os.path.join(scratch, "top_sites")
    main(["bookings.top_sites", os.path.join(data_dir, "sf0.001"), out, "--master", "local[2]"])
    rows = spark.read.parquet(out).orderBy("rank").collect()
    assert [r.rank for r in rows] == list(range(1, len(rows) + 1)) and 0 < len(rows) <= 10


def test_runner_refuses_an_existing_output(spark, data_dir, scratch):
    out = os.path.join(scratch, "twice")
    main(["weather.monthly_temp_range", os.path.join(data_dir, "sf0.001"), out])
    with pytest.raises(Exception):
        main(["weather.monthly_temp_range", os.path.join(data_dir, "sf0.001"), out])
