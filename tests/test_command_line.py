"""The command-line runner runs a job and saves its result."""

from __future__ import annotations

from conftest import data_dir
from strata.__main__ import job_names, main


def test_every_listed_job_is_runnable_by_name():
    names = job_names()
    assert "warehouse_refresh" in names and "revenue_by_category" in names
    assert "star_from_feeds" not in names


def test_main_writes_the_result(spark, tmp_path):
    out = tmp_path / "domains"
    main(["category_domains", data_dir("sf0.001"), "--output", str(out)])
    written = spark.read.parquet(str(out))
    assert written.columns == ["column_name", "value"]
    assert written.count() > 0
