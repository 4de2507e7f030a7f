"""Inputs at the edge of what the sources can hold, with expected values worked out by hand. All rows are made up."""

import datetime as dt
import os
import subprocess
import sys

from pyspark.sql import functions as F

from jobsift.functions import dates
from jobsift.operators import html_fields, loads, sequence
from jobsift.plans import board_jobs, pipelines


def test_posting_load_equals_upsert_of_all_records(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    loaded, merged = (f(spark, folder).select("id", "title", "url", "source") for f in (pipelines.posting_load, board_jobs.posting_upsert))
    assert loaded.exceptAll(merged).isEmpty() and merged.exceptAll(loaded).isEmpty()


def test_numbers_do_not_depend_on_partitions(spark):
    rows = spark.range(500).select((F.col("id") * 37 % 500).alias("k"))
    for partitions in (1, 7, 300):
        got = sequence.number_rows(rows, ["k"], start=10, partitions=partitions)
        assert got.where("id <> k + 10").isEmpty() and got.count() == 500


def test_run_time_is_kept_when_python_is_not_on_utc():
    code = ("from jobsift.config import build_session, time_literal; import datetime as d; s = build_session('local[1]');"
            "print(s.range(1).select(time_literal(d.datetime(2025, 7, 1)).cast('string')).first()[0])")
    env = os.environ | {"TZ": "Europe/Paris", "PYTHONPATH": os.pathsep.join(sys.path)}
    out = subprocess.run([sys.executable, "-c", code], env=env, capture_output=True, text=True, timeout=120)
    assert out.stdout.strip() == "2025-07-01 00:00:00", out.stderr[-500:]


def test_absurd_relative_date_has_no_value(spark):
    rows = spark.createDataFrame([("il y a 9999999 ans",), ("il y a 2 jours",)], "t string")
    got = [r[0] for r in rows.select(dates.resolve_publication_date(F.col("t"), dt.datetime(2025, 7, 1))).collect()]
    assert got == [dates.DATE_SENTINEL, "2025-06-29T00:00:00Z"]


def test_deeply_nested_text():
    page = html_fields.read_page("<body><h1>Top</h1>" + "<p><div>" * 5000 + "deep")
    assert page["title"] == "Top" and page["body_text"] == "Top\ndeep"


def test_csv_keeps_outer_spaces(spark, tmp_path):
    rows = spark.createDataFrame([(" a ",)], "id string")
    assert loads.write_csv_export(rows, str(tmp_path / "out")).first()[0] == " a "
