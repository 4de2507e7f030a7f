"""Loads all collected files month by month into one lasting warehouse."""

from __future__ import annotations

import datetime as _dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsift.config import new_run_dir, table_path
from jobsift.operators.store import Warehouse
from jobsift.plans import inputs
from jobsift.plans.pipelines import load_api_offers, load_postings
from jobsift.sources import api, board

log = logging.getLogger(__name__)


def _month(day) -> F.Column:
    return F.date_format(day, "yyyy-MM")


def load_month(store: Warehouse, month: str, api_files: DataFrame, scrape_files: DataFrame) -> int:
    """One load of a calendar month (``yyyy-MM``): its API pages by collection day and its record files by writing time.

    Rows are stamped with the first instant of the next month. All four tables
    switch to the new rows together; if anything fails, none does.
    """
    first = _dt.date.fromisoformat(f"{month}-01")
    after = (first + _dt.timedelta(days=32)).replace(day=1)
    run_time, since = _dt.datetime(after.year, after.month, 1), store.version()
    folder = store.new_folder(month)
    load_api_offers(api_files, store.read("offers", since), f"{folder}/offers", first, after - _dt.timedelta(days=1), run_time)
    records = board.posting_records(scrape_files.where(_month("modified_at") == month))
    load_postings(records, store.read("jobs", since), store.read("skills", since), store.read("job_skills", since), folder, run_time)
    added = {"offers": "offers", "jobs": "jobs_delta", "skills": "skills_added", "job_skills": "job_skills_added"}
    return store.commit(since, {name: f"{folder}/{part}" for name, part in added.items()}, load=month)


def backfill(store: Warehouse, api_files: DataFrame, scrape_files: DataFrame, again: bool = False) -> DataFrame:
    """Loads every month that has files and is not loaded yet, oldest first, and returns the postings table.

    ``again`` also repeats loaded months, for files that came late. That changes
    nothing where there are none.
    """
    days = api_files.select(_month(api.collection_day(F.col("file_name"))).alias("month"))
    written = scrape_files.where(F.col("path").contains("/processed/")).select(_month("modified_at").alias("month"))
    done = set() if again else set(store.record()["loads"])
    for month in sorted(r["month"] for r in days.union(written).distinct().collect() if r["month"] is not None):
        if month not in done:
            log.info("month %s loaded as version %d", month, load_month(store, month, api_files, scrape_files))
    return store.read("jobs")


def warehouse_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The postings table of a new warehouse that starts from the stored tables and takes in all files."""
    store = Warehouse(spark, new_run_dir(spark, "backfill"))
    store.commit(0, {name: table_path(tables_dir, f"wh_{name}") for name in store.names})
    return backfill(store, inputs.api_files(spark, tables_dir), inputs.scrape_files(spark, tables_dir))
