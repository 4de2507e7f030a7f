"""Run settings shared by the jobs: the run time and the shared work folder."""

from __future__ import annotations

import datetime as _dt
import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Run time used when a caller gives none. Every clock read in the library goes
# through an explicit ``as_of`` so that reruns give the same rows.
DEFAULT_AS_OF = _dt.datetime(2025, 7, 1, 0, 0, 0)


def as_of_value(as_of=None) -> _dt.datetime:
    """Normalise an ``as_of`` argument (datetime, ISO text or None) to a datetime."""
    if as_of is None:
        return DEFAULT_AS_OF
    if isinstance(as_of, _dt.datetime):
        return as_of
    if isinstance(as_of, _dt.date):
        return _dt.datetime(as_of.year, as_of.month, as_of.day)
    return _dt.datetime.fromisoformat(str(as_of))


def time_literal(value: _dt.datetime) -> Column:
    """A timestamp without zone; ``F.lit`` of a datetime would shift it when the driver is not on UTC."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def build_session(master: str = "local[*]", app: str = "jobsift", shuffle_partitions: int = 8,
                  extra: dict | None = None) -> SparkSession:
    """Session with the settings the jobs are tuned for (UTC, AQE, no UI)."""
    builder = (
        SparkSession.builder.master(master).appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        # Shuffled offers and pages are small in bytes (compressed text) but
        # costly per row (regex and HTML work); a small minimum keeps one task
        # per core after a shuffle of a few MB instead of merging into one or two.
        .config("spark.sql.adaptive.coalescePartitions.minPartitionSize", "256k")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        # MIN/MAX/COUNT over Parquet answered from file footers (next-id lookups).
        .config("spark.sql.parquet.aggregatePushdown", "true")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set (it is the folder every executor can reach).
    Only a local-mode session without it gets a fresh temporary folder, as in
    tests; a cluster session without it is an error rather than a silent write
    to one machine's disk.
    """
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not path:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        path = tempfile.mkdtemp(prefix="jobsift-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(path)
    return path.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, never-reused output folder under the shared folder."""
    base = shared_dir(spark)
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{base}/jobsift/{name}/{stamp}-{uuid.uuid4().hex[:12]}"


def table_path(tables_dir: str, name: str) -> str:
    """Location of one input table inside a folder of Parquet tables."""
    return os.path.join(tables_dir, f"{name}.parquet")


@contextmanager
def shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Within it, Spark deletes the shuffle files of a query as soon as the query's result is stored.

    For jobs of many steps that each store a small result: their shuffle files
    would otherwise stay on disk until the driver collects garbage.
    """
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting, "false")
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.set(setting, before)
