"""Reading from the first source that has data."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

log = logging.getLogger(__name__)


def first_non_empty(loaders: Sequence[tuple[str, Callable[[], DataFrame]]]) -> tuple[str | None, DataFrame | None]:
    """(name, rows) of the first source, in order, that loads without error and has a row.

    Used for reports that read the warehouse database, else the S3 snapshot,
    else the local snapshot. A source that fails to load counts as empty.
    """
    for name, load in loaders:
        try:
            df = load()
            if not df.isEmpty():
                return name, df
        except Exception as exc:  # an unreachable source is skipped, the next one is tried
            log.warning("source %s unavailable: %s", name, exc)
    return None, None


def newest_run(spark, root: str) -> str | None:
    """The most recently modified run folder directly under ``root`` (None when there is none).

    Jobs write each run to a fresh folder; readers of "the latest output" take
    the newest one, by modification time and then name.
    """
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return None
    runs = [(st.getModificationTime(), st.getPath().getName(), st.getPath().toString())
            for st in fs.listStatus(path) if st.isDirectory()]
    return max(runs)[2] if runs else None


def read_newest_run(spark, root: str, schema, fmt: str = "parquet"):
    """Rows of the newest run folder under ``root``, or an empty frame when there is no run."""
    run = newest_run(spark, root)
    if run is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).format(fmt).load(run)
