"""Tables stored in buckets of a key, so that later joins and counts by that key move no rows.

Storing a table this way moves each row once. That pays off for tables that many reports
join on the same key, such as postings and their skill links.
"""

from __future__ import annotations

import hashlib
import re
import uuid

from pyspark.sql import DataFrame, SparkSession


def write_buckets(table: DataFrame, folder: str, key: str, buckets: int | None = None) -> str:
    """Stores ``table`` under ``folder`` in buckets of ``key`` and returns the path for :func:`read_buckets`.

    Tables are joined without a shuffle if they have equally many buckets, by default
    ``spark.sql.shuffle.partitions``. Each bucket is one file, sorted by the key. Rows
    without a key share a bucket.
    """
    buckets = buckets or int(table.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    path = f"{folder.rstrip('/')}/{key}-{buckets}"
    name = f"buckets_{uuid.uuid4().hex}"
    table.repartition(buckets, key).write.format("parquet").bucketBy(buckets, key).sortBy(key).option("path", path).saveAsTable(name)
    table.sparkSession.sql(f"DROP TABLE {name}")  # only the catalog's entry; the files stay, as their place was given
    return path


def read_buckets(spark: SparkSession, path: str) -> DataFrame:
    """A table stored by :func:`write_buckets`, also in a later session. The key and the number of buckets are in its path."""
    stored = re.fullmatch(r".*/(\w+)-(\d+)", path.rstrip("/"))
    if not stored:
        raise ValueError(f"no bucketed table: {path}")
    key, buckets = stored.groups()
    name = f"buckets_{hashlib.sha256(path.encode()).hexdigest()[:32]}"
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in spark.read.parquet(path).schema)
    place = path.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet "
              f"CLUSTERED BY (`{key}`) SORTED BY (`{key}`) INTO {buckets} BUCKETS LOCATION '{place}'")
    return spark.table(name)
