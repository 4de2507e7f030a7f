"""Reading warehouse tables from files or a JDBC database."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_jdbc_table(spark: SparkSession, url: str, table: str, partition_column: str = "id",
                    partitions: int = 8, properties: dict | None = None) -> DataFrame:
    """Read a database table in ``partitions`` parallel ranges of ``partition_column``.

    Bounds come from one ``min``/``max`` query; Spark then issues one range
    query per partition (rows outside the bounds land in the end ranges, so
    every row is read exactly once). Credentials come only from ``properties``.
    """
    props = dict(properties or {})
    bounds = (spark.read.format("jdbc").option("url", url).options(**props)
              .option("query", f"SELECT MIN({partition_column}) AS lo, MAX({partition_column}) AS hi FROM {table}")
              .load().first())
    lo, hi = bounds[0], bounds[1]
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table).options(**props)
    if lo is None:
        return reader.load()
    return (reader.option("partitionColumn", partition_column).option("lowerBound", str(lo))
            .option("upperBound", str(int(hi) + 1)).option("numPartitions", str(partitions)).load())


def read_in_id_ranges(table: DataFrame, column: str = "id", partitions: int = 8) -> DataFrame:
    """A stored table read in ``partitions`` contiguous ranges of ``column``, each row once.

    Each range is a scan with its own filter, so no row is shuffled, and files or row
    groups outside the range are skipped by their statistics. That needs files clustered
    by ``column``, as ``Warehouse.compact`` writes them; in others, most are read for every
    range. Rows without a value are in the first range.
    """
    low, high = table.agg(F.min(column), F.max(column)).first()
    if low is None or partitions < 2:
        return table
    width = (high - low) // partitions + 1
    starts = list(range(low + width, high + 1, width))
    value = F.col(column)
    ranges = [table.where((value < F.lit(starts[0])) | value.isNull())] if starts else [table]
    for start, end in zip(starts, [*starts[1:], None]):
        ranges.append(table.where(value >= F.lit(start) if end is None else (value >= F.lit(start)) & (value < F.lit(end))))
    return reduce(DataFrame.unionByName, ranges)
