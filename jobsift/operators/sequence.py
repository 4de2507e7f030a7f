"""Gap-free row numbering that scales.

``row_number()`` over an unpartitioned window moves every row into one task.
Here rows are range-partitioned and sorted by their key, and saved. A row's
number is its place in its partition plus the rows of all partitions before it
(one count a partition), so the work does not grow with the partition count.

The sorted rows come from a reliable checkpoint, so a partition that is read
again, say after an executor is lost, gives the same numbers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobsift.config import shared_dir


def number_rows(df: DataFrame, order: Sequence[str], name: str = "id", start: int | Column = 1,
                partitions: int | None = None) -> DataFrame:
    """Add ``name`` = ``start`` + the 0-based rank of each row in ``order`` (nulls first).

    The ordering key must be unique per row for the numbers to be repeatable.
    """
    shared_dir(df.sparkSession)
    ranged = df.repartitionByRange(partitions, *order) if partitions else df.repartitionByRange(*order)
    saved = ranged.sortWithinPartitions(*order).checkpoint()
    placed = saved.withColumns({"_part": F.spark_partition_id(), "_local": F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)})
    sizes = placed.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")  # one row a partition
    first = start if isinstance(start, Column) else F.lit(start)
    return (placed.join(F.broadcast(sizes.select("_part", before.alias("_before"))), "_part")
            .withColumn(name, (first + F.col("_before") + F.col("_local")).cast("bigint"))
            .drop("_part", "_local", "_before"))
