"""Filing scraped postings into the raw zone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def land_raw_postings(batch_postings: DataFrame, out_dir: str, spread: int = 8) -> DataFrame:
    """Write postings as JSON under source / query / location / collected day; return batch sizes.

    The day is the date of the batch's metadata timestamp and a null location
    is filed as ``all``. Counts come from the written folder, so they describe
    what was actually landed.
    """
    staged = batch_postings.withColumn("location", F.coalesce(F.col("location"), F.lit("all"))).withColumn(
        "collected_date", F.try_to_date(F.regexp_extract(F.col("batch_timestamp"), r"^(\d{4}-\d{2}-\d{2})", 1),
                                        "yyyy-MM-dd"))
    # Rows of one folder go to up to ``spread`` tasks (a salt on the posting's
    # position), so a query holding a large share of all postings is written
    # in parallel instead of by one task.
    keys = ["source", "query", "location", "collected_date"]
    salt = F.pmod(F.xxhash64("path", "position"), F.lit(spread))
    (staged.repartition(*[F.col(k) for k in keys], salt)
     .write.mode("errorifexists").partitionBy(*keys).json(out_dir))
    landed = batch_postings.sparkSession.read.schema(staged.schema).json(out_dir)
    return landed.groupBy("source", "query", "location", "collected_date").agg(
        F.count(F.lit(1)).alias("n_postings"), F.count_distinct("path").alias("n_batches"))
