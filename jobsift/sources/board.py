"""Files written by the job-board scraper.

Two shapes share the file table: batch files of the raw zone
(``{"metadata": ..., "jobs": [...]}``) and record files of the processed zone
(an array of flat records, or one record). Both are parsed in the JVM with
explicit schemas; a file that does not parse contributes no rows.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobsift import schemas

log = logging.getLogger(__name__)

RECORD_FIELDS = ["title", "company", "location", "description", "url", "contract_type", "source", "scraped_at"]
BATCH_FIELDS = ["url", "title", "company", "location", "contract_type", "description", "category",
                "experience", "salary", "publication_date"]


def read_scrape_files(spark: SparkSession, path: str) -> DataFrame:
    """The file table of scraper output."""
    return spark.read.schema(schemas.SCRAPE_FILES).parquet(path)


def record_files(files: DataFrame) -> DataFrame:
    """Files of the processed zone, with ``records`` (null when the body does not parse).

    A JSON array gives its elements; a single object is read as a one-element array.
    """
    processed = files.where(F.col("path").contains("/processed/"))
    return processed.withColumn("records", F.from_json("body", T.ArrayType(schemas.POSTING_RECORD)))


def posting_records(files: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per flat posting record of the processed zone, positioned within its file."""
    # Outer, and filtered on the element alone: a filter on the array would have every body parsed twice.
    exploded = record_files(files).select("path", "store", *carry, F.posexplode_outer("records").alias("position", "r"))
    return exploded.where(F.col("r").isNotNull()).select(
        "path", "store", *carry, F.col("position").cast("int").alias("position"),
        *[F.col(f"r.{c}").alias(c) for c in RECORD_FIELDS])


def batch_files(files: DataFrame) -> DataFrame:
    """Files of the raw zone with ``batch`` parsed and a ``parsed`` flag."""
    raw = files.where(F.col("path").contains("/raw/"))
    batch = F.from_json("body", schemas.SCRAPE_BATCH, {"columnNameOfCorruptRecord": schemas.CORRUPT})
    return (raw.withColumn("batch", batch)
            .withColumn("parsed", F.col("batch").isNotNull() & F.col(f"batch.{schemas.CORRUPT}").isNull()))


def scrape_batch_postings(files: DataFrame) -> DataFrame:
    """One row per posting of every batch file, with the batch metadata.

    A batch is never read as one blank posting; sentinel phrases stay as text.
    """
    jobs = F.when(F.col("parsed"), F.col("batch.jobs"))
    exploded = batch_files(files).select("path", "batch.metadata", F.posexplode_outer(jobs).alias("position", "j"))
    exploded = exploded.where(F.col("j").isNotNull())
    return exploded.select(
        "path", F.col("position").cast("int").alias("position"),
        F.col("metadata.source").alias("source"), F.col("metadata.query").alias("query"),
        F.col("metadata.location").alias("location"), F.col("metadata.timestamp").alias("batch_timestamp"),
        F.col("metadata.total_jobs").try_cast("int").alias("total_jobs"),
        F.col("j.url").alias("url"), F.col("j.title").alias("title"), F.col("j.company").alias("company"),
        F.col("j.location").alias("job_location"), F.col("j.contract_type").alias("contract_type"),
        F.col("j.description").alias("description"), F.col("j.category").alias("category"),
        F.col("j.experience").alias("experience"), F.col("j.salary").alias("salary"),
        F.col("j.publication_date").alias("publication_date"),
    )


def first_available_store(files: DataFrame, stores: tuple[str, ...] = ("s3", "local")) -> str | None:
    """The first store, in order, holding at least one readable posting record."""
    for store in stores:
        if not posting_records(files.where(F.col("store") == store)).isEmpty():
            return store
        log.info("store %s has no readable posting records", store)
    return None


def first_available_records(files: DataFrame, stores: tuple[str, ...] = ("s3", "local")) -> DataFrame:
    """Posting records of the first store, in order, that yields any; stores are never mixed."""
    store = first_available_store(files, stores)
    if store is None:
        return posting_records(files.limit(0))
    return posting_records(files.where(F.col("store") == store))


def latest_record_file(files: DataFrame) -> DataFrame:
    """Posting records of the most recently written processed file only.

    The newest file is picked by (modified_at, path); if it does not parse,
    the result is empty rather than an older file.
    """
    processed = files.where(F.col("path").contains("/processed/"))
    newest = processed.agg(F.max_by("path", F.struct("modified_at", "path")).alias("path"))
    return posting_records(processed.join(F.broadcast(newest), "path", "left_semi"))
