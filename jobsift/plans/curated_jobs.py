"""Jobs for the curated zone, data quality, and reports without the warehouse."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from jobsift.config import new_run_dir, shuffles_freed
from jobsift.operators import curation, offers, quality, reports
from jobsift.plans import inputs
from jobsift.plans.setup_jobs import cross_source_duplicates
from jobsift.sources import api


def curated_offers(files: DataFrame) -> DataFrame:
    """What the curated table needs of each offer; enriched before repeated offers are dropped, so that no description is shuffled."""
    enriched = offers.enrich_offers(api.offer_rows(files))
    return offers.dedupe_offers(enriched.select(*curation.OFFER_COLUMNS, "store", "file_name", "position"))


def curated_jobs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The curated table: one row for each real job, written and read back."""
    postings = reports.postings_with_skills(inputs.wh_jobs(spark, tables_dir), inputs.wh_job_skills(spark, tables_dir), inputs.wh_skills(spark, tables_dir))
    records = curation.source_records(curated_offers(inputs.api_files(spark, tables_dir)), postings).persist(StorageLevel.MEMORY_AND_DISK)
    path = f"{new_run_dir(spark, 'curated')}/jobs"
    clusters = cross_source_duplicates(spark, tables_dir).select("record_key", "cluster_id")
    with shuffles_freed(spark):
        curation.merge_clusters(records, clusters).write.parquet(path)
    records.unpersist()
    return spark.read.parquet(path)


def data_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows looked at and failed for each quality check; failing rows are named in a quarantine table."""
    return quality.quality_report(
        spark, new_run_dir(spark, "quarantine"), inputs.api_files(spark, tables_dir), inputs.scrape_files(spark, tables_dir), inputs.wh_jobs(spark, tables_dir),
        inputs.wh_skills(spark, tables_dir), inputs.wh_job_skills(spark, tables_dir), inputs.wh_offers(spark, tables_dir))
