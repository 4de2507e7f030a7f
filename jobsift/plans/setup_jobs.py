"""Warehouse table setup, the wide scraped-offers load, planning and clustering jobs."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsift import schemas
from jobsift.config import as_of_value, new_run_dir, table_path, time_literal
from jobsift.functions import rules, salary, vocab
from jobsift.operators import postings, search
from jobsift.plans import inputs
from jobsift.sources import api, board

log = logging.getLogger(__name__)


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def ensure_tables(spark: SparkSession, locations: dict[str, str],
                  declared: dict | None = None) -> DataFrame:
    """Create each absent table empty with its declared schema; never touch an existing one.

    Returns one row per table with its column and row counts after the step.
    Row counts of existing Parquet tables come from file footers.
    """
    declared = declared or schemas.WAREHOUSE_TABLES
    rows = []
    for name, path in locations.items():
        schema = declared[name]
        if not _exists(spark, path):
            log.info("creating table %s at %s", name, path)
            spark.createDataFrame([], schema).write.mode("errorifexists").parquet(path)
        table = spark.read.parquet(path)
        rows.append((name, len(table.columns), table.count()))
    return spark.createDataFrame(rows, "table_name string, n_columns int, n_rows bigint")


def warehouse_tables_setup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Existing warehouse tables kept as they are; the absent ones created empty."""
    fresh = new_run_dir(spark, "warehouse")
    locations = {
        "offers": table_path(tables_dir, "wh_offers"),
        "scraped_offers": f"{fresh}/scraped_offers",
        "jobs": table_path(tables_dir, "wh_jobs"),
        "skills": table_path(tables_dir, "wh_skills"),
        "job_skills": table_path(tables_dir, "wh_job_skills"),
        "offer_skills": f"{fresh}/offer_skills",
    }
    return ensure_tables(spark, locations)


def to_scraped_wide(std: DataFrame, as_of=None) -> DataFrame:
    """Standardised board postings in the 24-column wide scraped-offers layout.

    Salary amounts, seniority and technology flags are derived from the
    posting text with the same rules as for API offers; the publication time
    and remote policy are not carried by posting records and stay null.
    """
    run_time = as_of_value(as_of)
    desc = F.col("description")
    lo, hi = salary.salary_amounts(desc)
    keywords = vocab.tag_keywords(desc)
    flags = vocab.technology_flags(keywords)
    return std.select(
        F.col("id").cast("string").alias("id"), "title", "company", "location", "contract_type", "url",
        desc.alias("description_clean"), lo.alias("min_salary"), hi.alias("max_salary"),
        salary.salary_periodicity(desc).alias("salary_periodicity"), salary.salary_currency(desc).alias("currency"),
        F.lit(None).cast("string").alias("remote_policy"), rules.seniority_class(desc).alias("experience_level"),
        F.lit(None).cast("timestamp_ntz").alias("published_at"), F.col("scraped_at").alias("scrape_date"),
        *[c.alias(n) for n, c in flags.items()],
        time_literal(run_time).alias("etl_timestamp"), "source")


def scraped_wide_load(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Standardised board postings written to the wide scraped-offers table, read back."""
    std = postings.standardise_postings(board.posting_records(inputs.scrape_files(spark, tables_dir)), as_of)
    wide = to_scraped_wide(std, as_of)
    path = f"{new_run_dir(spark, 'scraped-offers')}/scraped_offers"
    wide.write.mode("errorifexists").parquet(path)
    return spark.read.schema(schemas.SCRAPED_OFFERS).parquet(path)


def search_grid(spark: SparkSession, tables_dir: str, n_pages: int = 21) -> DataFrame:
    """Collection requests: every configured search times every result page."""
    return search.search_grid(inputs.search_queries(spark, tables_dir), n_pages)


def collection_coverage(spark: SparkSession, tables_dir: str, start="2025-01-01", end="2025-06-30",
                        force: bool = False) -> DataFrame:
    """Whether each configured keyword and day is already collected."""
    return search.collection_coverage(inputs.search_queries(spark, tables_dir), inputs.api_files(spark, tables_dir),
                                      start, end, force)


def cross_source_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clusters of API offers and warehouse postings describing the same job."""
    from jobsift.operators import clusters, offers
    deduped = offers.dedupe_offers(api.offer_rows(inputs.api_files(spark, tables_dir)))
    api_side = deduped.select(F.concat(F.lit("api:"), F.col("id")).alias("record_key"),
                              F.col("url_origine").alias("url"), F.col("entreprise_nom").alias("company"),
                              F.col("intitule").alias("title"))
    jobs = inputs.wh_jobs(spark, tables_dir).select(
        F.concat(F.lit("job:"), F.col("id").cast("string")).alias("record_key"), "url", "company", "title")
    return clusters.duplicate_clusters(api_side.unionByName(jobs))




# Reference SQL (DuckDB dialect) over the input tables registered as views under their names.

SEARCH_GRID_SQL = """
SELECT s.keywords, s.location, s.distance, CAST(p AS INTEGER) AS page,
       CAST((p - 1) * 150 AS INTEGER) AS range_start, CAST(p * 150 - 1 AS INTEGER) AS range_end,
       CAST((p - 1) * 150 AS VARCHAR) || '-' || CAST(p * 150 - 1 AS VARCHAR) AS range
FROM (SELECT DISTINCT keywords, location, distance FROM search_queries) s, range(1, 22) t(p)
"""

COLLECTION_COVERAGE_SQL = """
WITH k AS (SELECT DISTINCT CASE WHEN COALESCE(keywords, '') = '' THEN 'all'
                                ELSE replace(lower(keywords), ' ', '_') END AS keyword_key FROM search_queries),
     d AS (SELECT CAST(day AS DATE) AS day FROM range(DATE '2025-01-01', DATE '2025-07-01', INTERVAL 1 DAY) t(day)),
     f AS (SELECT DISTINCT lower(regexp_extract(file_name, '^offres_(?:(.*?)_)?(\\d{8})(?:_|$)', 1)) AS keyword_key,
                  try_strptime(regexp_extract(file_name, '^offres_(?:(.*?)_)?(\\d{8})(?:_|$)', 2), '%Y%m%d')::DATE AS day
           FROM api_files)
SELECT k.keyword_key, d.day, EXISTS (SELECT 1 FROM f WHERE f.keyword_key = k.keyword_key AND f.day = d.day) AS collected
FROM k, d
"""
