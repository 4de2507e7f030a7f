"""Readers for the tables a job starts from, by table name inside a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from jobsift import schemas
from jobsift.config import table_path


def api_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.schema(schemas.API_FILES).parquet(table_path(tables_dir, "api_files"))


def scrape_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.schema(schemas.SCRAPE_FILES).parquet(table_path(tables_dir, "scrape_files"))


def web_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.schema(schemas.WEB_PAGES).parquet(table_path(tables_dir, "web_pages"))


def wh_jobs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.schema(schemas.JOBS).parquet(table_path(tables_dir, "wh_jobs"))


def wh_skills(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.schema(schemas.SKILLS).parquet(table_path(tables_dir, "wh_skills"))


def wh_job_skills(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.schema(schemas.JOB_SKILLS).parquet(table_path(tables_dir, "wh_job_skills"))


def wh_offers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.schema(schemas.OFFERS).parquet(table_path(tables_dir, "wh_offers"))


def search_queries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, "search_queries"))
