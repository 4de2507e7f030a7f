"""Jobs over the warehouse tables: report inputs and report tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsift.config import new_run_dir
from jobsift.functions.text import derive_city
from jobsift.operators import approx, families, reports
from jobsift.operators.buckets import read_buckets, write_buckets
from jobsift.plans import inputs


def _pws(spark, tables_dir) -> DataFrame:
    return reports.postings_with_skills(inputs.wh_jobs(spark, tables_dir), inputs.wh_job_skills(spark, tables_dir),
                                        inputs.wh_skills(spark, tables_dir))


def postings_with_skills(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Warehouse postings with the sorted names of their skills."""
    return _pws(spark, tables_dir).select(
        "id", "title", "company", "location", "contract_type", "description", "url", "source", "scraped_at",
        "created_at", "skills")


def contract_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count and share of postings per contract type."""
    return reports.distribution(inputs.wh_jobs(spark, tables_dir), "contract_type")


def source_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count and share of postings per source."""
    return reports.distribution(inputs.wh_jobs(spark, tables_dir), "source")


def top_skills(spark: SparkSession, tables_dir: str, k: int | None = 20) -> DataFrame:
    """Most demanded skills across warehouse postings."""
    return reports.top_skills(_pws(spark, tables_dir), k)


def skill_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Skill vocabulary size and total mentions."""
    return reports.skill_totals(_pws(spark, tables_dir))


def top_locations(spark: SparkSession, tables_dir: str, k: int = 15) -> DataFrame:
    """Cities with most postings."""
    return reports.top_locations(inputs.wh_jobs(spark, tables_dir), k)


def dataset_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posting count, sources and scrape time range."""
    return reports.dataset_summary(inputs.wh_jobs(spark, tables_dir))


def top_companies(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Top recruiting companies."""
    return reports.top_companies(inputs.wh_jobs(spark, tables_dir), k)


def city_derivation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """City word of each posting's location."""
    return inputs.wh_jobs(spark, tables_dir).select("id", derive_city(F.col("location")).alias("location_clean"))


def skills_by_city(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Top skills of each city."""
    return reports.skills_by_city(_pws(spark, tables_dir), k)


def approx_report_distincts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct skills, companies, cities and sources, estimated by sketch where large."""
    pws = _pws(spark, tables_dir)
    jobs = inputs.wh_jobs(spark, tables_dir)
    return approx.approx_distincts([
        (pws.select(F.explode("skills").alias("skill")), {"skills": F.col("skill")}),
        (jobs, {"companies": F.col("company"), "cities": derive_city(F.col("location")),
                "sources": F.col("source")}),
    ])


def warehouse_postings_read(spark: SparkSession, tables_dir: str, partitions: int = 8) -> DataFrame:
    """Every warehouse posting, read in parallel id ranges."""
    from jobsift.sources.warehouse import read_in_id_ranges
    return read_in_id_ranges(inputs.wh_jobs(spark, tables_dir), "id", partitions)


def bucketed_postings_with_skills(spark: SparkSession, tables_dir: str, buckets: int | None = None) -> DataFrame:
    """Each posting with its skills, from postings and links that are stored in buckets of the posting's id for this and later reports."""
    folder = new_run_dir(spark, "buckets")
    jobs = write_buckets(inputs.wh_jobs(spark, tables_dir), f"{folder}/jobs", "id", buckets)
    links = write_buckets(inputs.wh_job_skills(spark, tables_dir), f"{folder}/job_skills", "job_id", buckets)
    return reports.postings_with_skills(read_buckets(spark, jobs), read_buckets(spark, links), inputs.wh_skills(spark, tables_dir))


def job_families(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The job family of every warehouse posting, learned from all titles."""
    return families.job_families(inputs.wh_jobs(spark, tables_dir))


# Reference SQL (DuckDB dialect) over the input tables registered as views under
# their names; each states what the job of the same name returns.

POSTINGS_WITH_SKILLS_SQL = """
SELECT j.id, j.title, j.company, j.location, j.contract_type, j.description, j.url, j.source,
       j.scraped_at, j.created_at, COALESCE(s.skills, []::VARCHAR[]) AS skills
FROM wh_jobs j
LEFT JOIN (SELECT js.job_id, list_sort(list(k.name)) AS skills
           FROM wh_job_skills js JOIN wh_skills k ON k.id = js.skill_id GROUP BY js.job_id) s
  ON s.job_id = j.id
"""

CONTRACT_DISTRIBUTION_SQL = """
WITH c AS (SELECT contract_type, count(*) AS n FROM wh_jobs GROUP BY contract_type),
     t AS (SELECT CAST(sum(n) AS BIGINT) AS total FROM c)
SELECT contract_type, n, round_even(100.0 * n / total, 2) AS pct, total
FROM c, t WHERE contract_type IS NOT NULL ORDER BY n DESC, contract_type
"""

SOURCE_DISTRIBUTION_SQL = CONTRACT_DISTRIBUTION_SQL.replace("contract_type", "source")

TOP_SKILLS_SQL = """
WITH m AS (SELECT k.name AS skill, count(DISTINCT js.job_id) AS n
           FROM wh_job_skills js JOIN wh_skills k ON k.id = js.skill_id
           WHERE js.job_id IN (SELECT id FROM wh_jobs) GROUP BY k.name)
SELECT CAST(row_number() OVER (ORDER BY n DESC, skill) AS INTEGER) AS rank, skill, n
FROM m ORDER BY n DESC, skill LIMIT 20
"""

SKILL_TOTALS_SQL = """
SELECT count(DISTINCT k.name) AS unique_skills, count(*) AS total_mentions
FROM wh_job_skills js JOIN wh_skills k ON k.id = js.skill_id
WHERE js.job_id IN (SELECT id FROM wh_jobs)
"""

CITY_DERIVATION_SQL = """
SELECT id, NULLIF(regexp_extract(location, '[A-Za-zÀ-ÿ\\-]+'), '') AS location_clean FROM wh_jobs
"""

TOP_LOCATIONS_SQL = """
WITH c AS (SELECT NULLIF(regexp_extract(location, '[A-Za-zÀ-ÿ\\-]+'), '') AS city, count(*) AS n
           FROM wh_jobs GROUP BY 1),
     t AS (SELECT CAST(sum(n) AS BIGINT) AS total, count(city) AS unique_locations FROM c)
SELECT city, n, round_even(100.0 * n / total, 2) AS pct, unique_locations, total
FROM c, t WHERE city IS NOT NULL ORDER BY n DESC, city LIMIT 15
"""

DATASET_SUMMARY_SQL = """
SELECT count(*) AS total_jobs, COALESCE(list_sort(list(DISTINCT source) FILTER (WHERE source IS NOT NULL)),
       []::VARCHAR[]) AS sources, min(scraped_at) AS min_scraped_at, max(scraped_at) AS max_scraped_at
FROM wh_jobs
"""

TOP_COMPANIES_SQL = """
WITH c AS (SELECT company, count(*) AS n FROM wh_jobs WHERE company IS NOT NULL GROUP BY company)
SELECT CAST(row_number() OVER (ORDER BY n DESC, company) AS INTEGER) AS rank, company, n,
       (SELECT count(*) FROM c) AS n_companies
FROM c ORDER BY n DESC, company LIMIT 10
"""

SKILLS_BY_CITY_SQL = """
WITH p AS (SELECT id, NULLIF(regexp_extract(location, '[A-Za-zÀ-ÿ\\-]+'), '') AS city FROM wh_jobs),
     sizes AS (SELECT city, count(*) AS city_n FROM p WHERE city IS NOT NULL GROUP BY city),
     m AS (SELECT p.city, k.name AS skill, count(DISTINCT p.id) AS n
           FROM p JOIN wh_job_skills js ON js.job_id = p.id JOIN wh_skills k ON k.id = js.skill_id
           WHERE p.city IS NOT NULL GROUP BY 1, 2),
     r AS (SELECT *, CAST(row_number() OVER (PARTITION BY city ORDER BY n DESC, skill) AS INTEGER) AS rank FROM m)
SELECT r.city, r.rank, r.skill, r.n, r.n / s.city_n AS share
FROM r JOIN sizes s USING (city) WHERE r.rank <= 5
"""

WAREHOUSE_POSTINGS_READ_SQL = "SELECT * FROM wh_jobs"


def skill_demand_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Postings per month and skill, for demand over time."""
    return reports.skill_demand_by_month(_pws(spark, tables_dir))


def company_contract_mix(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Contract-type mix of the top recruiting companies."""
    return reports.company_contract_mix(inputs.wh_jobs(spark, tables_dir), k)


SKILL_DEMAND_BY_MONTH_SQL = """
SELECT CAST(date_trunc('month', j.scraped_at) AS DATE) AS month, k.name AS skill, count(DISTINCT j.id) AS n
FROM wh_jobs j JOIN wh_job_skills js ON js.job_id = j.id JOIN wh_skills k ON k.id = js.skill_id
WHERE j.scraped_at IS NOT NULL GROUP BY 1, 2
"""

COMPANY_CONTRACT_MIX_SQL = """
WITH c AS (SELECT company, count(*) AS company_n FROM wh_jobs WHERE company IS NOT NULL GROUP BY company
           ORDER BY company_n DESC, company LIMIT 10)
SELECT j.company, j.contract_type, count(*) AS n, count(*) / c.company_n AS share
FROM wh_jobs j JOIN c USING (company) WHERE j.contract_type IS NOT NULL GROUP BY j.company, j.contract_type, c.company_n
"""


def skill_demand_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month-over-month change in the postings that ask for each skill."""
    return reports.skill_demand_trend(_pws(spark, tables_dir))


def skill_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Skills that employers ask for together, compared with chance."""
    return reports.skill_pairs(_pws(spark, tables_dir))


SKILL_DEMAND_TREND_SQL = f"""
WITH m AS ({SKILL_DEMAND_BY_MONTH_SQL}),
     span AS (SELECT date_trunc('month', min(scraped_at)) AS lo, date_trunc('month', max(scraped_at)) AS hi FROM wh_jobs),
     j AS (SELECT CAST(COALESCE(c.month, p.month + INTERVAL 1 MONTH) AS DATE) AS month, COALESCE(c.skill, p.skill) AS skill,
                  COALESCE(c.n, 0) AS n, COALESCE(p.n, 0) AS base
           FROM m c FULL JOIN m p ON c.skill = p.skill AND c.month = p.month + INTERVAL 1 MONTH)
SELECT month, skill, n, CASE WHEN month > lo THEN base END AS previous_n, CASE WHEN month > lo THEN n - base END AS change,
       CASE WHEN month > lo AND base > 0 THEN 100.0 * (n - base) / base END AS change_pct
FROM j, span WHERE month <= hi
"""

SKILL_PAIRS_SQL = """
WITH s AS (SELECT DISTINCT js.job_id, k.name FROM wh_job_skills js JOIN wh_skills k ON k.id = js.skill_id
           WHERE js.job_id IN (SELECT id FROM wh_jobs)),
     c AS (SELECT name, count(*) AS n FROM s GROUP BY name),
     p AS (SELECT a.name AS skill_a, b.name AS skill_b, count(*) AS n
           FROM s a JOIN s b ON a.job_id = b.job_id AND a.name < b.name GROUP BY ALL)
SELECT skill_a, skill_b, p.n, p.n / ca.n AS share_a, p.n / cb.n AS share_b,
       p.n * (SELECT count(*) FROM wh_jobs) / (ca.n * cb.n) AS lift
FROM p JOIN c ca ON ca.name = skill_a JOIN c cb ON cb.name = skill_b
"""
