"""Jobs over stored job-board web pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from jobsift.plans import inputs
from jobsift.sources import pages


def latest_page_fetch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest fetch of every page URL, with its number of fetches."""
    return pages.latest_fetches(inputs.web_pages(spark, tables_dir))


def job_link_harvest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Absolute posting links of every stored page, once per page."""
    return pages.harvest_links(inputs.web_pages(spark, tables_dir))


def result_page_count(spark: SparkSession, tables_dir: str, max_pages: int = 10) -> DataFrame:
    """Number of result pages to crawl for each stored search page."""
    return pages.count_result_pages(inputs.web_pages(spark, tables_dir), max_pages)


def url_fallback_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Title and company of each posting page read from its URL."""
    return pages.url_fields(inputs.web_pages(spark, tables_dir))




def _latest_posting_pages(spark, tables_dir):
    from jobsift.operators.page_postings import posting_pages
    latest = pages.latest_fetches(inputs.web_pages(spark, tables_dir))
    return posting_pages(latest.select("fetch_id", "url", "fetched_at", "html"))


def field_extraction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw posting fields of each posting page: the first place with text, else the sentinel."""
    from pyspark.sql import functions as F

    from jobsift.operators.html_fields import SENTINELS, extract_raw_fields
    raw = extract_raw_fields(_latest_posting_pages(spark, tables_dir))
    raw = raw.withColumnRenamed("published", "publication_date").withColumn("category", F.lit(None).cast("string"))
    return raw.select("fetch_id", "url", *[F.coalesce(F.col(c), F.lit(SENTINELS[c])).alias(c) for c in (
        "title", "company", "location", "contract_type", "category", "salary", "experience", "publication_date", "description")])


def page_extraction(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Posting records extracted from the newest fetch of every posting page."""
    from jobsift.operators.page_postings import extract_postings
    latest = pages.latest_fetches(inputs.web_pages(spark, tables_dir))
    return extract_postings(latest.select("fetch_id", "url", "fetched_at", "html"), as_of)


def location_resolution(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Resolved city of each posting page."""
    return page_extraction(spark, tables_dir, as_of).select("fetch_id", "url", "location")


def contract_inference(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Inferred contract type of each posting page."""
    return page_extraction(spark, tables_dir, as_of).select("fetch_id", "url", "contract_type")


def salary_mining(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Salary phrase of each posting page, from its label or its body text."""
    return page_extraction(spark, tables_dir, as_of).select("fetch_id", "url", "salary")


def title_repair(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Repaired title, location and contract of each posting page."""
    return page_extraction(spark, tables_dir, as_of).select("fetch_id", "url", "title", "location",
                                                             "contract_type")


def description_selection(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Chosen description of each posting page."""
    return page_extraction(spark, tables_dir, as_of).select("fetch_id", "url", "description")


# Reference SQL (DuckDB dialect) over the input tables registered as views under their names.

LATEST_PAGE_FETCH_SQL = """
SELECT url, arg_max(fetch_id, (fetched_at, fetch_id)) AS fetch_id, max(fetched_at) AS fetched_at,
       arg_max(html, (fetched_at, fetch_id)) AS html, count(*) AS n_fetches
FROM web_pages GROUP BY url
"""

JOB_LINK_HARVEST_SQL = """
WITH tags AS (SELECT fetch_id, regexp_extract(url, '^([A-Za-z][A-Za-z0-9+.\\-]*://[^/?#]*)', 1) AS origin,
                     unnest(regexp_extract_all(html, '(?is)<a\\b[^>]*>')) AS tag
              FROM web_pages),
     hrefs AS (SELECT fetch_id, origin,
                      replace(regexp_replace(regexp_extract(tag, '(?is)\\bhref\\s*=\\s*("[^"]*"|''[^'']*''|[^\\s"''>]+)', 1),
                                             '^["'']|["'']$', '', 'g'), '&amp;', '&') AS href
               FROM tags WHERE regexp_matches(tag, '(?is)\\bhref\\s*=\\s*("[^"]*"|''[^'']*''|[^\\s"''>]+)'))
SELECT DISTINCT fetch_id,
       split_part(CASE WHEN starts_with(href, '/') THEN origin || href ELSE href END, '?', 1) AS url
FROM hrefs WHERE contains(href, '/companies/') AND contains(href, '/jobs/')
"""
