"""Stored fetches of job-board pages (search-result pages and posting pages).

Link and pagination extraction use JVM regular expressions over the raw
HTML, so they stay inside code generation and tolerate broken markup: a
truncated or empty page simply yields fewer matches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobsift.functions.text import py_title
from jobsift.operators.html_fields import pagination_labels

A_TAG = r"(?is)<a\b[^>]*>"
HREF = r"""(?is)(?<=\s)href\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)"""


def latest_fetches(pages: DataFrame) -> DataFrame:
    """The newest fetch of each URL (greatest fetched_at, then fetch_id) and the fetch count.

    One aggregate with partial aggregation: each task forwards at most one
    fetch per URL, however often a URL was fetched.
    """
    agg = pages.groupBy("url").agg(
        F.max_by(F.struct("fetch_id", "fetched_at", "html"), F.struct("fetched_at", "fetch_id")).alias("f"),
        F.count(F.lit(1)).alias("n_fetches"))
    return agg.select("url", "f.fetch_id", "f.fetched_at", "f.html", "n_fetches")


def page_origin(url: Column) -> Column:
    """Scheme and host of a URL, e.g. ``https://host.example``."""
    return F.regexp_extract(url, r"^([A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*)", 1)


def _unquote(value: Column) -> Column:
    unq = F.regexp_replace(value, r"""^["']|["']$""", "")
    return F.replace(unq, F.lit("&amp;"), F.lit("&"))


def hrefs(html: Column) -> Column:
    """The href value of every ``<a>`` tag, in page order."""
    tags = F.regexp_extract_all(html, F.lit(A_TAG), 0)
    return F.transform(F.filter(tags, lambda t: t.rlike(HREF)),
                       lambda t: _unquote(F.regexp_extract(t, HREF, 1)))


def harvest_links(pages: DataFrame) -> DataFrame:
    """Posting links (containing ``/companies/`` and ``/jobs/``) of each page, absolute, without query.

    One row per distinct (fetch_id, url).
    """
    links = pages.select("fetch_id", page_origin(F.col("url")).alias("origin"),
                         F.explode(hrefs(F.col("html"))).alias("href"))
    wanted = links.where(F.col("href").contains("/companies/") & F.col("href").contains("/jobs/"))
    absolute = F.when(F.col("href").startswith("/"), F.concat("origin", "href")).otherwise(F.col("href"))
    return wanted.select("fetch_id", F.substring_index(absolute, "?", 1).alias("url")).distinct()


def count_result_pages(pages: DataFrame, max_pages: int = 10) -> DataFrame:
    """Pages to crawl per search page: the largest numeric pagination label, capped at ``max_pages``."""
    labelled = pagination_labels(pages.where(F.col("url").contains("/jobs?")))
    numbers = F.transform(F.filter("labels", lambda t: t.rlike(r"^[0-9]+$")), lambda t: F.coalesce(t.try_cast("int"), F.lit(max_pages)))
    n = F.coalesce(F.least(F.array_max(numbers), F.lit(max_pages)), F.lit(max_pages))
    return labelled.select("fetch_id", n.cast("int").alias("n_pages"))


def url_path_segments(url: Column) -> Column:
    """Path segments of a URL without its query string."""
    no_query = F.substring_index(url, "?", 1)
    path = F.regexp_replace(no_query, r"^[A-Za-z][A-Za-z0-9+.\-]*://[^/]*", "")
    return F.split(path, "/")


def title_from_url(url: Column) -> Column:
    """Title words of the last path segment, before its first ``_``."""
    last = F.element_at(url_path_segments(url), -1)
    return py_title(F.replace(F.substring_index(last, "_", 1), F.lit("-"), F.lit(" ")))


def company_from_url(url: Column) -> Column:
    """Company words of the path segment right after ``companies``."""
    segs = url_path_segments(url)
    pos = F.array_position(segs, "companies")
    seg = F.when(pos > 0, F.get(segs, pos.cast("int")))
    return py_title(F.replace(seg, F.lit("-"), F.lit(" ")))


def url_fields(pages: DataFrame) -> DataFrame:
    """Title and company read from posting page URLs."""
    posting = pages.where(F.col("url").contains("/companies/") & F.col("url").contains("/jobs/"))
    return posting.select("fetch_id", title_from_url(F.col("url")).alias("title"),
                          company_from_url(F.col("url")).alias("company"))
