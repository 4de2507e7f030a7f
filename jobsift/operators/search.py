"""Collection planning: request grids and what is already collected."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PAGE_SIZE = 150


def search_grid(searches: DataFrame, n_pages: int = 21, page_size: int = PAGE_SIZE) -> DataFrame:
    """Every distinct search times every result page 1..n, with its offer range.

    The API serves at most ``n_pages * page_size`` offers per search. Pages
    are generated per search row with ``sequence``, not by a join.
    """
    distinct = searches.select("keywords", "location", "distance").distinct()
    pages = distinct.withColumn("page", F.explode(F.sequence(F.lit(1), F.lit(n_pages))))
    start = (F.col("page") - 1) * page_size
    end = F.col("page") * page_size - 1
    return pages.select("keywords", "location", "distance", F.col("page").cast("int").alias("page"),
                        start.cast("int").alias("range_start"), end.cast("int").alias("range_end"),
                        F.concat_ws("-", start.cast("string"), end.cast("string")).alias("range"))


def keyword_key(keywords: Column) -> Column:
    """Lookup key of a search: lower-cased, each space as ``_``; null or empty gives ``all``."""
    key = F.replace(F.lower(keywords), F.lit(" "), F.lit("_"))
    return F.when(F.coalesce(keywords, F.lit("")) == "", F.lit("all")).otherwise(key)


FILE_KEY = r"^offres_(?:(.*?)_)?(\d{8})(?:_|$)"


def file_key_and_day(file_name: Column) -> tuple[Column, Column]:
    """Keyword key and collection day of an API page file name."""
    key = F.lower(F.regexp_extract(file_name, FILE_KEY, 1))
    day = F.try_to_date(F.nullif(F.regexp_extract(file_name, FILE_KEY, 2), F.lit("")), "yyyyMMdd")
    return key, day


def collection_coverage(searches: DataFrame, files: DataFrame, start, end, force: bool = False) -> DataFrame:
    """For each configured keyword and day in ``[start, end]``, whether pages are already collected."""
    start_d, end_d = _date(start), _date(end)
    keys = searches.select(keyword_key(F.col("keywords")).alias("keyword_key")).distinct()
    grid = keys.withColumn("day", F.explode(F.sequence(F.lit(start_d), F.lit(end_d))))
    key, day = file_key_and_day(F.col("file_name"))
    have = (files.select(key.alias("keyword_key"), day.alias("day")).where(F.col("day").isNotNull())
            .distinct().withColumn("_hit", F.lit(True)))
    joined = grid.join(have, ["keyword_key", "day"], "left")
    collected = F.lit(False) if force else F.coalesce(F.col("_hit"), F.lit(False))
    return joined.select("keyword_key", "day", collected.alias("collected"))


def _date(v) -> _dt.date:
    if isinstance(v, _dt.datetime):
        return v.date()
    if isinstance(v, _dt.date):
        return v
    return _dt.date.fromisoformat(str(v))
