"""Stored pages of the employment-agency offer API.

A page is one JSON document ``{"resultats": [offer, ...], "Content-Range": ...}``.
Pages arrive as rows of a file table (path, store, file_name, modified_at,
body); they are parsed in the JVM with an explicit schema, and a page that
does not parse yields no offers instead of failing the job.
"""

from __future__ import annotations

import datetime as _dt
import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsift import schemas

log = logging.getLogger(__name__)

OFFER_COLUMNS = [
    "store", "file_name", "position", "content_range", "id", "intitule", "description", "dateCreation",
    "dateActualisation", "typeContrat", "typeContratLibelle", "experienceLibelle", "salaire_libelle",
    "entreprise_nom", "lieu_travail_libelle", "url_origine", "competences",
]


def read_api_files(spark: SparkSession, path: str) -> DataFrame:
    """The file table of stored API pages."""
    return spark.read.schema(schemas.API_FILES).parquet(path)


def parse_pages(files: DataFrame) -> DataFrame:
    """Add ``page`` (the parsed document) and ``parsed`` (whether the body is valid JSON)."""
    page = F.from_json("body", schemas.API_PAGE, {"columnNameOfCorruptRecord": schemas.CORRUPT,
                                                  "mode": "PERMISSIVE"})
    out = files.withColumn("page", page)
    return out.withColumn("parsed", F.col("page").isNotNull() & F.col(f"page.{schemas.CORRUPT}").isNull()
                          & F.col("body").isNotNull())


def salaire_label(raw: Column) -> Column:
    """``salaire`` itself if it is text, or the ``libelle`` of a ``salaire`` object; else null."""
    kind = F.schema_of_variant(raw)
    return F.when(kind == "STRING", F.try_variant_get(raw, "$", "string")).when(kind.startswith("OBJECT"), F.try_variant_get(raw, "$.libelle", "string"))


def offer_rows(files: DataFrame, carry: tuple[str, ...] = (), observation=None) -> DataFrame:
    """One row per offer of every page that parses, with store, file name and position.

    Pages that do not parse, or lack ``resultats``, give no rows. Columns named
    in ``carry`` are passed through from the file table. With ``observation``
    (an ``Observation`` or a metric name), the numbers of pages read and of
    unreadable pages are recorded as metrics of the same pass, so they cost
    no second parse.
    """
    pages = parse_pages(files)
    if observation is not None:
        pages = pages.observe(observation, F.count(F.lit(1)).alias("pages"),
                              F.count(F.when(~F.col("parsed"), 1)).alias("unreadable"))
    # Outer, and filtered on the element alone: a filter on the page would have every body parsed twice.
    exploded = pages.select(
        "store", "file_name", *carry, F.col("page.`Content-Range`").alias("content_range"),
        F.posexplode_outer(F.when(F.col("parsed"), F.col("page.resultats"))).alias("position", "o"),
    )
    exploded = exploded.where(F.col("o").isNotNull())
    return exploded.select(
        "store", "file_name", *carry, F.col("position").cast("int").alias("position"), "content_range",
        F.col("o.id").alias("id"), F.col("o.intitule").alias("intitule"),
        F.col("o.description").alias("description"), F.col("o.dateCreation").alias("dateCreation"),
        F.col("o.dateActualisation").alias("dateActualisation"), F.col("o.typeContrat").alias("typeContrat"),
        F.col("o.typeContratLibelle").alias("typeContratLibelle"),
        F.col("o.experienceLibelle").alias("experienceLibelle"),
        salaire_label(F.col("o.salaire")).alias("salaire_libelle"),
        F.get_json_object("o.entreprise", "$.nom").alias("entreprise_nom"),
        F.get_json_object("o.lieuTravail", "$.libelle").alias("lieu_travail_libelle"),
        F.get_json_object("o.origineOffre", "$.urlOrigine").alias("url_origine"),
        F.transform(F.from_json("o.competences", schemas.COMPETENCES), lambda c: c["libelle"])
        .alias("competences"),
    )


def log_unreadable(observation) -> int:
    """Log the unreadable pages counted by an ``offer_rows`` observation (after its action)."""
    n = int(observation.get.get("unreadable", 0))
    if n:
        log.warning("%d API page(s) could not be parsed and were skipped", n)
    return n


def collection_day(file_name: Column) -> Column:
    """Collection day of a page: its first ``_``-separated token of exactly 8 digits, as yyyyMMdd.

    A name without one, or with an impossible date, gives null.
    """
    token = F.get(F.filter(F.split(file_name, "_"), lambda t: t.rlike(r"^\d{8}$")), 0)
    return F.try_to_date(token, "yyyyMMdd")


def files_in_range(files: DataFrame, start, end) -> DataFrame:
    """Pages whose collection day lies in ``[start, end]``; selection happens before parsing."""
    start_d = _as_date(start)
    end_d = _as_date(end)
    day = collection_day(F.col("file_name"))
    return (files.withColumn("collected_date", day)
            .where(F.col("collected_date").between(F.lit(start_d), F.lit(end_d))))


def offers_in_date_range(files: DataFrame, start, end) -> DataFrame:
    """Offer rows of the pages collected in the inclusive day range, with their day.

    A range that matches no page gives no rows.
    """
    return offer_rows(files_in_range(files, start, end), carry=("collected_date",))


def overlay_stores(files: DataFrame) -> DataFrame:
    """Every ``local`` page plus each ``s3`` page whose file name has no local page.

    The hidden page is dropped whatever its content, even if the local one does not parse.
    """
    local = files.where(F.col("store") == "local")
    local_names = local.select("file_name").distinct()
    remote = files.where(F.col("store") == "s3").join(local_names, "file_name", "left_anti")
    return local.unionByName(remote)


def _as_date(value) -> _dt.date:
    if isinstance(value, _dt.datetime):
        return value.date()
    if isinstance(value, _dt.date):
        return value
    return _dt.date.fromisoformat(str(value))
