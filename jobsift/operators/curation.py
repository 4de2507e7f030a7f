"""One record for each real job, merged from all offers and postings that describe it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobsift.functions.rules import api_contract_class
from jobsift.operators.offers import API_SOURCE
from jobsift.operators.quality import has_text

SALARY = ["min_salary", "max_salary", "salary_periodicity", "currency"]
#: What :func:`source_records` reads of an enriched offer.
OFFER_COLUMNS = ["id", "intitule", "entreprise_nom", "lieu_travail_libelle", "url_origine", "typeContrat", "extracted_keywords", *SALARY]
LABELS = ["title", "company", "location", "url", "contract"]


def source_records(offers: DataFrame, postings: DataFrame) -> DataFrame:
    """Enriched offers and warehouse postings with their skills, as records of one shape."""
    api = offers.select(F.concat(F.lit("api:"), "id").alias("record_key"), F.col("intitule").alias("title"), F.col("entreprise_nom").alias("company"),
                        F.col("lieu_travail_libelle").alias("location"), F.col("url_origine").alias("url"), F.col("typeContrat").alias("contract"),
                        F.lit(API_SOURCE).alias("source"), F.col("extracted_keywords").alias("skills"), F.struct(*SALARY).alias("salary"))
    board = postings.select(F.concat(F.lit("job:"), F.col("id").cast("string")).alias("record_key"), "title", "company", "location", "url",
                            F.col("contract_type").alias("contract"), "source", "skills")
    return api.unionByName(board, allowMissingColumns=True)


def merge_clusters(records: DataFrame, clusters: DataFrame) -> DataFrame:
    """One row per cluster: of each field the first value in order of record_key, and all skills and sources.

    Fields are picked by aggregates that combine within tasks first, so a job
    with very many records needs no large group. Labels that are blank or say
    that the value is missing don't count; the four salary fields stay together.
    """
    rows = records.join(clusters, "record_key").withColumnRenamed("cluster_id", "job_key")
    first = [F.min_by(c, F.when(has_text(F.col(c)), F.col("record_key"))).alias(c) for c in LABELS]
    salary = F.min_by("salary", F.when(F.col("salary.min_salary").isNotNull(), F.col("record_key"))).alias("salary")
    merged = rows.groupBy("job_key").agg(F.count("*").alias("n_records"), *first, salary)

    def held(value, name):
        found = rows.select("job_key", value.alias(name)).where(F.col(name).isNotNull()).distinct()
        return found.groupBy("job_key").agg(F.array_sort(F.collect_list(name)).alias(name))

    none = F.array().cast("array<string>")
    out = merged.join(held(F.explode("skills"), "skills"), "job_key", "left").join(held(F.col("source"), "sources"), "job_key", "left")
    return out.select("job_key", "n_records", "title", "company", "location", "url", api_contract_class(F.col("contract")).alias("contract_type"),
                      *(F.col(f"salary.{c}").alias(c) for c in SALARY), F.coalesce("skills", none).alias("skills"), F.coalesce("sources", none).alias("sources"))
