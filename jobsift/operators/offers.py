"""API offer operators: deduplication, flattening, enrichment and shaping."""

from __future__ import annotations


import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobsift.config import as_of_value, time_literal
from jobsift.functions import dates, rules, salary, text, vocab

log = logging.getLogger(__name__)

REQUIRED_COLUMNS = ["id", "intitule", "description", "dateCreation"]
EXPECTED_OUTPUT_COLUMNS = [
    "id", "intitule", "description_clean", "entreprise_clean", "lieu_travail_clean", "min_salary",
    "max_salary", "salary_periodicity", "currency", "contract_type_std", "experience_level",
    "date_creation_iso", "date_actualisation_iso", "extracted_keywords", "keyword_count", "has_python",
    "has_java", "has_javascript", "has_sql", "has_aws", "has_machine_learning", "etl_timestamp",
]


def store_rank(store: Column) -> Column:
    """``local`` sorts before ``s3``; anything else after both."""
    return F.when(store == "local", 0).when(store == "s3", 1).otherwise(2)


def page_order() -> list[Column]:
    """The reading order of offers: store, file name, position in the page."""
    return [store_rank(F.col("store")), F.col("store"), F.col("file_name"), F.col("position")]


def dedupe_offers(offers: DataFrame) -> DataFrame:
    """Drop offers without an id and keep the first row of each id in reading order.

    Not ``dropDuplicates``, which keeps an arbitrary row. The ``row_number() = 1``
    filter lets Spark insert a partial group limit before the shuffle, so each
    map task sends at most one row per id, also for an id repeated very often.
    """
    valid = offers.where(F.col("id").isNotNull() & (F.col("id") != ""))
    w = Window.partitionBy("id").orderBy(*page_order())
    return valid.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def latest_offer_versions(offers: DataFrame) -> DataFrame:
    """Newest version of each offer id by update time, with its number of versions.

    Unreadable or null update times count as lowest; ties go to the row that
    comes last in reading order.
    """
    valid = offers.where(F.col("id").isNotNull() & (F.col("id") != ""))
    order = F.struct(dates.iso_time_order(F.col("dateActualisation")).alias("t"),
                     *[c.alias(f"k{i}") for i, c in enumerate(page_order())])
    payload = F.struct(*[F.col(c) for c in valid.columns if c != "id"])
    agg = valid.groupBy("id").agg(F.max_by(payload, order).alias("v"), F.count(F.lit(1)).alias("n_versions"))
    return agg.select("id", "v.*", "n_versions")


#: Fields whose changes make a new version of an offer.
TRACKED_FIELDS = ["intitule", "description", "typeContrat", "salaire_libelle", "lieu_travail_libelle"]


def offer_history(offers: DataFrame) -> DataFrame:
    """Dated versions of each offer, with the tracked fields that changed since the version before.

    Of rows with the same id and update time, the last in reading order counts.
    Unreadable update times are null and come first.
    """
    valid = offers.where(F.col("id").isNotNull() & (F.col("id") != ""))
    states = valid.groupBy("id", dates.offer_time(F.col("dateActualisation")).alias("valid_from")).agg(
        F.max_by(F.struct(*TRACKED_FIELDS), F.struct(*[c.alias(f"k{i}") for i, c in enumerate(page_order())])).alias("now"))
    w = Window.partitionBy("id").orderBy("valid_from")
    changes = F.array_compact(F.array(*[
        F.when(~F.col(f"now.{c}").eqNullSafe(F.col(f"before.{c}")), F.lit(c)) for c in TRACKED_FIELDS]))
    compared = states.withColumns({"before": F.lag("now").over(w), "nth": F.row_number().over(w)}).withColumn(
        "changed_fields", F.when(F.col("nth") > 1, changes).otherwise(F.array().cast("array<string>")))
    versions = compared.where("nth = 1 or size(changed_fields) > 0")
    return versions.select("id", F.row_number().over(w).cast("int").alias("version"), "valid_from",
                           F.lead("valid_from").over(w).alias("valid_to"), "now.*", "changed_fields")


def flatten_offers(offers: DataFrame) -> DataFrame:
    """Id, title, company, place, contract, experience, creation date and original URL."""
    return offers.select(
        "store", "file_name", "position", "id", F.col("intitule").alias("title"),
        F.col("entreprise_nom").alias("company"), F.col("lieu_travail_libelle").alias("location"),
        F.col("typeContratLibelle").alias("contract"), F.col("experienceLibelle").alias("experience"),
        F.col("dateCreation").alias("created"), F.col("url_origine").alias("url"),
    )


def ensure_columns(df: DataFrame, required: Sequence[str] = REQUIRED_COLUMNS,
                   expected: Sequence[str] = ()) -> DataFrame:
    """Add each missing required column as null text; warn about missing expected columns."""
    present = set(df.columns)
    for name in required:
        if name not in present:
            log.warning("required column %s is missing; filled with nulls", name)
            df = df.withColumn(name, F.lit(None).cast("string"))
    missing = [c for c in expected if c not in set(df.columns)]
    if missing:
        log.warning("expected output columns are missing: %s", ", ".join(missing))
    return df


def missing_output_columns(df: DataFrame, expected: Sequence[str] = EXPECTED_OUTPUT_COLUMNS) -> list[str]:
    """Expected enrichment output columns absent from ``df``."""
    return [c for c in expected if c not in set(df.columns)]


def enrich_offers(offers: DataFrame, as_of=None, keywords: Sequence[str] = vocab.API_KEYWORDS) -> DataFrame:
    """Clean text, salary amounts, contract and seniority classes, ISO days and technology keywords.

    Pure projections: no row is added or dropped and nothing is shuffled.
    """
    run_time = as_of_value(as_of)
    df = ensure_columns(offers)
    for name in ("salaire_libelle", "typeContrat", "dateActualisation", "lieu_travail_libelle",
                 "entreprise_nom"):
        if name not in df.columns:
            df = df.withColumn(name, F.lit(None).cast("string"))
    label = F.col("salaire_libelle")
    min_salary, max_salary = salary.salary_amounts(label)
    description_clean = text.strip_markup(F.col("description"))
    keywords_col = vocab.tag_keywords(description_clean, keywords)
    enriched = df.select(
        "*",
        text.strip_markup(F.col("intitule")).alias("intitule_clean"),
        description_clean.alias("description_clean"),
        text.strip_markup(F.col("lieu_travail_libelle")).alias("lieu_travail_clean"),
        text.strip_markup(F.col("entreprise_nom")).alias("entreprise_clean"),
        min_salary.alias("min_salary"), max_salary.alias("max_salary"),
        salary.salary_periodicity(label).alias("salary_periodicity"),
        salary.salary_currency(label).alias("currency"),
        rules.api_contract_class(F.col("typeContrat")).alias("contract_type_std"),
        rules.seniority_class(F.col("description")).alias("experience_level"),
        dates.offer_iso_day(F.col("dateCreation")).alias("date_creation_iso"),
        dates.offer_iso_day(F.col("dateActualisation")).alias("date_actualisation_iso"),
        keywords_col.alias("extracted_keywords"),
    )
    flags = vocab.technology_flags(F.col("extracted_keywords"))
    return enriched.select("*", *[c.alias(n) for n, c in flags.items()],
                           time_literal(run_time).alias("etl_timestamp"))


ENRICHED_COLUMNS = [
    "id", "intitule", "typeContrat", "intitule_clean", "description_clean", "lieu_travail_clean",
    "entreprise_clean", "min_salary", "max_salary", "salary_periodicity", "currency", "contract_type_std",
    "experience_level", "date_creation_iso", "date_actualisation_iso", "extracted_keywords",
    "keyword_count", "has_python", "has_java", "has_javascript", "has_sql", "has_aws",
    "has_machine_learning", "etl_timestamp",
]

OFFER_TABLE_COLUMNS = [
    "id", "intitule", "description_clean", "entreprise_clean", "lieu_travail", "type_contrat",
    "contract_type_std", "experience_level", "min_salary", "max_salary", "salary_periodicity", "currency",
    "date_creation", "date_actualisation", "keyword_count", "has_python", "has_java", "has_javascript",
    "has_sql", "has_aws", "has_machine_learning", "etl_timestamp", "source",
]

API_SOURCE = "FRANCE_TRAVAIL"


def to_warehouse_shape(enriched: DataFrame) -> DataFrame:
    """The 23-column wide offers layout, tagged with the API source."""
    return enriched.select(
        "id", "intitule", "description_clean", "entreprise_clean",
        F.col("lieu_travail_libelle").alias("lieu_travail"), F.col("typeContrat").alias("type_contrat"),
        "contract_type_std", "experience_level", "min_salary", "max_salary", "salary_periodicity", "currency",
        F.to_timestamp_ntz(F.col("date_creation_iso"), F.lit("yyyy-MM-dd")).alias("date_creation"),
        F.to_timestamp_ntz(F.col("date_actualisation_iso"), F.lit("yyyy-MM-dd")).alias("date_actualisation"),
        "keyword_count", "has_python", "has_java", "has_javascript", "has_sql", "has_aws",
        "has_machine_learning", "etl_timestamp", F.lit(API_SOURCE).alias("source"),
    )


def sample_offers(offers: DataFrame, n: int = 1000, seed: int = 42, key: str = "id") -> DataFrame:
    """Repeatable sample of ``n`` rows, or all rows when there are at most ``n``.

    Rows are ranked by a seeded hash of their key, so every row has the same
    chance whatever its file or partition, and ``orderBy().limit()`` runs as a
    distributed top-k (each task keeps ``n`` rows).
    """
    rank = F.xxhash64(F.lit(seed), F.col(key))
    return offers.orderBy(rank, F.col(key)).limit(n)


def offer_dates(offers: DataFrame, as_of=None) -> DataFrame:
    """ISO days of creation and update, invalid values null, and the run time stamp."""
    run_time = as_of_value(as_of)
    return offers.select(
        "store", "file_name", "position",
        dates.offer_iso_day(F.col("dateCreation")).alias("date_creation_iso"),
        dates.offer_iso_day(F.col("dateActualisation")).alias("date_actualisation_iso"),
        time_literal(run_time).alias("etl_timestamp"),
    )


