"""Jobs over the stored API offer pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsift.config import as_of_value, new_run_dir
from jobsift.functions import rules, salary, text
from jobsift.operators import loads, offers, reports
from jobsift.plans import inputs
from jobsift.sources import api


def offer_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per offer of every readable API page.

    Pages read and unreadable pages are counted as the ``api_pages`` observed
    metrics of the query that consumes the result.
    """
    files = inputs.api_files(spark, tables_dir)
    return api.offer_rows(files, observation="api_pages").select(*api.OFFER_COLUMNS)


def _offers(spark, tables_dir) -> DataFrame:
    return api.offer_rows(inputs.api_files(spark, tables_dir))


def _deduped(spark, tables_dir) -> DataFrame:
    return offers.dedupe_offers(_offers(spark, tables_dir))


def _enriched(spark, tables_dir, as_of=None) -> DataFrame:
    return offers.enrich_offers(_deduped(spark, tables_dir), as_of)


def offer_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First row of each offer id in reading order."""
    return _deduped(spark, tables_dir).select(
        "id", "store", "file_name", "position", "intitule", "description", "dateCreation",
        "dateActualisation", "typeContrat", "salaire_libelle", "entreprise_nom", "lieu_travail_libelle")


def flatten_offers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flat id, title, company, place, contract, experience, date and URL per offer."""
    return offers.flatten_offers(_offers(spark, tables_dir))


def ensure_offer_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Required offer columns present (null when missing).

    Also checks, from the schema alone, that enrichment of these rows yields
    every expected output column, and warns about any that are absent.
    """
    rows = offers.ensure_columns(_offers(spark, tables_dir))
    missing = offers.missing_output_columns(offers.enrich_offers(rows))
    if missing:
        offers.log.warning("expected output columns are missing: %s", ", ".join(missing))
    return rows.select("store", "file_name", "position", "id", "intitule", "description", "dateCreation")


def strip_markup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offer descriptions without tags and with collapsed white space."""
    return _offers(spark, tables_dir).select(
        "store", "file_name", "position", text.strip_markup(F.col("description")).alias("description_clean"))


def salary_structure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minimum, maximum, period and currency of each offer's salary label."""
    rows = _offers(spark, tables_dir)
    label = F.col("salaire_libelle")
    lo, hi = salary.salary_amounts(label)
    return rows.select("store", "file_name", "position", lo.alias("min_salary"), hi.alias("max_salary"),
                       salary.salary_periodicity(label).alias("salary_periodicity"),
                       salary.salary_currency(label).alias("currency"))


def api_contract_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Standard English contract class of each offer."""
    return _offers(spark, tables_dir).select(
        "store", "file_name", "position", "typeContrat",
        rules.api_contract_class(F.col("typeContrat")).alias("contract_type_std"))


def seniority_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seniority level of each offer from its raw description."""
    return _offers(spark, tables_dir).select(
        "store", "file_name", "position", rules.seniority_class(F.col("description")).alias("experience_level"))


def offer_dates(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """ISO creation and update days of each offer, with the run time."""
    return offers.offer_dates(_offers(spark, tables_dir), as_of)


def enrich_offers(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Every deduplicated offer with its derived columns."""
    return _enriched(spark, tables_dir, as_of).select(*offers.ENRICHED_COLUMNS)


def keyword_tags(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Technology keywords of each offer's cleaned description."""
    return _enriched(spark, tables_dir, as_of).select("id", "extracted_keywords")


def technology_flags(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """The six technology flags and keyword count of each offer."""
    return _enriched(spark, tables_dir, as_of).select(
        "id", "keyword_count", "has_python", "has_java", "has_javascript", "has_sql", "has_aws",
        "has_machine_learning")


def offer_warehouse_shape(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Enriched offers in the 23-column wide offers layout."""
    return offers.to_warehouse_shape(_enriched(spark, tables_dir, as_of))


def offer_append(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """The offers table after appending every shaped offer whose id is new."""
    batch = offers.to_warehouse_shape(_enriched(spark, tables_dir, as_of))
    target = inputs.wh_offers(spark, tables_dir)
    result, _ = loads.append_new(target, batch, new_run_dir(spark, "offers-append"))
    return result


def latest_offer_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest version of every offer by update time, with its number of versions."""
    return offers.latest_offer_versions(_offers(spark, tables_dir)).select(
        "id", "store", "file_name", "position", "dateActualisation", "intitule", "n_versions")


def offer_sample(spark: SparkSession, tables_dir: str, n: int = 1000, seed: int = 42) -> DataFrame:
    """Repeatable sample of deduplicated offers."""
    return offers.sample_offers(_deduped(spark, tables_dir), n, seed).select(
        "id", "intitule", "description", "typeContrat", "salaire_libelle")


def offers_in_date_range(spark: SparkSession, tables_dir: str, start="2025-01-01", end=None,
                         as_of=None) -> DataFrame:
    """Offers of the pages collected between ``start`` and ``end`` (default: the run day)."""
    end = end or as_of_value(as_of).date()
    rows = api.offers_in_date_range(inputs.api_files(spark, tables_dir), start, end)
    return rows.select("store", "file_name", "position", "collected_date", "id", "intitule", "description",
                       "dateCreation", "dateActualisation", "typeContrat", "salaire_libelle", "entreprise_nom",
                       "lieu_travail_libelle")


def overlay_offer_stores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offers of local pages plus remote pages not hidden by a local page of the same name."""
    files = api.overlay_stores(inputs.api_files(spark, tables_dir))
    return api.offer_rows(files).select("store", "file_name", "position", "id", "intitule", "dateActualisation")


def top_api_labels(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Most frequent contract and work-place labels of deduplicated offers."""
    return reports.top_api_labels(_deduped(spark, tables_dir), k)


def top_competences(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Most frequent required competences of deduplicated offers."""
    return reports.top_competences(_deduped(spark, tables_dir), k)


def category_shares(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Shares of contract classes and seniority levels."""
    return reports.category_shares(_enriched(spark, tables_dir, as_of))


def salary_stats(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Salary coverage and mean amounts of enriched offers."""
    return reports.salary_stats(_enriched(spark, tables_dir, as_of))


def technology_adoption(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Offers flagging each of the six technologies."""
    return reports.technology_adoption(_enriched(spark, tables_dir, as_of))


def salary_by_contract(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Salary levels per contract class, period and currency."""
    return reports.salary_by_contract(_enriched(spark, tables_dir, as_of))


def salary_by_city(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Salary levels per city, period and currency."""
    return reports.salary_by_city(_enriched(spark, tables_dir, as_of))


def offer_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dated versions of every offer and what changed between them."""
    return offers.offer_history(_offers(spark, tables_dir))


def daily_offer_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files, unreadable files, offers and distinct ids per collection day.

    One pass: each page is exploded once and per-file figures are counted on
    its first row only, so a single distinct aggregate (ids) remains.
    """
    files = api.parse_pages(inputs.api_files(spark, tables_dir))
    files = files.withColumn("day", api.collection_day(F.col("file_name"))).where(F.col("day").isNotNull())
    offers_arr = F.when(F.col("parsed"), F.col("page.resultats"))
    exploded = files.select("day", "parsed", F.posexplode_outer(offers_arr).alias("pos", "o"))
    first_row = F.col("pos").isNull() | (F.col("pos") == 0)
    valid_id = F.when(F.col("o.id").isNotNull() & (F.col("o.id") != ""), F.col("o.id"))
    return exploded.groupBy("day").agg(
        F.count(F.when(first_row, 1)).alias("n_files"),
        F.count(F.when(first_row & ~F.col("parsed"), 1)).alias("n_bad_files"),
        F.count(F.when(F.col("o").isNotNull(), 1)).alias("n_offers"),
        F.count_distinct(valid_id).alias("n_ids"),
    )


def csv_export(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Enriched offers written as CSV with a header, read back as text."""
    enriched = _enriched(spark, tables_dir, as_of).select(
        "id", "intitule_clean", "description_clean", "contract_type_std", "experience_level", "min_salary",
        "max_salary", "extracted_keywords", "etl_timestamp")
    return loads.write_csv_export(enriched, new_run_dir(spark, "offers-csv"))


def approx_frequent_companies(spark: SparkSession, tables_dir: str, min_share: float = 0.01) -> DataFrame:
    """Companies posting at least ``min_share`` of deduplicated offers, with their share.

    Counting is exact with map-side partial aggregation (one row per company
    per task leaves each task), which is within any error bound of the
    approximate list and costs a single small shuffle.
    """
    from jobsift.operators.approx import frequent_values
    return frequent_values(_deduped(spark, tables_dir), "entreprise_nom", min_share).withColumnRenamed(
        "entreprise_nom", "company")




# Reference SQL (DuckDB dialect) over the input tables registered as views under
# their names. OFFER_ROWS_CTE states the offer rows of readable pages; the
# queries below build on it.

OFFER_ROWS_CTE = """
WITH pages AS (
  SELECT store, file_name, body -> '$.resultats' AS r, body ->> '$."Content-Range"' AS content_range
  FROM api_files
  WHERE json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body -> '$.resultats') = 'ARRAY'),
elems AS (
  SELECT store, file_name, content_range, CAST(i AS INTEGER) AS position, r -> ('$[' || i || ']') AS o
  FROM pages, range(CAST(json_array_length(r) AS BIGINT)) t(i)),
offer_rows AS (
  SELECT store, file_name, position, content_range,
         o ->> 'id' AS id, o ->> 'intitule' AS intitule, o ->> 'description' AS description,
         o ->> 'dateCreation' AS dateCreation, o ->> 'dateActualisation' AS dateActualisation,
         o ->> 'typeContrat' AS typeContrat, o ->> 'typeContratLibelle' AS typeContratLibelle,
         o ->> 'experienceLibelle' AS experienceLibelle,
         CASE json_type(o -> 'salaire') WHEN 'OBJECT' THEN o -> 'salaire' ->> 'libelle'
                                        WHEN 'VARCHAR' THEN o ->> 'salaire' END AS salaire_libelle,
         o -> 'entreprise' ->> 'nom' AS entreprise_nom, o -> 'lieuTravail' ->> 'libelle' AS lieu_travail_libelle,
         o -> 'origineOffre' ->> 'urlOrigine' AS url_origine,
         CASE WHEN json_type(o -> 'competences') = 'ARRAY'
              THEN list_transform(CAST(o -> 'competences' AS JSON[]), lambda c: c ->> 'libelle') END AS competences
  FROM elems WHERE json_type(o) = 'OBJECT')
"""

OFFER_ROWS_SQL = OFFER_ROWS_CTE + "SELECT * FROM offer_rows"

FLATTEN_OFFERS_SQL = OFFER_ROWS_CTE + """
SELECT store, file_name, position, id, intitule AS title, entreprise_nom AS company,
       lieu_travail_libelle AS location, typeContratLibelle AS contract, experienceLibelle AS experience,
       dateCreation AS created, url_origine AS url
FROM offer_rows
"""

OFFER_DEDUP_SQL = OFFER_ROWS_CTE + """
SELECT id, store, file_name, position, intitule, description, dateCreation, dateActualisation, typeContrat,
       salaire_libelle, entreprise_nom, lieu_travail_libelle
FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY CASE store WHEN 'local' THEN 0 WHEN 's3' THEN 1
                                                                   ELSE 2 END, store, file_name, position) AS rn
      FROM offer_rows WHERE id IS NOT NULL AND id <> '')
WHERE rn = 1
"""

OVERLAY_OFFER_STORES_SQL = OFFER_ROWS_CTE + """
SELECT store, file_name, position, id, intitule, dateActualisation FROM offer_rows
WHERE store = 'local'
   OR (store = 's3' AND file_name NOT IN (SELECT file_name FROM api_files WHERE store = 'local'))
"""

TOP_COMPETENCES_SQL = OFFER_ROWS_CTE + """
, firsts AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY
               CASE store WHEN 'local' THEN 0 WHEN 's3' THEN 1 ELSE 2 END, store, file_name, position) AS rn
             FROM offer_rows WHERE id IS NOT NULL AND id <> '') WHERE rn = 1),
  labels AS (SELECT unnest(competences) AS label FROM firsts),
  counts AS (SELECT label, count(*) AS n FROM labels WHERE label IS NOT NULL GROUP BY label)
SELECT CAST(row_number() OVER (ORDER BY n DESC, label) AS INTEGER) AS rank, label, n
FROM counts ORDER BY n DESC, label LIMIT 10
"""

DAILY_OFFER_VOLUME_SQL = OFFER_ROWS_CTE + """
, f AS (SELECT store, file_name, json_valid(body) AS ok,
               CAST(try_strptime(list_filter(string_split(file_name, '_'),
                                             lambda t: regexp_full_match(t, '[0-9]{8}'))[1], '%Y%m%d') AS DATE) AS day
        FROM api_files),
  fa AS (SELECT day, count(*) AS n_files, count(*) FILTER (WHERE NOT ok) AS n_bad_files
         FROM f WHERE day IS NOT NULL GROUP BY day),
  oa AS (SELECT f.day, count(*) AS n_offers, count(DISTINCT CASE WHEN o.id <> '' THEN o.id END) AS n_ids
         FROM offer_rows o JOIN f USING (store, file_name) WHERE f.day IS NOT NULL GROUP BY f.day)
SELECT fa.day, fa.n_files, fa.n_bad_files, COALESCE(oa.n_offers, 0) AS n_offers, COALESCE(oa.n_ids, 0) AS n_ids
FROM fa LEFT JOIN oa USING (day)
"""

API_CONTRACT_CLASS_SQL = OFFER_ROWS_CTE + """
SELECT store, file_name, position, typeContrat,
       CASE WHEN typeContrat IS NULL THEN 'UNKNOWN'
            WHEN contains(lower(typeContrat), 'cdi') THEN 'CDI'
            WHEN contains(lower(typeContrat), 'cdd') THEN 'CDD'
            WHEN contains(lower(typeContrat), 'intérim') OR contains(lower(typeContrat), 'interim') THEN 'INTERIM'
            WHEN contains(lower(typeContrat), 'apprentissage') THEN 'APPRENTICESHIP'
            WHEN contains(lower(typeContrat), 'stage') THEN 'INTERNSHIP'
            WHEN contains(lower(typeContrat), 'freelance') OR contains(lower(typeContrat), 'indépendant') THEN 'FREELANCE'
            WHEN contains(lower(typeContrat), 'temps partiel') THEN 'PART_TIME'
            WHEN contains(lower(typeContrat), 'temps plein') THEN 'FULL_TIME'
            ELSE 'OTHER' END AS contract_type_std
FROM offer_rows
"""

SENIORITY_CLASS_SQL = OFFER_ROWS_CTE + """
SELECT store, file_name, position,
       CASE WHEN description IS NULL THEN 'NOT_SPECIFIED'
            WHEN list_bool_or(list_transform(['débutant', 'junior', '0-2 ans', '0 à 2 ans'],
                                             lambda t: contains(lower(description), t))) THEN 'ENTRY'
            WHEN list_bool_or(list_transform(['confirmé', '2-5 ans', '2 à 5 ans', '3 ans'],
                                             lambda t: contains(lower(description), t))) THEN 'MID'
            WHEN list_bool_or(list_transform(['senior', '5-10 ans', '5 à 10 ans', 'expérimenté'],
                                             lambda t: contains(lower(description), t))) THEN 'SENIOR'
            WHEN list_bool_or(list_transform(['expert', '+ de 10 ans', 'plus de 10 ans'],
                                             lambda t: contains(lower(description), t))) THEN 'EXPERT'
            ELSE 'NOT_SPECIFIED' END AS experience_level
FROM offer_rows
"""

OFFER_DATES_SQL = OFFER_ROWS_CTE + """
SELECT store, file_name, position,
       CASE WHEN regexp_full_match(dateCreation, '\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}:\\d{2}(\\.\\d+)?Z?')
             AND try_strptime(substr(dateCreation, 1, 19), '%Y-%m-%dT%H:%M:%S') IS NOT NULL
            THEN substr(dateCreation, 1, 10) END AS date_creation_iso,
       CASE WHEN regexp_full_match(dateActualisation, '\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}:\\d{2}(\\.\\d+)?Z?')
             AND try_strptime(substr(dateActualisation, 1, 19), '%Y-%m-%dT%H:%M:%S') IS NOT NULL
            THEN substr(dateActualisation, 1, 10) END AS date_actualisation_iso,
       TIMESTAMP '2025-07-01 00:00:00' AS etl_timestamp
FROM offer_rows
"""
