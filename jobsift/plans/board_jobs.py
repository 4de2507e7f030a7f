"""Jobs over the job-board scraper files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsift import schemas
from jobsift.config import as_of_value, new_run_dir
from jobsift.functions import dates, rules, salary, vocab
from jobsift.operators import loads, postings
from jobsift.plans import inputs
from jobsift.sources import board

RECORD_COLUMNS = ["path", "store", "position", "title", "company", "location", "description", "url",
                  "contract_type", "source", "scraped_at"]


def _records(spark, tables_dir) -> DataFrame:
    return board.posting_records(inputs.scrape_files(spark, tables_dir))


def _batches(spark, tables_dir) -> DataFrame:
    return board.scrape_batch_postings(inputs.scrape_files(spark, tables_dir))


def _standard(spark, tables_dir, as_of=None, numbered=True) -> DataFrame:
    return postings.standardise_postings(_records(spark, tables_dir), as_of, numbered=numbered)


def posting_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per flat record of the processed zone."""
    return _records(spark, tables_dir).select(*RECORD_COLUMNS)


def scrape_batch_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per posting of each scraper batch file, with the batch metadata."""
    return _batches(spark, tables_dir)


def source_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each record's source, kept or inferred from its URL."""
    return _records(spark, tables_dir).select(
        "path", "position", "url", rules.attribute_source(F.col("source"), F.col("url")).alias("source"))


def clean_posting_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned title, company, location and description of each record."""
    return postings.clean_posting_fields(_records(spark, tables_dir)).select(
        "path", "position", "title", "company", "location", "description")


def posting_contract_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    """French contract code of each record."""
    return _records(spark, tables_dir).select(
        "path", "position", rules.posting_contract_class(F.col("contract_type")).alias("contract_type"))


def scrape_times(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Parsed scrape time of each record (the run time when unreadable)."""
    run_time = as_of_value(as_of)
    return _records(spark, tables_dir).select(
        "path", "position", dates.parse_scrape_time(F.col("scraped_at"), run_time).alias("scraped_at"))


def skill_extraction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sorted distinct skills of each record's raw description."""
    return _records(spark, tables_dir).select(
        "path", "position", vocab.extract_skills(F.col("description")).alias("skills"))


def assign_posting_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids 1..n of the records in (path, position) order."""
    return postings.assign_ids(_records(spark, tables_dir).select("path", "position")).select(
        "path", "position", "id")


def standardise_postings(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Cleaned and classified records with skills and ids."""
    return _standard(spark, tables_dir, as_of).select(*postings.STANDARD_COLUMNS)


def posting_preview(spark: SparkSession, tables_dir: str, n: int = 3, width: int = 200) -> DataFrame:
    """The first records with a cut description and its length."""
    return postings.preview_postings(_records(spark, tables_dir), n, width)


def salary_phrase(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalised salary phrase of each batch posting."""
    return _batches(spark, tables_dir).select("path", "position",
                                              salary.salary_phrase(F.col("salary")).alias("salary"))


def thousands_expansion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch salaries with a single ``k`` amount written out in euros."""
    return _batches(spark, tables_dir).select("path", "position",
                                              salary.expand_thousands(F.col("salary")).alias("salary"))


def page_contract_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Display contract label of each batch posting."""
    return _batches(spark, tables_dir).select(
        "path", "position", rules.page_contract_label(F.col("contract_type")).alias("contract_type"))


def experience_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Year band of each batch posting's experience label."""
    return _batches(spark, tables_dir).select(
        "path", "position", rules.experience_band(F.col("experience")).alias("experience"))


def publication_dates(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Relative publication dates of batch postings resolved against the run time."""
    run_time = as_of_value(as_of)
    return _batches(spark, tables_dir).select(
        "path", "position", dates.resolve_publication_date(F.col("publication_date"), run_time)
        .alias("publication_date"))


def search_merge(spark: SparkSession, tables_dir: str, dedupe: bool = False) -> DataFrame:
    """All batch postings as one table, optionally one row per URL."""
    merged = postings.merge_searches(_batches(spark, tables_dir), dedupe=dedupe)
    return merged.select("path", "position", "query", "url", "title", "company", "job_location",
                         "contract_type")


def first_available_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of the S3 store if it has any, else of the local store."""
    return board.first_available_records(inputs.scrape_files(spark, tables_dir)).select(*RECORD_COLUMNS)


def latest_posting_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of the most recently written processed file only."""
    return board.latest_record_file(inputs.scrape_files(spark, tables_dir)).select(
        "path", "position", "title", "company", "location", "description", "url", "contract_type", "source",
        "scraped_at")


def json_snapshot_write(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Standardised postings written as JSON Lines, read back."""
    std = _standard(spark, tables_dir, as_of).select(*postings.STANDARD_COLUMNS)
    return loads.write_json_snapshot(std, new_run_dir(spark, "postings-json"))


def posting_upsert(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """The postings table after upserting the standardised records on URL, written as a new snapshot."""
    std = _standard(spark, tables_dir, as_of, numbered=False)
    path = f"{new_run_dir(spark, 'posting-upsert')}/jobs"
    loads.upsert_postings(inputs.wh_jobs(spark, tables_dir), std, as_of).write.mode("errorifexists").parquet(path)
    return spark.read.schema(schemas.JOBS).parquet(path)


def skill_merge(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """The skill dimension with the unseen skill names of the records added."""
    std = _standard(spark, tables_dir, as_of, numbered=False)
    names = std.select(F.explode("skills").alias("name"))
    return loads.merge_skills(inputs.wh_skills(spark, tables_dir), names, as_of)


def job_skill_merge(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """The posting-skill bridge with the records' unseen links added."""
    std = _standard(spark, tables_dir, as_of, numbered=False).persist()
    changed = loads.changed_postings(inputs.wh_jobs(spark, tables_dir), std, as_of)  # every posting of the batch is in it
    skills = loads.merge_skills(inputs.wh_skills(spark, tables_dir), std.select(F.explode("skills").alias("name")), as_of)
    return loads.merge_job_skills(inputs.wh_job_skills(spark, tables_dir), loads.skill_pairs(std), changed, skills)


def raw_batch_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch postings filed into the raw zone by source, query, location and day, with counts."""
    from jobsift.operators.landing import land_raw_postings
    return land_raw_postings(_batches(spark, tables_dir), new_run_dir(spark, "raw-board"))




# Reference SQL (DuckDB dialect) over the input tables registered as views under their names.

POSTING_RECORDS_CTE = """
WITH rf AS (SELECT path, store, body FROM scrape_files WHERE path LIKE '%/processed/%' AND json_valid(body)),
elems AS (
  SELECT path, store, CAST(i AS INTEGER) AS position,
         CASE json_type(body) WHEN 'ARRAY' THEN body -> ('$[' || i || ']') ELSE body END AS r
  FROM rf, range(CASE json_type(body) WHEN 'ARRAY' THEN CAST(json_array_length(body) AS BIGINT)
                                      WHEN 'OBJECT' THEN 1 ELSE 0 END) t(i)),
posting_records AS (
  SELECT path, store, position, r ->> 'title' AS title, r ->> 'company' AS company, r ->> 'location' AS location,
         r ->> 'description' AS description, r ->> 'url' AS url, r ->> 'contract_type' AS contract_type,
         r ->> 'source' AS source, r ->> 'scraped_at' AS scraped_at
  FROM elems WHERE json_type(r) = 'OBJECT')
"""

POSTING_RECORDS_SQL = POSTING_RECORDS_CTE + "SELECT * FROM posting_records"

SOURCE_ATTRIBUTION_SQL = POSTING_RECORDS_CTE + """
SELECT path, position, url,
       COALESCE(source, CASE WHEN lower(url) LIKE '%pole-emploi%' THEN 'POLE_EMPLOI'
                             WHEN lower(url) LIKE '%welcometothejungle%' THEN 'WELCOME_JUNGLE'
                             ELSE 'AUTRE' END) AS source
FROM posting_records
"""

POSTING_PREVIEW_SQL = POSTING_RECORDS_CTE + """
SELECT path, position, title, company, location, contract_type, url,
       CASE WHEN description IS NULL OR description = 'Description non disponible' THEN NULL
            ELSE substr(description, 1, 200) || '...' END AS excerpt,
       CASE WHEN description IS NULL OR description = 'Description non disponible' THEN NULL
            ELSE CAST(length(description) AS INTEGER) END AS description_length
FROM posting_records ORDER BY path, position LIMIT 3
"""

SCRAPE_BATCH_POSTINGS_CTE = """
WITH bf AS (SELECT path, body FROM scrape_files
            WHERE path LIKE '%/raw/%' AND json_valid(body) AND json_type(body) = 'OBJECT'
              AND json_type(body -> '$.jobs') = 'ARRAY'),
elems AS (SELECT path, body -> '$.metadata' AS m, CAST(i AS INTEGER) AS position,
                 body -> '$.jobs' -> ('$[' || i || ']') AS j
          FROM bf, range(CAST(json_array_length(body -> '$.jobs') AS BIGINT)) t(i)),
batch_postings AS (
  SELECT path, position, m ->> 'source' AS source, m ->> 'query' AS query, m ->> 'location' AS location,
         m ->> 'timestamp' AS batch_timestamp, TRY_CAST(m ->> 'total_jobs' AS INTEGER) AS total_jobs,
         j ->> 'url' AS url, j ->> 'title' AS title, j ->> 'company' AS company, j ->> 'location' AS job_location,
         j ->> 'contract_type' AS contract_type, j ->> 'description' AS description, j ->> 'category' AS category,
         j ->> 'experience' AS experience, j ->> 'salary' AS salary, j ->> 'publication_date' AS publication_date
  FROM elems WHERE json_type(j) = 'OBJECT')
"""

SCRAPE_BATCH_POSTINGS_SQL = SCRAPE_BATCH_POSTINGS_CTE + "SELECT * FROM batch_postings"

SEARCH_MERGE_SQL = SCRAPE_BATCH_POSTINGS_CTE + """
SELECT path, position, query, url, title, company, job_location, contract_type FROM batch_postings
"""

POSTING_CONTRACT_CLASS_SQL = POSTING_RECORDS_CTE + """
SELECT path, position,
       CASE WHEN COALESCE(contract_type, '') = '' THEN 'NON SPECIFIE'
            WHEN contains(upper(contract_type), 'CDI') THEN 'CDI'
            WHEN contains(upper(contract_type), 'CDD') THEN 'CDD'
            WHEN contains(upper(contract_type), 'STAGE') THEN 'STAGE'
            WHEN contains(upper(contract_type), 'ALTERNANCE') OR contains(upper(contract_type), 'APPRENTISSAGE')
                 THEN 'ALTERNANCE'
            WHEN contains(upper(contract_type), 'FREELANCE') OR contains(upper(contract_type), 'INDEPENDANT')
                 THEN 'FREELANCE'
            WHEN contains(upper(contract_type), 'INTERIM') THEN 'INTERIM'
            ELSE 'AUTRE' END AS contract_type
FROM posting_records
"""

PAGE_CONTRACT_LABEL_SQL = SCRAPE_BATCH_POSTINGS_CTE + """
, labelled AS (
  SELECT path, position, lower(contract_type) AS t,
         CASE WHEN COALESCE(contract_type, '') = '' THEN 'Type de contrat non spécifié' END AS empty_label
  FROM batch_postings),
  mapped AS (
  SELECT path, position,
         COALESCE(empty_label,
           CASE WHEN list_bool_or(list_transform(['cdi', 'permanent', 'indéterminé', 'indetermine', 'indefinite'],
                                                 lambda w: contains(t, w))) THEN 'CDI'
                WHEN list_bool_or(list_transform(['cdd', 'fixed', 'déterminé', 'determine', 'temporary'],
                                                 lambda w: contains(t, w))) THEN 'CDD'
                WHEN list_bool_or(list_transform(['stage', 'intern'], lambda w: contains(t, w))) THEN 'Stage'
                WHEN list_bool_or(list_transform(['freelance', 'indépendant', 'independant', 'contractor'],
                                                 lambda w: contains(t, w))) THEN 'Freelance'
                WHEN list_bool_or(list_transform(['alternance', 'apprentissage', 'apprenticeship', 'alternating'],
                                                 lambda w: contains(t, w))) THEN 'Alternance'
                WHEN list_bool_or(list_transform(['temps partiel', 'part time', 'part-time'],
                                                 lambda w: contains(t, w))) THEN 'Temps partiel'
                WHEN list_bool_or(list_transform(['vdi', 'vendeur'], lambda w: contains(t, w))) THEN 'VDI'
                ELSE upper(substr(t, 1, 1)) || substr(t, 2) END) AS label
  FROM labelled)
SELECT path, position, CASE WHEN contains(lower(label), 'stage') THEN 'Stage' ELSE label END AS contract_type
FROM mapped
"""

EXPERIENCE_BAND_SQL = SCRAPE_BATCH_POSTINGS_CTE + """
SELECT path, position,
       CASE WHEN list_bool_or(list_transform(['junior', 'débutant', '< 1 an'], lambda w: contains(lower(experience), w)))
                 THEN 'Junior (< 1 an)'
            WHEN list_bool_or(list_transform(['1 an', '1-2'], lambda w: contains(lower(experience), w))) THEN '1-2 ans'
            WHEN list_bool_or(list_transform(['2 ans', '2-3'], lambda w: contains(lower(experience), w))) THEN '2-3 ans'
            WHEN list_bool_or(list_transform(['3 ans', '3-5'], lambda w: contains(lower(experience), w))) THEN '3-5 ans'
            WHEN list_bool_or(list_transform(['5 ans', '5-10'], lambda w: contains(lower(experience), w))) THEN '5-10 ans'
            WHEN list_bool_or(list_transform(['10 ans', '> 10', 'senior'], lambda w: contains(lower(experience), w)))
                 THEN 'Senior (> 10 ans)'
            ELSE experience END AS experience
FROM batch_postings
"""
