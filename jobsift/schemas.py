"""Explicit schemas: raw JSON documents are never read by inference."""

from __future__ import annotations

from pyspark.sql import types as T

S, I, L, D, TS = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType(), T.TimestampNTZType()


def struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


CORRUPT = "_corrupt_record"

# One API offer. Every field is read as text: a nested object keeps its raw
# JSON and is picked apart afterwards, so one offer with an odd shape cannot
# make the whole page unreadable. ``salaire`` is text in some files and an
# object in others, so it keeps its JSON type.
API_OFFER = struct(
    ("id", S), ("intitule", S), ("description", S), ("dateCreation", S), ("dateActualisation", S),
    ("typeContrat", S), ("typeContratLibelle", S), ("experienceLibelle", S), ("salaire", T.VariantType()),
    ("entreprise", S), ("lieuTravail", S), ("origineOffre", S), ("competences", S),
)
COMPETENCES = T.ArrayType(struct(("libelle", S)))

# One stored API page: the offers and the range header.
API_PAGE = struct(("resultats", T.ArrayType(API_OFFER)), ("Content-Range", S), (CORRUPT, S))

# A flat posting record of the processed zone.
POSTING_RECORD = struct(
    ("title", S), ("company", S), ("location", S), ("description", S), ("url", S),
    ("contract_type", S), ("source", S), ("scraped_at", S),
)

# A scraper batch: metadata plus postings of ten text fields.
BATCH_POSTING = struct(
    ("url", S), ("title", S), ("company", S), ("location", S), ("contract_type", S),
    ("description", S), ("category", S), ("experience", S), ("salary", S), ("publication_date", S),
)
SCRAPE_BATCH = struct(
    ("metadata", struct(("source", S), ("query", S), ("location", S), ("timestamp", S), ("total_jobs", S))),
    ("jobs", T.ArrayType(BATCH_POSTING)),
    (CORRUPT, S),
)

# Stored input tables.
API_FILES = struct(("path", S), ("store", S), ("file_name", S), ("modified_at", TS), ("body", S))
SCRAPE_FILES = struct(("path", S), ("store", S), ("modified_at", TS), ("body", S))
WEB_PAGES = struct(("fetch_id", L), ("url", S), ("fetched_at", TS), ("html", S))

# Warehouse tables.
OFFERS = struct(
    ("id", S), ("intitule", S), ("description_clean", S), ("entreprise_clean", S), ("lieu_travail", S),
    ("type_contrat", S), ("contract_type_std", S), ("experience_level", S),
    ("min_salary", D), ("max_salary", D), ("salary_periodicity", S), ("currency", S),
    ("date_creation", TS), ("date_actualisation", TS), ("keyword_count", I),
    ("has_python", I), ("has_java", I), ("has_javascript", I), ("has_sql", I), ("has_aws", I),
    ("has_machine_learning", I), ("etl_timestamp", TS), ("source", S),
)
SCRAPED_OFFERS = struct(
    ("id", S), ("title", S), ("company", S), ("location", S), ("contract_type", S), ("url", S),
    ("description_clean", S), ("min_salary", D), ("max_salary", D), ("salary_periodicity", S),
    ("currency", S), ("remote_policy", S), ("experience_level", S), ("published_at", TS),
    ("scrape_date", TS), ("keyword_count", I), ("has_python", I), ("has_java", I),
    ("has_javascript", I), ("has_sql", I), ("has_aws", I), ("has_machine_learning", I),
    ("etl_timestamp", TS), ("source", S),
)
JOBS = struct(
    ("id", L), ("title", S), ("company", S), ("location", S), ("contract_type", S), ("description", S),
    ("url", S), ("source", S), ("scraped_at", TS), ("created_at", TS),
)
SKILLS = struct(("id", L), ("name", S), ("category", S), ("created_at", TS))
JOB_SKILLS = struct(("job_id", L), ("skill_id", L))
OFFER_SKILLS = struct(("job_id", S), ("source", S), ("skill", S), ("etl_timestamp", TS))

# Standardised postings, as written to the JSON snapshot.
STANDARD_POSTINGS = struct(
    ("id", L), ("title", S), ("company", S), ("location", S), ("description", S), ("url", S),
    ("contract_type", S), ("source", S), ("scraped_at", TS), ("skills", T.ArrayType(S)),
)

WAREHOUSE_TABLES: dict[str, T.StructType] = {
    "offers": OFFERS, "scraped_offers": SCRAPED_OFFERS, "jobs": JOBS, "skills": SKILLS,
    "job_skills": JOB_SKILLS, "offer_skills": OFFER_SKILLS,
}
