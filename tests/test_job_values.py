"""Whole jobs on small tables made up for the test; expected rows were worked out by hand."""

import datetime as dt
import json

import pytest

from jobsift import schemas
from jobsift.plans import api_jobs, board_jobs, page_jobs, pipelines, setup_jobs

T = dt.datetime
RUN = T(2025, 7, 1)
OFFERS = [
    {"id": "1", "intitule": "Dev", "description": "Python et SQL. Profil senior", "typeContrat": "CDI", "lieuTravail": {"libelle": "75 - Paris"},
     "salaire": {"libelle": "Annuel de 40000,00 Euros à 50000,00 Euros"}, "dateCreation": "2025-01-02T10:00:00.000Z"},
    {"id": "2", "intitule": "Web", "description": "Junior JavaScript, machine learning", "typeContrat": "CDD", "salaire": "12,50 € de l'heure"},
    {"id": "3", "intitule": None},
    {"id": "4", "description": "PostgreSQL, 3 ans", "typeContrat": "cdi intérimaire", "salaire": "30000 € par an"},
]
JOBS = [(1, "CDI", "a", "Lyon"), (2, "CDI", "a", "Lyon"), (3, "CDD", "a", None), (4, None, "b", "Paris")]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))

    def store(name, rows, schema):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")

    def batch(location, day, *urls):
        about = {"source": "board", "query": "data", "location": location, "timestamp": f"{day}T23:30:00", "total_jobs": len(urls)}
        return json.dumps({"metadata": about, "jobs": [{"url": u, "title": "t"} for u in urls]})

    store("api_files", [("p", "local", "offres_x_20250215_101010_p1.json", T(2025, 2, 15), json.dumps({"resultats": OFFERS})),
                        ("q", "local", "offres_x_20250216_101010_p1.json", T(2025, 2, 16), "{broken")], schemas.API_FILES)
    record = {"url": "u/1", "title": "Dev", "description": "Python, python", "source": "board"}
    files = [("s3/raw/1.json", batch("Lyon", "2025-03-01", "a", "b", "b")), ("s3/raw/2.json", batch("Lyon", "2025-03-01", "c")),
             ("s3/raw/3.json", batch(None, "2025-03-02", "d")), ("s3/raw/4.json", "{broken"),
             ("s3/processed/5.json", json.dumps([record, {**record, "url": ""}]))]
    store("scrape_files", [(path, "s3", T(2025, 3, 9), body) for path, body in files], schemas.SCRAPE_FILES)
    urls = ["/fr/companies/orbia-labs-2/jobs/data-engineer-f-h_lyon_ABC?q=1", "/fr/companies/l'atelier/jobs/DEV-3d", "/fr/jobs?page=2"]
    store("web_pages", [(i, "https://jobs.example" + u, None, None) for i, u in enumerate(urls)], schemas.WEB_PAGES)
    store("wh_jobs", [(i, "t", None, place, contract, None, f"u/{i}", source, None, None) for i, contract, source, place in JOBS], schemas.JOBS)
    spark.createDataFrame([(1, "python"), (2, "sql")], "id bigint, name string").write.parquet(f"{folder}/wh_skills.parquet")
    spark.createDataFrame([(1, 1), (2, 1), (1, 2)], "job_id bigint, skill_id bigint").write.parquet(f"{folder}/wh_job_skills.parquet")
    return folder


def rows(df, *columns):
    return sorted((tuple(r) for r in (df.select(*columns) if columns else df).collect()), key=repr)


def test_missing_offer_fields_are_null(spark, tables):
    assert rows(api_jobs.ensure_offer_columns(spark, tables), "position", "id", "intitule", "description", "dateCreation") == [
        (i, o["id"], o.get("intitule"), o.get("description"), o.get("dateCreation")) for i, o in enumerate(OFFERS)]


def test_technologies(spark, tables):
    assert rows(api_jobs.technology_flags(spark, tables)) == [
        ("1", 2, 1, 0, 0, 1, 0, 0), ("2", 2, 0, 0, 1, 0, 0, 1), ("3", 0, 0, 0, 0, 0, 0, 0), ("4", 1, 0, 0, 0, 0, 0, 0)]
    assert rows(api_jobs.technology_adoption(spark, tables)) == [
        ("aws", 0, 0.0), ("java", 0, 0.0), ("javascript", 1, 25.0), ("machine_learning", 1, 25.0), ("python", 1, 25.0), ("sql", 1, 25.0)]


def test_shares_and_salaries(spark, tables):
    assert rows(api_jobs.category_shares(spark, tables)) == [
        ("contract_type_std", "CDD", 1, 25.0), ("contract_type_std", "CDI", 2, 50.0), ("contract_type_std", "UNKNOWN", 1, 25.0),
        *(("experience_level", level, 1, 25.0) for level in ("ENTRY", "MID", "NOT_SPECIFIED", "SENIOR"))]
    assert rows(api_jobs.salary_stats(spark, tables)) == [(3, 75.0, 23337.5, 50000.0)]
    assert rows(api_jobs.salary_by_contract(spark, tables)) == [
        ("CDD", "hourly", "EUR", 1, 12.5, None, 12.5, None), ("CDI", "yearly", "EUR", 2, 35000.0, 50000.0, 30000.0, 50000.0)]


def test_offers_in_the_wide_layout(spark, tables):
    wide = api_jobs.offer_warehouse_shape(spark, tables)
    assert len(wide.columns) == 23
    columns = ["id", "intitule", "lieu_travail", "type_contrat", "min_salary", "max_salary", "salary_periodicity", "date_creation", "date_actualisation",
               "has_python", "etl_timestamp", "source"]
    assert rows(wide.where("id in ('1', '3')"), *columns) == [
        ("1", "Dev", "75 - Paris", "CDI", 40000.0, 50000.0, "yearly", T(2025, 1, 2), None, 1, RUN, "FRANCE_TRAVAIL"),
        ("3", None, None, None, None, None, None, None, None, 0, RUN, "FRANCE_TRAVAIL")]


def test_samples(spark, tables):
    every = rows(api_jobs.offer_sample(spark, tables, n=4))
    assert [r[0] for r in every] == ["1", "2", "3", "4"]
    some = rows(api_jobs.offer_sample(spark, tables, n=2))
    assert len(set(some)) == 2 and set(some) < set(every) and some == rows(api_jobs.offer_sample(spark, tables, n=2))
    assert len({tuple(rows(api_jobs.offer_sample(spark, tables, n=2, seed=s))) for s in range(6)}) > 1


def test_skills_of_both_sources(spark, tables):
    found = [(job, source, skill.lower(), at) for job, source, skill, at in rows(pipelines.offer_skills_long(spark, tables))]
    api = [("1", "python"), ("1", "sql"), ("2", "javascript"), ("2", "machine learning"), ("4", "postgresql")]
    assert found == [*((job, "FRANCE_TRAVAIL", skill, RUN) for job, skill in api), ("u/1", "WELCOME_JUNGLE", "python", RUN)]


def test_raw_postings_are_filed_by_search_and_day(spark, tables):
    assert rows(board_jobs.raw_batch_landing(spark, tables)) == [
        ("board", "data", "Lyon", dt.date(2025, 3, 1), 4, 2), ("board", "data", "all", dt.date(2025, 3, 2), 1, 1)]


def test_titles_and_companies_from_urls(spark, tables):
    assert rows(page_jobs.url_fallback_fields(spark, tables)) == [(0, "Data Engineer F H", "Orbia Labs 2"), (1, "Dev 3D", "L'Atelier")]


def test_absent_tables_are_created_once(spark, tables, tmp_path):
    places = {"jobs": f"{tables}/wh_jobs.parquet", "offer_skills": str(tmp_path / "offer_skills")}
    for _ in range(2):
        assert rows(setup_jobs.ensure_tables(spark, places)) == [("jobs", 10, 4), ("offer_skills", 4, 0)]


def test_market_report(spark, tables, tmp_path):
    found = rows(pipelines.market_report(spark, tables, report_dir=str(tmp_path / "report")))
    assert [r for r in found if r[0] != "location"] == [
        ("contract", "CDD", 1, 25.0), ("contract", "CDI", 2, 50.0), ("skill", "python", 2, None), ("skill", "sql", 1, None),
        ("source", "a", 3, 75.0), ("source", "b", 1, 25.0), ("summary", "total_jobs", 4, None), ("summary", "total_mentions", 3, None),
        ("summary", "unique_skills", 2, None), ("summary", "unique_sources", 2, None)]
    assert [r[1:3] for r in found if r[0] == "location"][:2] == [("Lyon", 2), ("Paris", 1)]
    document = json.loads((tmp_path / "report" / "market_report.json").read_text())
    assert document["total_jobs"] == 4 and document["generated_at"] == RUN.isoformat()
    assert sorted(((name, r["label"], r["n"], r["pct"]) for name, part in document["sections"].items() for r in part), key=repr) == found
    assert [r["label"] for r in document["sections"]["contract"]] == ["CDI", "CDD"]


def test_market_report_without_postings(spark, tmp_path):
    none = spark.createDataFrame([], "id bigint, source string, contract_type string, location string, scraped_at timestamp_ntz, skills array<string>")
    assert {r[:3] for r in rows(pipelines.report_rows(none, report_dir=str(tmp_path)))} == {
        ("summary", label, 0) for label in ("total_jobs", "total_mentions", "unique_skills", "unique_sources")}
    assert list(json.loads((tmp_path / "market_report.json").read_text())["sections"]) == ["summary"]
