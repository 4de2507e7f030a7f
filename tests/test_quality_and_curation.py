"""Quality checks, curated jobs and the report without a warehouse, on small made-up tables with values worked out by hand."""

import datetime as dt
import json

from jobsift import schemas
from jobsift.config import new_run_dir
from jobsift.operators import curation, quality
from jobsift.plans import curated_jobs, pipelines

T = dt.datetime(2025, 3, 1)


def test_quality_report(spark):
    def page(header, n):
        return json.dumps({"resultats": [{"id": str(i)} for i in range(n)], "Content-Range": header})

    pages = [page("offres 0-1/2", 2), page("offres 0-149/500", 2), page("offres 0-0/0", 0), page("offres 0-0/0", 1), page("all", 4), '{"resultats": [{"id"', "[1]", '{"Content-Range": "offres 0-1/2"}']
    api = spark.createDataFrame([(f"p{i}", "s3", "f", T, body) for i, body in enumerate(pages)], schemas.API_FILES)
    files = ['{"metadata": {"total_jobs": 2}, "jobs": [{}, {}]}', '{"metadata": {"total_jobs": 3}, "jobs": [{}]}', '{"metadata": {"total_jobs": "3"}, "jobs": [{}]}', "[]", "[{", '"text"']
    scrape = spark.createDataFrame([(f"s{i}", "s3", T, body) for i, body in enumerate(files)], schemas.SCRAPE_FILES)
    rest = [None, "u", None, T, T]
    jobs = spark.createDataFrame([(1, "t", "C", "Lyon", *rest[:1], "d", *rest[1:]), (2, "t", "  ", "Lieu NON disponible", None, None, *rest[1:]), (3, "t", None, "x", None, "d", *rest[1:])], schemas.JOBS)
    skills = spark.createDataFrame([(10, "python", None, T)], schemas.SKILLS)
    links = spark.createDataFrame([(1, 10), (2, 99), (7, 10)], schemas.JOB_SKILLS)
    amounts = [(10.0, 20.0), (30.0, 20.0), (float("nan"), 5.0), (5.0, None)]
    offers = spark.createDataFrame([tuple({"id": str(i), "min_salary": a, "max_salary": b}.get(n) for n in schemas.OFFERS.names) for i, (a, b) in enumerate(amounts)], schemas.OFFERS)
    folder = new_run_dir(spark, "quality-test")
    got = quality.quality_report(spark, folder, api, scrape, jobs, skills, links, offers).collect()
    assert [tuple(r) for r in got] == [
        ("api_files", "unreadable", 8, 2), ("api_files", "wrong_count", 4, 2), ("scrape_files", "unreadable", 6, 2), ("scrape_files", "wrong_count", 2, 1),
        ("wh_jobs", "no_company", 3, 2), ("wh_jobs", "no_location", 3, 1), ("wh_jobs", "no_description", 3, 1), ("wh_jobs", "no_skills", 3, 2),
        ("wh_job_skills", "orphan", 3, 2), ("wh_offers", "salary_range", 2, 1)]
    keys = {(r.check_name, r.row_key) for r in quality.read_quarantine(spark, folder).collect()}
    assert keys == {("unreadable", "p5"), ("unreadable", "p6"), ("wrong_count", "p1"), ("wrong_count", "p3"), ("unreadable", "s4"), ("unreadable", "s5"), ("wrong_count", "s1"),
                    ("no_company", "2"), ("no_company", "3"), ("no_location", "2"), ("no_description", "2"), ("no_skills", "2"), ("no_skills", "3"),
                    ("orphan", "2:99"), ("orphan", "7:10"), ("salary_range", "1")}


def test_first_values_of_a_cluster(spark):
    fields = "id string, intitule string, entreprise_nom string, lieu_travail_libelle string, url_origine string, typeContrat string, min_salary double, max_salary double, " \
             "salary_periodicity string, currency string, extracted_keywords array<string>"
    offers = spark.createDataFrame([("2", " Dev ", "Entreprise non disponible", None, "u2", None, None, 9.0, "H", None, ["sql"]),
                                    ("3", "Later", " ", "Lyon", None, "CDD", 30.0, None, "A", "EUR", ["sql", "aws"])], fields)
    postings = spark.createDataFrame([(5, "Job", "ACME ", "Paris", "CDI", "u5", "board", ["Sql", "aws"]), (6, "", None, None, None, None, None, [])],
                                     "id bigint, title string, company string, location string, contract_type string, url string, source string, skills array<string>")
    clusters = spark.createDataFrame([("api:2", "api:2"), ("api:3", "api:2"), ("job:5", "api:2"), ("job:6", "job:6")], "record_key string, cluster_id string")
    got = {r.job_key: tuple(r)[1:] for r in curation.merge_clusters(curation.source_records(offers, postings), clusters).collect()}
    assert got == {"api:2": (3, " Dev ", "ACME ", "Lyon", "u2", "CDD", 30.0, None, "A", "EUR", ["Sql", "aws", "sql"], ["FRANCE_TRAVAIL", "board"]),
                   "job:6": (1, None, None, None, None, "UNKNOWN", None, None, None, None, [], [])}


def record_file(path, store, day, body):
    return path, store, dt.datetime(2025, 3, day), body if isinstance(body, str) else json.dumps(body)


def test_report_from_the_first_source_that_works(spark):
    job = {"title": "Dev", "location": "Lyon", "description": "Python et SQL", "contract_type": "CDI", "source": "board"}
    s3 = [record_file("s3/processed/a", "s3", 1, [job]), record_file("s3/processed/b", "s3", 2, [job, job]), record_file("s3/raw/c", "s3", 9, [job])]
    local = [record_file("local/processed/a", "local", 8, {**job, "location": "Metz"})]

    def report(files, warehouse=None):
        rows = pipelines.report_from_first_source(warehouse, spark.createDataFrame(files, schemas.SCRAPE_FILES)).collect()
        return {r.origin for r in rows}, {(r.section, r.label): r.n for r in rows}

    origin, rows = report(s3 + local)
    assert origin == {"s3"} and rows["summary", "total_jobs"] == 2 and rows["location", "Lyon"] == 2 and rows["skill", "python"] == 2
    # The newest file of the store is cut off: its older files do not count, the other store does.
    origin, rows = report([*s3, record_file("s3/processed/z", "s3", 3, '[{"title"')] + local)
    assert origin == {"local"} and rows["location", "Metz"] == 1 and ("location", "Lyon") not in rows
    assert report([record_file("s3/processed/z", "s3", 3, "[]")]) == (set(), {})

    def warehouse():
        return spark.createDataFrame([(1, "w", "CDI", "Nice", T, ["go"])], "id bigint, source string, contract_type string, location string, scraped_at timestamp_ntz, skills array<string>")

    def down():
        raise ConnectionError("made up for the test")

    assert report(s3, warehouse)[0] == {"warehouse"} and report(s3, down)[0] == {"s3"}


def test_curated_offers_leave_descriptions_behind(spark):
    """Made-up offers: the first file's version counts, and only its keywords stay of the description."""
    rows = [("p1", "s3", "b", T, json.dumps({"resultats": [{"id": "1", "intitule": "late", "description": "Java"}]})),
            ("p2", "s3", "a", T, json.dumps({"resultats": [{"id": "1", "intitule": "early", "description": "Python"}, {"id": ""}]}))]
    got = curated_jobs.curated_offers(spark.createDataFrame(rows, schemas.API_FILES))
    assert [(r.id, r.intitule, r.extracted_keywords) for r in got.collect()] == [("1", "early", ["python"])]
    assert not {"description", "description_clean"} & set(got.columns)
