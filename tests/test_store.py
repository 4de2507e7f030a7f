"""The lasting warehouse: loads continue from what earlier ones stored, and take effect whole or not at all."""

import datetime as dt
import json

import pytest

from jobsift import schemas
from jobsift.config import new_run_dir
from jobsift.operators.store import Warehouse
from jobsift.plans import backfill, pipelines

T = dt.datetime


def files(spark):
    """Record files of three months, made up: one URL recurs, one is in the warehouse already."""
    def record(url, title):
        return {"url": url, "title": title, "company": "C", "location": "Lyon", "description": "Python", "source": "board"}

    rows = [("s3/processed/b.json", "s3", T(2025, 3, 9), [record("u/new", "March"), record("u/other", "O")]),
            ("s3/processed/a.json", "s3", T(2025, 1, 31, 23, 59), [record("u/old", "January"), record("u/b", "B"), record("u/new2", None)]),
            ("s3/processed/c.json", "s3", T(2025, 4, 1), [record("u/new", "April"), record("", "no url")]), ("s3/raw/x.json", "s3", T(2025, 6, 1), {})]
    scrape = spark.createDataFrame([(p, s, m, json.dumps(b)) for p, s, m, b in rows], schemas.SCRAPE_FILES)
    page = json.dumps({"resultats": [{"id": "A1", "intitule": "Dev"}]})
    api = spark.createDataFrame([("local/x", "local", "offres_x_20250215_101010_p1.json", T(2025, 2, 15), page)], schemas.API_FILES)
    return api, scrape


@pytest.fixture
def store(spark):
    base = new_run_dir(spark, "store-test")
    jobs = [(7, "Old", None, None, None, None, "u/old", "x", None, T(2024, 1, 1)), (9, "Kept", None, None, None, None, None, None, None, None)]
    spark.createDataFrame(jobs, schemas.JOBS).write.parquet(f"{base}/jobs")
    store = Warehouse(spark, f"{base}/warehouse")
    store.commit(0, {"jobs": f"{base}/jobs"})
    return store


def test_months_build_on_each_other(spark, store, monkeypatch):
    api, scrape = files(spark)
    expected = {(7, "January", "u/old", T(2024, 1, 1)), (9, "Kept", None, None), (10, "B", "u/b", T(2025, 2, 1)), (11, "", "u/new2", T(2025, 2, 1)),
                (12, "April", "u/new", T(2025, 4, 1)), (13, "O", "u/other", T(2025, 4, 1))}

    def held(table):
        return [(r.id, r.title, r.url, r.created_at) for r in table.collect()]

    # The load of March fails when its links are written. Nothing of it shows, and another session carries on.
    real = pipelines.loads.new_job_skill_links

    def failing(bridge, pairs, changed, skills):
        if store.record()["loads"][-1:] == ["2025-02"]:
            raise OSError("made up for the test")
        return real(bridge, pairs, changed, skills)

    monkeypatch.setattr(pipelines.loads, "new_job_skill_links", failing)
    with pytest.raises(OSError):
        backfill.backfill(store, api, scrape)
    assert store.record()["loads"] == ["2025-01", "2025-02"]
    assert sorted(r.id for r in store.read("jobs").collect()) == [7, 9, 10, 11]
    monkeypatch.undo()
    later = Warehouse(spark, store.root)
    got = held(backfill.backfill(later, api, scrape))
    assert set(got) == expected and len(got) == len(expected)
    assert later.record()["loads"] == ["2025-01", "2025-02", "2025-03", "2025-04"]
    assert [r.id for r in later.read("offers").collect()] == ["A1"]
    links = later.read("job_skills").collect()
    assert {r.job_id for r in links} == {7, 10, 11, 12, 13} and len(links) == 5
    # Compaction changes files only, and an old version can still be read.
    later.compact("jobs")
    assert set(held(later.read("jobs"))) == expected and len(later.record()["tables"]["jobs"]) == 1
    assert sorted(r.id for r in later.read("jobs", 1).collect()) == [7, 9]


def test_two_loads_from_one_version(spark, store):
    since = store.version()
    store.commit(since, {})
    with pytest.raises(Exception, match="exist"):
        store.commit(since, {"jobs": "/nowhere"})
    assert store.read("jobs").count() == 2
