"""Details of stored files and pages that are easy to misread, with values worked out by hand."""

import datetime as dt
import json

from pyspark.sql import functions as F

from jobsift import schemas
from jobsift.functions import dates
from jobsift.operators.offers import offer_history
from jobsift.sources import api, pages


def test_salary_labels_keep_their_type(spark):
    given = ["3000 euros", "3000", 3000, True, ["x"], {"libelle": "Annuel"}, {"commentaire": "x"}, None, "{not an object", ""]
    body = json.dumps({"resultats": [{"id": str(i), "salaire": s} for i, s in enumerate(given)]})
    rows = api.offer_rows(spark.createDataFrame([("p", "s3", "f", None, body)], schemas.API_FILES)).orderBy("position").collect()
    assert [r.salaire_libelle for r in rows] == ["3000 euros", "3000", None, None, None, "Annuel", None, None, "{not an object", ""]


def test_long_ago_is_a_date(spark):
    texts = ["il y a 3500 jours", "il y a 400 ans", "il y a 3000 ans", "il y a 99999999999 jours", "il y a 2 heures"]
    got = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "t string").select(dates.resolve_publication_date(F.col("t"), dt.datetime(2025, 7, 1))).collect()]
    assert got == ["2015-12-01T00:00:00Z", "1625-10-06T00:00:00Z", *["Date non disponible"] * 3]


def test_history_takes_only_full_times(spark):
    times = ["2025-01-02T03:04:05.123Z", "2025-01-03T00:00:00", "2025-01-04", "2025-01-05T10:00Z", "2025-01-06T10:00:00+02:00"]
    columns = ["store", "file_name", "id", "dateActualisation", "intitule", "description", "typeContrat", "salaire_libelle", "lieu_travail_libelle"]
    rows = [("local", f"f{i}", str(i), t, "t", None, None, None, None) for i, t in enumerate(times)]
    table = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in columns)).withColumn("position", F.lit(0))
    got = {r.id: r.valid_from for r in offer_history(table).collect()}
    assert got == {"0": dt.datetime(2025, 1, 2, 3, 4, 5, 123000), "1": dt.datetime(2025, 1, 3), "2": None, "3": None, "4": None}


def test_links_and_page_numbers(spark):
    html = ('<a data-href="/x" class="l"\n href="/companies/c/jobs/j?q=1">1</a><div class="x Pagination"><div><a>2</a><img></div> <ul><li><a href="?page=7"> <b>7</b> </a></li></ul>'
            '<a>next</a></div><a>9</a>')
    table = spark.createDataFrame([(1, "https://h.example/fr/jobs?page=1", html), (2, "https://h.example/fr/jobs?q", "<p>"), (3, "https://h.example/jobs?q", '<nav class="pagination"><a>12</a>')],
                                  "fetch_id bigint, url string, html string")
    assert [tuple(r) for r in pages.harvest_links(table).collect()] == [(1, "https://h.example/companies/c/jobs/j")]
    assert {r.fetch_id: r.n_pages for r in pages.count_result_pages(table).collect()} == {1: 7, 2: 10, 3: 10}
