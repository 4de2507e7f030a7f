"""Posting pages to records. All pages here are made up for the test; expected values were worked out by hand."""

import datetime as dt

import pyarrow as pa
import pytest

from jobsift.operators import html_fields
from jobsift.operators.html_fields import SENTINELS, read_page
from jobsift.operators.page_postings import extract_postings

SITE = "https://jobs.example/fr/companies/acme-data/jobs/"
FETCHED = dt.datetime(2025, 3, 10, 12, 0)


def page(tags="", heading="<h1>Data Engineer</h1>", age="", body=""):
    items = "".join(f'<li><i class="icon-{kind}"></i><span>{text}</span></li>' for kind, text in tags)
    return (f'<html><head><title>Data Engineer - Acme Data</title></head><body><main><div class="header">{heading}'
            f'<a href="/fr/companies/acme-data">Acme Data</a><ul class="tags">{items}</ul>{age}</div>'
            f'<section data-section="description"><div>{body}</div></section>'
            '<section><h2>Offres similaires</h2><ul><li>Salaire : 1 €</li></ul></section></main></body></html>')


PAGES = {
    "labels": ("data-engineer_lyon_000_1", page([("location", "Lyon"), ("contract", "CDI"), ("salary", "Salaire : 40 000 € - 45 000 € par an"),
                                               ("suitcase", "Expérience : 3 ans")], age='<time datetime="2025-03-01T00:00:00Z">publiée</time>', body="Texte")),
    "from text": ("dev_xx_000_2", page(heading="<h1>Dev (H/F) - Stage 6 mois</h1>", age="<span>il y a 5 heures</span>",
                                       body="<p>Lieu : Saint-Denis<br>Type de contrat : CDD<p>Salaire : Non communiqué<p>Rémunération : 4,2k€ brut mensuel selon profil.")),
    "swapped": ("dev-java_nantes_000_3", page([("location", "CDI")], heading="<h1>Nantes</h1>", age="<span>il y a 2 jours</span>", body="Rémunération : $6788")),
    "no heading": ("dev_metz_000_4", page([("location", "75"), ("salary", "entre 35k€ et 40k€")], heading="", body="<script>Lieu : Paris</script>")),
    "empty": ("chef-de-projet_000", ""),
    "null": ("chef-de-projet_000", None),
    "broken": ("chef-de-projet_caen_0_5", "<body><h1>Chef <b>de projet</h1><![x"),
}


@pytest.fixture(scope="module")
def postings(spark):
    rows = [(i, SITE + url + "?q=1", FETCHED, html) for i, (url, html) in enumerate(PAGES.values())]
    found = extract_postings(spark.createDataFrame(rows, "fetch_id bigint, url string, fetched_at timestamp_ntz, html string"))
    names = list(PAGES)
    return {names[r.fetch_id]: r for r in found.collect()}


@pytest.mark.parametrize("name, title, location, contract, salary, published", [
    ("labels", "Data Engineer", "Lyon", "CDI", "40 000 € - 45 000 € par an", "2025-03-01T00:00:00Z"),
    ("from text", "Dev", "Saint Denis", "CDD", "4200 € brut mensuel", "2025-03-10T07:00:00Z"),
    ("swapped", "Dev Java", "Nantes", "CDI", "$6788", "2025-03-08T12:00:00Z"),
    ("no heading", "Data Engineer", "Metz", None, "entre 35k€ et 40k€", None),
    ("empty", "Chef De Projet", None, None, None, None),
    ("null", "Chef De Projet", None, None, None, None),
    ("broken", "Chef de projet", "Caen", None, None, None),
])
def test_fields(postings, name, title, location, contract, salary, published):
    r = postings[name]
    assert r.company == "Acme Data"
    assert (r.title, r.location, r.contract_type, r.salary, r.publication_date) == (
        title, location or SENTINELS["location"], contract or SENTINELS["contract_type"], salary or SENTINELS["salary"],
        published or SENTINELS["publication_date"])


def test_descriptions_and_experience(postings):
    assert postings["labels"].description == "Texte"
    assert postings["labels"].experience == "3-5 ans"
    assert postings["null"].description == SENTINELS["description"]


def test_short_description_does_not_hide_the_text(spark):
    text = "Vous rejoignez une équipe de six personnes. " * 6
    html = page(body="Le poste").replace("<section><h2>Offres", f"<section><p>{text}</p></section><section><h2>Offres")
    rows = spark.createDataFrame([(1, SITE + "dev_lyon", FETCHED, html)], "fetch_id bigint, url string, fetched_at timestamp_ntz, html string")
    assert extract_postings(rows).first().description == text.strip()


def test_crossed_tags_keep_fields_apart():
    found = read_page('<body><h1>A<ul><li><i class="icon-location"></i>Paris<li><i class="icon-contract">CDI</h1></ul><p>x')
    assert (found["location"], found["contract_type"]) == ("Paris", "CDI")


def test_pages_are_read_a_few_at_a_time():
    batch = pa.RecordBatch.from_pydict({"fetch_id": list(range(1000))})
    parts = list(html_fields.page_slices(iter([batch, batch])))
    assert max(part.num_rows for part in parts) <= html_fields.PAGES
    assert pa.Table.from_batches(parts).equals(pa.Table.from_batches([batch, batch]))


def test_fields_of_a_large_batch_come_a_few_pages_at_a_time():
    ids = list(range(1000))
    batch = pa.RecordBatch.from_pydict({"fetch_id": ids, "url": ["u"] * 1000, "fetched_at": [FETCHED] * 1000, "html": [f"<h1>Poste {i}</h1>" for i in ids]})
    parts = list(html_fields._read_batches(iter([batch])))
    assert max(part.num_rows for part in parts) <= html_fields.PAGES
    found = pa.Table.from_batches(parts)
    assert found["fetch_id"].to_pylist() == ids and found["title"].to_pylist() == [f"Poste {i}" for i in ids]
