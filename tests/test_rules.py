"""Rule cases: each column function against hand-derived expected values."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from jobsift.functions import dates, rules, salary, text, vocab

AS_OF = dt.datetime(2025, 7, 1)


def apply(spark, fn, values, typ="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {typ}")
    return [r[0] for r in df.orderBy("i").select(fn(F.col("v"))).collect()]


def test_strip_markup(spark):
    assert apply(spark, text.strip_markup, ["<p>R&amp;D  <b>été</b></p>", None, "a \tb\n c", "<a\nb>x"]) == [
        "R&amp;D été", None, "a b c", "<a b>x"]


def test_clean_posting_text(spark):
    assert apply(spark, text.clean_posting_text, ["Développeur C++ (H/F)", None, " a_b  ./,- é "]) == [
        "Développeur C H/F", "", "a_b ./,- é"]


def test_city(spark):
    got = apply(spark, text.derive_city, ["75 - Paris", "Saint-Étienne (42)", "92320", "La Défense",
                                          "Lieu non disponible", None])
    assert got == ["-", "Saint-Étienne", None, "La", "Lieu", None]


def test_salary_amounts(spark):
    cases = [
        ("Mensuel de 1800.00 Euros à 2200.00 Euros sur 12 mois", 1800.0, 2200.0, "monthly", "EUR"),
        ("Annuel de 35 000 € à 45 000 €", 35000.0, 45000.0, "yearly", "EUR"),
        ("Horaire de 11,88 Euros", 11.88, None, "hourly", "EUR"),
        ("30000 - 40000 € par an", 40000.0, None, "yearly", "EUR"),
        ("45k€", None, None, "monthly", "EUR"),
        ("$5000", None, None, "monthly", "USD"),
        ("1.234,56 €", None, None, "monthly", "EUR"),
        (None, None, None, None, "EUR"),
        ("", None, None, None, "EUR"),
    ]
    df = spark.createDataFrame([(i, c[0]) for i, c in enumerate(cases)], "i int, v string")
    lo, hi = salary.salary_amounts(F.col("v"))
    got = df.orderBy("i").select(lo, hi, salary.salary_periodicity(F.col("v")),
                                 salary.salary_currency(F.col("v"))).collect()
    assert [tuple(r) for r in got] == [c[1:] for c in cases]


def test_contract_taxonomies(spark):
    inputs = ["CDD puis CDI", "Contrat à durée indéterminée", "Intérim", "Alternance", "Indépendant",
              "Internship", "Temps partiel", "", None]
    assert apply(spark, rules.api_contract_class, inputs) == [
        "CDI", "OTHER", "INTERIM", "OTHER", "FREELANCE", "OTHER", "PART_TIME", "OTHER", "UNKNOWN"]
    assert apply(spark, rules.posting_contract_class, inputs) == [
        "CDI", "AUTRE", "AUTRE", "ALTERNANCE", "AUTRE", "AUTRE", "AUTRE", "NON SPECIFIE", "NON SPECIFIE"]
    assert apply(spark, rules.page_contract_label, inputs) == [
        "CDI", "CDI", "Intérim", "Alternance", "Freelance", "Stage", "Temps partiel",
        "Type de contrat non spécifié", "Type de contrat non spécifié"]
    assert apply(spark, rules.page_contract_label, ["Type de contrat non disponible", "Offre de STAGE"]) == [
        "Type de contrat non disponible", "Stage"]


def test_salary_phrase(spark):
    got = apply(spark, salary.salary_phrase, ["1,5K €", "40 à 50 k€", "Salaire : 45K à 55K €", None,
                                              "Salaire non disponible", "  Selon profil  "])
    assert got == ["1500 €", "40 à 50 k€", "55000 €", "Salaire non disponible", "Salaire non disponible",
                   "Selon profil"]


def test_thousands(spark):
    assert apply(spark, salary.expand_thousands, ["2,01k", "45k - 55k", "", "42 000k", "1.5K brut"]) == [
        "2009 €", "45k - 55k", "Salaire non disponible", "42 000k", "1500 €"]


def test_seniority_and_bands(spark):
    assert apply(spark, rules.seniority_class, ["senior ou junior", "13 ans", "expertise", None, "rien"]) == [
        "ENTRY", "MID", "EXPERT", "NOT_SPECIFIED", "NOT_SPECIFIED"]
    assert apply(spark, rules.experience_band, ["11 ans", "15 ans", "10 ans", None, "Expérience non spécifiée"]) == [
        "1-2 ans", "5-10 ans", "Senior (> 10 ans)", None, "Expérience non spécifiée"]


def test_scrape_times(spark):
    got = apply(spark, lambda c: dates.parse_scrape_time(c, AS_OF),
                ["03/06/2025", "n/a", "2025-03-02T10:11:12", "2025-03-02T10:11:12.5", "2025-3-2",
                 "2025-13-45", None, "3/6/2025 4:5:6", "2025-03-02T10:11:12+02:00", "2025-03-02 10:11:12"])
    assert got == [dt.datetime(2025, 6, 3), AS_OF, dt.datetime(2025, 3, 2, 10, 11, 12),
                   dt.datetime(2025, 3, 2, 10, 11, 12, 500000), dt.datetime(2025, 3, 2), AS_OF, AS_OF,
                   dt.datetime(2025, 6, 3, 4, 5, 6), dt.datetime(2025, 3, 2, 10, 11, 12),
                   dt.datetime(2025, 3, 2, 10, 11, 12)]


def test_publication_dates(spark):
    got = apply(spark, lambda c: dates.resolve_publication_date(c, AS_OF),
                ["il y a 2 semaines", "il y a 3 heures", "Publiée hier", None, "Il y a 1 an", "il y a 2 mois"])
    assert got == ["2025-06-17T00:00:00Z", "Date non disponible", "Publiée hier", None, "2024-07-01T00:00:00Z",
                   "2025-05-02T00:00:00Z"]


def test_offer_iso_day(spark):
    got = apply(spark, dates.offer_iso_day, ["2025-01-02T05:01:25.000Z", "2025-01-02T05:01:25Z",
                                             "2025-01-02T05:01:25", "12/03/2025", "", None, "2025-02-30T00:00:00Z"])
    assert got == ["2025-01-02", "2025-01-02", "2025-01-02", None, None, None, None]


def test_keywords_and_skills(spark):
    assert apply(spark, vocab.tag_keywords, ["JavaScript, PostgreSQL et C++", "j'ai", None,
                                             "big data science, sql et python"]) == [
        ["javascript", "postgresql"], ["ai"], [], ["python", "sql", "data science", "big data"]]
    assert apply(spark, vocab.extract_skills, ["React Native, Power BI, anglais", None, "C++ et Français"]) == [
        ["anglais", "power bi", "react"], [], ["français"]]


@pytest.mark.parametrize("vocab_list", [["react", "react native"], ["c", "c++"]])
def test_keywords_shared_start(spark, vocab_list):
    # Terms that can match at one position are still tested separately.
    got = apply(spark, lambda c: vocab.tag_keywords(c, vocab_list), ["react native", "c++x c"])
    assert got[0] == (["react", "react native"] if vocab_list[0] == "react" else [])
