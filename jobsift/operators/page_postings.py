"""Posting records from the raw field texts of stored posting pages.

A page can lack a label, or hold another field's value in its place. Each field
is therefore read from the label if that makes sense for it, and otherwise from
the page's text or URL. URLs end in ``<title>_<city>_<number>_<key>``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobsift.config import as_of_value, time_literal
from jobsift.functions import dates, rules, salary
from jobsift.functions.text import py_title
from jobsift.operators.html_fields import SENTINELS, extract_raw_fields
from jobsift.sources.pages import company_from_url, title_from_url

# Cities looked for when the page gives no usable location.
CITIES = ["paris", "lyon", "marseille", "toulouse", "nice", "nantes", "strasbourg",
          "montpellier", "bordeaux", "lille", "rennes", "reims", "toulon", "grenoble",
          "dijon", "angers", "nimes", "villeurbanne", "clermont-ferrand", "le-mans",
          "aix-en-provence", "saint-etienne", "saint-denis", "versailles", "montreuil",
          "nancy", "caen", "tourcoing", "nanterre", "avignon", "poitiers", "dunkerque",
          "saint-quentin-fallavier", "niort", "la-plaine-saint-denis"]

CONTRACT = r"(?iU)\b(cdi|cdd|stage|alternance|apprentissage|freelance|indépendant|int[ée]rim|contrat à durée (?:in)?déterminée)\b"
NO_PLACE = r"(?iU)\d|t[ée]l[ée]travail|remote|prise de poste|type de contrat|salaire|exp[ée]rience"
GENDER_MARK = r"(?iU)\s*\(?\b[hfm]\s?/\s?[hfm](?:\s?/\s?[xn])?\b\)?"
CONTRACT_END = r"(?iU)\s+[-–|]\s+(?:cdi|cdd|stage|alternance|freelance|int[ée]rim)\b[^-–|]*$"
AMOUNT = r"(?iU)(?:[$£€]\s?\d|\d[\d\s.,]*(?:k\b|k?\s?€|euros?\b))"


def body_value(body: Column, label: str) -> Column:
    """What follows ``label :`` on the first line of the page that starts with it, else null."""
    return F.nullif(F.trim(F.regexp_extract(body, rf"(?imU)^(?:{label})\s*:\s*(.+)$", 1)), F.lit(""))


def known_city(text: Column) -> Column:
    """The first of :data:`CITIES` that stands in ``text`` as whole words, else null."""
    plain = F.translate(F.lower(text), "éèêîïôç", "eeeiioc")
    return F.nullif(F.regexp_extract(F.regexp_replace(plain, r"[\s'_/]+", "-"), rf"(?:^|[^a-z])({'|'.join(sorted(CITIES, key=len, reverse=True))})(?![a-z])", 1), F.lit(""))


def resolve_location(label: Column, title: Column, url: Column, body: Column) -> Column:
    """The page's label if it names a place, else a city known from the URL, the page's text or the title, else the URL's city part."""
    is_place = (F.length(label) > 2) & ~label.rlike(NO_PLACE) & ~label.rlike(CONTRACT)
    url_city = F.get(F.split(F.element_at(F.split(url, "/"), -1), "_"), 1)
    city = F.coalesce(known_city(url_city), known_city(body_value(body, "lieu|localisation")), known_city(title),
                      F.when(url_city.rlike(r"^[a-z-]{3,}$"), url_city))
    return F.coalesce(F.when(is_place, label), py_title(F.replace(city, F.lit("-"), F.lit(" "))), F.lit(SENTINELS["location"]))


def infer_contract(label: Column, location: Column, title: Column, url: Column, body: Column) -> Column:
    """The contract label, else one that stands in the location's place, else from the page's text, the title or the URL."""
    words = F.replace(F.element_at(F.split(url, "/"), -1), F.lit("_"), F.lit(" "))
    named = [F.nullif(F.regexp_extract(text, CONTRACT, 1), F.lit(""))
             for text in (location, body_value(body, "type de contrat"), title, words)]
    usable = F.when(~label.rlike(NO_PLACE), label)
    return rules.page_contract_label(F.coalesce(usable, *named, F.lit(SENTINELS["contract_type"])))


def salary_text(text: Column) -> Column:
    """A salary as written, with its currency and all bounds but no label; a single amount in thousands is written out. Null without an amount."""
    plain = F.regexp_replace(text, r"(?iU)^(?:\s*(?:salaire|r[ée]mun[ée]ration)\s*:)+\s*|\s*selon profil\.?\s*$|\s*\.\s*$", "")
    single = r"(?iU)^(\d+(?:[.,]\d+)?\s?k)\s?€?(?=$|\s+(?!à|-))"
    thousands = F.nullif(F.regexp_extract(plain, single, 1), F.lit(""))
    full = F.concat(salary.expand_thousands(thousands), F.regexp_replace(plain, single, ""))
    return F.when(plain.rlike(AMOUNT), F.when(thousands.isNotNull(), full).otherwise(plain))


def mine_salary(label: Column, body: Column) -> Column:
    """The label's salary, else the first one on a salary line of the page, else the sentinel."""
    lines = F.filter(F.split(body, "\n"), lambda line: line.rlike(r"(?iU)^(?:salaire|r[ée]mun[ée]ration)\s*:") & line.rlike(AMOUNT))
    return F.coalesce(salary_text(label), salary_text(F.get(lines, 0)), F.lit(SENTINELS["salary"]))


def repair_title(title: Column, company: Column) -> Column:
    """``title`` without the company, gender marks such as (H/F), and a contract at its end, which has a field of its own."""
    own = F.when(F.endswith(title, F.concat(F.lit(" - "), company)), F.substring(title, F.lit(1), F.length(title) - F.length(company) - 3)).otherwise(title)
    short = F.trim(F.regexp_replace(F.regexp_replace(own, GENDER_MARK, ""), CONTRACT_END, ""))
    return F.when(short != "", short).otherwise(title)


def publication_date(published: Column, fetched_at: Column) -> Column:
    """The page's own time, else its age counted back from ``fetched_at``, else the sentinel."""
    parts = [F.regexp_extract(F.lower(published), r"il y a (\d{1,4}) (minute|heure)", k) for k in (1, 2)]
    minutes = parts[0].try_cast("int") * F.when(parts[1] == "heure", 60).otherwise(1)
    recent = F.date_format(fetched_at - F.make_dt_interval(mins=minutes), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    return F.coalesce(recent, dates.resolve_publication_date(published, fetched_at), F.lit(SENTINELS["publication_date"]))


def pages_to_postings(raw: DataFrame, as_of=None) -> DataFrame:
    """Posting records from raw field texts; ages of pages without a fetch time count back from ``as_of``."""
    url, body, label = F.col("url"), F.col("body_text"), F.col("location")
    named = raw.withColumn("company", F.coalesce("company", company_from_url(url), F.lit(SENTINELS["company"])))
    is_city = known_city(F.col("title")) == F.regexp_replace(F.lower("title"), r"\s+", "-")  # a place where the title should be
    named = named.withColumns({
        "location": F.when(is_city & label.isNull(), F.col("title")).otherwise(label),
        "title": F.coalesce(F.when(~F.coalesce(is_city, F.lit(False)), F.col("title")), title_from_url(url), F.lit(SENTINELS["title"]))})
    title = F.col("title")
    return named.select(
        "fetch_id", "url", "fetched_at", repair_title(title, F.col("company")).alias("title"), "company",
        resolve_location(label, title, url, body).alias("location"),
        infer_contract(F.col("contract_type"), label, title, url, body).alias("contract_type"),
        F.coalesce("description", F.when(F.length(body) > 200, body), F.lit(SENTINELS["description"])).alias("description"),
        F.coalesce(body_value(body, "secteur|catégorie"), F.lit(SENTINELS["category"])).alias("category"),
        F.coalesce(rules.experience_band(F.col("experience")), F.lit(SENTINELS["experience"])).alias("experience"),
        mine_salary(F.col("salary"), body).alias("salary"),
        publication_date(F.col("published"), F.coalesce("fetched_at", time_literal(as_of_value(as_of)))).alias("publication_date"))


def posting_pages(pages: DataFrame) -> DataFrame:
    """Stored posting pages (not search-result pages), query string dropped from the URL."""
    return pages.where(F.col("url").contains("/companies/") & F.col("url").contains("/jobs/")).withColumn(
        "url", F.substring_index(F.col("url"), "?", 1))


def extract_postings(pages: DataFrame, as_of=None) -> DataFrame:
    """Stored posting pages to posting records (HTML step, then native rules)."""
    return pages_to_postings(extract_raw_fields(posting_pages(pages)), as_of)
