"""Ordered substring rules compiled into ``CASE WHEN`` chains.

Each rule list is data: ``(terms, label)`` pairs tried in order, the first
rule with any term contained in the text wins. The values below are the
classification tables of the collection pipelines and must stay as they are
for the classes to be right.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

Rule = tuple[Sequence[str], str]

# API contract codes or labels -> ten English classes (matched on lower-cased text).
API_CONTRACT_RULES: list[Rule] = [
    (["cdi"], "CDI"),
    (["cdd"], "CDD"),
    (["intérim", "interim"], "INTERIM"),
    (["apprentissage"], "APPRENTICESHIP"),
    (["stage"], "INTERNSHIP"),
    (["freelance", "indépendant"], "FREELANCE"),
    (["temps partiel"], "PART_TIME"),
    (["temps plein"], "FULL_TIME"),
]

# Posting contract labels -> eight French codes (matched on upper-cased text, accents kept).
POSTING_CONTRACT_RULES: list[Rule] = [
    (["CDI"], "CDI"),
    (["CDD"], "CDD"),
    (["STAGE"], "STAGE"),
    (["ALTERNANCE", "APPRENTISSAGE"], "ALTERNANCE"),
    (["FREELANCE", "INDEPENDANT"], "FREELANCE"),
    (["INTERIM"], "INTERIM"),
]

# Scraped page contract labels, French or English -> display labels (lower-cased text).
PAGE_CONTRACT_RULES: list[Rule] = [
    (["cdi", "permanent", "indéterminé", "indetermine", "indefinite"], "CDI"),
    (["cdd", "fixed", "déterminé", "determine", "temporary"], "CDD"),
    (["stage", "intern"], "Stage"),
    (["freelance", "indépendant", "independant", "contractor"], "Freelance"),
    (["alternance", "apprentissage", "apprenticeship", "alternating"], "Alternance"),
    (["temps partiel", "part time", "part-time"], "Temps partiel"),
    (["vdi", "vendeur"], "VDI"),
]

# Seniority of an API offer from its raw description (lower-cased text).
SENIORITY_RULES: list[Rule] = [
    (["débutant", "junior", "0-2 ans", "0 à 2 ans"], "ENTRY"),
    (["confirmé", "2-5 ans", "2 à 5 ans", "3 ans"], "MID"),
    (["senior", "5-10 ans", "5 à 10 ans", "expérimenté"], "SENIOR"),
    (["expert", "+ de 10 ans", "plus de 10 ans"], "EXPERT"),
]

# Scraped experience label -> year band (lower-cased text).
EXPERIENCE_BAND_RULES: list[Rule] = [
    (["junior", "débutant", "< 1 an"], "Junior (< 1 an)"),
    (["1 an", "1-2"], "1-2 ans"),
    (["2 ans", "2-3"], "2-3 ans"),
    (["3 ans", "3-5"], "3-5 ans"),
    (["5 ans", "5-10"], "5-10 ans"),
    (["10 ans", "> 10", "senior"], "Senior (> 10 ans)"),
]


def first_match(text: Column, rules: Sequence[Rule], default: Column | str | None) -> Column:
    """``CASE WHEN`` chain: the label of the first rule with a term contained in ``text``."""
    default_col = default if isinstance(default, Column) else F.lit(default)
    expr = None
    for terms, label in rules:
        cond = None
        for term in terms:
            c = text.contains(term)
            cond = c if cond is None else (cond | c)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return default_col if expr is None else expr.otherwise(default_col)


def api_contract_class(col: Column) -> Column:
    """Ten English contract classes; null gives UNKNOWN, no match (or empty) OTHER."""
    return F.when(col.isNull(), F.lit("UNKNOWN")).otherwise(
        first_match(F.lower(col), API_CONTRACT_RULES, "OTHER"))


def posting_contract_class(col: Column) -> Column:
    """Eight French contract codes; null or empty gives NON SPECIFIE."""
    return F.when(F.coalesce(col, F.lit("")) == "", F.lit("NON SPECIFIE")).otherwise(
        first_match(F.upper(col), POSTING_CONTRACT_RULES, "AUTRE"))


def page_contract_label(col: Column) -> Column:
    """Display contract label; anything whose label mentions ``stage`` becomes ``Stage``."""
    low = F.lower(col)
    capitalised = F.concat(F.upper(F.substring(low, 1, 1)), F.substring(low, 2, 1 << 30))
    label = F.when(F.coalesce(col, F.lit("")) == "", F.lit("Type de contrat non spécifié")).otherwise(
        first_match(low, PAGE_CONTRACT_RULES, capitalised))
    return F.when(F.lower(label).contains("stage"), F.lit("Stage")).otherwise(label)


def seniority_class(col: Column) -> Column:
    """ENTRY / MID / SENIOR / EXPERT from the raw description, else NOT_SPECIFIED."""
    return F.when(col.isNull(), F.lit("NOT_SPECIFIED")).otherwise(
        first_match(F.lower(col), SENIORITY_RULES, "NOT_SPECIFIED"))


def experience_band(col: Column) -> Column:
    """Year band of an experience label; unmatched text (and null) unchanged."""
    return first_match(F.lower(col), EXPERIENCE_BAND_RULES, col)


def attribute_source(source: Column, url: Column) -> Column:
    """Keep a record's own source, else infer it from the lower-cased URL."""
    low = F.lower(url)
    inferred = (F.when(low.contains("pole-emploi"), F.lit("POLE_EMPLOI"))
                .when(low.contains("welcometothejungle"), F.lit("WELCOME_JUNGLE"))
                .otherwise(F.lit("AUTRE")))
    return F.coalesce(source, inferred)
