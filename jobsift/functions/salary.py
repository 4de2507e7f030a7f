"""Salary parsing expressions for API salary labels and scraped salary text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from jobsift.functions.text import py_strip

SALARY_SENTINEL = "Salaire non disponible"

# An amount: digits, then digits or spaces, then digits, commas or dots, right
# before an optional space and a currency sign or the word euro(s).
API_AMOUNT = r"(?U)(\d+[\s\d]*[\d,.]*)(?:\s*[€$£]|\s*euros?|\s*euro)"


def _try_double(col: Column) -> Column:
    return F.when(col != "", col).cast("string").try_cast("double")


def salary_amounts(label: Column) -> tuple[Column, Column]:
    """(min, max) of an API salary label: the first and second amounts found.

    If the first amount does not parse, both are null; there is no ``k`` handling.
    """
    amounts = F.regexp_extract_all(F.lower(label), F.lit(API_AMOUNT), 1)
    first = _try_double(F.regexp_replace(F.regexp_replace(F.get(amounts, 0), ",", "."), r"(?U)[^\d.]", ""))
    second = _try_double(F.regexp_replace(F.regexp_replace(F.get(amounts, 1), ",", "."), r"(?U)[^\d.]", ""))
    empty = F.coalesce(label, F.lit("")) == ""
    min_salary = F.when(empty, F.lit(None).cast("double")).otherwise(first)
    max_salary = F.when(empty | first.isNull(), F.lit(None).cast("double")).otherwise(second)
    return min_salary, max_salary


def salary_periodicity(label: Column) -> Column:
    """yearly / monthly / hourly from the label wording; monthly when none; null for no label."""
    low = F.lower(label)
    return (F.when(F.coalesce(label, F.lit("")) == "", F.lit(None).cast("string"))
            .when(low.contains("annuel") | low.contains("par an"), F.lit("yearly"))
            .when(low.contains("mensuel") | low.contains("par mois"), F.lit("monthly"))
            .when(low.contains("horaire") | low.contains("de l'heure"), F.lit("hourly"))
            .otherwise(F.lit("monthly")))


def salary_currency(label: Column) -> Column:
    """GBP for a pound sign, USD for a dollar sign, else EUR (also for no label)."""
    return (F.when(F.coalesce(label, F.lit("")).contains("£"), F.lit("GBP"))
            .when(F.coalesce(label, F.lit("")).contains("$"), F.lit("USD"))
            .otherwise(F.lit("EUR")))


# A single k amount such as 1,5k or 45 k.
K_AMOUNT = r"(?U)(\d+[\s.,]?\d*)\s*k"


def expand_thousands(salary: Column) -> Column:
    """Rewrite one ``k`` amount as ``N €`` (times 1000, truncated); ranges stay as they are.

    Empty or null gives the sentinel. Text holding `` à ``, ``entre`` or ``-`` is
    returned unchanged, and so is text whose amount does not parse.
    """
    low = F.lower(salary)
    is_range = low.contains(" à ") | low.contains("entre") | salary.contains("-")
    number = F.regexp_replace(py_strip(F.regexp_extract(low, K_AMOUNT, 1)), ",", ".")
    value = _try_double(number)
    amount = (value * F.lit(1000.0)).try_cast("bigint")
    return (F.when(F.coalesce(salary, F.lit("")) == "", F.lit(SALARY_SENTINEL))
            .when(is_range, salary)
            .when(amount.isNotNull(), F.concat(amount.cast("string"), F.lit(" €")))
            .otherwise(salary))


# The salary phrase searches, tried in order on lower-cased text.
PHRASE_LABELLED = (r"(?U)salaire\s*:\s*(\d[\d\s.,]*(?:\s*[àa]\s*\d[\d\s.,]*)?\s*(?:k\s*€|k€|€|euros)"
                   r"(?:\s*(?:brut|net|par mois|par an|annuel|mensuel))?)")
PHRASE_RANGE = r"(?U)([\d\s,.]+(?:,\d+)?\s*(?:[àa]|-)\s*[\d\s,.]+(?:,\d+)?\s*(?:k\s*€|k€|€|euros|k))"
PHRASE_SINGLE = r"(?U)([\d\s,.]+(?:,\d+)?\s*(?:k\s*€|k€|€|euros|k))"


def salary_phrase(salary: Column) -> Column:
    """Cut the salary phrase out of a scraped label, then expand ``k`` amounts.

    Null, empty or the sentinel give the sentinel; with no phrase the trimmed
    original text is returned, case kept.
    """
    low = F.lower(salary)
    found = F.coalesce(*[F.nullif(F.regexp_extract(low, p, 1), F.lit("")) for p in
                         (PHRASE_LABELLED, PHRASE_RANGE, PHRASE_SINGLE)])
    return (F.when(F.coalesce(salary, F.lit("")).isin("", SALARY_SENTINEL), F.lit(SALARY_SENTINEL))
            .when(found.isNotNull(), expand_thousands(py_strip(found)))
            .otherwise(py_strip(salary)))
