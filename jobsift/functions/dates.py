"""Date and time parsing expressions.

Formats are matched with anchored regular expressions and built with
``try_make_timestamp_ntz``, so impossible dates become null instead of
failing the task under ANSI mode.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from jobsift.config import time_literal

DATE_SENTINEL = "Date non disponible"


def _ts(y, mo, d, h=None, mi=None, s=None) -> Column:
    zero = F.lit(0)
    sec = (s if s is not None else zero).cast("decimal(16,6)")
    # A 60th second is not a valid time here (make_timestamp would roll it over).
    return F.when(sec < 60, F.try_make_timestamp_ntz(
        y.cast("int"), mo.cast("int"), d.cast("int"),
        (h if h is not None else zero).cast("int"), (mi if mi is not None else zero).cast("int"),
        sec))


def _groups(text: Column, pattern: str, n: int) -> list[Column]:
    return [F.regexp_extract(text, pattern, i) for i in range(1, n + 1)]


def _when_form(text: Column, pattern: str, build) -> Column:
    return F.when(text.rlike(pattern), build(_groups(text, pattern, pattern.count("(") - pattern.count("(?"))))


def _seconds(sec: Column, frac: Column | None = None) -> Column:
    if frac is None:
        return sec.cast("decimal(16,6)")
    return (sec.cast("decimal(16,6)")
            + F.when(frac == "", F.lit("0")).otherwise(F.concat(F.lit("0."), frac)).cast("decimal(16,6)"))


# Scrape time forms, tried in order; each must read the whole text. Day and
# month come first in the French forms.
_ISO_T = r"^(\d{4})-(\d{1,2})-(\d{1,2})T(\d{1,2}):(\d{1,2}):(\d{1,2})$"
_ISO_T_FRAC = r"^(\d{4})-(\d{1,2})-(\d{1,2})T(\d{1,2}):(\d{1,2}):(\d{1,2})\.(\d{1,6})$"
_ISO_SPACE = r"^(\d{4})-(\d{1,2})-(\d{1,2})\s+(\d{1,2}):(\d{1,2}):(\d{1,2})$"
_FR_TIME = r"^(\d{1,2})/(\d{1,2})/(\d{4})\s+(\d{1,2}):(\d{1,2}):(\d{1,2})$"
_FR_DATE = r"^(\d{1,2})/(\d{1,2})/(\d{4})$"
_ISO_DATE = r"^(\d{4})-(\d{1,2})-(\d{1,2})$"
# ISO text with a UTC offset (or Z): the local date and time are kept.
_ISO_OFFSET = (r"^(\d{4})-(\d{2})-(\d{2})[T ](\d{2}):(\d{2})(?::(\d{2}))?(?:\.(\d{1,9}))?"
               r"\s*(?:Z|[+-]\d{2}(?::?\d{2})?)$")


def parse_scrape_time(text: Column, as_of: _dt.datetime) -> Column:
    """Scrape time text to a timestamp; anything unreadable gives ``as_of``."""
    t = text
    forms = [
        (_ISO_T, lambda g: _ts(g[0], g[1], g[2], g[3], g[4], _seconds(g[5]))),
        (_ISO_T_FRAC, lambda g: _ts(g[0], g[1], g[2], g[3], g[4], _seconds(g[5], F.substring(g[6], 1, 6)))),
        (_ISO_SPACE, lambda g: _ts(g[0], g[1], g[2], g[3], g[4], _seconds(g[5]))),
        (_FR_TIME, lambda g: _ts(g[2], g[1], g[0], g[3], g[4], _seconds(g[5]))),
        (_FR_DATE, lambda g: _ts(g[2], g[1], g[0])),
        (_ISO_DATE, lambda g: _ts(g[0], g[1], g[2])),
        (_ISO_OFFSET, lambda g: _ts(g[0], g[1], g[2], g[3], g[4],
                                    _seconds(F.when(g[5] == "", "0").otherwise(g[5]),
                                             F.substring(g[6], 1, 6)))),
    ]
    parsed = F.coalesce(*[_when_form(t, p, b) for p, b in forms])
    return F.coalesce(parsed, time_literal(as_of))


# ISO-8601 date-time with optional fraction and optional Z.
_OFFER_ISO = r"^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})(?:\.(\d+))?Z?$"


def offer_iso_day(text: Column) -> Column:
    """The ``yyyy-MM-dd`` day of an ISO-8601 offer time; any other text gives null."""
    g = _groups(text, _OFFER_ISO, 6)
    valid = text.rlike(_OFFER_ISO) & _ts(g[0], g[1], g[2], g[3], g[4], g[5]).isNotNull()
    return F.when(valid, F.substring(text, 1, 10))


def offer_time(text: Column) -> Column:
    """An ISO-8601 offer time without its ``Z``; any other text gives null."""
    return F.when(offer_iso_day(text).isNotNull(), F.regexp_replace(text, "Z$", "").try_cast("timestamp_ntz"))


def iso_time_order(text: Column) -> Column:
    """An ISO-8601 time as a sortable timestamp (offsets applied); unreadable gives null."""
    return F.when(text.rlike(r"^\d{4}-\d{2}-\d{2}"), text.try_cast("timestamp"))


# Relative publication dates: "il y a N <unit>" and the number of days per unit.
_RELATIVE = r"il y a (\d+) (jour|jours|semaine|semaines|mois|an|ans|année|années)"
_UNIT_DAYS = {"jour": 1, "jours": 1, "semaine": 7, "semaines": 7, "mois": 30,
              "an": 365, "ans": 365, "année": 365, "années": 365}


def resolve_publication_date(text: Column, as_of: _dt.datetime | Column) -> Column:
    """``il y a N <unit>`` to ``as_of`` minus N units, as ``yyyy-MM-ddTHH:mm:ssZ``.

    ``as_of`` is the run time, or a column such as each page's fetch time.
    Other units keep the sentinel; text without ``il y a`` passes through.
    """
    low = F.lower(text)
    n = F.regexp_extract(low, _RELATIVE, 1).try_cast("int")
    unit = F.regexp_extract(low, _RELATIVE, 2)
    per_unit = F.create_map(*[x for k, v in _UNIT_DAYS.items() for x in (F.lit(k), F.lit(v))])[unit]
    base = as_of if isinstance(as_of, Column) else time_literal(as_of)
    days = n.cast("bigint") * per_unit
    days = F.when(days <= F.date_diff(base, F.lit("0001-01-01").cast("date")), days.cast("int"))  # no dates before year 1
    when_ts = base.cast("timestamp_ntz") - F.make_dt_interval(days)
    return (F.when(text.isNull(), F.lit(None).cast("string"))
            .when(~low.contains("il y a"), text)
            .when(days.isNotNull(), F.date_format(when_ts, "yyyy-MM-dd'T'HH:mm:ss'Z'"))
            .otherwise(F.lit(DATE_SENTINEL)))
