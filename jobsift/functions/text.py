"""Text cleaning expressions.

Spark's Java regex engine treats ``\\w``, ``\\s`` and ``\\b`` as ASCII-only by
default; ``(?U)`` switches them to Unicode classes so accented letters and
non-breaking spaces behave as in the cleaning rules. ``(?d)`` makes ``.`` stop
only at ``\\n``, so a tag spanning a carriage return is still a tag.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space, plus the four ASCII separator controls that Python's
# str.isspace also counts as space.
WS = r"[\s\x1c-\x1f]"
TAG = r"(?d)<.*?>"


def py_strip(col: Column) -> Column:
    """Remove leading and trailing Unicode white space (``trim`` only strips spaces)."""
    return F.regexp_replace(col, rf"(?U)^{WS}+|{WS}+$", "")


def collapse_ws(col: Column) -> Column:
    """Turn each run of Unicode white space into one space and trim the ends."""
    return F.trim(F.regexp_replace(col, rf"(?U){WS}+", " "))


def strip_markup(col: Column) -> Column:
    """Replace tags with a space and collapse white space; null stays null.

    Entities are not decoded, and a tag spanning a line break is kept.
    """
    return collapse_ws(F.regexp_replace(col, TAG, " "))


def clean_posting_text(col: Column) -> Column:
    """Posting cleaning: tags and symbols out, white space collapsed, null made ''.

    Keeps letters, digits, underscore, white space and ``. / , -``.
    """
    no_tags = F.regexp_replace(F.coalesce(col, F.lit("")), TAG, " ")
    no_symbols = F.regexp_replace(no_tags, r"(?U)[^\w\s./,\-]", " ")
    return collapse_ws(no_symbols)


def derive_city(col: Column) -> Column:
    """First run of ASCII letters, Latin-1 letters (U+00C0..U+00FF) and hyphens, else null."""
    return F.regexp_substr(col, F.lit("[A-Za-zÀ-ÿ\\-]+"))


def py_title(col: Column) -> Column:
    """Title-case the way Python's ``str.title`` does.

    A letter that follows a non-letter is upper-cased and every other letter
    lower-cased, so digits and apostrophes start new words (``initcap`` only
    splits on spaces).
    """
    return _title_by_split(F.lower(col))


def _title_by_split(lowered: Column) -> Column:
    # Split into alternating letter / non-letter runs, upper the first letter
    # of every letter run, then join back.
    runs = F.regexp_extract_all(lowered, F.lit(r"(?U)(\p{L}+|[^\p{L}]+)"), 1)
    fixed = F.transform(
        runs,
        lambda r: F.when(r.rlike(r"(?U)^\p{L}"),
                         F.concat(F.upper(F.substring(r, 1, 1)), F.substring(r, 2, 1 << 30)))
        .otherwise(r),
    )
    return F.array_join(fixed, "")
