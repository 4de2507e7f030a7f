"""Cleaned texts, skills and scrape times of postings, for inputs whose results were worked out by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from jobsift.functions import dates, text, vocab

RUN = dt.datetime(2025, 7, 1, 8)


def results(spark, rule, cases):
    rows = spark.createDataFrame([(i, c[0]) for i, c in enumerate(cases)], "i int, t string").select("i", rule(F.col("t")).alias("out")).collect()
    return [r.out for r in sorted(rows, key=lambda r: r.i)]


CLEANED = [
    ("Développeur C++ (H/F)", "Développeur C H/F"), (None, ""), ("", ""), ("  \t ", ""), ("<b>Data</b>Analyst", "Data Analyst"), ("a < b > c", "a c"),
    ("<p\n>x", "p x"), ("snake_case, 3.5/5 - ok!", "snake_case, 3.5/5 - ok"), ("Paris (75) 🚀", "Paris 75"), ("l'été & l’hiver", "l été l hiver"),
    ("<<i>>x", "x"), ("5 > 3", "5 3"), ("東京 №1", "東京 1"), ("a\r\n\r\nb", "a b"),
]
SKILLS = [
    ("React Native, Power BI, anglais", ["anglais", "power bi", "react"]), (None, []), ("", []), ("rien", []), ("PYTHON python", ["python"]), ("pythonic javascripts", []),
    ("Java/JavaScript", ["java", "javascript"]), ("SQL_x sql", ["sql"]), ("Français, french et FRANÇAIS", ["français", "french"]),
]
TIMES = [
    ("03/06/2025", dt.datetime(2025, 6, 3)), ("2025-06-03T04:05:06", dt.datetime(2025, 6, 3, 4, 5, 6)), ("2025-06-03T04:05:06.25", dt.datetime(2025, 6, 3, 4, 5, 6, 250000)),
    ("2025-06-03 04:05:06", dt.datetime(2025, 6, 3, 4, 5, 6)), ("3/6/2025 4:5:6", dt.datetime(2025, 6, 3, 4, 5, 6)), ("2025-6-3", dt.datetime(2025, 6, 3)),
    ("2025-06-03T23:30:00+02:00", dt.datetime(2025, 6, 3, 23, 30)), ("2025-13-45", RUN), ("hier", RUN), ("n/a", RUN), ("", RUN), (None, RUN), ("31/02/2025", RUN),
]


@pytest.mark.parametrize("rule, cases", [(text.clean_posting_text, CLEANED), (vocab.extract_skills, SKILLS), (lambda c: dates.parse_scrape_time(c, RUN), TIMES)], ids=["cleaned", "skills", "times"])
def test_values(spark, rule, cases):
    assert results(spark, rule, cases) == [expected for _, expected in cases]
