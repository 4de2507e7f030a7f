"""Report semantics: shares over all rows, ties, rounding half to even, empty input."""

from pyspark.sql import functions as F

from jobsift.operators import reports

JOBS = "id bigint, contract_type string, source string, location string, company string, skills array<string>"


def test_distribution_counts_nulls_in_total_and_rounds_half_even(spark):
    rows = [(i, "CDI" if i < 31 else None, "A", None, None, []) for i in range(32)]
    rows[0] = (0, "CDD", "B", None, None, [])
    out = reports.distribution(spark.createDataFrame(rows, JOBS), "contract_type").collect()
    assert [(r.contract_type, r.n, r.pct, r.total) for r in out] == [("CDI", 30, 93.75, 32), ("CDD", 1, 3.12, 32)]


def test_top_skills_ties_and_cut(spark):
    rows = [(1, None, None, None, None, ["b", "a"]), (2, None, None, None, None, ["a", "c"]),
            (3, None, None, None, None, ["c", "b"]), (4, None, None, None, None, ["d"])]
    out = reports.top_skills(spark.createDataFrame(rows, JOBS), 2).collect()
    assert [(r.rank, r.skill, r.n) for r in out] == [(1, "a", 2), (2, "b", 2)]
    everything = reports.top_skills(spark.createDataFrame(rows, JOBS), None).collect()
    assert [(r.rank, r.skill, r.n) for r in everything] == [(1, "a", 2), (2, "b", 2), (3, "c", 2), (4, "d", 1)]


def test_empty_inputs(spark):
    empty = spark.createDataFrame([], JOBS)
    assert reports.distribution(empty, "source").collect() == []
    assert [tuple(r) for r in reports.skill_totals(empty).collect()] == [(0, 0)]
    s = reports.dataset_summary(empty.withColumn("scraped_at", F.lit(None).cast("timestamp_ntz"))).collect()[0]
    assert (s.total_jobs, s.sources, s.min_scraped_at) == (0, [], None)
    assert reports.top_locations(empty).collect() == []


def test_top_locations_case_and_distinct_before_cut(spark):
    rows = [(i, None, None, loc, None, []) for i, loc in enumerate(["Paris", "PARIS", "Paris", "75 - Paris", "92320",
                                                                   "Lyon 3e"])]
    out = reports.top_locations(spark.createDataFrame(rows, JOBS), 2).collect()
    assert [(r.city, r.n, r.pct, r.unique_locations, r.total) for r in out] == [
        ("Paris", 2, 33.33, 4, 6), ("-", 1, 16.67, 4, 6)]


def test_city_of_place_labels(spark):
    places = ["75 - Paris", "75 - PARIS", "Paris (75)", "Aix - en (x) (13)", "92320", "France", "Paris )", None]
    out = spark.createDataFrame([(p,) for p in places], "p string").select(reports.place_city(F.col("p")).alias("c")).collect()
    assert [r.c for r in out] == ["PARIS", "PARIS", "PARIS", "AIX - EN (X)", None, "FRANCE", "PARIS )", None]


def test_salary_by_city_leaves_out_unpaid_and_unplaced_offers(spark):
    rows = [("75 - Paris", 10.0, 20.0), ("Paris (75)", 30.0, None), ("75000", 5.0, 6.0), ("Lyon", None, 9.0), ("Nice", 7.0, None)]
    offers = spark.createDataFrame([(*r, "yearly", "EUR") for r in rows],
                                   "lieu_travail_clean string, min_salary double, max_salary double, salary_periodicity string, currency string")
    assert sorted(map(tuple, reports.salary_by_city(offers).collect())) == [
        ("NICE", "yearly", "EUR", 1, 7.0, None, 7.0, None), ("PARIS", "yearly", "EUR", 2, 20.0, 20.0, 10.0, 20.0)]


def test_offer_history_merges_equal_neighbours(spark):
    from jobsift.operators.offers import offer_history
    rows = [("a", None, "x", "local", 0), ("a", "2025-01-02T00:00:00Z", "x", "s3", 0), ("a", "2025-01-03T00:00:00.000Z", "old", "local", 1),
            ("a", "2025-01-03T00:00:00Z", "y", "s3", 0), ("a", "2025-01-04T00:00:00Z", None, "local", 0), ("", None, "z", "local", 2)]
    offers = spark.createDataFrame([(i, t, n, "d", None, None, None, s, "f", p) for i, t, n, s, p in rows],
                                   "id string, dateActualisation string, intitule string, description string, typeContrat string, "
                                   "salaire_libelle string, lieu_travail_libelle string, store string, file_name string, position int")
    assert dict(offer_history(offers).dtypes)["valid_from"] == "timestamp_ntz"
    out = sorted((r.version, r.intitule, str(r.valid_from), str(r.valid_to), r.changed_fields) for r in offer_history(offers).collect())
    assert out == [(1, "x", "None", "2025-01-03 00:00:00", []), (2, "y", "2025-01-03 00:00:00", "2025-01-04 00:00:00", ["intitule"]),
                   (3, None, "2025-01-04 00:00:00", "None", ["intitule"])]
