"""Pipeline properties: repeatable loads and exact file round trips."""

import os

import pytest
from pyspark.sql import functions as F

from jobsift.config import new_run_dir
from jobsift.operators import loads, offers, postings
from jobsift.plans import inputs, pipelines
from jobsift.sources import api, board


@pytest.fixture(scope="module")
def sf(data_dir):
    return os.path.join(data_dir, "sf0.001")


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_posting_load_twice_changes_nothing(spark, sf):
    records = board.posting_records(inputs.scrape_files(spark, sf))
    first = pipelines.load_postings(records, inputs.wh_jobs(spark, sf), inputs.wh_skills(spark, sf),
                                    inputs.wh_job_skills(spark, sf), new_run_dir(spark, "t-load1"))
    second = pipelines.load_postings(records, first["jobs"], first["skills"], first["job_skills"],
                                     new_run_dir(spark, "t-load2"), write_snapshot=False)
    for name in ("jobs", "skills", "job_skills"):
        assert rows(first[name]) == rows(second[name]), name


def test_sinks_switch_off_independently(spark, sf):
    records = board.posting_records(inputs.scrape_files(spark, sf))
    args = (records, inputs.wh_jobs(spark, sf), inputs.wh_skills(spark, sf), inputs.wh_job_skills(spark, sf))
    full = pipelines.load_postings(*args, new_run_dir(spark, "t-full"))
    partial = pipelines.load_postings(*args, new_run_dir(spark, "t-part"), write_snapshot=False, write_jobs=False)
    assert "snapshot" not in partial
    for name in ("jobs", "skills", "job_skills"):
        assert rows(full[name]) == rows(partial[name]), name


def test_api_load_twice_gives_the_same_table(spark, sf):
    files = inputs.api_files(spark, sf)
    once, c1 = pipelines.load_api_offers(files, inputs.wh_offers(spark, sf), new_run_dir(spark, "t-api1"),
                                         "2025-01-01", "2025-06-30")
    twice, c2 = pipelines.load_api_offers(files, once, new_run_dir(spark, "t-api2"), "2025-01-01", "2025-06-30")
    assert c2["appended"] == 0
    assert rows(once) == rows(twice)
    ids = [r.id for r in once.select("id").collect()]
    assert len(ids) == len(set(ids))


def test_json_snapshot_round_trip_is_exact(spark, sf):
    std = postings.standardise_postings(board.posting_records(inputs.scrape_files(spark, sf))).select(
        *postings.STANDARD_COLUMNS)
    back = loads.write_json_snapshot(std, new_run_dir(spark, "t-json"))
    assert rows(back) == rows(std)


def test_csv_round_trip_keeps_text(spark, sf):
    enriched = offers.enrich_offers(offers.dedupe_offers(api.offer_rows(inputs.api_files(spark, sf)))).select(
        "id", "description_clean", "extracted_keywords", "min_salary")
    back = loads.write_csv_export(enriched, new_run_dir(spark, "t-csv"))
    want = enriched.select(
        "id", F.nullif("description_clean", F.lit("")).alias("d"), F.to_json("extracted_keywords").alias("k"),
        F.col("min_salary").cast("string").alias("m"))
    assert rows(back) == rows(want)
