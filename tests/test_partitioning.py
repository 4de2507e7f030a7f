"""Results do not depend on how many partitions a shuffle uses."""

import os

import pytest

from jobsift.plans import api_jobs, board_jobs, warehouse_jobs


@pytest.fixture(scope="module")
def sf(data_dir):
    return os.path.join(data_dir, "sf0.01")


JOBS = [board_jobs.assign_posting_ids, board_jobs.posting_upsert, board_jobs.skill_merge, api_jobs.offer_dedup,
        api_jobs.latest_offer_version, warehouse_jobs.top_skills, warehouse_jobs.skills_by_city]


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_same_rows_for_any_shuffle_width(spark, sf, job):
    results = []
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for width in ("3", "11"):
            spark.conf.set("spark.sql.shuffle.partitions", width)
            results.append(sorted(map(tuple, job(spark, sf).collect()), key=repr))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]
