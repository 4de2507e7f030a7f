"""Reads and joins that use how a table is stored: id ranges skip files, buckets need no shuffle."""

import re

import pytest
from pyspark.sql import functions as F

from jobsift.config import new_run_dir
from jobsift.operators.buckets import read_buckets, write_buckets
from jobsift.operators.reports import postings_with_skills
from jobsift.sources.warehouse import read_in_id_ranges


def plan(df):
    return df._jdf.queryExecution().explainString(df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))


@pytest.mark.parametrize("ids", [[], [None], [5], [5, 5, None], [-3, 0, 1, 2, 1000, None, 1000], list(range(100))], ids=len)
def test_id_ranges_hold_each_row_once(spark, ids):
    path = new_run_dir(spark, "ranges-test")
    spark.createDataFrame([(i, f"row {n}") for n, i in enumerate(ids)], "id bigint, name string").write.parquet(path)
    table = spark.read.parquet(path)
    for partitions in (1, 3, 8):
        out = read_in_id_ranges(table, "id", partitions)
        assert sorted(r.name for r in out.collect()) == sorted(f"row {n}" for n in range(len(ids)))
    if len(ids) == 100:
        text = plan(out)
        assert "Exchange" not in text and len(re.findall(r"PushedFilters: .*GreaterThanOrEqual\(id,", text)) == 7


def test_bucketed_tables_join_without_a_shuffle(spark):
    folder = new_run_dir(spark, "buckets-test")
    jobs = spark.createDataFrame([(i, f"job {i}") for i in range(50)] + [(None, "no id")], "id bigint, title string")
    links = spark.createDataFrame([(i % 40, i % 7) for i in range(90)] + [(None, 1), (3, 99)], "job_id bigint, skill_id bigint")
    skills = spark.createDataFrame([(i, f"s{i}") for i in range(7)], "id bigint, name string")
    stored = [write_buckets(jobs, f"{folder}/it's", "id", 5), write_buckets(links, f"{folder}/links", "job_id", 5)]
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        out = postings_with_skills(*(read_buckets(spark, path) for path in stored), F.broadcast(skills))
        text = plan(out)
        assert "hashpartitioning" not in text and "SortMergeJoin" in text
        assert sorted(map(str, out.collect())) == sorted(map(str, postings_with_skills(jobs, links, skills).collect()))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    with pytest.raises(ValueError):
        read_buckets(spark, folder + "/plain")
