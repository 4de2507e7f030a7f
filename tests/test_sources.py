"""Source helpers: first non-empty source and newest run folder."""

import os
import time

from jobsift.sources.fallback import first_non_empty, newest_run, read_newest_run


def test_first_non_empty_skips_failing_and_empty_sources(spark):
    def broken():
        raise OSError("unreachable")  # made up: a source that cannot be reached
    empty = spark.createDataFrame([], "x int")
    full = spark.createDataFrame([(1,)], "x int")
    name, df = first_non_empty([("db", broken), ("s3", lambda: empty), ("local", lambda: full)])
    assert name == "local" and df.count() == 1
    assert first_non_empty([("s3", lambda: empty)]) == (None, None)


def test_newest_run_folder(spark, tmp_path):
    root = str(tmp_path / "runs")
    assert newest_run(spark, root) is None
    assert read_newest_run(spark, root, "x int").count() == 0
    spark.createDataFrame([(1,)], "x int").write.parquet(os.path.join(root, "run-a"))
    time.sleep(1.1)
    spark.createDataFrame([(2,), (3,)], "x int").write.parquet(os.path.join(root, "run-b"))
    assert newest_run(spark, root).endswith("run-b")
    assert sorted(r.x for r in read_newest_run(spark, root, "x int").collect()) == [2, 3]
