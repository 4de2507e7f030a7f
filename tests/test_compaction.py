"""Compaction of streamed tables: same rows, fewer files, and the streams go on."""

import datetime as dt
import json
import re

from jobsift import schemas
from jobsift.config import new_run_dir
from jobsift.streaming import ingest


def test_streams_go_on_after_compaction(spark):
    run = new_run_dir(spark, "compaction-test")
    base = spark.createDataFrame([], schemas.OFFERS)
    base.write.parquet(f"{run}/base")
    base = spark.read.schema(schemas.OFFERS).parquet(f"{run}/base")

    def arrive(number, ids):
        body = json.dumps({"resultats": [{"id": i, "intitule": f"from {number}"} for i in ids]})
        day = dt.datetime(2025, 2, 1 + number // 2)
        name = f"offres_x_{day:%Y%m%d}_101010_p{number}.json"
        spark.createDataFrame([(name, "local", name, day, body)], schemas.API_FILES).coalesce(1).write.mode("append").parquet(f"{run}/landing")

    def stream():
        for query in (ingest.ingest_offers(spark, f"{run}/landing", f"{run}/c1", f"{run}/offers", base), ingest.count_offers_stream(spark, f"{run}/landing", f"{run}/c2", f"{run}/counts")):
            query.awaitTermination()

    def state():
        return sorted((r.id, r.intitule) for r in ingest.ingested_offers(spark, base, f"{run}/offers").collect()), sorted(map(tuple, ingest.daily_counts(spark, f"{run}/counts").collect()))

    for number, ids in enumerate((["a", "b"], ["b", "c"], ["d"])):
        arrive(number, ids)
    stream()
    before = state()
    assert [i for i, _ in before[0]] == ["a", "b", "c", "d"] and before[1] == [(dt.date(2025, 2, 1), 2, 4, 3), (dt.date(2025, 2, 2), 1, 1, 1)]
    report = {r.table_name: r for r in ingest.compact_stream_tables(spark, base, f"{run}/offers", f"{run}/counts").collect()}
    assert state() == before
    assert (report["offers"].n_rows, report["daily_counts"].n_rows) == (4, 2)
    assert all(r.n_files_after < r.n_files_before for r in report.values())

    # A repeated last batch sees what was there before it, not the compacted rows that hold it.
    assert [p.rsplit("/", 1)[-1] for p in ingest.committed_batches(spark, f"{run}/offers")] == ["compact=2"]
    assert [p.rsplit("/", 1)[-1] for p in ingest.committed_batches(spark, f"{run}/offers", before=2)] == ["batch=0", "batch=1"]

    arrive(3, ["a", "e"])
    stream()
    offers, counts = state()
    assert offers == [*before[0], ("e", "from 3")] and counts[1] == (dt.date(2025, 2, 2), 2, 3, 3)
    again = ingest.compact_stream_tables(spark, base, f"{run}/offers", f"{run}/counts").collect()
    repeat = ingest.compact_stream_tables(spark, base, f"{run}/offers", f"{run}/counts").collect()
    assert state() == (offers, counts)
    assert [r.n_files_after for r in again] == [r.n_files_after for r in repeat] == [r.n_files_after for r in report.values()]


def test_a_large_table_is_compacted_to_several_files(spark, monkeypatch):
    monkeypatch.setattr(ingest, "FILE_BYTES", 20_000)
    root = f"{new_run_dir(spark, 'compaction-test')}/offers"
    empty = spark.createDataFrame([], schemas.OFFERS)
    others = [c for c in empty.columns if c != "id"]
    for batch in range(4):
        ids = spark.range(batch * 1000, batch * 1000 + 1000).selectExpr("sha2(string(id), 256) id")
        empty.unionByName(ids.selectExpr("id", *[f"cast(null as {dict(empty.dtypes)[c]}) {c}" for c in others])).repartition(4).write.parquet(f"{root}/batch={batch}")
    before = sorted(r.id for r in ingest.ingested_offers(spark, empty, root).collect())
    ingest.compact_offers(spark, root)
    after = ingest.read_batches(spark, root, schemas.OFFERS)
    assert sorted(r.id for r in after.collect()) == before and 4 < len(after.inputFiles()) <= 16


def test_daily_counts_keep_no_page_texts(spark):
    body = json.dumps({"resultats": [{"id": "a", "description": "x" * 1000}, None, {"id": None}]})
    rows = [(f"{n}_20250201_1.json", "s3", f"{n}_20250201_1.json", dt.datetime(2025, 2, 1 + 9 * n), b) for n, b in enumerate((body, "{"))]
    first, second = ingest.dated_files(spark.createDataFrame(rows, schemas.API_FILES)).orderBy("path").collect()
    assert [tuple(o) for o in first.offers] == [(True, "a"), (False, None), (True, None)] and not first.late
    assert second.offers is None and second.late
    assert len(str(first)) < 500


def test_posting_lookup_reads_no_texts(spark):
    root = new_run_dir(spark, "lookup-test")
    base = {name: spark.createDataFrame([], schema) for name, schema in ingest.TABLE_SCHEMAS.items()}
    spark.sql("select 7L id, 'u' url, 'long text' description, 0 _batch").write.parquet(f"{root}/batch=0/jobs")
    for name in ("skills", "job_skills"):
        base[name].write.parquet(f"{root}/batch=0/{name}")
    ingest._mark_done(spark, f"{root}/batch=0")
    found = ingest.current_tables(spark, base, root, job_columns=("id", "url"))["jobs"]
    assert [tuple(r) for r in found.collect()] == [(7, "u")]
    scans = re.findall("ReadSchema: (.*)", found._jdf.queryExecution().executedPlan().toString())
    assert scans and not any("description" in scan for scan in scans)
