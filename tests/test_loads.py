"""Load semantics on small hand-built tables: appends, upserts, merges and numbering."""

import datetime as dt
import random

from pyspark.sql import functions as F

from jobsift import schemas
from jobsift.operators import clusters, loads, offers
from jobsift.operators.sequence import number_rows

AS_OF = dt.datetime(2025, 7, 1)
T0 = dt.datetime(2025, 1, 1)


def fresh_dir(tmp_path, name):
    return str(tmp_path / name)


def test_number_rows_is_gap_free_whatever_the_partitioning(spark):
    df = spark.range(0, 500).select(F.concat(F.lit("k"), F.lpad(F.col("id").cast("string"), 4, "0")).alias("key"))
    for parts in (1, 3, 7):
        got = number_rows(df.repartition(parts), ["key"], name="n", start=11, partitions=parts).orderBy("key")
        assert [r.n for r in got.collect()] == list(range(11, 511))


def test_append_skips_existing_ids_and_is_repeatable(spark, tmp_path):
    row = {c: None for c in offers.OFFER_TABLE_COLUMNS}
    target = spark.createDataFrame([dict(row, id="a", intitule="old a"), dict(row, id="b", intitule="old b")],
                                   schemas.OFFERS)
    batch = spark.createDataFrame([dict(row, id="b", intitule="new b"), dict(row, id="c", intitule="new c")],
                                  schemas.OFFERS)
    first, counts = loads.append_new(target, batch, fresh_dir(tmp_path, "a1"))
    assert counts == {"appended": 1, "skipped": 1}
    assert sorted((r.id, r.intitule) for r in first.collect()) == [("a", "old a"), ("b", "old b"), ("c", "new c")]
    second, counts2 = loads.append_new(first, batch, fresh_dir(tmp_path, "a2"))
    assert counts2 == {"appended": 0, "skipped": 2}
    assert sorted(r.id for r in second.collect()) == ["a", "b", "c"]


def jobs_table(spark):
    # Made-up postings for the test.
    rows = [
        (1, "T1", "C1", "L1", "CDI", "d1", "u1", "S", T0, T0),
        (5, "T2", "C2", "L2", "CDD", "d2", "u2", "S", T0, T0),
        (7, "T3", None, None, None, None, None, "S", T0, T0),
    ]
    return spark.createDataFrame(rows, schemas.JOBS)


def batch_table(spark):
    cols = "path string, position int, title string, company string, location string, contract_type string, " \
           "description string, url string, source string, scraped_at timestamp_ntz, skills array<string>"
    rows = [
        ("p1", 0, "first u1", "X", None, "CDI", "x", "u1", "W", T0, ["sql"]),
        ("p2", 0, "last u1", None, None, "CDD", "y", "u1", "W", T0, ["python", "sql"]),
        ("p1", 1, "new b", "B", "Lyon", "STAGE", "z", "u9", "W", T0, ["go"]),
        ("p1", 2, "new a", "A", "Paris", "CDI", "z", "u3", "W", T0, []),
        ("p1", 3, "no url", "N", None, "CDI", "z", "", "W", T0, ["rust"]),
        ("p1", 4, "null url", "N", None, "CDI", "z", None, "W", T0, ["sql"]),
    ]
    return spark.createDataFrame(rows, cols)


def test_upsert_last_row_wins_and_keeps_ids(spark):
    out = {r.url: r for r in loads.upsert_postings(jobs_table(spark), batch_table(spark), AS_OF).collect()}
    assert out["u1"].id == 1 and out["u1"].title == "last u1" and out["u1"].company is None
    assert out["u1"].created_at == T0 and out["u1"].contract_type == "CDD"
    assert out["u2"].title == "T2"
    assert (out["u3"].id, out["u9"].id) == (8, 9)  # new urls numbered in url order after max(id) = 7
    assert out["u3"].created_at == AS_OF
    assert None in out and out[None].id == 7
    assert "" not in out


def test_upsert_twice_changes_nothing(spark):
    once = loads.upsert_postings(jobs_table(spark), batch_table(spark), AS_OF).persist()
    twice = loads.upsert_postings(once, batch_table(spark), AS_OF)
    assert sorted(map(tuple, once.collect()), key=str) == sorted(map(tuple, twice.collect()), key=str)


def test_skill_and_link_merges(spark):
    skills = spark.createDataFrame([(10, "sql", None, T0), (11, "SQL ", "db", T0)], schemas.SKILLS)
    batch = batch_table(spark)
    names = batch.select(F.explode("skills").alias("name"))
    merged = {r.name: r for r in loads.merge_skills(skills, names, AS_OF).collect()}
    assert merged["sql"].id == 10 and merged["SQL "].category == "db"
    assert [(merged[n].id, merged[n].category) for n in ("go", "python", "rust")] == [(12, None), (13, None), (14, None)]
    jobs = loads.upsert_postings(jobs_table(spark), batch, AS_OF)
    bridge = spark.createDataFrame([(1, 11), (5, 10)], schemas.JOB_SKILLS)
    skills_df = loads.merge_skills(skills, names, AS_OF)
    links = loads.merge_job_skills(bridge, loads.skill_pairs(batch), jobs, skills_df)
    got = sorted((r.job_id, r.skill_id) for r in links.collect())
    # u1 -> 1: sql(10), python(13); u9 -> 9: go(12); the old link (1, 11) stays; empty and null urls add nothing.
    assert got == [(1, 10), (1, 11), (1, 13), (5, 10), (9, 12)]
    again = loads.merge_job_skills(links, loads.skill_pairs(batch), jobs, skills_df)
    assert sorted((r.job_id, r.skill_id) for r in again.collect()) == got


def test_clusters_match_union_find(spark):
    # Made-up records with random links, checked against a union-find over all pairs.
    rng = random.Random(7)
    recs = []
    for i in range(60):
        recs.append((f"r{i:02d}", rng.choice([None, "u1", "u2", "u3", f"x{i}"]), rng.choice(["Acme", " ACME ", "Beta", None]),
                     rng.choice(["Data  Engineer", "data engineer", "Dev", ""])))
    df = spark.createDataFrame(recs, "record_key string, url string, company string, title string")
    got = {r.record_key: (r.cluster_id, r.cluster_size) for r in clusters.duplicate_clusters(df).collect()}
    parent = {r[0]: r[0] for r in recs}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    def norm(s):
        return " ".join(s.lower().split()) if s else ""
    for a in recs:
        for b in recs:
            linked = (a[1] is not None and a[1] == b[1]) or (norm(a[2]) and norm(a[3]) and norm(a[2]) == norm(b[2])
                                                              and norm(a[3]) == norm(b[3]))
            if linked:
                parent[find(a[0])] = find(b[0])
    groups = {}
    for k in parent:
        groups.setdefault(find(k), []).append(k)
    for members in groups.values():
        for m in members:
            assert got[m] == (min(members), len(members))


def test_only_records_that_share_a_link_are_labelled(spark):
    """The rounds that look for clusters need no row for the many records that stand alone."""
    rows = [("a", "u1", None, None), ("b", "u1", "Acme", "Dev"), ("c", "u2", " acme", "DEV"), ("d", "u3", "Acme", "Data"), ("e", None, "Acme", "")]
    records = spark.createDataFrame(rows, "record_key string, url string, company string, title string")
    labels = clusters.connected_labels(clusters.link_keys(records))
    assert sorted(tuple(r) for r in labels.select("record_key", "label").collect()) == [("a", "a"), ("b", "a"), ("c", "a")]
