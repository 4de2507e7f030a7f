"""Vector codes against a plain product quantizer over made-up vectors."""

import math
import random

import numpy as np

from jobsift.llm import vector_codes

SCHEMA = "vec_id bigint, embedding array<float>, label string, code string"


def plain(vectors, n_parts, n_entries, rounds):
    """(codebooks, {vec_id: (code, error)}) with one loop for each step."""
    ids = sorted(vectors)
    width = len(vectors[ids[0]]) // n_parts
    part = {i: [vectors[i][p * width:(p + 1) * width] for p in range(n_parts)] for i in ids}
    books = [[part[i][p] for i in ids[:n_entries]] for p in range(n_parts)]

    def closest(x, entries):
        return min((sum((a - b) ** 2 for a, b in zip(x, e)), k) for k, e in enumerate(entries))

    for _ in range(rounds):
        for p, entries in enumerate(books):
            held = {}
            for i in ids:
                held.setdefault(closest(part[i][p], entries)[1], []).append(part[i][p])
            books[p] = [[sum(c) // len(held[k]) for c in zip(*held[k])] if k in held else e for k, e in enumerate(entries)]
    found = {i: [closest(x, entries) for x, entries in zip(part[i], books)] for i in ids}
    return books, {i: ("".join(f"{k:02x}" for _, k in f), sum(d for d, _ in f)) for i, f in found.items()}


def test_codes_and_codebooks(spark):
    """Made-up vectors with copies, ties, and rows that cannot be coded."""
    r = random.Random(3)
    rows = [(i, [r.choice([-0.5, 0.01, r.uniform(-1, 1)]) for _ in range(8)]) for i in range(90)]
    rows += [(100 + i, rows[7][1]) for i in range(40)] + [(-1, [0.0] * 8), (-2, [-0.0] * 8)]
    odd = [(-9, None), (-8, [0.1] * 7 + [None]), (-7, [math.inf] + [0.1] * 7), (-6, [math.nan] * 8), (300, [0.2] * 4), (301, []), (302, [1e30] * 8)]
    table = spark.createDataFrame([(i, v, "x", "clash") for i, v in rows + odd], SCHEMA).repartition(4)
    scaled = {i: [math.floor(256 * float(np.float32(x))) for x in v] for i, v in rows}
    books, codes = plain(scaled, 4, 8, 2)
    got = vector_codes.train(table, n_parts=4, n_entries=8)
    assert got.entries.tolist() == books
    coded = vector_codes.encode(table, got)
    assert coded.columns == ["vec_id", "embedding", "label", "code", "error"]
    assert {x.vec_id: (x.code, x.error) for x in coded.collect()} == codes
    restored = got.decode(codes[7][0]) * 256
    assert sum((a - b) ** 2 for a, b in zip(restored, scaled[7])) == codes[7][1]


def test_leaves_in_several_runs(monkeypatch):
    monkeypatch.setattr(vector_codes, "LEAVES", 7)
    r = np.random.default_rng(1)
    leaves, entries = np.unique(r.integers(-3, 4, (200, 3)), axis=0), r.integers(-3, 4, (5, 3))
    index, distance = vector_codes.nearest(leaves, entries)
    all_distances = ((leaves[:, None] - entries[None]) ** 2).sum(axis=2)
    assert index.tolist() == all_distances.argmin(axis=1).tolist()
    assert distance.tolist() == all_distances.min(axis=1).tolist()


def test_no_usable_vectors(spark):
    assert vector_codes.train(spark.createDataFrame([(1, None, None, None)], SCHEMA)) is None


def test_stored_table(spark, tmp_path):
    """Labels add up the errors of their vectors, also those without label; an empty table gives no rows."""
    rows = [(i, [i / 50 - 1] * 16, (None, 1, 2)[i % 3]) for i in range(100)]
    spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, label int").write.parquet(f"{tmp_path}/embeddings.parquet")
    got = vector_codes.vector_codes(spark, str(tmp_path)).collect()
    assert len(got) == 100
    for k in range(3):
        group = [x for x in got if x.vec_id % 3 == k]
        assert {x.label_error for x in group} == {sum(x.error for x in group)}
    spark.createDataFrame([], "vec_id bigint, embedding array<float>, label int").write.parquet(f"{tmp_path}/none/embeddings.parquet")
    assert vector_codes.vector_codes(spark, f"{tmp_path}/none").collect() == []
