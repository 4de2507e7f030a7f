"""Source divergence against a direct computation over made-up texts."""

import random
import re
from collections import Counter

from jobsift.llm import source_audit

SCHEMA = "text string, lang string, source string, n string, term string"


def gap(p, q):
    return (p - q) ** 2 // (p + q)


def plain(rows, least_docs, top):
    docs = [[x or "" for x in row[:3]] for row in rows]
    words = [re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t)) for t, _, _ in docs]
    out = {}
    for lang in {d[1] for d in docs}:
        within = Counter(w for (_, l, _), ws in zip(docs, words) if l == lang for w in set(ws))
        kept = [w for w, n in within.items() if n >= least_docs]
        counts = {s: Counter(w for (_, l, o), ws in zip(docs, words) if (l, o) == (lang, s) for w in ws) for s in {d[2] for d in docs if d[1] == lang}}

        def shares(n):
            total = sum(n[w] for w in kept)
            return {w: 1 + 10**9 * (n[w] + 2) // (total + 2 * len(kept)) for w in kept}

        p, q = {s: shares(n) for s, n in counts.items()}, shares(sum(counts.values(), Counter()))
        for s in counts:
            pairs = sorted((-sum(gap(p[s][w], p[o][w]) for w in kept), o.encode()) for o in counts if o != s)
            terms = sorted((-gap(p[s][w], q[w]), w.encode()) for w in kept if counts[s][w] and p[s][w] > q[w])[:top]
            for part, found in (("pair", pairs), ("term", terms)):
                out.update({(lang, s, part, item.decode()): (-v, rank) for rank, (v, item) in enumerate(found, 1)})
    return out


def test_divergence(spark):
    """Made-up texts: copies within and across sources, missing values, a source without terms and a language without kept terms."""
    r = random.Random(4)
    vocabulary = ["word", "Été", "ÉTÉ", "mix3d", "a-b", "ok", "日本", "straße", "zeta", "Ab_c", "x"]
    rows = [(" ".join(r.choices(vocabulary, k=r.randint(0, 12))), r.choice(["en", None, "de"]), r.choice(["web", "news", "forum", None]), None, "clash") for _ in range(150)]
    rows += [rows[0]] * 30 + [(rows[0][0], rows[0][1], s, None, None) for s in ("web", "mail", "mail")]
    rows += [("12 3!", "en", "numbers", None, None), (None, "en", None, None, None), ("rare words", "fr", "a", None, None), ("rare", "fr", "b", None, None)]
    table = spark.createDataFrame(rows, SCHEMA).repartition(3).cache()
    got = source_audit.divergence(table, least_docs=5, top=3).collect()
    assert {(x.lang, x.source, x.part, x.item): (x.value, x["rank"]) for x in got} == plain(rows, 5, 3)
    assert len(got) == len(plain(rows, 5, 3))


def test_passing_counts_on_early_changes_nothing(spark, monkeypatch):
    rows = [(f"a b{i % 3} a", "en", "s", None, None) for i in range(20)]
    table = spark.createDataFrame(rows, SCHEMA).cache()
    before = sorted(source_audit.term_counts(table).collect())
    monkeypatch.setattr(source_audit, "HELD_TERMS", 0)
    assert sorted(source_audit.term_counts(table).collect()) == before
    assert ("en", "s", "a", 40, 20) in [tuple(x) for x in before]


def test_no_documents(spark):
    assert source_audit.divergence(spark.createDataFrame([], SCHEMA)).collect() == []
