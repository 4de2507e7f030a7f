"""How far the wording of each source departs from that of the others in its language.

Equal texts of a language are collapsed first, with a count for each source that
holds them, so every text is moved and split into words once. Its words then count
as often as it has copies. From there on only term tables are left.

Every kept term has a share of each source's words, in parts per billion and
smoothed, so that terms a source lacks have a share too. Sources are compared over
all kept terms without filling in those rows: what a term adds if one or both
sides lack it depends on its count on the other side only, so such terms are summed
by distinct share, and only terms that both sources use are joined.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobsift.config import shared_dir, shuffles_freed, table_path
from jobsift.llm.blocks import text_blocks

#: Letters and non-ASCII characters make terms (A-Z in lower case); other bytes part them.
_TERM_BYTES = bytes(c + 32 if 0x41 <= c <= 0x5A else c if c >= 0x80 or 0x61 <= c <= 0x7A else 32 for c in range(256))
HELD_TERMS = 400_000  # counts that a task holds before it passes them on


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (lang, source, term, n, n_docs) from texts with ``held``, how many documents of each source have the text."""
    counts: dict[tuple[str, str], tuple[Counter, Counter]] = defaultdict(lambda: (Counter(), Counter()))

    def rows() -> Iterator[pa.RecordBatch]:
        for (lang, source), (n, n_docs) in counts.items():
            size = len(n)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * size, pa.string()), pa.array([source] * size, pa.string()), pa.array(list(n), pa.binary()).cast(pa.string()),
                 pa.array(list(n.values()), pa.int64()), pa.array([n_docs[t] for t in n], pa.int64())], ["lang", "source", "term", "n", "n_docs"])
        counts.clear()

    for block in text_blocks(batches):
        for text, lang, held in zip(block.texts(), block.rows.column("lang").to_pylist(), block.rows.column("held").to_pylist()):
            terms = text.translate(_TERM_BYTES).split()
            for share in held:
                n, n_docs = counts[lang, share["source"]]
                copies = share["copies"]
                if copies == 1:
                    n.update(terms)
                    n_docs.update(set(terms))
                else:
                    for term, k in Counter(terms).items():
                        n[term] += k * copies
                        n_docs[term] += copies
        if sum(len(n) for n, _ in counts.values()) > HELD_TERMS:
            yield from rows()
    yield from rows()


def term_counts(docs: DataFrame) -> DataFrame:
    """(lang, source, term, n, n_docs): occurrences, and documents with the term. Missing texts, langs and sources count as empty.

    ``docs`` is a stored table, as rows are told apart by their place in it.
    """
    rows = docs.select(F.monotonically_increasing_id().alias("row"), *(F.coalesce(c, F.lit("")).alias(c) for c in ("text", "lang", "source")))
    by_source = rows.select("row", "lang", "source", F.md5("text").alias("key")).groupBy("lang", "key", "source").agg(F.min("row").alias("row"), F.count("*").alias("copies"))
    once = by_source.groupBy("lang", "key").agg(F.min("row").alias("row"), F.collect_list(F.struct("source", "copies")).alias("held"))
    texts = rows.select("row", "text").join(once.select("row", "lang", "held").hint("shuffle_hash"), "row").drop("row")
    found = texts.mapInArrow(_count_terms, "lang string, source string, term string, n bigint, n_docs bigint")
    # Tasks have added up their own counts, so a common term has few rows. All of its sources go to one task, which can then tell how common it is.
    return found.repartition("lang", "term").groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("n_docs").alias("n_docs"))


def _share(n: str, total: str) -> Column:
    """1 + a billion times (n + 2) / (total + 2 terms), rounded down; null without terms."""
    return F.expr(f"1 + (cast(1000000000 as decimal(10, 0)) * cast({n} + 2 as decimal(20, 0))) div nullif({total} + 2 * terms, 0)")


def _gap(p: str, q: str) -> Column:
    """(p - q) squared / (p + q), rounded down."""
    return F.expr(f"(({p}) - ({q})) * (({p}) - ({q})) div (({p}) + ({q}))")


def divergence(docs: DataFrame, least_docs: int = 10, top: int = 10) -> DataFrame:
    """(lang, source, part, item, value, rank) for each source of each language.

    Part ``pair`` has every other source of the language, by how far the two are
    apart over all kept terms, 0 if there are none. Part ``term`` has the ``top``
    terms that the source uses more than its language does. Terms in fewer than
    ``least_docs`` documents of the language are not kept. Equal values rank by item.
    """
    shared_dir(docs.sparkSession)
    of_term = Window.partitionBy("lang", "term")
    used = term_counts(docs).withColumns({"of_lang": F.sum("n").over(of_term), "in_docs": F.sum("n_docs").over(of_term)})
    with shuffles_freed(docs.sparkSession):
        used = used.where(F.col("in_docs") >= least_docs).select("lang", "source", "term", "n", "of_lang").checkpoint()
    langs = used.groupBy("lang").agg(F.count_distinct("term").alias("terms"), F.sum("n").alias("lang_total"))
    totals = used.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = (docs.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source"))).distinct()
              .join(langs, "lang", "left").join(totals, ["lang", "source"], "left").fillna(0, ["terms", "lang_total", "total"])
              .withColumn("none", _share("0", "total")).checkpoint())
    shares = used.join(groups, ["lang", "source"]).select(
        "lang", "source", "term", "none", _share("n", "total").alias("p"), _share("of_lang", "lang_total").alias("q")).checkpoint()

    terms = shares.where("p > q").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), _gap("p", "q").alias("value"))
    ranked = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    terms = terms.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= top)

    other = groups.select("lang", F.col("source").alias("item"), F.col("none").alias("other_none"))
    pairs = groups.join(other, "lang").where("source <> item").select("lang", "source", "item", F.coalesce(F.col("terms") * _gap("none", "other_none"), F.lit(0)).alias("value"))
    # Terms of one side against none on the other, by distinct share.
    levels = shares.groupBy("lang", "source", "none", "p").agg(F.count("*").alias("n"))
    one = levels.join(other, "lang").where("source <> item").select("lang", "source", "item", (F.col("n") * (_gap("p", "other_none") - _gap("none", "other_none"))).alias("value"))
    # Terms of both sides take the place of what was added for each side alone.
    theirs = shares.select("lang", "term", F.col("source").alias("item"), F.col("p").alias("other_p"), F.col("none").alias("other_none"))
    both = shares.join(theirs, ["lang", "term"]).where("source < item").select("lang", "source", "item", (
        _gap("p", "other_p") - _gap("p", "other_none") - _gap("none", "other_p") + _gap("none", "other_none")).alias("value"))
    both = both.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    one = one.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    mirrored = one.unionByName(both)
    mirrored = mirrored.unionByName(mirrored.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), "value"))
    pairs = pairs.unionByName(mirrored).groupBy("lang", "source", "item").agg(F.sum("value").alias("value")).withColumn("part", F.lit("pair"))
    return pairs.withColumn("rank", F.row_number().over(ranked)).select(*terms.columns).unionByName(terms)


def source_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Divergence of all sources of ``documents``, and the terms that mark them."""
    return divergence(spark.read.parquet(table_path(tables_dir, "documents")).select("text", "lang", "source"))
