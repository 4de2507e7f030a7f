"""Document fingerprints from the content words that follow common words.

Common words such as articles and prepositions are spread evenly over prose and
rare in menus, tables and other frames. Each one anchors a signature: the chain
of the next content words, with further common words skipped. Long stretches
without common words, as in lists and in other languages, have signatures picked
by their hash instead. The set of signatures is the fingerprint.

:func:`near_copies` finds all documents with similar fingerprints. Signatures
have one global order, rare ones first, so that similar sets share one of their
first signatures. Only sets of matching size that do are compared. Everything
here is built from Spark's own functions.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobsift.config import new_run_dir, shared_dir, shuffles_freed
from jobsift.llm.components import components

#: Frequent function words of English, French, German and Spanish.
COMMON_WORDS = """
a an and are as at be by for from in is it of on or that the this to was with
au avec dans de des du elle en et il la le les par pas pour que qui sur un une
auf das dem den der die ein eine für im ist mit nicht sich sie und von zu
con del el es los las lo no para por se su una y
""".split()
CHAIN = 2
STRETCH = 6  # content words in a row that need signatures of their own
PICKED = 3  # one in so many chains of a stretch is picked
BUCKETS = 1 << 16  # signatures are counted in so many buckets to tell common ones


def _any_of(words: list[str]) -> str:
    """A pattern for any of the words, branching on the first letter so that most words fail at once."""
    letters = sorted({w[0] for w in words})
    return "|".join(f"{c}(?:" + "|".join(sorted({w[1:] for w in words if w[0] == c}, reverse=True)) + ")" for c in letters)


def signatures(text: Column) -> Column:
    """The sorted distinct signatures of a text, as 32-bit hashes.

    The start of the text counts as an anchor. A text with fewer than three
    signatures has one more for all of its words, so only equal ones have equal
    sets; null and empty texts share one.
    """
    plain = F.concat(F.lit(" # "), F.trim(F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+", " ")))
    marked = F.regexp_replace(plain, f" (?:{_any_of(COMMON_WORDS)})(?= |$)", " #")
    chain = "#(?=((?: #)*+ [^ #]++" + "(?:(?: #)*+ [^ #]++)?" * (CHAIN - 1) + "))"
    found = F.transform(F.regexp_extract_all(marked, F.lit(chain), F.lit(1)), lambda s: F.hash(F.replace(s, F.lit(" #"), F.lit(""))))
    stretches = F.regexp_extract_all(marked, F.lit("(?: [^ #]++){%d,}+" % STRETCH), F.lit(0))
    chains = F.flatten(F.transform(stretches, lambda s: F.regexp_extract_all(s, F.lit("(?=(" + " [^ ]++" * CHAIN + "))"), F.lit(1))))
    picked = F.filter(F.transform(chains, lambda s: F.hash(s)), lambda h: F.pmod(h, F.lit(PICKED)) == 0)
    whole = F.array(F.hash(plain))
    return F.transform(F.array(F.array_distinct(F.concat(found, picked))),
                       lambda x: F.array_sort(F.when(F.size(x) > 2, x).otherwise(F.array_union(x, whole))))[0]


def fingerprint(found: Column) -> Column:
    """Signatures as text: eight hex digits each."""
    return F.array_join(F.transform(found, lambda h: F.lpad(F.hex(h.cast("bigint").bitwiseAND(F.lit(0xFFFFFFFF))), 8, "0")), "")


def likeness(a: Column, b: Column) -> Column:
    """Jaccard similarity of two signature sets."""
    shared = F.size(F.array_intersect(a, b))
    return shared / (F.size(a) + F.size(b) - shared)


def add_signatures(docs: DataFrame, column: str = "text", name: str = "signatures") -> DataFrame:
    """``docs`` with the signatures of ``column`` as column ``name``."""
    return docs.withColumn(name, signatures(F.col(column)))


def _similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The (a, b) ``pairs`` whose signature sets are alike by ``percent``."""
    a, b = (sets.select(F.col("node").alias(x), F.col("signatures").alias(f"of_{x}")) for x in "ab")
    shared = F.size(F.array_intersect("of_a", "of_b"))
    return pairs.join(a, "a").join(b, "b").where(100 * shared >= percent * (F.size("of_a") + F.size("of_b") - shared)).select("a", "b")


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def _rarity(sets: DataFrame) -> Callable[[Column], Column]:
    """How rare a signature is among ``sets``, from 1 to 127. Signatures are counted in buckets."""
    bucket = F.col("sig").bitwiseAND(F.lit(BUCKETS - 1))
    counts = sets.select(F.explode("signatures").alias("sig")).groupBy(bucket.alias("at")).count().collect()
    top = max((r["count"] for r in counts), default=1)
    rarity = bytearray(BUCKETS)
    for at, n in counts:
        rarity[at] = min(127, 1 + int(4 * math.log2(top / n)))
    found = F.lit(bytes(rarity))
    return lambda s: F.ascii(F.substring(found, s.bitwiseAND(F.lit(BUCKETS - 1)).cast("int") + 1, F.lit(1)).cast("string"))


def _keys(signatures: Column, size_class: Column, rarity: Callable[[Column], Column], percent: int) -> Column:
    """Hashes of the rarest parts of a signature set. Sets of one class that are alike by ``percent`` have one in common.

    The signatures are dealt into parts by their hash. Each signature that only one
    of two sets has makes at most one part differ, so of its rarest parts, one more
    than there can be such signatures, at least one is the same in a similar set.
    A part holds two signatures or more as a rule, so other sets seldom have it too.
    In small sets, and if less likeness is asked for, each signature is its own part.
    """
    n = F.size(signatures)
    single = (size_class < 5) | F.lit(percent < 80)
    parts = (3 * F.pow(F.lit(2), size_class - 3)).cast("int")  # three for every four signatures of the smallest set
    kept = F.when(single, n - F.ceil(n * percent / 100)).otherwise(F.floor(n * (100 - percent) / percent)).cast("int") + 1
    dealt = F.sort_array(F.transform(signatures, lambda s: F.shiftleft(F.when(single, s).otherwise(F.pmod(F.hash(s), parts)).cast("bigint"), 32)
                                     .bitwiseOR(s.cast("bigint").bitwiseAND(F.lit(0xFFFFFFFF)))))

    def ranked(x: Column) -> Column:
        starts = F.filter(F.sequence(F.lit(1), n), lambda i: (i == 1) | (F.shiftright(F.get(x, i - 1), 32) != F.shiftright(F.get(x, i - 2), 32)))
        held = _with(starts, lambda at: F.transform(at, lambda start, i: F.slice(x, start, F.coalesce(F.get(at, i + 1), n + 1) - start)))
        return F.sort_array(F.transform(held, lambda part: F.struct(
            F.aggregate(part, F.lit(0), lambda total, s: total - rarity(s)).alias("order"), F.xxhash64(size_class, part).alias("key"))))

    # Parts without signatures are equal too; they come last and count as one.
    none = F.array(F.xxhash64(size_class))
    return _with(_with(dealt, ranked), lambda x: F.when(F.size(x) < kept, F.concat(x["key"], none)).otherwise(F.slice(x["key"], F.lit(1), kept)))


def _groups(sets: DataFrame, rarity: Callable[[Column], Column], percent: int) -> DataFrame:
    """(centre, node): groups of sets, named by one of their nodes, so that sets alike by ``percent`` have a group in common."""
    n = F.size("signatures")
    size_class = F.explode(F.sequence(F.length(F.bin(n)), F.length(F.bin(F.floor(n * 100 / percent)))))  # sets of similar size meet in one
    rows = (sets.withColumn("size_class", size_class)
            .select("node", F.explode(_keys(F.col("signatures"), F.col("size_class"), rarity, percent)).alias("key")))
    same = Window.partitionBy("key")
    return (rows.select("node", F.min("node").over(same).alias("centre"), F.max("node").over(same).alias("last"))
            .where("centre < last").select("centre", "node").distinct())


def _apart(groups: DataFrame) -> DataFrame:
    """(centre, node, n, own) of the (centre, node, signatures) rows: ``own`` is how a set of ``n`` signatures differs from what most of its group have."""
    held = groups.select("centre", F.explode("signatures").alias("sig")).groupBy("centre", "sig").agg(F.count("*").alias("held"))
    usual = (held.join(groups.groupBy("centre").agg(F.count("*").alias("members")), "centre").where("2 * held > members")
             .groupBy("centre").agg(F.collect_list("sig").alias("usual")))
    known = F.coalesce("usual", F.array().cast("array<int>"))
    own = F.concat(F.array_except("signatures", known), F.array_except(known, "signatures"))
    return groups.join(usual, "centre", "left").select("centre", "node", F.size("signatures").cast("bigint").alias("n"), own.alias("own"))


def near_copies(docs: DataFrame, percent: int = 80) -> DataFrame:
    """(doc_id, class_id) of each row of ``docs``, which has ``signatures``. ``docs`` is read several times, so store it first.

    Rows are linked if their signature sets are alike by ``percent`` (Jaccard), and
    a class holds all that links lead to. ``class_id`` is its smallest doc_id, or
    null if none of its rows has one.

    Sets of a group are told apart by how they differ from what most of the group
    have. Two sets whose differences have nothing in common are linked only if both
    are linked to the set with the most room for differences, so one comparison each
    is enough. Other pairs are found by a difference that they share. Large groups
    of near copies, linked or not, so need no comparison of all their pairs.
    """
    spark = docs.sparkSession
    shared_dir(spark)
    path = new_run_dir(spark, "signatures")
    with shuffles_freed(spark):
        signed = docs.select("doc_id", "signatures", F.xxhash64("signatures").alias("node"))
        sets = signed.select("node", "signatures").dropDuplicates(["node"]).checkpoint()
        rarity = _rarity(sets)
        _groups(sets, rarity, percent).join(sets, "node").write.parquet(f"{path}/groups")
        _apart(spark.read.parquet(f"{path}/groups")).write.parquet(f"{path}/apart")
        apart = spark.read.parquet(f"{path}/apart").withColumn("room", (100 - percent) * F.col("n") - (100 + percent) * F.size("own"))

        most = apart.groupBy("centre").agg(F.max(F.struct("room", "node")).alias("most"))
        links = (apart.join(most, "centre").where("room + most.room >= 0 and node <> most.node")
                 .select(F.col("most.node").alias("a"), F.col("node").alias("b")).distinct().checkpoint())

        same = Window.partitionBy("centre")
        ordered = F.transform(F.sort_array(F.transform("own", lambda s: F.struct((-rarity(s)).alias("order"), s.alias("sig")))), lambda x: x["sig"])
        first = F.slice(ordered, F.lit(1), F.floor(F.col("n") * (100 - percent) / percent).cast("int") + 1)
        (apart.join(components(links), "node", "left").withColumn("label", F.coalesce("label", "node"))
         .withColumns({"low": F.min("label").over(same), "high": F.max("label").over(same)}).where("low < high")
         .select("centre", "node", "label", "n", F.size("own").alias("size"), F.posexplode(first).alias("pos", "sig"))
         .write.parquet(f"{path}/differences"))
        x, y = (spark.read.parquet(f"{path}/differences").alias(side) for side in "xy")
        # Differences before the first that two sets share are not shared, nor are those that one has more of after it.
        unshared = F.expr("x.pos + y.pos + abs((x.size - x.pos) - (y.size - y.pos))")
        met = x.join(y, (F.col("x.centre") == F.col("y.centre")) & (F.col("x.sig") == F.col("y.sig")) & (F.col("x.label") < F.col("y.label"))
                     & ((100 + percent) * unshared <= (100 - percent) * (F.col("x.n") + F.col("y.n"))))
        further = _similar(met.select(F.col("x.node").alias("a"), F.col("y.node").alias("b")).distinct(), sets, percent).checkpoint()

        classes = signed.select("doc_id", "node").join(components(links.union(further)), "node", "left").withColumn("label", F.coalesce("label", "node")).checkpoint()
        return classes.join(classes.groupBy("label").agg(F.min("doc_id").alias("class_id")), "label").select("doc_id", "class_id")
