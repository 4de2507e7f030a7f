"""Job families learned from the wording of titles.

Titles are clustered by their words. Rare words weigh more than common ones, and the
first word most, as it names the occupation. Families start from the most frequent
first words and then move towards the titles nearest to them. All sums are whole
numbers, so the result does not depend on how rows are spread over tasks. What
reaches the driver is bounded by the number of families and words, not by the titles.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobsift.operators.clusters import normalise

WORD = r"[\p{L}\p{N}]+"
HEAD = 3  # times that the first word counts
ONE = 2**32  # stands for 1 in the coordinates of centres


class Families(NamedTuple):
    words: dict[str, int]
    weights: np.ndarray  # of each word, a whole number
    centres: np.ndarray  # of each family, one row over all words
    moves: tuple[tuple[int, int | None, int], ...] = ()  # (family, word, other): its titles with that word (None: all) go to the other


def _words(title: Column) -> Column:
    return F.regexp_extract_all(title, F.lit(WORD), F.lit(0))


def _place(titles: DataFrame, model: Families) -> DataFrame:
    """(title, n, family, vector) of different titles; vector: the known words of each, with their weights."""
    centres = np.rint(model.centres.T * ONE).astype(np.int64)
    known = titles.sparkSession.createDataFrame(pa.table({
        "word": pa.array(list(model.words), pa.string()), "at": pa.array(range(len(centres)), pa.int32()),
        "weight": pa.array(model.weights, pa.int64()), "centre": pa.array(centres.tolist(), pa.list_(pa.int64()))}))
    words = titles.withColumn("words", _words(F.col("title"))).select("title", "n", F.get("words", F.lit(0)).alias("head"), F.explode_outer(F.array_distinct("words")).alias("word"))
    weighed = words.join(F.broadcast(known), "word", "left").withColumn("weight", F.col("weight") * F.when(F.col("word") == F.col("head"), HEAD).otherwise(1))
    k = len(model.centres)
    scored = weighed.groupBy("title", "n").agg(
        F.collect_list(F.when(F.col("at").isNotNull(), F.struct("at", "weight"))).alias("vector"),
        F.array(*[F.sum(F.col("weight") * F.get("centre", F.lit(i))) for i in range(k)]).alias("scores"))
    nearest = F.when(F.size("vector") > 0, F.array_position("scores", F.array_max("scores")) - 1).otherwise(k - 1).cast("int")
    if model.moves:
        moves = F.array(*[F.struct(F.lit(source).alias("source"), F.lit(word).cast("int").alias("word"), F.lit(target).alias("target")) for source, word, target in model.moves])
        has = lambda word: word.isNull() | F.exists("vector", lambda v: v["at"] == word)
        nearest = F.aggregate(moves, nearest, lambda family, move: F.when((family == move["source"]) & has(move["word"]), move["target"]).otherwise(family))
    return scored.select("title", "n", nearest.alias("family"), "vector")


def _totals(titles: DataFrame, model: Families) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Postings of each family, and for each of its words the summed weights and the postings that have it."""
    total = np.zeros((2, len(model.centres), len(model.words) + 1), np.int64)  # the last place is for the titles themselves
    title = F.array(F.struct(F.lit(len(model.words)).alias("at"), F.lit(0).cast("bigint").alias("weight")))
    rows = _place(titles, model).select("family", "n", F.inline(F.concat("vector", title)))
    for family, at, weight, n in rows.groupBy("family", "at").agg(F.sum(F.col("n") * F.col("weight")), F.sum("n")).collect():
        total[:, family, at] = weight, n
    return total[1, :, -1], total[0, :, :-1], total[1, :, :-1]


def learn(titles: DataFrame, k: int = 20, rounds: int = 5, max_words: int = 2000) -> tuple[Families, np.ndarray, list[str]] | None:
    """Families of the (title, n) rows, with the postings and a label of each; None without titles.

    A family that holds over half of all postings is split by the word that
    divides it best, and the two smallest families become one to make room.
    """
    words = titles.select("n", _words(F.col("title")).alias("words")).where("size(words) > 0")
    heads = [r["head"] for r in words.groupBy(F.col("words")[0].alias("head")).agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "head").limit(k).collect()]
    if not heads:
        return None
    counts = words.select("n", F.explode(F.array_distinct("words")).alias("word")).groupBy("word").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "word").limit(max_words).collect()
    known = {r["word"]: i for i, r in enumerate(counts)}
    known |= {w: len(known) + i for i, w in enumerate(h for h in heads if h not in known)}
    most = max(r["n"] for r in counts)
    weights = np.array([round(100 * math.log(2 + most / r["n"])) for r in counts] + [100] * (len(known) - len(counts)), np.int64)
    centres = np.zeros((len(heads), len(known)))
    centres[np.arange(len(heads)), [known[h] for h in heads]] = 1
    model = Families(known, weights, centres)
    for _ in range(rounds):
        sizes, sums, _ = _totals(titles, model)
        length = np.sqrt((sums.astype(np.float64) ** 2).sum(axis=1, keepdims=True))
        model = model._replace(centres=np.where(length > 0, sums / np.maximum(length, 1), model.centres))
    sizes, sums, held = _totals(titles, model)
    for _ in range(k):
        large = int(sizes.argmax())
        best = int(np.abs(2 * held[large] - sizes[large]).argmin())
        if len(sizes) < 3 or 2 * sizes[large] <= sizes.sum() or held[large, best] in (0, sizes[large]):
            break
        small, other = (int(i) for i in np.argsort(sizes, kind="stable")[:2])
        model = model._replace(moves=(*model.moves, (small, None, other), (large, best, small)))
        sizes, sums, held = _totals(titles, model)
    names = list(known)
    return model, sizes, [" ".join(names[i] for i in np.argsort(-row, kind="stable")[:3] if row[i]) for row in sums]


def job_families(jobs: DataFrame, k: int = 20) -> DataFrame:
    """(id, family, family_size, family_label) of each posting. Titles that differ only in case or white space share a family."""
    titled = jobs.select("id", F.coalesce(normalise(F.col("title")), F.lit("")).alias("title"))
    titles = titled.groupBy("title").agg(F.count("*").alias("n"))
    learned = learn(titles, k)
    if learned is None:
        return titled.select("id", F.lit(0).alias("family"), F.lit(titled.count()).cast("bigint").alias("family_size"), F.lit("").alias("family_label"))
    model, sizes, labels = learned
    of_family = lambda values: F.element_at(F.array(*map(F.lit, values)), F.col("family") + 1)
    return titled.join(_place(titles, model).select("title", "family"), "title").select(
        "id", "family", of_family(sizes.tolist()).cast("bigint").alias("family_size"), of_family(labels).alias("family_label"))
