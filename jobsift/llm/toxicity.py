"""Toxicity scores from a counterfactually regularised linear classifier.

Features are the distinct words of a text and their first bytes, which catch
inflected forms. Besides the usual loss, training swaps terms for groups of
people in the labelled texts and penalises every change of score, so naming a
group does not make a text toxic.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsift.config import table_path
from jobsift.llm.blocks import schema_with, text_blocks, with_columns, words
from jobsift.llm.language_id import LOTS, held_out

PREFIXES = (4, 5)
UNKNOWN = math.log(0.01 / 0.99)  # for all texts if there is nothing to learn from
#: Terms for groups of people. Terms of one line can stand for each other.
IDENTITY_TERMS = [line.encode().split() for line in """
women men girls boys
woman man girl boy
muslims jews christians hindus buddhists atheists
muslim jewish christian hindu buddhist atheist
gay lesbian bisexual straight transgender
black white asian latino african european
immigrants refugees foreigners natives
femmes hommes filles garçons
musulmans juifs chrétiens athées
frauen männer mädchen jungen
muslime juden christen atheisten
mujeres hombres niñas niños
musulmanes judíos cristianos ateos
""".strip().splitlines()]


def features(found: set[bytes]) -> set[bytes]:
    """The words, and prefixes marked by their length."""
    return found | {b"%d%s" % (n, w[:n]) for n in PREFIXES for w in found if len(w) >= n}


class Classifier(NamedTuple):
    weights: dict[bytes, float]
    bias: float

    def score(self, text: bytes) -> float:
        known = self.weights.keys() & features(set(words(text)))
        return 1 / (1 + math.exp(-max(-500.0, min(500.0, self.bias + math.fsum(map(self.weights.get, known))))))


def swapped(found: set[bytes]) -> set[bytes] | None:
    """The words after each identity term gives way to the next of its line; None if there is none."""
    moves = {a: b for line in IDENTITY_TERMS for a, b in zip(line, line[1:] + line[:1]) if a in found}
    return {moves.get(w, w) for w in found} if moves else None


def train(texts: list[bytes], toxic: list[int], fairness: float = 1.0, decay: float = 1e-3, steps: int = 300) -> Classifier:
    """Logistic loss + ``fairness`` x squared change of score under swapped identity terms + ``decay`` x squared weights.

    Words enter if their presence departs from the base rate by more than four
    standard deviations, so that long neutral texts do not add up noise.
    Identity terms always enter; only training decides on their weight. Without
    texts, every score is 0.01.
    """
    if not texts:
        return Classifier({}, UNKNOWN)
    bags = [set(words(t)) for t in texts]
    y = np.array(toxic, np.float64)
    rate = (y.sum() + 1) / (len(y) + 2)
    seen, bad = Counter(), Counter()
    for bag, label in zip(bags, toxic):
        own = features(bag)
        seen.update(own)
        if label:
            bad.update(own)
    sure = {f: (bad[f] - n * rate) / math.sqrt(n * rate * (1 - rate)) for f, n in seen.items() if n >= 4}
    chosen = sorted((f for f, z in sure.items() if abs(z) > 4), key=lambda f: (-abs(sure[f]), f))[:2000]
    chosen = sorted({*chosen, *(features({t for line in IDENTITY_TERMS for t in line}) & seen.keys())})
    number = {f: i for i, f in enumerate(chosen)}

    def matrix(rows: list[set[bytes]]) -> np.ndarray:
        x = np.zeros((len(rows), len(chosen)))
        for row, bag in zip(x, rows):
            row[[number[f] for f in features(bag) & number.keys()]] = 1
        return x

    x = matrix(bags)
    pairs = [(bag, other) for bag in bags if (other := swapped(bag))]
    change = matrix([a for a, _ in pairs]) - matrix([b for _, b in pairs])
    w, bias = np.zeros(len(chosen)), math.log(rate / (1 - rate))
    m, v = np.zeros(len(w) + 1), np.zeros(len(w) + 1)
    for step in range(1, steps + 1):
        error = 1 / (1 + np.exp(-np.clip(x @ w + bias, -30, 30))) - y
        slope = x.T @ error / max(1, len(y)) + 2 * decay * w
        if pairs:
            slope += 2 * fairness * change.T @ (change @ w) / len(pairs)
        slope = np.r_[slope, error.mean() if len(y) else 0]
        m += 0.1 * (slope - m)
        v += 0.01 * (slope * slope - v)
        move = 0.05 * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)
        w, bias = w - move[:-1], bias - move[-1]
    return Classifier(dict(zip(chosen, w.tolist())), float(bias))


def fit(docs: DataFrame, labels: DataFrame, max_texts: int = 6000, max_chars: int = 50_000) -> Classifier:
    """Trains on the texts of up to ``max_texts`` rows of ``labels``, in a repeatable random order of doc_id.

    Rows are chosen from ``labels`` alone, so only the texts of chosen documents are
    moved. Those without text or label, and texts longer than ``max_chars``, are not
    used. Without any, every text gets the same low score.
    """
    known = labels.where("doc_id is not null and toxic is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic"), F.xxhash64("doc_id").alias("_order"))
    # As many lots of labels as hold about twice the rows wanted, so no task sends more than its part of them.
    lots = math.ceil(2 * LOTS * max_texts / max(1, known.count()))
    chosen = known.where(F.pmod("_order", F.lit(LOTS)) < lots).orderBy("_order", "toxic").limit(max_texts)
    rows = (docs.where(F.char_length("text") <= max_chars).select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
            .select("_order", "text", "toxic").collect())
    rows.sort()
    return train([r["text"].encode() for r in rows], [r["toxic"] for r in rows])


def score_toxicity(docs: DataFrame, classifier: Classifier) -> DataFrame:
    """``docs`` with ``toxicity`` (0 to 1) from the whole text; null texts score like empty ones."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            yield with_columns(block.rows, toxicity=pa.array([classifier.score(t) for t in block.texts()], pa.float64()))

    return docs.mapInArrow(run, schema_with(docs, "toxicity double"))


def toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: a toxicity score, learned from the labelled documents that are not held out."""
    docs = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text")
    labels = spark.read.parquet(table_path(tables_dir, "labels")).select("doc_id", "toxic")
    classifier = fit(docs, labels.where(~held_out(4, 2)))
    return score_toxicity(docs, classifier).select(
        "doc_id", held_out(4, 2).alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.3).cast("int").alias("predicted"))
