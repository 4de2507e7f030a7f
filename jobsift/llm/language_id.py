"""Language identification by a convolutional network over bytes.

Byte embeddings feed convolutions of several widths; the strongest response of
each filter within a fixed-length window goes to a softmax layer. The network is
trained with numpy on windows of labelled texts. A text is predicted from all of
its windows, each weighted by the letters in it.

Embedding and convolution are both linear, so a trained filter becomes a table
of responses to each pair of bytes it covers, and scoring is table look-ups.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobsift.config import table_path
from jobsift.llm.blocks import schema_with, text_blocks, with_columns

WINDOW = 160
WIDTHS = (2, 4)  # even, as filters are applied to pairs of bytes
FILTERS = 16
EMBEDDING = 8
#: Letters a-z and A-Z, and all bytes of non-ASCII characters.
LETTERS = np.array([c >= 0x80 or chr(c).isalpha() for c in range(256)])
UNDETERMINED = "und"
LOTS = 1 << 20  # parts that texts are dealt into to find a sample


class Network(NamedTuple):
    languages: list[str]
    tables: list[np.ndarray]  # of each width: (byte pairs covered, 65536, filters)
    bias: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Softmax output for each row of bytes."""
        pairs = windows[:, :-1].astype(np.uint16) << 8 | windows[:, 1:]
        pooled = []
        for width, table in zip(WIDTHS, self.tables):
            span = WINDOW - width + 1
            response = np.take(table[0], pairs[:, :span], axis=0)
            for k in range(1, len(table)):
                response += np.take(table[k], pairs[:, 2 * k:2 * k + span], axis=0)
            while (size := response.shape[1]) > 1:  # halves against each other, much faster than a plain max here
                response = np.maximum(response[:, :(size + 1) // 2], response[:, size // 2:])
            pooled.append(response[:, 0])
        hidden = np.maximum(np.concatenate(pooled, axis=1) + self.bias, 0)
        return _softmax(hidden @ self.weights + self.offsets)


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def to_windows(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text cut into rows of WINDOW bytes, the last padded with zeros, and the text each row is from."""
    sizes = np.diff(starts)
    counts = -(-sizes // WINDOW)
    rows = np.zeros((int(counts.sum()), WINDOW), np.uint8)
    first = np.r_[0, np.cumsum(counts)[:-1]] * WINDOW
    rows.reshape(-1)[np.arange(len(data)) + np.repeat(first - starts[:-1], sizes)] = data
    return rows, np.repeat(np.arange(len(sizes)), counts)


def train(texts: list[bytes], labels: list[str], epochs: int = 4, batch: int = 64, rate: float = 0.01, seed: int = 1) -> Network:
    """Fits the network by Adam; texts longer than a window are cut, shorter ones padded."""
    languages = sorted(set(labels))
    y = np.array([languages.index(x) for x in labels])
    x = np.zeros((len(texts), WINDOW), np.uint8)
    for row, text in zip(x, texts):
        row[:len(text[:WINDOW])] = np.frombuffer(text[:WINDOW], np.uint8)
    rng = np.random.default_rng(seed)
    shapes = [(256, EMBEDDING), *((w * EMBEDDING, FILTERS) for w in WIDTHS), (FILTERS * len(WIDTHS),),
              (FILTERS * len(WIDTHS), len(languages)), (len(languages),)]
    params = [rng.normal(0, 0.3, s).astype(np.float32) if len(s) > 1 else np.zeros(s, np.float32) for s in shapes]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in params]
    step = 0
    for _ in range(epochs):
        for rows in np.array_split(rng.permutation(len(x)), max(1, len(x) // batch)):
            step += 1
            for p, g, (m, v) in zip(params, _gradients(params, x[rows], y[rows]), moments):
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                p -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-6)
    embedding, filters = params[0], params[1:1 + len(WIDTHS)]
    single = [np.einsum("be,kef->kbf", embedding, f.reshape(w, EMBEDDING, FILTERS)) for w, f in zip(WIDTHS, filters)]
    tables = [(t[::2, :, None] + t[1::2, None]).reshape(len(t) // 2, 1 << 16, FILTERS).astype(np.float32) for t in single]
    return Network(languages, tables, *params[1 + len(WIDTHS):])


def _gradients(params: list[np.ndarray], x: np.ndarray, y: np.ndarray) -> list[np.ndarray]:
    embedding, filters, (bias, weights, offsets) = params[0], params[1:1 + len(WIDTHS)], params[1 + len(WIDTHS):]
    vectors = embedding[x]
    inputs, winners, pooled = [], [], []
    for width, f in zip(WIDTHS, filters):
        patches = np.concatenate([vectors[:, k:WINDOW - width + 1 + k] for k in range(width)], axis=2)
        response = patches @ f
        winner = response.argmax(axis=1)
        inputs.append(patches)
        winners.append(winner)
        pooled.append(np.take_along_axis(response, winner[:, None], axis=1)[:, 0])
    hidden = np.concatenate(pooled, axis=1) + bias
    active = np.maximum(hidden, 0)
    error = _softmax(active @ weights + offsets)
    error[np.arange(len(y)), y] -= 1
    error /= len(y)
    back = (error @ weights.T) * (hidden > 0)
    d_embedding, d_filters = np.zeros_like(embedding), []
    rows = np.arange(len(x))[:, None]
    for i, (width, f) in enumerate(zip(WIDTHS, filters)):
        d = back[:, i * FILTERS:(i + 1) * FILTERS]  # only the winning patch of each filter has a gradient
        won = inputs[i][rows, winners[i]]
        d_filters.append(np.einsum("nf,nfp->pf", d, won))
        d_patch = d[:, :, None] * f.T[None]
        for k in range(width):
            np.add.at(d_embedding, x[rows, winners[i] + k], d_patch[:, :, k * EMBEDDING:(k + 1) * EMBEDDING])
    return [d_embedding, *d_filters, back.sum(axis=0), active.T @ error, error.sum(axis=0)]


def fit(labelled: DataFrame, per_language: int = 2500) -> Network:
    """Trains on (text, lang) rows: a window from a repeatable place of up to ``per_language`` texts of each language.

    Rows without lang or without text are left out. With no rows at all there
    is nothing to tell apart, and every text is undetermined.
    """
    place = F.pmod(F.xxhash64("text"), F.greatest(F.char_length("text") - WINDOW, F.lit(1)))
    rows = labelled.where("lang is not null and text rlike '[^\\\\x00-\\\\x40]'").select(
        "lang", F.substring(F.col("text"), (place + 1).cast("int"), F.lit(WINDOW)).alias("text"), F.xxhash64("text", F.lit(1)).alias("_order"))
    # Texts are dealt into lots, and only as many lots of a language are ranked as hold twice the texts wanted.
    lots = F.ceil(F.lit(2.0 * LOTS * per_language) / F.count("*")).alias("_lots")
    sizes = labelled.where("lang is not null").groupBy("lang").agg(lots)
    chosen = rows.withColumn("_lot", F.pmod("_order", F.lit(LOTS))).join(sizes, "lang").where("_lot < _lots")
    ranked = chosen.withColumn("_rank", F.row_number().over(Window.partitionBy("lang").orderBy("_lot", "_order", "text")))
    sample = sorted(tuple(r) for r in ranked.where(F.col("_rank") <= per_language).select("_order", "lang", "text").collect())
    if not sample:
        return Network([], [], *[np.zeros(0, np.float32)] * 3)
    return train([r[2].encode() for r in sample], [r[1] for r in sample])


def _predictor(network: Network):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n_languages = max(1, len(network.languages))
        names = [*network.languages, UNDETERMINED]
        for block in text_blocks(batches):
            windows, doc = to_windows(block.data, block.starts)
            totals = np.zeros((block.rows.num_rows, n_languages))
            letters = LETTERS[windows].sum(axis=1)
            for at in range(0, len(windows) if network.languages else 0, 64):
                part = slice(at, at + 64)
                np.add.at(totals, doc[part], network.probabilities(windows[part]) * letters[part, None])
            weight = totals.sum(axis=1)
            ascii_letters = np.zeros(block.rows.num_rows, bool)
            ascii_letters[doc[(LETTERS[windows] & (windows < 0x80)).any(axis=1)]] = True
            for i in np.flatnonzero(~ascii_letters & (weight > 0)):  # non-ASCII bytes alone may be digits or signs
                if not any(c.isalpha() for c in block.data[block.starts[i]:block.starts[i + 1]].tobytes().decode()):
                    weight[i] = 0
            best = np.where(weight > 0, totals.argmax(axis=1), len(names) - 1)
            score = np.where(weight > 0, totals.max(axis=1) / np.where(weight > 0, weight, 1), 0.0)
            yield with_columns(block.rows, lang_pred=pa.array([names[k] for k in best]), score=pa.array(np.clip(score, 0, 1)))

    return run


def predict_language(docs: DataFrame, network: Network) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (0 to 1) from the whole text.

    A null text and a text without letters get ``und`` and score 0. Columns
    already called ``lang_pred`` or ``score`` are replaced.
    """
    return docs.mapInArrow(_predictor(network), schema_with(docs, "lang_pred string, score double"))


def held_out(parts: int, part: int) -> Column:
    """True for the documents kept out of training: a remainder of the doc_id's checksum."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts == part, F.lit(False))


def train_on_documents(docs: DataFrame) -> Network:
    """The network learned from the labelled ``docs`` that are not held out."""
    return fit(docs.where(~held_out(3, 1)).select("text", "lang"))


def language_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: the predicted language, and whether the document was held out from training."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    found = predict_language(docs.select("doc_id", "text"), train_on_documents(docs))
    return found.select("doc_id", held_out(3, 1).alias("held_out"), "lang_pred", "score")
