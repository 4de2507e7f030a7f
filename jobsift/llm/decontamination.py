"""Finds and cuts out passages of a benchmark that appear in documents.

Each block of documents is a shard with an FM-index of its own over words: a
Burrows-Wheeler transform whose ranks are answered by a wavelet matrix. All
phrases of the benchmark are searched backwards at once, and their occurrences
are located through sampled suffix positions. Words that no phrase holds cannot
be part of a match, so a shard indexes only runs of phrase words.

Documents are never shuffled. The benchmark is broadcast in parts of bounded
size, and the documents pass each part in turn.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsift.config import table_path
from jobsift.llm.blocks import WORD_BYTES, schema_with, text_blocks, with_columns, words

PART_BYTES = 8 << 20
SAMPLE_EVERY = 8


class Phrases:
    """The distinct windows of a part of the benchmark, as arrays of word numbers by length."""

    def __init__(self, items: list[tuple[str, str]], window: int):
        self.numbers: dict[bytes, int] = {}
        self.items: list[list[str]] = []  # of each window
        found: dict[tuple[int, ...], set[str]] = defaultdict(set)
        for item_id, text in items:
            ids = [self.numbers.setdefault(w, len(self.numbers) + 1) for w in words((text or "").encode())]
            for i in range(max(1, len(ids) - window + 1) if ids else 0):
                found[tuple(ids[i:i + window])].add(item_id)
        self.by_length: list[tuple[np.ndarray, int]] = []  # windows, number of the first
        for length in sorted({len(k) for k in found}):
            keys = [k for k in found if len(k) == length]
            self.by_length.append((np.array(keys, np.int64), len(self.items)))
            self.items += [sorted(found[k]) for k in keys]
        self.shortest = min((len(k) for k in found), default=0)


class WaveletMatrix:
    """Ranks of symbols in a sequence, one bit of the symbol a level."""

    def __init__(self, symbols: np.ndarray, bits: int):
        self.levels = []
        for bit in range(bits - 1, -1, -1):
            ones = (symbols >> bit & 1).astype(bool)
            self.levels.append((bit, np.r_[0, np.cumsum(ones)].astype(np.int32), len(ones) - int(ones.sum())))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])

    def rank(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        """How often each symbol occurs before position ``at``."""
        start, end = np.zeros_like(at), at
        for bit, ones, zeros in self.levels:
            up = (symbol >> bit & 1).astype(bool)
            start = np.where(up, zeros + ones[start], start - ones[start])
            end = np.where(up, zeros + ones[end], end - ones[end])
        return end - start


class FMIndex:
    """Backward search over a sequence of positive numbers in which 0 separates runs."""

    def __init__(self, sequence: np.ndarray, n_symbols: int):
        order = _suffix_order(sequence)
        self.last = sequence[order - 1]  # the transform; the symbol before position 0 is the final separator
        self.before = np.searchsorted(np.sort(sequence), np.arange(n_symbols + 2))
        self.ranks = WaveletMatrix(self.last, max(1, int(n_symbols).bit_length()))
        self.sampled = order % SAMPLE_EVERY == 0
        self.sampled |= self.last == 0  # separators have no rank among equals, so walks end there
        self.sample_rank = np.cumsum(self.sampled) - 1
        self.samples = order[self.sampled]

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First row and end of the rows whose suffixes start with each phrase."""
        low = np.zeros(len(phrases), np.int64)
        high = np.full(len(phrases), len(self.last), np.int64)
        alive = np.arange(len(phrases))
        for symbol in phrases.T[::-1]:
            s = symbol[alive]
            low[alive] = self.before[s] + self.ranks.rank(s, low[alive])
            high[alive] = self.before[s] + self.ranks.rank(s, high[alive])
            alive = alive[low[alive] < high[alive]]
        high = np.maximum(low, high)
        found = np.zeros(len(phrases), bool)
        found[alive] = True
        return low, np.where(found, high, low)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Positions of suffixes, walking back to the nearest sampled one."""
        rows, steps = rows.copy(), np.zeros(len(rows), np.int64)
        while len(walking := np.flatnonzero(~self.sampled[rows])):
            s = self.last[rows[walking]]
            rows[walking] = self.before[s] + self.ranks.rank(s, rows[walking])
            steps[walking] += 1
        return self.samples[self.sample_rank[rows]] + steps


def _suffix_order(sequence: np.ndarray) -> np.ndarray:
    """Suffixes in order, by prefix doubling; separators differ from each other, so no match runs across one."""
    rank = sequence + np.count_nonzero(sequence == 0)
    rank[sequence == 0] = np.arange(np.count_nonzero(sequence == 0))
    n, width = len(sequence), 1
    while True:
        key = rank * (int(rank.max(initial=0)) + 2)
        key[:n - width] += rank[width:] + 1
        order = np.argsort(key, kind="stable")
        new = np.cumsum(np.r_[False, key[order[1:]] != key[order[:-1]]])
        rank = np.empty(n, np.int64)
        rank[order] = new
        width *= 2
        if not n or new[-1] == n - 1:
            return order


def _occurrences(sequence: np.ndarray, phrases: Phrases) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Position, length and number of every phrase found in a shard's word numbers."""
    known = np.r_[False, sequence > 0, False]
    edges = np.flatnonzero(known[1:] != known[:-1])
    begins, ends = edges[::2], edges[1::2]
    long_enough = ends - begins >= phrases.shortest
    begins, sizes = begins[long_enough], (ends - begins)[long_enough] + 1  # with a separator after each run
    empty = np.zeros(0, np.int64)
    if not len(begins):
        return empty, empty, empty
    at = np.arange(sizes.sum()) + np.repeat(begins - np.r_[0, np.cumsum(sizes)[:-1]], sizes)
    runs = np.r_[sequence, 0][at]
    index = FMIndex(runs, len(phrases.numbers))
    found = [(empty, empty, empty)]
    for keys, first in phrases.by_length:
        low, high = index.search(keys)
        counts = high - low
        rows = np.arange(counts.sum()) + np.repeat(low - np.r_[0, np.cumsum(counts)[:-1]], counts)
        found.append((at[index.locate(rows)], np.full(len(rows), keys.shape[1]), np.repeat(first + np.arange(len(keys)), counts)))
    return tuple(np.concatenate(x) for x in zip(*found))


def _searcher(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        phrases = shared.value
        for block in text_blocks(batches):
            numbers, sizes = [], []
            for text in block.texts():
                found = words(text)
                sizes.append(len(found))
                numbers.append(np.fromiter(map(phrases.numbers.get, found, repeat(0)), np.int64, len(found)))
                numbers.append(np.zeros(1, np.int64))
            begins = np.r_[0, np.cumsum(np.array(sizes) + 1)]
            at, length, number = _occurrences(np.concatenate(numbers), phrases)
            depth = np.zeros(begins[-1] + 1, np.int64)
            np.add.at(depth, at, 1)
            np.add.at(depth, at + length, -1)
            hit = np.cumsum(depth) > 0
            doc = np.searchsorted(begins, at, "right") - 1
            items: dict[int, set[str]] = defaultdict(set)
            for d, k in np.unique(np.stack([doc, number]), axis=1).T.tolist():
                items[d].update(phrases.items[k])
            earlier_spans = block.rows.column("hit_spans").to_pylist()
            earlier_items = block.rows.column("hit_items").to_pylist()
            spans = []
            for d, (size, old) in enumerate(zip(sizes, earlier_spans)):
                if d in items or old:
                    own = hit[begins[d]:begins[d] + size].copy()
                    for first, end in zip(old[::2], old[1::2]):
                        own[first:end] = True
                    spans.append(np.flatnonzero(np.diff(np.r_[False, own, False])).tolist())
                else:
                    spans.append([])
            yield with_columns(
                block.rows, n_words=pa.array(sizes, pa.int64()), hit_spans=pa.array(spans, pa.list_(pa.int64())),
                hit_items=pa.array([sorted({*old, *items.get(d, ())}) for d, old in enumerate(earlier_items)], pa.list_(pa.string())))

    return run


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """``docs`` with ``n_words``, ``hit_spans`` and ``hit_items``.

    Words are runs of digits, letters a-z and non-ASCII characters, A-Z in
    lower case. A phrase is ``window`` consecutive words of a benchmark item, or
    all of its words if it has fewer. ``hit_spans`` lists first word and end of
    each run of words inside phrases, one after the other; ``hit_items`` the
    item_ids with a phrase in the text, sorted as strings. Null texts and items
    have no words; items without item_id are named by an empty string. Columns
    of ``docs`` with these three names are replaced.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), "text").where("text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = math.ceil(size / PART_BYTES) or 1
    found = docs.drop("n_words").withColumns({
        "hit_spans": F.array().cast("array<bigint>"), "hit_items": F.array().cast("array<string>")})
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).collect()
        shared = spark.sparkContext.broadcast(Phrases([tuple(r) for r in rows], window))
        found = found.mapInArrow(_searcher(shared), schema_with(found, "n_words bigint, hit_spans array<bigint>, hit_items array<string>"))
    return found


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in text_blocks(batches):
        texts = []
        for text, spans in zip(block.texts(), block.rows.column("hit_spans").to_pylist()):
            if spans:
                in_word = np.frombuffer(text.translate(WORD_BYTES), np.uint8) != 32
                edges = np.flatnonzero(np.diff(np.r_[False, in_word, False]))
                begins, ends = edges[::2], edges[1::2]
                kept, at = [], 0
                for first, end in zip(spans[::2], spans[1::2]):
                    kept.append(text[at:begins[first]])
                    at = int(ends[end - 1])
                text = b"".join([*kept, text[at:]])
            texts.append(text)
        yield with_columns(block.rows, text=pa.array(texts, pa.binary()).cast(pa.string()))


def cut_passages(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """``docs`` without the words that :func:`find_passages` marks; rows and columns stay, null texts become empty."""
    found = find_passages(docs, benchmark, window)
    return found.mapInArrow(_cut, schema_with(found, "text string")).select(*[F.col(f"`{c}`") for c in docs.columns])


def benchmark_decontamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its words, those inside benchmark passages, and which items they come from."""
    docs = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text")
    found = find_passages(docs, spark.read.parquet(table_path(tables_dir, "benchmark")))
    spans = F.col("hit_spans")
    n_hit = F.aggregate(F.transform(spans, lambda x, i: F.when(i % 2 == 0, -x).otherwise(x)), F.lit(0).cast("bigint"), lambda a, x: a + x)
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("hit_items").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join("hit_items", ","), 256).alias("items_sha256"), (F.size(spans) > 0).alias("contaminated"))
