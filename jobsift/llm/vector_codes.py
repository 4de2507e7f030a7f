"""Compresses vectors to short codes by product quantization, in exact integer arithmetic.

A vector is cut into equal parts, and each part is replaced by the number of the
nearest entry of that part's codebook. To find it, the distinct parts of a block
are sorted, which makes them the leaves of a trie over their components. Leaves are
taken in depth-first order, a bounded run at a time. The distances to all entries
are added up from the root, and leaves with a common prefix share those of the prefix.

Tasks only return sums for each entry, so training moves no vectors between them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsift.config import shared_dir, table_path
from jobsift.llm.blocks import schema_with, with_columns

SCALE = 256
LIMIT = 1 << 17  # components beyond this could overflow a squared distance
BLOCK = 1 << 22  # components held at a time
LEAVES = 4096  # leaves taken at a time


def nearest(leaves: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest of ``entries`` to each row of the sorted ``leaves``, and its squared distance; ties go to the first."""
    index, distance = np.zeros(len(leaves), np.int64), np.zeros(len(leaves), np.int64)
    for low in range(0, len(leaves), LEAVES):
        run = leaves[low:low + LEAVES]
        shared = np.zeros((1, len(entries)), np.int64)  # distances of each prefix so far
        prefix, fresh = np.zeros(len(run), np.int64), np.r_[True, np.zeros(len(run) - 1, bool)]
        for component, entry in zip(run.T, entries.T):
            fresh[1:] |= component[1:] != component[:-1]
            shared = shared[prefix[fresh]] + (component[fresh][:, None] - entry) ** 2
            prefix = np.cumsum(fresh) - 1
        best = shared.argmin(axis=1)
        index[low:low + LEAVES] = best[prefix]
        distance[low:low + LEAVES] = shared[np.arange(len(best)), best][prefix]
    return index, distance


class Codebooks:
    """Entries of every part as integers: an array of (part, entry, component)."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries

    def assign(self, vectors: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """For each part: its distinct values, the entry and distance of each, and which of them every vector has."""
        n_parts, _, width = self.entries.shape
        for part, entries in zip(vectors.reshape(len(vectors), n_parts, width).transpose(1, 0, 2), self.entries):
            order = np.lexsort(part.T[::-1])
            sorted_parts = part[order]
            fresh = np.r_[True, (sorted_parts[1:] != sorted_parts[:-1]).any(axis=1)]
            leaf = np.empty(len(part), np.int64)
            leaf[order] = np.cumsum(fresh) - 1
            yield sorted_parts[fresh], *nearest(sorted_parts[fresh], entries), leaf

    def decode(self, code: str) -> np.ndarray:
        """The vector that a code stands for, in the scale of the input."""
        return np.concatenate([e[i] for e, i in zip(self.entries, bytes.fromhex(code))]) / SCALE

    def digest(self) -> str:
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()


def _blocks(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rows with their vectors as scaled integers."""
    for batch in batches:
        first = 0
        while first < batch.num_rows:
            width = max(1, len(batch.column(column)[first]))
            rows = batch.slice(first, max(1, BLOCK // width))
            values = rows.column(column).flatten().to_numpy(zero_copy_only=False)
            yield rows, np.floor(values.astype(np.float64) * SCALE).astype(np.int64).reshape(rows.num_rows, -1)
            first += rows.num_rows


def usable(vector: Column, dimensions: int | None = None, n_parts: int = 16) -> Column:
    """Whether a vector can be coded: no null, infinite, undefined or huge component, and a length that fits."""
    fits = (F.size(vector) == dimensions) if dimensions else (F.size(vector) > 0) & (F.size(vector) % n_parts == 0)
    return vector.isNotNull() & fits & F.forall(vector, lambda x: F.coalesce(F.abs(x) <= LIMIT, F.lit(False)))


def train(vectors: DataFrame, column: str = "embedding", key: str = "vec_id", n_parts: int = 16, n_entries: int = 64, rounds: int = 2) -> Codebooks | None:
    """Codebooks of ``vectors``, or None if no vector can be coded.

    They start from the vectors with the smallest keys and are then moved to the
    rounded-down mean of the parts nearest to each entry, ``rounds`` times over all
    vectors. An entry that no part is nearest to stays as it is. The length of the
    vector with the smallest key counts; vectors of another length are left out.
    """
    if not 0 < n_entries <= 256:
        raise ValueError("a code has one byte for each part, so there can be 1 to 256 entries")
    def smallest(dimensions: int | None = None) -> list:
        return vectors.where(usable(F.col(column), dimensions, n_parts)).select(key, column).orderBy(key, column).limit(n_entries).collect()

    start = smallest()
    if not start:
        return None
    dimensions = len(start[0][column])
    if any(len(r[column]) != dimensions for r in start):
        start = smallest(dimensions)
    scaled = np.floor(np.array([r[column] for r in start], np.float64) * SCALE).astype(np.int64)
    books = Codebooks(scaled.reshape(len(start), n_parts, -1).transpose(1, 0, 2).copy())
    used = vectors.where(usable(F.col(column), dimensions)).select(column)
    for _ in range(rounds):
        books = _moved(used, column, books)
    return books


def _moved(vectors: DataFrame, column: str, books: Codebooks) -> Codebooks:
    n_parts, n_entries, width = books.entries.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((n_parts, n_entries, width + 1), np.int64)  # sums of the components, and how many
        for _, block in _blocks(batches, column):
            for part, (leaves, index, _, leaf) in enumerate(books.assign(block)):
                weight = np.bincount(leaf)
                np.add.at(total[part], index, np.c_[leaves * weight[:, None], weight])
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total.ravel()[at])], ["at", "total"])

    total = np.zeros(n_parts * n_entries * (width + 1), np.int64)
    for at, value in vectors.mapInArrow(run, "at bigint, total bigint").groupBy("at").agg(F.sum("total")).collect():
        total[at] = value
    total = total.reshape(n_parts, n_entries, width + 1)
    count = total[..., -1:]
    return Codebooks(np.where(count > 0, total[..., :-1] // np.maximum(count, 1), books.entries))


def encode(vectors: DataFrame, books: Codebooks, column: str = "embedding") -> DataFrame:
    """Rows whose vector can be coded, with ``code`` (two hex digits a part) and ``error``, the squared distance to what it stands for."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, block in _blocks(batches, column):
            codes, error = np.zeros((len(block), len(books.entries)), np.uint8), np.zeros(len(block), np.int64)
            for part, (_, index, distance, leaf) in enumerate(books.assign(block)):
                codes[:, part] = index[leaf]
                error += distance[leaf]
            digits, n = codes.tobytes().hex(), 2 * len(books.entries)
            yield with_columns(rows, code=pa.array([digits[i:i + n] for i in range(0, len(digits), n)], pa.string()), error=pa.array(error))

    used = vectors.where(usable(F.col(column), books.entries.shape[0] * books.entries.shape[2]))
    return used.mapInArrow(run, schema_with(used, "code string, error bigint"))


def vector_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per usable vector: its code, its error, the error of all vectors with its label, and a digest of the codebooks.

    Vectors that are null or hold a null, infinite, undefined or huge component are
    left out. Vectors without label count as one label.
    """
    vectors = spark.read.parquet(table_path(tables_dir, "embeddings")).select("vec_id", "embedding", "label")
    books = train(vectors)
    if books is None:
        return spark.createDataFrame([], "vec_id bigint, code string, error bigint, label_error bigint, codebooks_sha256 string")
    shared_dir(spark)
    coded = encode(vectors, books).select("vec_id", "label", "code", "error").checkpoint()
    totals = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return coded.join(totals, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", "code", "error", "label_error", F.lit(books.digest()).alias("codebooks_sha256"))
