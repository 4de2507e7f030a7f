"""Drops lines that recur across documents, keeping them in one document only.

Lines become hashes that are range-partitioned and sorted by hash, document and
position. Each partition is then read as a stream that needs no more state than
the line it is in. Decisions travel back as one compressed bitmap per document;
texts are moved once, to meet their bitmap.

The partition bounds lie on (hash, document), so a line that a third of all
documents share is spread over many tasks. Only the first and last line of each
partition can continue elsewhere; their counts (two rows a partition) are put
together on the driver.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsift.config import shared_dir, table_path
from jobsift.llm.blocks import any_columns, schema_with, text_blocks, with_columns

SPACES = " \t\n\x0b\f\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _row_key() -> Column:
    """Tells apart rows that repeat a doc_id with another text."""
    return F.xxhash64(F.coalesce(F.col("text"), F.lit("")))


def line_hashes(docs: DataFrame, min_chars: int) -> DataFrame:
    """(h1, h2, doc_id, row_key, pos) of each line whose key has ``min_chars`` or more code points."""
    lines = docs.where(F.col("doc_id").isNotNull() & F.col("text").isNotNull()).select(
        F.col("doc_id").cast("bigint").alias("doc_id"), _row_key().alias("row_key"),
        F.posexplode(F.split("text", "\n", -1)).alias("pos", "line"))
    key = F.translate(F.btrim("line", F.lit(SPACES)), UPPER, LOWER)
    return (lines.select("doc_id", "row_key", "pos", key.alias("key"))
            .where(F.char_length("key") >= min_chars)
            .select(F.xxhash64("key").alias("h1"), F.hash("key").alias("h2"), "doc_id", "row_key", "pos"))


def _columns(batch: pa.RecordBatch) -> np.ndarray:
    return np.stack([batch.column(i).to_numpy(zero_copy_only=False).astype(np.int64) for i in range(5)])


def _changes(rows: np.ndarray) -> np.ndarray:
    """True where a column of ``rows`` differs from the one before it."""
    return np.r_[True, (rows[:, 1:] != rows[:, :-1]).any(axis=0)] if rows.shape[1] else np.zeros(0, bool)


def _edge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For the first and the last line of a partition: in how many documents, and the largest of them."""
    edges: list[list[int]] = []
    last_doc = None
    for batch in batches:
        rows = _columns(batch)
        if not rows.shape[1]:
            continue
        new_line = _changes(rows[:2])
        new_doc = _changes(rows[:3])
        begins = np.flatnonzero(new_line)
        docs = np.add.reduceat(new_doc.astype(np.int64), begins)
        for k in sorted({0, len(begins) - 1}):
            h1, h2, doc = rows[:3, begins[k]].tolist()
            n = int(docs[k])
            if edges and edges[-1][:2] == [h1, h2]:
                edges[-1][2] += n - (k == 0 and last_doc == doc)
            else:
                edges[1:] = [[h1, h2, n, doc]]
        last_doc = int(rows[2, -1])
    if edges:
        yield pa.RecordBatch.from_arrays([pa.array(list(x), pa.int64()) for x in zip(*edges)], ["h1", "h2", "n", "doc_id"])


def _dropper(shared: dict[tuple[int, int], tuple[int, int]], min_docs: int):
    """Streams sorted lines and returns those to drop. ``shared``: documents and largest doc_id of lines at partition edges."""
    def drops(rows: np.ndarray) -> pa.RecordBatch:
        begins = np.flatnonzero(_changes(rows[:2]))
        sizes = np.diff(np.r_[begins, rows.shape[1]])
        n_docs = np.add.reduceat(_changes(rows[:3]).astype(np.int64), begins)
        keeper = rows[2, begins].copy()  # documents come in descending order
        for k in sorted({0, len(begins) - 1}):
            n_docs[k], keeper[k] = shared.get(tuple(rows[:2, begins[k]].tolist()), (n_docs[k], keeper[k]))
        gone = (np.repeat(n_docs, sizes) >= min_docs) & (np.repeat(keeper, sizes) != rows[2])
        return pa.RecordBatch.from_arrays([pa.array(x) for x in rows[2:, gone]], ["doc_id", "row_key", "pos"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []  # a line that may go on in the next batch
        for batch in batches:
            rows = _columns(batch)
            if not rows.shape[1]:
                continue
            if held and (held[0][:2, 0] == rows[:2, -1]).all() and tuple(rows[:2, 0].tolist()) not in shared:
                held.append(rows)
                continue
            rows = np.concatenate([*held, rows], axis=1)
            line = tuple(rows[:2, -1].tolist())
            cut = rows.shape[1] if line in shared else int(np.flatnonzero(_changes(rows[:2]))[-1])
            held = [rows[:, cut:]] if cut < rows.shape[1] else []
            if cut:
                yield drops(rows[:, :cut])
        if held:
            yield drops(np.concatenate(held, axis=1))

    return run


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        maps = []
        for dropped in batch.column(2).to_pylist():
            keep = np.ones(max(dropped) // 8 * 8 + 8, bool)  # whole bytes
            keep[dropped] = False
            maps.append(zlib.compress(np.packbits(keep).tobytes(), 1))
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(maps, pa.binary())],
                                         ["doc_id", "row_key", "keep"])


def keep_bitmaps(docs: DataFrame, min_chars: int = 40, min_docs: int = 5) -> DataFrame:
    """(doc_id, row_key, keep): for each document that loses lines, a compressed bitmap with a 1 for each line kept.

    A line's key is the line without outer white space, A-Z in lower case. Keys
    of ``min_chars`` or more code points found in ``min_docs`` or more documents
    stay only in the document with the largest doc_id. ``keep`` ends at the last
    line dropped; later lines stay. Rows without doc_id or text lose nothing;
    rows that repeat a doc_id count as one document.
    """
    shared_dir(docs.sparkSession)
    lines = (line_hashes(docs, min_chars).repartitionByRange("h1", "h2", "doc_id")
             .sortWithinPartitions("h1", "h2", F.desc("doc_id"), "row_key", "pos").checkpoint())
    edges = lines.mapInArrow(_edge_counts, "h1 bigint, h2 bigint, n bigint, doc_id bigint").collect()
    counts: Counter = Counter()
    largest: dict[tuple[int, int], int] = {}
    for h1, h2, n, doc_id in edges:
        counts[h1, h2] += n
        largest[h1, h2] = max(doc_id, largest.get((h1, h2), doc_id))
    shared = {key: (n, largest[key]) for key, n in counts.items()}
    dropped = lines.mapInArrow(_dropper(shared, min_docs), "doc_id bigint, row_key bigint, pos bigint")
    return (dropped.groupBy("doc_id", "row_key").agg(F.collect_list("pos").alias("pos"))
            .mapInArrow(_pack, "doc_id bigint, row_key bigint, keep binary"))


def _apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in text_blocks(batches):
        keeps = block.rows.column(block.rows.schema.get_field_index("_keep")).to_pylist()
        texts, totals, dropped = [], [], []
        for text, keep in zip(block.texts(), keeps):
            totals.append(text.count(b"\n") + 1)
            dropped.append(0)
            if keep is not None:
                lines = text.split(b"\n")
                bits = np.unpackbits(np.frombuffer(zlib.decompress(keep), np.uint8))[:len(lines)].tolist()
                kept = [line for line, bit in zip(lines, bits) if bit] + lines[len(bits):]
                dropped[-1] = len(lines) - len(kept)
                text = b"\n".join(kept)
            texts.append(text)
        rows = block.rows.select([n for n in block.rows.schema.names if n != "_keep"])
        yield with_columns(rows, text=pa.array(texts, pa.binary()).cast(pa.string()),
                           n_lines=pa.array(totals, pa.int64()), n_dropped=pa.array(dropped, pa.int64()))


@any_columns
def drop_repeated_lines(docs: DataFrame, min_chars: int = 40, min_docs: int = 5) -> DataFrame:
    """``docs`` with the lines named by :func:`keep_bitmaps` cut from ``text``, and ``n_lines`` and ``n_dropped``.

    ``n_lines`` counts the lines before dropping. Null and empty texts are one
    empty line and come out empty. All other columns stay, except that columns
    already called ``n_lines`` or ``n_dropped`` are replaced.
    """
    bitmaps = keep_bitmaps(docs, min_chars, min_docs).select(
        F.col("doc_id").alias("_doc"), F.col("row_key").alias("_row"), F.col("keep").alias("_keep"))
    plain = docs.drop("n_lines", "n_dropped")
    joined = (plain.join(bitmaps.hint("shuffle_hash"), (plain["doc_id"] == F.col("_doc")) & (_row_key() == F.col("_row")), "left")
              .drop("_doc", "_row"))
    return joined.mapInArrow(_apply, schema_with(plain, "text string, n_lines bigint, n_dropped bigint"))


def line_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its lines, those dropped because other documents hold them too, and a digest of what is left."""
    docs = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text")
    return drop_repeated_lines(docs).select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
