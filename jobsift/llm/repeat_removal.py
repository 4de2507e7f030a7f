"""Removes long passages that occur more than once anywhere in a corpus.

Every window of ``length`` bytes picks an anchor: the stretch of ANCHOR bytes
inside it with the smallest hash. Equal windows pick equal anchors, so repeats
are found by anchors alone, whatever documents they are in. An anchor whose
whole surroundings recur is settled by a hash. For the others, the surroundings
of equal anchors are lined up and sorted a column at a time from the right, as in
building a Burrows-Wheeler transform, of which nothing is stored. Within a run of equal bytes,
neighbours stay neighbours and their match grows by one; only at run ends is a
match length worked out anew. Passages whose match reaches ``length`` are marked.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsift.config import shared_dir, table_path
from jobsift.llm.blocks import RangeHash, any_columns, mix, schema_with, text_blocks, with_columns

ANCHOR = 200
ROWS = 8192  # surroundings indexed together, unless one anchor has more
OUTSIDE = 255  # stands for bytes beyond the text; never part of UTF-8


def _row_keys(rows: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    return tuple(rows.column(c).to_numpy(zero_copy_only=False).astype(np.int64) for c in ("doc", "row_key"))


def _anchors(length: int):
    """Rows (key, around, doc, row_key, pos): the anchors of each text, with hashes of anchor and surroundings."""
    reach = length - ANCHOR

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            if len(block.data) < length:
                continue
            ranges = RangeHash(block.data)
            hashes = ranges.rolling(ANCHOR)
            # Low half: the position, so that the first of equal hashes wins.
            order = (hashes >> np.uint64(32) << np.uint64(32)) | np.arange(len(hashes), dtype=np.uint64)
            padded = np.r_[order, np.full(-len(order) % (reach + 1), np.uint64(2**64 - 1))].reshape(-1, reach + 1)
            before = np.minimum.accumulate(padded, axis=1).reshape(-1)
            after = np.minimum.accumulate(padded[:, ::-1], axis=1)[:, ::-1].reshape(-1)
            smallest = np.minimum(after[:len(order) - reach], before[reach:len(order)])
            text = np.repeat(np.arange(len(block.starts) - 1), np.diff(block.starts))
            inside = text[:len(smallest)] == text[length - 1:]
            at = np.unique((smallest[inside] & np.uint64(2**32 - 1)).astype(np.int64))
            start, end = block.starts[text[at]], block.starts[text[at] + 1]
            low, high = np.maximum(start, at - reach), np.minimum(end, at + length)
            around = mix(ranges(low, high) + mix(((at - low) << 32 | (high - at)).astype(np.uint64)))
            doc, row_key = _row_keys(block.rows)
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (hashes[at].view(np.int64), around.view(np.int64), doc[text[at]], row_key[text[at]], at - start)],
                                             ["key", "around", "doc", "row_key", "pos"])

    return run


def _surroundings(length: int):
    """Cuts the bytes around each contested anchor, padded where the text ends."""
    reach = length - ANCHOR

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            doc, row_key = _row_keys(block.rows)
            keys, docs, rows, places, cuts = [], [], [], [], []
            for i, anchors in enumerate(block.rows.column("anchors").to_pylist()):
                text = np.r_[np.full(reach, OUTSIDE, np.uint8), block.data[block.starts[i]:block.starts[i + 1]], np.full(length, OUTSIDE, np.uint8)]
                for a in anchors:
                    keys.append(a["key"])
                    docs.append(doc[i])
                    rows.append(row_key[i])
                    places.append(a["pos"])
                    cuts.append(text[a["pos"]:a["pos"] + reach + length].tobytes())
            yield pa.RecordBatch.from_arrays([*(pa.array(x, pa.int64()) for x in (keys, docs, rows, places)), pa.array(cuts, pa.binary())],
                                             ["key", "doc", "row_key", "pos", "bytes"])

    return run


def repeated_starts(aligned: np.ndarray, length: int) -> np.ndarray:
    """For rows of aligned bytes: True at (row, column) if another row has the same ``length`` bytes from that column on."""
    n, width = aligned.shape
    columns = np.ascontiguousarray(aligned.T)
    order, match = np.arange(n), np.zeros(n, np.int32)  # match: bytes shared with the row before in order
    found = np.zeros((n, max(0, width - length + 1)), bool)
    for at in range(width - 1, -1, -1):
        column = columns[at][order]
        moved = np.argsort(column, kind="stable")
        sorted_column = column[moved]
        grown = match[moved] + 1  # right within runs, where the row before is the same as it was
        end = np.flatnonzero((np.diff(moved) != 1) | (np.diff(sorted_column) != 0)) + 1
        same = end[sorted_column[end] == sorted_column[end - 1]]
        if len(same):  # the shortest match between the two rows that are neighbours now
            bounds = np.stack([moved[same - 1] + 1, moved[same] + 1], axis=1).reshape(-1)
            grown[same] = np.minimum.reduceat(np.r_[match, 0], bounds)[::2] + 1
        grown[end[sorted_column[end] != sorted_column[end - 1]]] = 0
        grown[0] = 0
        grown[sorted_column == OUTSIDE] = 0
        order, match = order[moved], grown
        if at < found.shape[1]:
            long = match >= length
            found[order, at] = long | np.r_[long[1:], False]
    return found


def _compare(length: int):
    """Streams surroundings sorted by anchor and returns the repeated byte ranges of their texts."""
    reach = length - ANCHOR

    def spans(batch: pa.RecordBatch) -> pa.RecordBatch:
        data = np.frombuffer(b"".join(batch.column("bytes").to_pylist()), np.uint8).reshape(batch.num_rows, reach + length)
        marked = repeated_starts(data, length)
        edges = np.diff(np.pad(marked, ((0, 0), (1, 1))).astype(np.int8), axis=1)
        row, first = np.nonzero(edges == 1)
        last = np.nonzero(edges == -1)[1]
        doc, row_key = _row_keys(batch)
        origin = batch.column("pos").to_numpy()[row] - reach
        return pa.RecordBatch.from_arrays([pa.array(x) for x in (doc[row], row_key[row], origin + first, origin + last - 1 + length)], ["doc", "row_key", "low", "high"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(b.num_rows for b in held) < ROWS:
                continue
            rows = pa.Table.from_batches(held).combine_chunks().to_batches()[0]
            keys = rows.column("key").to_numpy()
            cut = int(np.searchsorted(keys, keys[-1]))  # the last anchor may have more to come
            if cut:
                yield spans(rows.slice(0, cut))
            held = [rows.slice(cut)]
        if held and (table := pa.Table.from_batches(held).combine_chunks()).num_rows:
            yield spans(table.to_batches()[0])

    return run


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in text_blocks(batches):
        kept, sizes, removed, runs = [], np.diff(block.starts), [], []
        for text, spans in zip(block.texts(), block.rows.column("spans").to_pylist()):
            gone = np.zeros(len(text) + 1, np.int32)
            for s in spans or ():
                gone[s["low"]] += 1
                gone[min(s["high"], len(text))] -= 1
            gone = np.cumsum(gone[:-1]) > 0
            kept.append(np.frombuffer(text, np.uint8)[~gone].tobytes() if spans else text)
            removed.append(int(gone.sum()))
            runs.append(int(np.count_nonzero(np.diff(gone.astype(np.int8), prepend=0) == 1)))
        rows = block.rows.select([c for c in block.rows.schema.names if c not in ("doc", "row_key", "spans")])
        yield with_columns(rows, n_bytes=pa.array(sizes, pa.int64()), n_removed=pa.array(removed, pa.int64()),
                           n_spans=pa.array(runs, pa.int64()), kept=pa.array(kept, pa.binary()))


@any_columns
def remove_repeats(docs: DataFrame, length: int = 400) -> DataFrame:
    """``docs`` with ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept``.

    Removes each byte of ``text`` (as UTF-8) covered by a string of ``length``
    bytes that starts anywhere else too, the same text included. ``kept`` has
    the remaining bytes, which may end inside a character; ``n_spans`` counts
    the runs removed. Null texts are empty. Repeated rows count as repeats.
    Columns already called by the four names are replaced.
    """
    if length <= ANCHOR:
        raise ValueError(f"length must be over {ANCHOR}")
    shared_dir(docs.sparkSession)
    reach = length - ANCHOR
    texts = docs.withColumns({"doc": F.coalesce(F.col("doc_id").cast("bigint"), F.lit(-1 << 63)), "row_key": F.xxhash64(F.coalesce("text", F.lit("")))})
    anchors = texts.select("doc", "row_key", "text").mapInArrow(_anchors(length), "key bigint, around bigint, doc bigint, row_key bigint, pos bigint")
    counted = anchors.selectExpr("*", "count(*) over (partition by key) as n_key", "count(*) over (partition by key, around) as n_around",
                                 "row_number() over (partition by key, around order by doc, row_key, pos) as nth")
    repeated = counted.where("n_key > 1").checkpoint()
    contested = (repeated.where("nth = 1 and n_key > n_around").groupBy("doc", "row_key")
                 .agg(F.collect_list(F.struct("key", "pos")).alias("anchors")))
    around = (texts.select("doc", "row_key", "text").join(contested, ["doc", "row_key"])
              .mapInArrow(_surroundings(length), "key bigint, doc bigint, row_key bigint, pos bigint, bytes binary"))
    partial = (around.repartition("key").sortWithinPartitions("key")
               .mapInArrow(_compare(length), "doc bigint, row_key bigint, low bigint, high bigint"))
    settled = repeated.where("n_around > 1").select("doc", "row_key", F.greatest(F.col("pos") - reach, F.lit(0)).alias("low"), (F.col("pos") + length).alias("high"))
    spans = settled.unionByName(partial).groupBy("doc", "row_key").agg(F.collect_list(F.struct("low", "high")).alias("spans"))
    plain = texts.drop("n_bytes", "n_removed", "n_spans", "kept")
    joined = plain.join(spans, ["doc", "row_key"], "left")
    return joined.mapInArrow(_cut, schema_with(docs.drop("n_bytes", "n_removed", "n_spans", "kept"), "n_bytes bigint, n_removed bigint, n_spans bigint, kept binary"))


def repeat_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its bytes, those inside passages of 400 bytes that recur in the corpus, and a digest of the rest."""
    docs = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text")
    return remove_repeats(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
