"""Exact sentence-piece encoding and decoding for merge-type vocabularies.

The library's result is defined by merging neighbours, best score first. Here the
same pieces are found from left to right: take the longest piece that matches,
accept it if it is compatible with the piece before it, else try shorter ones,
and step back when none fits. A bit for each position remembers those from which
no encoding goes on. Two neighbours are compatible if merging their characters
anew gives the same two pieces.

No piece joins a space to what stands before it, or Latin letters to other
characters. Texts are encoded in chunks cut at these places, and each worker
remembers the chunks it has seen.
"""

from __future__ import annotations

import heapq
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsift.config import table_path
from jobsift.llm.blocks import schema_with, text_blocks, with_columns

SPACE = "▁"
CHUNKS = re.compile(f"\n|{SPACE}*(?:[A-Za-zÀ-ɏ]+|[^A-Za-zÀ-ɏ{SPACE}\n]+)|{SPACE}+")
REMEMBERED = 500_000


def model_path(folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


class Vocabulary:
    """The pieces of a model file: scores and ids of ordinary pieces, byte pieces, and what each id decodes to."""

    def __init__(self, path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.ids: dict[str, int] = {}
        self.scores: dict[str, float] = {}
        self.decoded: list[bytes] = []
        self.byte_ids = [0] * 256
        self.end_id = model.eos_id()
        for i in range(model.get_piece_size()):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                self.byte_ids[int(piece[1:-1], 16)] = i
                self.decoded.append(bytes([int(piece[1:-1], 16)]))
            elif model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
                self.decoded.append(" ⁇ ".encode() if model.is_unknown(i) else b"")
            else:
                self.ids[piece] = i
                self.scores[piece] = model.get_score(i)
                self.decoded.append(piece.replace(SPACE, " ").encode())
        if torn := [p for p in self.ids if CHUNKS.findall(p) != [p]]:
            raise ValueError(f"chunks would cut these pieces: {torn[:5]}")


class Encoder(dict):
    """Maps chunks to their ids, encoding each on first use."""

    def __init__(self, vocabulary: Vocabulary):
        super().__init__()
        self.vocabulary = vocabulary
        self.matcher = ahocorasick.Automaton()
        for piece in vocabulary.ids:
            self.matcher.add_word(piece, len(piece))
        self.matcher.make_automaton()
        self.compatible = lru_cache(1_000_000)(lambda a, b: self.merge(a + b) == [a, b])
        self.whole = lru_cache(100_000)(lambda piece: self.merge(piece) == [piece])

    def __missing__(self, chunk: str) -> tuple[int, ...]:
        if len(self) >= REMEMBERED:
            self.clear()
        ids: list[int] = []
        for piece in self.merge(chunk) if SPACE * 2 in chunk else self.pieces(chunk):
            known = self.vocabulary.ids.get(piece)
            ids += [self.vocabulary.byte_ids[b] for b in piece.encode()] if known is None else [known]
        self[chunk] = found = tuple(ids)
        return found

    def merge(self, text: str) -> list[str]:
        """Joins neighbours into pieces, best score first and leftmost among equals. Runs of spaces, whose pieces tie, need this."""
        scores, parts = self.vocabulary.scores, list(text)
        left, right = list(range(-1, len(parts) - 1)), list(range(1, len(parts) + 1))
        queue: list[tuple[float, int, int, str]] = []

        def offer(a: int, b: int) -> None:
            if a >= 0 and b < len(parts) and (joined := parts[a] + parts[b]) in scores:
                heapq.heappush(queue, (-scores[joined], a, b, joined))

        for i in range(len(parts) - 1):
            offer(i, i + 1)
        while queue:
            _, a, b, joined = heapq.heappop(queue)
            if parts[a] and parts[b] and right[a] == b and parts[a] + parts[b] == joined:
                parts[a], parts[b] = joined, ""
                right[a] = right[b]
                if right[a] < len(parts):
                    left[right[a]] = a
                offer(left[a], a)
                offer(a, right[a])
        return [p for p in parts if p]

    def pieces(self, text: str) -> list[str]:
        """The pieces of ``text`` by longest matches and backtracking; a character that is no piece stands alone."""
        lengths: list[list[int]] = [[] for _ in text]  # of the pieces that start at each position, ascending
        for last, length in self.matcher.iter(text):
            lengths[last - length + 1].append(length)
        open_ends = bytearray(b"\x01") * (len(text) + 1)  # 0: no encoding goes on from here
        found: list[str] = []
        at, limit = 0, len(text)
        while at < len(text):
            before = found[-1] if found else None
            for length in reversed(lengths[at] or [1]):
                piece = text[at:at + length]
                if length <= limit and open_ends[at + length] and self.whole(piece) and (before is None or self.compatible(before, piece)):
                    found.append(piece)
                    at, limit = at + length, len(text)
                    break
            else:
                open_ends[at] = 0
                limit = len(found.pop()) - 1
                at -= limit + 1
        return found


def _encoder(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(shared.value)
        end = (shared.value.end_id,)
        for block in text_blocks(batches):
            ids, ends = [], [0]
            for text in block.texts():
                chunks = CHUNKS.findall(SPACE + text.decode().replace(" ", SPACE)) if text else ()
                ids.append(np.fromiter(chain(chain.from_iterable(map(encoder.__getitem__, chunks)), end), np.int32))
                ends.append(ends[-1] + len(ids[-1]))
            yield with_columns(block.rows, token_ids=pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(ids))))

    return run


def encode_texts(docs: DataFrame, path: str) -> DataFrame:
    """``docs`` with ``token_ids``: the ids of ``text`` under the model file at ``path``, and its end id.

    Null and empty texts have the end id only. A column already called
    ``token_ids`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(Vocabulary(path))
    return docs.mapInArrow(_encoder(shared), schema_with(docs, "token_ids array<int>"))


def decode_ids(encoded: DataFrame, path: str) -> DataFrame:
    """``encoded`` with ``decoded``: the text of ``token_ids``. Null lists decode to an empty text."""
    shared = encoded.sparkSession.sparkContext.broadcast(Vocabulary(path).decoded)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoded = shared.value
        for batch in batches:
            column = batch.column(batch.schema.get_field_index("token_ids"))
            texts = []
            for ids in column:
                text = b"".join(map(decoded.__getitem__, ids.values.to_numpy(zero_copy_only=False).tolist())) if ids.is_valid else b""
                texts.append(text.removeprefix(b" ").decode("utf-8", "replace"))
            yield with_columns(batch, decoded=pa.array(texts, pa.string()))

    return encoded.mapInArrow(run, schema_with(encoded, "decoded string"))


def piece_encoding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its number of tokens, and digests of the ids and of the text they decode to."""
    docs = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text")
    encoded = encode_texts(docs, model_path()).select(
        "doc_id", "token_ids", F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"))
    return decode_ids(encoded, model_path()).select("doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))
