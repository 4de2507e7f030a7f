"""Token counts under a unigram vocabulary, without building the tokens.

An Aho-Corasick automaton lists the pieces that end at each character, and
dynamic programming carries the best score and its number of pieces. Ties are
decided as tokenizers do: the first path found stays unless another is better,
so the piece that starts earliest wins.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from jobsift.config import table_path
from jobsift.llm.blocks import schema_with, text_blocks, with_columns
from jobsift.llm.piece_encoding import REMEMBERED, SPACE, Vocabulary, model_path

WORDS = re.compile(f"{SPACE}[^{SPACE}]*")
UNKNOWN_PENALTY = 10.0


class Counter(dict):
    """Maps words to their number of pieces, counting each on first use."""

    def __init__(self, scores: dict[str, float]):
        super().__init__()
        self.matcher = ahocorasick.Automaton()
        for piece, score in scores.items():
            self.matcher.add_word(piece, (len(piece), score))
        self.matcher.make_automaton()
        self.unknown = min(scores.values()) - UNKNOWN_PENALTY
        self.characters = {p for p in scores if len(p) == 1}

    def __missing__(self, word: str) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        ending: list[list[tuple[int, float]]] = [[] for _ in word]
        for last, piece in self.matcher.iter(word):
            ending[last].append(piece)
        best, pieces = [0.0], [0]
        for end, (char, options) in enumerate(zip(word, ending), 1):
            score, count = None, 0
            for length, own in sorted(options, reverse=True):
                if score is None or best[end - length] + own > score:
                    score, count = best[end - length] + own, pieces[end - length] + 1
            if char not in self.characters and (score is None or best[end - 1] + self.unknown > score):
                score, count = best[end - 1] + self.unknown, pieces[end - 1] + len(char.encode())
            best.append(score)
            pieces.append(count)
        self[word] = pieces[-1]
        return pieces[-1]


def count_tokens(docs: DataFrame, scores: dict[str, float]) -> DataFrame:
    """``docs`` with ``n_tokens``, the pieces in the best-scored segmentation of ``text`` under ``scores``.

    Words start at spaces and are segmented one by one, the first as if a space
    stood before it. A character that no piece holds counts as its UTF-8 bytes.
    Null and empty texts have no tokens. A column called ``n_tokens`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(scores)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = Counter(shared.value)
        for block in text_blocks(batches):
            counts = [sum(map(counter.__getitem__, WORDS.findall((SPACE if not t.startswith(b" ") else "") + t.decode().replace(" ", SPACE)))) if t else 0
                      for t in block.texts()]
            yield with_columns(block.rows, n_tokens=pa.array(counts, pa.int64()))

    return docs.mapInArrow(run, schema_with(docs, "n_tokens bigint"))


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its number of tokens, with the scored pieces of the 32k vocabulary taken as a unigram model."""
    docs = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text")
    return count_tokens(docs, Vocabulary(model_path()).scores)
