"""Text columns as flat byte arrays, in blocks of bounded size.

Arrow batches hold many rows, and array work on bytes needs several times the
size of its input. ``text_blocks`` cuts batches into runs of rows whose texts
stay under a limit (a longer text is a block of its own), so memory follows the
block and not the batch.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import wraps
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

BLOCK_BYTES = 1 << 18  # array work takes up to 100 times as much, in each task
#: Bytes of words stay (A-Z in lower case); all others become a space.
WORD_BYTES = bytes(c + 32 if 0x41 <= c <= 0x5A else c if c >= 0x80 or 0x30 <= c <= 0x39 or 0x61 <= c <= 0x7A else 32
                   for c in range(256))
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_PRIME = np.uint64((1 << 31) - 1)
_PRIME_BASE = 0x5DEECE66
_BYTE_CODES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


class Block(NamedTuple):
    rows: pa.RecordBatch
    data: np.ndarray  # the UTF-8 bytes of all texts, one after the other
    starts: np.ndarray  # where each text starts, and the end of the last

    def texts(self) -> Iterator[bytes]:
        raw = self.data.tobytes()
        for start, end in zip(self.starts[:-1].tolist(), self.starts[1:].tolist()):
            yield raw[start:end]


def text_blocks(batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = BLOCK_BYTES) -> Iterator[Block]:
    """Blocks of rows with at most ``limit`` bytes of text; a null text counts as empty."""
    for batch in batches:
        if not batch.num_rows:
            continue
        texts = pc.fill_null(batch.column(batch.schema.get_field_index(column)).cast(pa.large_string()), "")
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
        data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
        first = 0
        while first < len(texts):
            fits = int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1
            last = min(len(texts), max(first + 1, fits))
            yield Block(batch.slice(first, last - first), data[offsets[first]:offsets[last]],
                        offsets[first:last + 1] - offsets[first])
            first = last


def words(text: bytes) -> list[bytes]:
    """Runs of digits, letters a-z and non-ASCII characters, with A-Z in lower case."""
    return text.translate(WORD_BYTES).split()


def with_columns(rows: pa.RecordBatch, **columns: pa.Array) -> pa.RecordBatch:
    """``rows`` with columns appended; a column of the same name is replaced."""
    kept = [(name, rows.column(i)) for i, name in enumerate(rows.schema.names) if name not in columns]
    names, arrays = zip(*kept, *columns.items())
    return pa.RecordBatch.from_arrays(list(arrays), list(names))


def schema_with(df: DataFrame, ddl: str) -> StructType:
    """The schema of ``df`` after :func:`with_columns` has added the columns of ``ddl``."""
    added = StructType.fromDDL(ddl)
    return StructType([f for f in df.schema.fields if f.name not in added.names] + added.fields)


def any_columns(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Lets an operator on (doc_id, text) take further columns of any name: they travel as one struct and come back in place."""
    @wraps(operator)
    def run(docs: DataFrame, *args, **kwargs) -> DataFrame:
        others = [c for c in docs.columns if c not in ("doc_id", "text")]
        if not others:
            return operator(docs, *args, **kwargs)
        out = operator(docs.select("doc_id", "text", F.struct(*others).alias("others")), *args, **kwargs)
        added = [c for c in out.columns if c not in ("doc_id", "text", "others")]
        kept = [F.col(c) if c in ("doc_id", "text") else F.col("others")[c].alias(c) for c in docs.columns if c not in added]
        return out.select(*kept, *added)

    return run


def mix(x: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit values one to one, so that close inputs give unrelated outputs."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _prime_powers(base: int, size: int) -> np.ndarray:
    powers = np.ones(1, np.uint64)
    while len(powers) < size:
        powers = np.r_[powers, powers * np.uint64(pow(base, len(powers), int(_PRIME))) % _PRIME]
    return powers[:size]


class RangeHash:
    """64-bit hashes of any byte ranges of one array, each from prefix sums.

    Sums modulo 2^64 alone are equal for some long patterns of two letters, such
    as a Thue-Morse word of 1,024 letters and the same word with the letters
    exchanged. Sums modulo a prime tell these apart.
    """

    _powers = np.ones(1, np.uint64)
    _inverses = np.ones(1, np.uint64)
    _prime_powers = np.ones(1, np.uint64)
    _prime_inverses = np.ones(1, np.uint64)

    def __init__(self, data: np.ndarray):
        if len(self._powers) <= len(data):
            size = max(len(data) + 1, BLOCK_BYTES + 1)
            for name, base in (("_powers", _BASE), ("_inverses", _INVERSE)):
                steps = np.full(size, base, np.uint64)
                steps[0] = 1
                setattr(RangeHash, name, np.multiply.accumulate(steps))
            RangeHash._prime_powers = _prime_powers(_PRIME_BASE, size)
            RangeHash._prime_inverses = _prime_powers(pow(_PRIME_BASE, -1, int(_PRIME)), size)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        codes = _BYTE_CODES[data]
        np.cumsum(codes * self._powers[:len(data)], out=self.sums[1:])
        self.prime_sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((codes >> np.uint64(34)) * self._prime_powers[:len(data)] % _PRIME, out=self.prime_sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        rest = (self.prime_sums[ends] - self.prime_sums[starts]) % _PRIME * self._prime_inverses[starts] % _PRIME
        return mix((self.sums[ends] - self.sums[starts]) * self._inverses[starts] + mix(rest))

    def rolling(self, width: int) -> np.ndarray:
        """The hash of every range of ``width`` bytes."""
        n = max(0, len(self.sums) - width)
        return mix((self.sums[width:width + n] - self.sums[:n]) * self._inverses[:n])
