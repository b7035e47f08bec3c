"""Words and shingles of a text column as 64-bit hashes, a whole Arrow batch at a time.

A Python loop over the words of a corpus costs more than everything done with
them afterwards. Here the UTF-8 bytes of many texts are one numpy array: word
bounds come from a byte table, and word hashes from one running sum, so the
cost per word is a few array operations.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalogsmith.session import ship_package

#: Bytes that end a word: white space only, or every ASCII character that is neither letter nor digit.
WHITE_SPACE = bytes([0x20, *range(0x09, 0x0E)])
NOT_ALPHANUMERIC = bytes([*range(0x00, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)])

#: Text bytes handled at once; bounds the memory of a task whatever the batch holds.
CHUNK_BYTES = 2 << 20
_BLOCK_BYTES = 1 << 18


#: Rows that Spark hands to Python at once, unless the session sets its own number.
ROWS = 1000
_ROWS_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"


def prepare(spark: SparkSession) -> None:
    """Make the package known to the Python workers and keep batches of texts small.

    Spark's own 10,000 rows are hundreds of MB when the rows are long documents.
    """
    ship_package(spark)
    if spark.conf.get(_ROWS_SETTING) == "10000":
        spark.conf.set(_ROWS_SETTING, str(ROWS))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (the splitmix64 finalizer)."""
    x = np.asarray(x, np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BASE = 0x9E3779B97F4A7C15 | 1
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_VALUE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xD1342543DE82EF95))
_POWERS: dict[int, np.ndarray] = {}


def _powers(base: int, n: int) -> np.ndarray:
    """base ** 0, 1, 2, ... modulo 2 ** 64, at least ``n`` of them."""
    have = _POWERS.get(base)
    if have is None or len(have) < n:
        steps = np.full(max(n, _BLOCK_BYTES + 1), base, np.uint64)
        steps[0] = 1
        have = np.multiply.accumulate(steps)
        if n <= _BLOCK_BYTES + 1:
            _POWERS[base] = have
    return have


@dataclass
class Words:
    """The words of several texts, in order. Text i has words first[i] to first[i + 1]."""

    first: np.ndarray
    hashes: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(hash, text index, first word within the text) of every run of ``size`` words.

        A text with fewer words, but not none, has its whole sequence as one shingle.
        """
        n = self.counts
        runs = np.where(n >= size, n - size + 1, np.minimum(n, 1))
        text = np.repeat(np.arange(len(n)), runs)
        offset = np.arange(len(text)) - np.repeat(np.cumsum(runs) - runs, runs)
        at = self.first[:-1][text] + offset
        out = np.zeros(len(at), np.uint64)
        last = self.first[1:][text]
        for k in range(size):
            inside = at + k < last
            word = self.hashes[np.minimum(at + k, max(len(self.hashes) - 1, 0))] if len(at) else out
            out = np.where(inside, mix(out * np.uint64(3) + word), out)
        return out, text, offset

    def hash_runs(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash of the words from each start to before each end, counted over all texts, from one running sum."""
        n = len(self.hashes)
        total = np.zeros(n + 1, np.uint64)
        np.cumsum(self.hashes * _powers(_BASE, n)[:n], out=total[1:])
        return mix((total[ends] - total[starts]) * _powers(pow(_BASE, -1, 1 << 64), n)[starts])


def word_bounds(texts: pa.Array, breaks: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(bytes of all texts, where each text begins and the last ends, word starts, word ends)."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset: texts.offset + len(texts) + 1]
    raw = np.frombuffer(data or b"", np.uint8)[at[0]: at[-1]]
    at = at - at[0]
    ends_word = np.zeros(256, bool)
    ends_word[list(breaks)] = True
    inside = ~ends_word[raw]
    edge = np.zeros(len(raw) + 1, bool)
    edge[at] = True
    before = np.concatenate(([False], inside[:-1]))
    after = np.concatenate((inside[1:], [False]))
    return (raw, at, np.flatnonzero(inside & (~before | edge[:-1])),
            np.flatnonzero(inside & (~after | edge[1:])) + 1)


def words_of(texts: pa.Array, breaks: bytes, lower: bool = True) -> Words:
    """Hash the words of every text; null has none. ``lower`` folds A-Z only."""
    raw, at, starts, ends = word_bounds(texts, breaks)
    return Words(np.searchsorted(starts, at), hash_words(raw, starts, ends, lower))


def hash_words(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool) -> np.ndarray:
    """Polynomial hash of raw[start:end] for every word, from running sums over blocks of bytes."""
    value = _VALUE[_LOWER] if lower else _VALUE
    out = np.empty(len(starts), np.uint64)
    a = 0
    while a < len(starts):
        b = max(a + 1, int(np.searchsorted(ends, starts[a] + _BLOCK_BYTES, "right")))
        lo, hi = int(starts[a]), int(ends[b - 1])
        total = np.zeros(hi - lo + 1, np.uint64)
        np.cumsum(value[raw[lo:hi]] * _powers(_BASE, hi - lo)[: hi - lo], out=total[1:])
        s, e = starts[a:b] - lo, ends[a:b] - lo
        out[a:b] = (total[e] - total[s]) * _powers(pow(_BASE, -1, 1 << 64), hi - lo)[s]
        a = b
    return mix(out)


def chunks(batches: Iterator[pa.RecordBatch], text: str, size: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in slices of about ``size`` text bytes, at least one row each."""
    for batch in batches:
        if not batch.num_rows:
            continue
        column = batch.column(text).cast(pa.large_string())
        at = np.frombuffer(column.buffers()[1], np.int64)[column.offset: column.offset + len(column) + 1]
        a = 0
        while a < batch.num_rows:
            b = max(a + 1, int(np.searchsorted(at, at[a] + size, "right")) - 1)
            yield batch.slice(a, b - a)
            a = b


class HashFilter:
    """Which 64-bit hashes may occur in a column: never misses one, lets a few others pass.

    Sets two of 16 one-bit slots for each row of the column. It has 2 ** 24 slots at least and
    2 ** 29 at most, so 2 to 64 MB reach every task however many rows there are. What passes
    still needs an exact join. The column is read several times, so it should be stored.
    """

    def __init__(self, df: DataFrame, column: str):
        self.slots = 1 << min(max((16 * df.count() - 1).bit_length(), 24), 29)
        slots = F.explode(F.array(*(x.bitwiseAND(self.slots - 1) for x in (F.col(column), F.shiftright(column, 32)))))
        rows = df.select(slots.alias("slot")).groupBy(F.shiftright("slot", 6).cast("int").alias("at")).agg(
            F.bit_or(F.expr("shiftleft(1L, cast(slot & 63 as int))")).alias("bits")).toArrow()
        self.bits = np.zeros(self.slots >> 6, np.uint64)
        self.bits[rows["at"].to_numpy()] = rows["bits"].to_numpy().view(np.uint64)

    def __call__(self, hashes: np.ndarray) -> np.ndarray:
        """True for every hash that may occur."""
        hashes = hashes.astype(np.uint64)
        found = self._is_set(hashes)
        found[found] = self._is_set(hashes[found] >> np.uint64(32))
        return found

    def _is_set(self, values: np.ndarray) -> np.ndarray:
        slot = values & np.uint64(self.slots - 1)
        return (self.bits[slot >> np.uint64(6)] >> (slot & np.uint64(63)) & np.uint64(1)).astype(bool)
