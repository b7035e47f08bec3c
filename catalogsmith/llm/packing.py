"""Cut documents into training sequences of power-of-two length.

A document of n tokens becomes one piece for every 2048 tokens and one for each
binary digit of the rest: 5,000 tokens give 2048, 2048, 512, 256, 128 and 8.
Every piece is a sequence of its own, so no sequence crosses documents and
nothing is padded. Batches are then drawn from one length at a time
(``write_buckets`` lays the sequences out that way).
"""

from __future__ import annotations

import base64
import os
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalogsmith.llm.words import chunks, prepare

RANK_FILE = "byte_bpe_50k.tiktoken"
#: How the vocabulary splits text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Distinct words whose ids a worker remembers: about 40 MB.
REMEMBERED = 150_000

PIECES = "doc_id long, start long, length long, doc_tokens long, ids binary"


@lru_cache(maxsize=1)
def encoder(folder: str) -> Callable[[str], bytes]:
    """A function from text to its token ids as little-endian 32-bit integers.

    Text is cut at spaces between words, where the vocabulary never joins
    tokens, and each word's ids are remembered: most words of a corpus recur.
    """
    import re

    import tiktoken

    with open(os.path.join(folder, RANK_FILE), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    plain = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
    word = lru_cache(REMEMBERED)(lambda w: array("I", plain(" " + w)).tobytes())
    # Runs of white space are one token or two: cut only where a space touches a visible character.
    runs, cut = re.compile(r"\s \s"), re.compile(r"(?<=\S) | (?=\S)")

    def encode(text: str) -> bytes:
        first, *rest = cut.split(text) if runs.search(text) else text.split(" ")
        return array("I", plain(first)).tobytes() + b"".join(map(word, rest))

    return encode


def piece_lengths(tokens: int, longest: int) -> list[int]:
    """``tokens`` as full sequences and the powers of two of the rest, longest first."""
    full, rest = divmod(tokens, longest)
    return [longest] * full + [1 << k for k in range(longest.bit_length(), -1, -1) if rest >> k & 1]


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None, longest: int = 2048,
                   end_id: int = 1) -> DataFrame:
    """One row per sequence: doc_id, start, length, doc_tokens, ids, sequence_id, offset.

    ``ids`` holds the tokens as little-endian unsigned 32-bit integers. Every
    document ends with ``end_id``; a null or empty text is that token alone.
    ``longest`` is a power of two. Rows with equal or null doc_id are packed
    each for itself. Columns of ``docs`` other than doc_id and text are not read.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError(f"longest must be a power of two, not {longest}")
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    end = np.array([end_id], "<u4").tobytes()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(folder)
        for part in chunks(batches, "text"):
            rows: list[tuple] = []
            for doc_id, text in zip(part.column("doc_id").to_pylist(), part.column("text").to_pylist()):
                ids = (encode(text) if text else b"") + end
                tokens, start = len(ids) // 4, 0
                for n in piece_lengths(tokens, longest):
                    rows.append((doc_id, start, n, tokens, ids[4 * start: 4 * (start + n)]))
                    start += n
            kinds = [pa.int64()] * 4 + [pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                                             ["doc_id", "start", "length", "doc_tokens", "ids"])

    prepare(docs.sparkSession)
    pieces = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(pack, PIECES)
    # A piece fills its sequence, so numbering the rows numbers the sequences.
    return pieces.withColumn("sequence_id", F.monotonically_increasing_id()).withColumn("offset", F.lit(0).cast("long"))


def write_buckets(sequences: DataFrame, path: str) -> None:
    """Write sequences as Parquet, one folder per length, ready for equal-length batches."""
    sequences.write.partitionBy("length").parquet(path)


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's sequences with a checksum of their tokens in place of the tokens."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return pack_documents(docs).select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                                       "doc_tokens", "sequence_id", "offset")
