"""Shuffle a corpus into shards by a permutation that anyone can recompute.

Documents are numbered in doc_id order. A keyed Feistel network permutes those
numbers; a result beyond the last document is permuted again until it falls
inside (cycle walking), so the permutation is exact for any count. Dealing the
permuted numbers out in turn gives shard and slot, with no shuffle of texts
and no stored order: ``locate`` finds any document's place from its number.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalogsmith.llm.words import mix, prepare
from catalogsmith.operators.ordering import number_rows

SHARDS = 24
SEED = 2026
_ROUNDS = 6


def permute(numbers: np.ndarray, total: int, seed: int = SEED) -> np.ndarray:
    """The place of each number below ``total`` in a keyed permutation of them all."""
    half = np.uint64(max(1, ((total - 1).bit_length() + 1) // 2))
    low = np.uint64((1 << int(half)) - 1)
    keys = mix(np.arange(1, _ROUNDS + 1, dtype=np.uint64) + mix(np.uint64([seed]))[0])
    out = np.asarray(numbers).astype(np.uint64)
    outside = np.ones(len(out), bool)
    while outside.any():
        left, right = out[outside] >> half, out[outside] & low
        for key in keys:
            left, right = right, left ^ (mix(right + key) & low)
        out[outside] = left << half | right
        outside = out >= total
    return out.astype(np.int64)


def locate(numbers: np.ndarray, total: int, shards: int = SHARDS, seed: int = SEED) -> tuple[np.ndarray, np.ndarray]:
    """(shard, slot) of documents by their number in doc_id order."""
    place = permute(numbers, total, seed)
    return place % shards, place // shards


def shard_documents(docs: DataFrame, shards: int = SHARDS, seed: int = SEED) -> DataFrame:
    """``docs`` with ``row``, ``shard`` and ``slot``; shard sizes differ by one row at most.

    Rows are numbered by doc_id, then by their other columns, nulls first, so
    equal rows and repeated ids each get a place of their own. An empty table
    gives an empty result. Pass slim columns: the rows are shuffled by range.
    """

    def place(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            part["shard"], part["slot"] = locate(part["row"].to_numpy(), total, shards, seed)
            yield part

    clash = {"row", "shard", "slot"} & set(docs.columns)
    if clash:
        raise ValueError(f"columns {sorted(clash)} would be overwritten; rename them first")
    prepare(docs.sparkSession)
    numbered = number_rows(docs, "doc_id", *(c for c in docs.columns if c != "doc_id"), name="row")
    total = numbered.count()
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in numbered.schema)
    return numbered.mapInPandas(place, f"{kinds}, shard int, slot long")


def sharded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Shard and slot of every document, with its size in bytes and a checksum of its text."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    text = F.coalesce("text", F.lit(""))
    slim = docs.select("doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return shard_documents(slim).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
