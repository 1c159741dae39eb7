"""Stable shards by jump consistent hashing.

A document's shard follows from a hash of its key and the number of shards alone, with no
table of the ring. Adding one shard moves only the share of documents that the new shard
needs, and moves them only into it.

Within its shard every document has a slot, numbered from 0 without gaps. Numbering works
in buckets, as many per shard as the session has shuffle partitions, so no task sorts a
whole shard; the buckets' sizes then give where each one's numbers begin.

Defined cases: a null text has no bytes; a null key is hashed like any other value;
repeated rows share a shard and have slots of their own; extra columns are not read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from inkdex.llm.components import saved


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each 64-bit key: it jumps ahead until it would leave the shards."""
    state, bucket, ahead = keys.astype(np.uint64), np.zeros(len(keys), np.int64), np.zeros(len(keys), np.int64)
    active = np.arange(len(keys))
    while len(active):
        bucket[active] = ahead[active]
        state[active] = state[active] * np.uint64(2862933555777941757) + np.uint64(1)
        draw = (state[active] >> np.uint64(33)).astype(np.float64) + 1
        ahead[active] = ((bucket[active] + 1) * (float(1 << 31) / draw)).astype(np.int64)
        active = active[ahead[active] < shards]
    return bucket.astype(np.int32)


def with_shards(df: DataFrame, shards: int, key: str = "doc_id") -> DataFrame:
    """Add ``shard`` and ``grown_shard``, the shard when there is one more."""
    rest = [c for c in df.columns if c not in ("shard", "grown_shard", "__hash")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column("__hash").to_numpy().view(np.uint64)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in rest), *(pa.array(jump_hash(keys, n)) for n in (shards, shards + 1))],
                [*rest, "shard", "grown_shard"])

    kept = df.select(*[F.col(f"`{c}`") for c in rest])
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema), "shard int, grown_shard int"])
    return kept.withColumn("__hash", F.xxhash64(F.col(f"`{key}`"))).mapInArrow(run, schema)


def shard_documents(docs: DataFrame, shards: int) -> DataFrame:
    """doc_id, size, text_crc32, law, shard, slot and grown_shard of every document."""
    text = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    buckets = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    narrow = docs.select("doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
                         F.pmod(F.xxhash64("doc_id", F.lit("bucket")), F.lit(buckets)).alias("bucket"))
    placed = saved(with_shards(narrow, shards), "shards")
    before = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    first = (placed.groupBy("shard", "bucket").count()
             .select("shard", "bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first")))
    within = F.row_number().over(Window.partitionBy("shard", "bucket").orderBy("doc_id"))
    return (placed.withColumn("within", within).join(first, ["shard", "bucket"])
            .select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard",
                    (F.col("first") + F.col("within") - 1).alias("slot"), "grown_shard"))
