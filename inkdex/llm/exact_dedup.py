"""Exact duplicates among documents, safe when one text makes up much of the data.

Equal texts are combined in three steps, and each compares whole texts, with the SHA-256
digest only dealing them out:

1. every task combines the equal texts that it reads;
2. what is left is merged by digest and a salt, so a frequent digest is spread over tasks;
3. the winners of the salts are combined into one row per text.

The document with the largest doc_id stays. Each document then finds its group by digest
alone, in a join of narrow rows that adaptive execution can split.

Defined cases: a null text counts as empty; texts that differ in any byte differ; rows
with the same doc_id and text are one document that is listed as often as it occurs; a row
without doc_id stays only if no equal text has one; extra columns are ignored by ``duplicate_groups`` and kept by ``distinct_documents``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SALTS = 16


def _digested(docs: DataFrame, salts: int, *more: Column) -> DataFrame:
    text = F.coalesce("text", F.lit(""))
    return docs.select("doc_id", text.alias("content"), F.sha2(text, 256).alias("digest"),
                       F.pmod(F.xxhash64("doc_id"), F.lit(salts)).alias("salt"), *more)


def duplicate_groups(docs: DataFrame, salts: int = SALTS) -> DataFrame:
    """doc_id, keep_id, group_size, kept and text_sha256 for every document."""
    rows = _digested(docs, salts)
    merged = rows.groupBy("digest", "salt", "content").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("n"))
    groups = (merged.groupBy("digest", "content").agg(F.max("keep_id").alias("keep_id"), F.sum("n").alias("group_size"))
              .select("digest", "keep_id", "group_size"))
    return rows.select("doc_id", "digest").join(groups, "digest").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.col("digest").alias("text_sha256"))


def distinct_documents(docs: DataFrame, salts: int = SALTS) -> DataFrame:
    """The documents that stay, with all their columns."""
    rows = _digested(docs, salts, F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"],
                                           F.col("text").isNull().alias("__null")).alias("row"))
    keep = [F.max("doc_id").alias("doc_id"), F.max_by("row", F.struct("doc_id")).alias("row")]
    merged = rows.groupBy("digest", "salt", "content").agg(*keep)
    stays = merged.groupBy("digest", "content").agg(*keep)
    return stays.select(*[F.when(~F.col("row.__null"), F.col("content")).alias("text") if c == "text"
                          else F.col(f"row.`{c}`").alias(c) for c in docs.columns])
