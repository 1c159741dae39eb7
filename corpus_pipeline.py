"""From raw documents to packed training sequences, stage by stage.

Each stage takes the documents that the stage before it kept, drops some, and hands on the
same columns; the last one packs what is left. Every stage's result is written as Parquet
in the shared scratch folder, so a failed run loses one stage at most.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from inkdex.llm import exact_dedup, language_id, line_quality, ngram_join, retrieval_packing
from inkdex.llm.components import saved
from inkdex.llm.jobs import tokenizer_file
from inkdex.sources.tables import table

LEAST_SCORE = 0.5
READ = ("doc_id", "text", "lang")


def _passing(docs: DataFrame, judge: Callable[[DataFrame], DataFrame], passes: Column | str) -> DataFrame:
    """The documents that pass by the columns ``judge`` adds; own columns of the same names are kept as they are."""
    held = {c: c if c in READ else f"_document_{i}" for i, c in enumerate(docs.columns)}
    return judge(docs.withColumnsRenamed(held)).filter(passes).select(*[F.col(n).alias(c) for c, n in held.items()])


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules or consist mostly of boilerplate lines."""
    field = line_quality.learn(docs, table(spark, sf_dir, "labels"))
    return _passing(docs, lambda d: line_quality.judge(d, field), "kept")


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a letter or whose language stays in doubt."""
    pieces = tokenizer_file("piece_bpe_32k.model")
    model = language_id.learn(docs, pieces)
    return _passing(docs, lambda d: language_id.identify(d, model, pieces),
                    (F.col("lang_pred") != language_id.UNKNOWN) & (F.col("score") >= LEAST_SCORE))


def keep_distinct_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return exact_dedup.distinct_documents(docs)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group of near copies."""
    groups = ngram_join.near_duplicates(docs)
    return docs.join(groups.filter("doc_id <> component_id").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into training sequences beside similar ones."""
    return retrieval_packing.pack(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality", keep_good_quality),
    ("language", keep_known_languages),
    ("exact-duplicates", keep_distinct_texts),
    ("near-duplicates", keep_one_of_near_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name)
    return docs
