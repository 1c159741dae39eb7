"""Ready-made jobs over a data folder: each takes (spark, folder) and returns a DataFrame.

The folder holds ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id,
quality, toxic) and ``pages`` (page_id, url, html) as Parquet. Tokenizer files are read
from the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkdex.llm import (exact_dedup, jump_shards, language_id, license_join, line_quality, merge_dropout, ngram_join,
                        periodic_runs, repeated_passages, retrieval_packing, tag_paths, token_alignment, warc_chunks)
from inkdex.sources.storage import fresh_dir
from inkdex.sources.tables import table

SHARDS = 24


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which document of each group of equal texts stays: the one with the largest doc_id."""
    return exact_dedup.duplicate_groups(table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from four fifths of the labelled ones."""
    documents = table(spark, folder, "documents")
    pieces = tokenizer_file("piece_bpe_32k.model")
    model = language_id.learn(documents.filter(~language_id.held_out()), pieces)
    return (language_id.identify(documents.select("doc_id", "text"), model, pieces)
            .select("doc_id", language_id.held_out().alias("held_out"), "lang_pred", "score"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents pass the quality rules and have mostly content lines."""
    documents = table(spark, folder, "documents")
    field = line_quality.learn(documents, table(spark, folder, "labels"))
    return line_quality.judge(documents.select("doc_id", "text"), field).drop("text")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose sets of four-word shingles overlap by 85 per cent."""
    return ngram_join.near_duplicates(table(spark, folder, "documents"), size=4, percent=85)


def warc_records(spark: SparkSession, folder: str) -> DataFrame:
    """Pages written to WARC archives and read back: one row per record."""
    return warc_chunks.archived_pages(table(spark, folder, "pages"), fresh_dir(spark, "warc"))


def piece_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Pieces of every document with seeded merge-dropout, checked by decoding them."""
    return merge_dropout.round_trip(table(spark, folder, "documents"), tokenizer_file("piece_bpe_32k.model"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    return license_join.license_labels(table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Documents cut and packed into training sequences of 2,048 tokens."""
    return retrieval_packing.pack(table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return tag_paths.extract_text(table(spark, folder, "pages"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard and slot of every document."""
    return jump_shards.shard_documents(table(spark, folder, "documents"), SHARDS)


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers line up in every document."""
    aligned = token_alignment.align_tokens(table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"),
                                           tokenizer_file("piece_bpe_32k.model"))
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    return aligned.withColumn("groups_sha256", digest).drop("groups")


def repetitive_passages(documents: DataFrame) -> DataFrame:
    """The most repetitive run of every document, with digests of all runs and of the text without them."""
    found = periodic_runs.find_runs(documents)
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n")))
    top = periodic_runs.most_repetitive(F.col("runs"))
    return found.withColumn("top", top).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "top.start", "top.length", "top.period",
        F.expr("1000 * top.length div top.period").alias("exponent_milli"),
        F.sha2(F.concat_ws("", lines), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))


def texts_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of 50 bytes that earlier ones have."""
    left = repeated_passages.remove_repeats(table(spark, folder, "documents"))
    return left.withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept")
