"""Stages of the corpus pipeline on documents with columns of their own."""

from pyspark.sql import functions as F

import corpus_pipeline


def test_filtering_stages_keep_columns_named_like_their_own(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    plain = spark.read.parquet(f"{folder}/documents.parquet")
    own = {"score": F.lit("own"), "kept": F.lit("own"), "n_words": F.col("doc_id") + 1, "lang_pred": F.lit(None).cast("int")}
    for stage in (corpus_pipeline.keep_good_quality, corpus_pipeline.keep_known_languages):
        want = stage(spark, plain, folder)
        got = stage(spark, plain.withColumns(own), folder)
        assert want.columns == plain.columns and got.columns == [*plain.columns, *own]
        want = want.withColumns(own)
        assert 0 < got.count() == want.count() and got.exceptAll(want).isEmpty()
