"""Batch search over the note service tables: consistency between search forms."""

from pyspark.sql import functions as F

from inkdex.operators import versions
from inkdex.operators.indexing import NOTE_COLUMNS, build_index
from inkdex.operators.search import CLAUSE_COLUMNS, search_many


def _inputs(spark, d):
    log = spark.read.parquet(f"{d}/note_versions.parquet")
    searches = spark.read.parquet(f"{d}/searches.parquet")
    clauses = (spark.read.parquet(f"{d}/search_clauses.parquet").distinct()
               .join(searches.select("query_id", "notebook_id"), "query_id").select(*CLAUSE_COLUMNS))
    kinds = spark.read.parquet(f"{d}/field_specs.parquet").select("field", "kind")
    return log, searches, clauses, kinds


def _rows(df):
    return sorted((r["query_id"], r["rank"], r["path"], round(r["score"], 6)) for r in df.collect())


def test_rejections_are_reported(spark, data_dir):
    log, searches, clauses, kinds = _inputs(spark, f"{data_dir}/sf0.01")
    ix = build_index(versions.snapshot(log).select(*NOTE_COLUMNS))
    res = search_many(ix, clauses, searches.select("query_id"), kinds)
    rejected = {r["query_id"]: r["status"] for r in res.rejected.collect()}
    assert set(rejected.values()) <= {"unknown_field", "blank", "only_negative"}
    assert res.results.filter(F.col("query_id").isin(list(rejected))).count() == 0
    assert res.results.groupBy("query_id").count().filter(F.col("count") > 10).count() == 0
