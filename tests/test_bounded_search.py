"""Search with score bounds: the same rows as the full join, from fewer postings."""

import pytest

from inkdex.operators import bounded_search, search, versions
from inkdex.operators.indexing import NOTE_COLUMNS, build_index


def rows(result):
    return sorted((r.query_id, r.rank, r.path, round(r.score, 6)) for r in result.results.collect())


def test_logged_queries_of_all_kinds(spark, data_dir):
    d = f"{data_dir}/sf0.01"
    searches = spark.read.parquet(f"{d}/searches.parquet")
    clauses = (spark.read.parquet(f"{d}/search_clauses.parquet").distinct()
               .join(searches.select("query_id", "notebook_id"), "query_id").select(*search.CLAUSE_COLUMNS))
    ix = build_index(versions.snapshot(spark.read.parquet(f"{d}/note_versions.parquet")).select(*NOTE_COLUMNS))
    got, want = (m.search_many(ix, clauses, searches.select("query_id")) for m in (bounded_search, search))
    assert rows(got) == rows(want)
    assert sorted(got.rejected.collect()) == sorted(want.rejected.collect())
