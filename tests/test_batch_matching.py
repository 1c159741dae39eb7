"""Searches answered part by part equal one join of all words with all postings."""

import pytest
from pyspark.sql import functions as F

from inkdex.operators import batch_matching, search, versions
from inkdex.operators.batch_matching import postings_of
from inkdex.operators.indexing import NOTE_COLUMNS
from inkdex.sources.storage import fresh_dir, index_notes


@pytest.fixture(scope="module")
def matching(spark, data_dir):
    d = f"{data_dir}/sf0.001"
    log, searches, clauses, kinds = (spark.read.parquet(f"{d}/{t}.parquet")
                                     for t in ("note_versions", "searches", "search_clauses", "field_specs"))
    notes = versions.snapshot(log, extra=["committed_at"])
    ix = index_notes(notes.select(*NOTE_COLUMNS), fresh_dir(spark, "matching"))
    clauses = clauses.distinct().join(searches.select("query_id", "notebook_id"), "query_id").select(*search.CLAUSE_COLUMNS)
    side, verdict = search.words_to_match(ix, clauses, searches.select("query_id"), kinds)
    runnable = search._runnable_clauses(search.analyse_clauses(clauses, kinds), verdict)
    qtok, qpath, qfields = search._split(runnable)
    idf = qtok.join(ix.term_stats, batch_matching.TERM).select("query_id", "clause_id", "rel", "idf")
    hits = search.combine(search.clause_hits(qtok, qpath, ix.postings, ix.notes.select("notebook_id", "path"),
                                             search.latest_stats(qfields, ix), idf))
    return side, hits.cache(), notes


def rows(df):
    return sorted((r.query_id, r["rank"], r.path, round(r.score, 6)) for r in df.collect())


def test_only_the_best_of_each_part_leave_it(matching):
    side, hits, _ = matching
    best = batch_matching.best_matches(*side, 1, part_notes=4).cache()
    assert rows(search.top_k(best, 1)) == rows(search.top_k(hits, 1))
    assert 0 < best.count() < hits.count() == best.agg(F.sum("notes")).first()[0]


def test_postings_of_searched_words_are_found_without_a_shuffle(spark):
    postings = spark.range(20_000).selectExpr("id % 3 notebook_id", "'body' field", "concat('w', id) term", "'a.md' path")
    words = postings.filter("id % 1000 = 0").select("notebook_id", "field", "term")
    found = postings_of(words, postings.drop("id"))
    kept = {row["term"] for row in found.collect()}
    assert {f"w{i}" for i in range(0, 20_000, 1000)} <= kept and len(kept) < 40
    assert "_slot" not in found.columns
    shuffled = found._jdf.queryExecution().sparkPlan().toString()
    assert "BroadcastHashJoin" in shuffled and "SortMergeJoin" not in shuffled
