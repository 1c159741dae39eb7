"""Reports on revision logs of a few rows, made up for the tests, with their expected rows."""

import datetime as dt
import math

from inkdex.operators import approximate, search
from inkdex.operators.indexing import build_index
from inkdex.operators.matching import match_term

COMMITS = "commit_id string, notebook_id bigint, rev bigint, committed_at timestamp_ntz, message string"


def day(n):
    return dt.datetime(2024, 1, 1) + dt.timedelta(days=n)


def commits_of(spark, log):
    found = log.select("notebook_id", "rev", "committed_at").distinct().collect()
    return spark.createDataFrame([(f"{r.notebook_id}-{r.rev}", r.notebook_id, r.rev, r.committed_at, "auto") for r in found], COMMITS)


def test_frequent_terms_and_hits_per_query(spark):
    tokens = spark.createDataFrame([("body", t) for t in "b a b c a b".split()] + [("title", "c")] * 9, "field string, term string")
    assert [tuple(r) for r in approximate.top_terms_overall(tokens, 2).collect()] == [("b", 3), ("a", 2)]
    hits = spark.createDataFrame([(1, "a"), (1, "b"), (3, "a")], "query_id bigint, path string")
    queries = spark.createDataFrame([(1,), (2,), (3,)], "query_id bigint")
    assert sorted(map(tuple, approximate.hit_counts(hits, queries).collect())) == [(1, 2), (2, 0), (3, 1)]


def test_stored_fields_of_live_hits(spark):
    notes = spark.createDataFrame([(1, "a", "Tea", "green tea", None, "s"), (1, "b", None, "tea", None, None)],
                                  "notebook_id bigint, path string, title string, body string, mtime string, section string")
    ix = build_index(notes)
    gone = spark.createDataFrame([(1, "gone")], "notebook_id bigint, path string")
    hits = match_term(ix, "tea").select("notebook_id", "path").union(gone)
    assert sorted((r.path, r.title, r.body, r.section) for r in search.fetch_stored(ix, hits).collect()) == [
        ("a", "Tea", "green tea", "s"), ("b", None, "tea", None)]
