"""Batch search that leaves out postings which cannot change the best ``k`` notes.

A clause adds at most ``weight * idf * (k1 + 1)`` to a note's score. For queries of plain words:

1. The rarest words' postings are scored first. The ``k``-th best of these partial scores is a
   floor: the ``k``-th best note scores at least as much.
2. Of the other words, those that together cannot reach the floor are *minor*. A note that holds
   only minor words is out, so their postings, which are the longest, make no candidates.
3. Candidates come from the major words' postings, and the ``k``-th best of them is a higher floor.
   Those that even all minor words could not lift to it are dropped. Minor words are then looked up
   for the remaining notes alone.

This takes more steps than one join of everything. It pays where the postings of common words are
too many to join, not on a collection of some thousand notes.

Queries with phrases, paths, required or excluded words are answered by
:func:`inkdex.operators.search.search_many`'s join as before. Both ways give the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from inkdex.functions.text import B, K1, bm25
from inkdex.operators.indexing import Index
from inkdex.operators.search import (
    TOP_K,
    SearchResult,
    _runnable_clauses,
    _split,
    analyse_clauses,
    clause_hits,
    combine,
    default_field_kinds,
    latest_stats,
    top_k,
    validate_queries,
)
from inkdex.sources.storage import materialize

# Postings scored for the floor: the rarest words until there are so many for each wanted note.
FLOOR_POSTINGS = 20
# Ranks compare scores rounded to six decimals, so bounds must be clear of that.
SLACK = 1e-5
TERM = ["notebook_id", "field", "term"]


def weighted_terms(ix: Index, qtok: DataFrame, qfields: DataFrame) -> DataFrame:
    """Query words with their notebook's statistics: ``df, idf, avgdl`` and ``weight``."""
    stats = ix.term_stats.select(*TERM, "df", "idf")
    avg = latest_stats(qfields, ix).select("query_id", "field", "avgdl")
    return (qtok.join(stats, TERM).join(avg, ["query_id", "field"])
            .select("query_id", "clause_id", *TERM, "df", "idf", "avgdl", (F.col("boost") * F.col("mult")).alias("weight")))


def _scored(terms: DataFrame, postings: DataFrame, keys: list[str], k1: float, b: float) -> DataFrame:
    score = F.col("weight") * bm25(F.col("tf"), F.col("idf"), F.col("dl_q"), F.col("avgdl"), k1, b)
    return terms.join(postings.select(*TERM, "path", "tf", "dl_q"), keys).select("query_id", "notebook_id", "path", score.alias("score"))


def _summed(hits: DataFrame) -> DataFrame:
    return hits.groupBy("query_id", "notebook_id", "path").agg(F.sum("score").alias("score"))


def split_terms(ix: Index, terms: DataFrame, k: int = TOP_K, k1: float = K1, b: float = B) -> DataFrame:
    """Add ``floor`` and ``minor`` (whether the word makes no candidates) to weighted terms."""
    rarest = Window.partitionBy("query_id").orderBy("df", "clause_id").rowsBetween(Window.unboundedPreceding, -1)
    lead = (terms.withColumn("before", F.coalesce(F.sum("df").over(rarest), F.lit(0)))
            .filter(F.col("before") < FLOOR_POSTINGS * k).drop("before"))
    best = top_k(_summed(_scored(lead, ix.postings, TERM, k1, b)), k).filter(F.col("rank") == k)
    bound = F.col("weight") * F.col("idf") * (k1 + 1)
    weakest = Window.partitionBy("query_id").orderBy("bound", "clause_id")
    return (terms.join(best.select("query_id", F.col("score").alias("floor")), "query_id", "left")
            .withColumn("floor", F.coalesce("floor", F.lit(0.0)) - SLACK).withColumn("bound", bound)
            .withColumn("minor", F.sum("bound").over(weakest) < F.col("floor")))


def best_notes(ix: Index, terms: DataFrame, k: int = TOP_K, k1: float = K1, b: float = B) -> DataFrame:
    """Every note that may be among the best, with its whole score, from :func:`split_terms`."""
    minor = terms.filter("minor")
    more = minor.groupBy("query_id").agg(F.sum("bound").alias("more"))
    major = materialize(_summed(_scored(terms.filter("not minor"), ix.postings, TERM, k1, b)))
    floor = top_k(major, k).filter(F.col("rank") == k).select("query_id", (F.col("score") - SLACK).alias("floor"))
    able = materialize(major.join(more.join(floor, "query_id", "full"), "query_id", "left")
                       .filter(F.coalesce(F.col("score") + F.coalesce("more", F.lit(0.0)) >= F.col("floor"), F.lit(True)))
                       .select("query_id", "notebook_id", "path", "score"))
    asked = able.select("query_id", "path").join(minor, "query_id")
    return _summed(able.unionByName(_scored(asked, ix.postings, [*TERM, "path"], k1, b)))


def search_many(ix: Index, clauses: DataFrame, queries: DataFrame | None = None, field_kinds: DataFrame | None = None,
                k: int = TOP_K, k1: float = K1, b: float = B) -> SearchResult:
    """Like :func:`inkdex.operators.search.search_many`, with fewer postings joined."""
    kinds = field_kinds if field_kinds is not None else default_field_kinds(clauses.sparkSession)
    queries = queries if queries is not None else clauses.select("query_id").distinct()
    analysed = analyse_clauses(clauses, kinds)
    verdict = validate_queries(analysed, queries)
    runnable = materialize(_runnable_clauses(analysed, verdict))
    plain = runnable.groupBy("query_id").agg(
        F.min((F.col("occur") == "should") & (F.col("kind") == "text") & (F.size("toks") == 1)).alias("plain"))
    marked = runnable.join(plain, "query_id")

    qtok, _, qfields = _split(marked.filter("plain"))
    terms = materialize(weighted_terms(ix, qtok, qfields))
    hits = best_notes(ix, materialize(split_terms(ix, terms, k, k1, b)), k, k1, b)

    qtok, qpath, qfields = _split(marked.filter("not plain"))
    idf = qtok.join(ix.term_stats.select(*TERM, "idf"), TERM).select("query_id", "clause_id", "rel", "idf")
    others = combine(clause_hits(qtok, qpath, ix.postings, ix.notes.select("notebook_id", "path"),
                                 latest_stats(qfields, ix), idf, k1, b))
    ranked = top_k(hits.unionByName(others.select(*hits.columns)), k)
    return SearchResult(ranked.select("query_id", "notebook_id", "rank", "path", "score"),
                        verdict.filter(F.col("status") != "ok").select("query_id", "status"))
