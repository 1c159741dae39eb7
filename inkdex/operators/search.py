"""Ranked search over an index, for one query or a whole table of queries.

Queries are tables of clauses: ``query_id, notebook_id, clause_id, occur,
field, text, boost``. ``occur`` is ``must``, ``should`` or ``must_not``; a
NULL ``field`` means ``body``. Operands of text fields are analysed like note
text: no token drops the clause, one token is a term, several a phrase. A
``path`` operand is the exact, case-sensitive note key.

Scoring is BM25 per clause (times its boost) with the statistics of the
clause's field in the query's notebook, summed over matching ``must`` and
``should`` clauses. With any ``must`` clause all must match and ``should``
only adds score; without one some ``should`` must match; a ``must_not`` match
removes the note.

A table of queries is matched part by part of each notebook, see
:mod:`inkdex.operators.batch_matching`, and a top-k per query merges the parts.
A single query with literal operands filters postings by term, which reaches the
Parquet scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from inkdex.functions.snippet import SNIPPET_BYTES, best_fragment
from inkdex.functions.text import (
    B,
    DEFAULT_FIELD,
    K1,
    KEY_FIELD,
    MAX_TOKEN_BYTES,
    TEXT_FIELDS,
    analysed_terms,
    bm25,
    idf,
    rank_score,
)
from inkdex.operators.batch_matching import best_matches, postings_of, wanted_words
from inkdex.operators.indexing import Index

TOP_K = 10
CLAUSE_COLUMNS = ["query_id", "notebook_id", "clause_id", "occur", "field", "text", "boost"]


@dataclass
class SearchResult:
    """Ranked rows plus the queries that could not run, with a reason."""

    results: DataFrame
    rejected: DataFrame


# --------------------------------------------------------------------------
# Clause analysis and validation
# --------------------------------------------------------------------------

def default_field_kinds(spark: SparkSession) -> DataFrame:
    """The fixed note schema as ``field, kind`` rows (``raw`` or ``text``)."""
    rows = [(KEY_FIELD, "raw")] + [(f, "text") for f in TEXT_FIELDS]
    return spark.createDataFrame(rows, "field string, kind string")


def analyse_clauses(clauses: DataFrame, field_kinds: DataFrame,
                    max_token_bytes: int = MAX_TOKEN_BYTES) -> DataFrame:
    """Attach the field kind and analysed tokens to each clause.

    Adds ``field`` (NULL replaced by ``body``), ``kind`` (NULL for a field the
    schema lacks), ``toks`` (``array<struct<pos, term>>`` relative to the first
    kept token) and ``kept`` (false for a text clause with no token).
    """
    kinds = F.broadcast(field_kinds.select("field", "kind"))  # the fixed schema
    c = clauses.withColumn("field", F.coalesce(F.col("field"), F.lit(DEFAULT_FIELD)))
    c = c.join(kinds, "field", "left")
    raw = analysed_terms(F.col("text"), max_token_bytes)
    c = c.withColumn("_t", F.when(F.col("kind") == "text", raw))
    base = F.array_min(F.transform("_t", lambda s: s["pos"]))
    c = c.withColumn("toks", F.transform(
        "_t", lambda s: F.struct((s["pos"] - base).alias("pos"), s["term"].alias("term"))))
    kept = F.when(F.col("kind") == "text", F.size("toks") > 0).otherwise(F.lit(True))
    return c.drop("_t").withColumn("kept", kept)


def validate_queries(analysed: DataFrame, queries: DataFrame) -> DataFrame:
    """Classify every query: ``ok``, ``unknown_field``, ``blank`` or ``only_negative``.

    ``queries`` lists ``query_id`` (queries without clauses are blank).
    Returns ``query_id, n_clauses, n_must, status``.
    """
    per = analysed.groupBy("query_id").agg(
        F.max(F.col("kind").isNull()).alias("unknown"),
        F.count(F.when(F.col("kept"), 1)).alias("n_clauses"),
        F.count(F.when(F.col("kept") & (F.col("occur") != "must_not"), 1)).alias("n_pos"),
        F.count(F.when(F.col("kept") & (F.col("occur") == "must"), 1)).alias("n_must"),
    )
    q = queries.select("query_id").join(per, "query_id", "left")
    status = (F.when(F.coalesce(F.col("unknown"), F.lit(False)), F.lit("unknown_field"))
              .when(F.coalesce(F.col("n_clauses"), F.lit(0)) == 0, F.lit("blank"))
              .when(F.col("n_pos") == 0, F.lit("only_negative"))
              .otherwise(F.lit("ok")))
    return q.select("query_id",
                    F.coalesce(F.col("n_clauses"), F.lit(0)).cast("bigint").alias("n_clauses"),
                    F.coalesce(F.col("n_must"), F.lit(0)).cast("bigint").alias("n_must"),
                    status.alias("status"))


# --------------------------------------------------------------------------
# Scoring
# --------------------------------------------------------------------------

def _runnable_clauses(analysed: DataFrame, verdict: DataFrame) -> DataFrame:
    ok = verdict.filter(F.col("status") == "ok").select("query_id", "n_must")
    return merge_repeated(analysed.filter(F.col("kept")).join(ok, "query_id"))


def merge_repeated(clauses: DataFrame) -> DataFrame:
    """Merge identical clauses of a query into one with a multiplicity ``mult``.

    Repeated clauses score each time, so a clause repeated ``m`` times
    contributes ``m`` times its score and counts ``m`` times as a match;
    merging first means the postings are joined once per distinct clause.
    Text clauses are identical when their analysed tokens are.
    """
    key = F.when(F.col("kind") == "raw", F.col("text"))
    extra = [c for c in ("eff_rev",) if c in clauses.columns]
    return (clauses.withColumn("_key", key)
            .groupBy("query_id", "notebook_id", "occur", "field", "kind", "boost", "toks", "_key",
                     "n_must", *extra)
            .agg(F.min("clause_id").alias("clause_id"), F.first("text").alias("text"),
                 F.count(F.lit(1)).alias("mult"))
            .drop("_key"))


def query_tokens(runnable: DataFrame) -> DataFrame:
    """One row per token of each text clause, with ``rel`` and ``n_tok``."""
    t = runnable.filter(F.col("kind") == "text").withColumn("n_tok", F.size("toks"))
    return t.select("query_id", "notebook_id", "clause_id", "occur", "field", "boost", "mult",
                    "n_must", "n_tok", *[c for c in ("eff_rev",) if c in t.columns],
                    F.inline("toks")).withColumnRenamed("pos", "rel")


def _phrase_tf(shifted: Column) -> Column:
    """Number of start positions shared by every token's shifted positions."""
    first = F.element_at(shifted, 1)
    rest = F.slice(shifted, 2, F.greatest(F.size(shifted) - 1, F.lit(0)))
    return F.size(F.aggregate(rest, first, lambda acc, x: F.array_intersect(acc, x)))


def clause_hits(qtok: DataFrame, qpath: DataFrame, postings: DataFrame, live: DataFrame,
                stats: DataFrame, token_idf: DataFrame | None = None,
                k1: float = K1, b: float = B, validity: bool = False,
                grid: list[tuple[float, float]] | None = None) -> DataFrame:
    """Score every clause against the postings.

    ``qtok``: ``query_id, notebook_id, clause_id, occur, field, boost,
    n_must, n_tok, rel, term`` (plus ``eff_rev`` when ``validity``).
    ``qpath``: ``query_id, notebook_id, clause_id, occur, boost, n_must, text``.
    ``postings``: ``notebook_id, field, term, path, tf, positions, dl_q``
    (plus ``from_rev, to_rev`` when ``validity``: a posting counts for a query
    when ``from_rev <= eff_rev < to_rev``).
    ``live``: the notes, ``notebook_id, path`` (with validity columns).
    ``stats``: ``query_id, field, n_docs, avgdl``.
    ``token_idf``: ``query_id, clause_id, rel, idf``; when absent the document
    frequency is counted from the candidate postings themselves.
    Returns ``query_id, notebook_id, clause_id, occur, n_must, path, score``; with a
    ``grid`` of ``(k1, b)`` pairs, ``score`` is an array with one score per pair.
    """
    avg = stats.select("query_id", "field", "avgdl")
    if token_idf is not None:
        # Statistics go onto the (small) query side before the one big join.
        side = qtok.join(token_idf, ["query_id", "clause_id", "rel"]).join(avg, ["query_id", "field"])
        cand = side.join(postings, ["notebook_id", "field", "term"])
    else:
        cand = qtok.join(postings, ["notebook_id", "field", "term"])
        if validity:
            cand = cand.filter((F.col("from_rev") <= F.col("eff_rev"))
                               & (F.col("to_rev").isNull() | (F.col("eff_rev") < F.col("to_rev"))))
        dfs = cand.groupBy("query_id", "clause_id", "rel").agg(F.count(F.lit(1)).alias("df"))
        n = stats.select("query_id", "field", "n_docs")
        per_token = (qtok.select("query_id", "clause_id", "rel", "field").distinct()
                     .join(dfs, ["query_id", "clause_id", "rel"])
                     .join(n, ["query_id", "field"])
                     .join(avg, ["query_id", "field"])
                     .select("query_id", "clause_id", "rel", "avgdl",
                             idf(F.col("n_docs"), F.col("df")).alias("idf")))
        cand = cand.join(per_token, ["query_id", "clause_id", "rel"])

    keys = ["query_id", "notebook_id", "clause_id", "occur", "n_must", "mult", "path"]
    weight = F.col("boost") * F.col("mult")
    scores = [weight * bm25(F.col("tf"), F.col("idf"), F.col("dl_q"), F.col("avgdl"), *pair)
              for pair in grid or [(k1, b)]]
    score = (F.array(*scores) if grid else scores[0]).alias("score")
    terms = cand.filter(F.col("n_tok") == 1).select(*keys, score)

    phr = (cand.filter(F.col("n_tok") > 1)
           .groupBy(*keys, "boost", "n_tok")
           .agg(F.count(F.lit(1)).alias("m"), F.sum("idf").alias("idf"),
                F.first("dl_q").alias("dl_q"), F.first("avgdl").alias("avgdl"),
                F.collect_list(F.transform("positions", lambda p: p - F.col("rel"))).alias("sh"))
           .filter(F.col("m") == F.col("n_tok"))
           .withColumn("tf", _phrase_tf(F.col("sh")))
           .filter(F.col("tf") > 0))
    phrases = phr.select(*keys, score)

    p = qpath.join(live.withColumnRenamed("path", "text"), ["notebook_id", "text"])
    if validity:
        p = p.filter((F.col("from_rev") <= F.col("eff_rev"))
                     & (F.col("to_rev").isNull() | (F.col("eff_rev") < F.col("to_rev"))))
    n_body = stats.filter(F.col("field") == DEFAULT_FIELD).select("query_id", "n_docs")
    exact = weight * idf(F.col("n_docs"), F.lit(1))
    paths = p.join(n_body, "query_id").select(
        "query_id", "notebook_id", "clause_id", "occur", "n_must", "mult", F.col("text").alias("path"),
        (F.array_repeat(exact, len(grid)) if grid else exact).alias("score"))
    return terms.unionByName(phrases).unionByName(paths)


def combine(hits: DataFrame, n_scores: int | None = None) -> DataFrame:
    """Apply the Boolean rules and sum clause scores per query and note.

    ``n_scores`` is the length of ``score`` where that is an array.
    """
    total = lambda score: F.sum(F.when(F.col("occur") != "must_not", score))
    score = F.col("score")
    g = hits.groupBy("query_id", "notebook_id", "path").agg(
        (F.array(*[total(score[i]) for i in range(n_scores)]) if n_scores else total(score)).alias("score"),
        F.sum(F.when(F.col("occur") == "must", F.col("mult")).otherwise(F.lit(0))).alias("must_hits"),
        F.sum(F.when(F.col("occur") == "should", F.col("mult")).otherwise(F.lit(0))).alias("should_hits"),
        F.max(F.col("occur") == "must_not").alias("excluded"),
        F.first("n_must").alias("n_must"),
    )
    keep = (~F.col("excluded")) & F.when(
        F.col("n_must") > 0, F.col("must_hits") == F.col("n_must")
    ).otherwise(F.col("should_hits") > 0)
    return g.filter(keep).select("query_id", "notebook_id", "path", "score")


def top_k(hits: DataFrame, k: int = TOP_K, by: str | list[str] = "query_id") -> DataFrame:
    """Best ``k`` rows per group, ordered by rounded score then path, ranked from 1.

    A ``row_number() <= k`` filter lets Spark keep at most ``k`` rows per
    group in each task before the shuffle.
    """
    by = [by] if isinstance(by, str) else list(by)
    w = Window.partitionBy(*by).orderBy(F.desc(rank_score(F.col("score"))), F.asc("path"))
    return hits.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= k)


def latest_stats(qfields: DataFrame, ix: Index) -> DataFrame:
    """``query_id, field, n_docs, avgdl`` from an index's field statistics."""
    fs = ix.field_stats.select("notebook_id", "field", "n_docs", "avgdl")
    return qfields.join(fs, ["notebook_id", "field"]).select("query_id", "field", "n_docs", "avgdl")


def _split(runnable: DataFrame):
    qtok = query_tokens(runnable)
    qpath = runnable.filter(F.col("kind") == "raw").select(
        "query_id", "notebook_id", "clause_id", "occur", "boost", "mult", "n_must", "text",
        *[c for c in ("eff_rev",) if c in runnable.columns])
    qfields = runnable.select("query_id", "notebook_id").distinct().crossJoin(
        F.broadcast(runnable.sparkSession.createDataFrame(
            [(f,) for f in TEXT_FIELDS], "field string")))  # four fixed field names
    return qtok, qpath, qfields


def words_to_match(ix: Index, clauses: DataFrame, queries: DataFrame | None = None,
                   field_kinds: DataFrame | None = None, term_filter: list[str] | None = None):
    """What batch matching takes: ``((words, postings, notes), verdict)``.

    ``verdict`` is :func:`validate_queries` for all queries.
    """
    spark = clauses.sparkSession
    kinds = field_kinds if field_kinds is not None else default_field_kinds(spark)
    queries = queries if queries is not None else clauses.select("query_id").distinct()
    analysed = analyse_clauses(clauses, kinds)
    verdict = validate_queries(analysed, queries)
    runnable = _runnable_clauses(analysed, verdict)
    qtok, qpath, qfields = _split(runnable)
    postings, term_stats_df = ix.postings, ix.term_stats
    if term_filter is not None:
        postings = postings.filter(F.col("term").isin(term_filter))
        term_stats_df = term_stats_df.filter(F.col("term").isin(term_filter))
    stats = latest_stats(qfields, ix)
    token_idf = (qtok.join(term_stats_df.select("notebook_id", "field", "term", "idf"),
                           ["notebook_id", "field", "term"])
                 .select("query_id", "clause_id", "rel", "idf"))
    words = wanted_words(qtok, qpath, stats, token_idf)
    return (words, postings_of(qtok, postings), ix.notes.select("notebook_id", "path")), verdict


def search_many(ix: Index, clauses: DataFrame, queries: DataFrame | None = None,
                field_kinds: DataFrame | None = None, k: int = TOP_K,
                k1: float = K1, b: float = B,
                term_filter: list[str] | None = None) -> SearchResult:
    """Answer a table of queries against the latest index of their notebooks.

    ``clauses``: ``query_id, notebook_id, clause_id, occur, field, text,
    boost``. ``queries`` (``query_id``) lists every query, including those
    without clauses; by default the queries named in ``clauses``.
    ``term_filter`` optionally restricts the postings scan to known terms.
    Returns ranked ``query_id, notebook_id, rank, path, score`` and the
    rejected queries with ``status``.
    """
    side, verdict = words_to_match(ix, clauses, queries, field_kinds, term_filter)
    notebooks = side[0].select("query_id", "notebook_id").distinct()
    ranked = top_k(best_matches(*side, k, [(k1, b)]), k).join(notebooks, "query_id")
    rejected = verdict.filter(F.col("status") != "ok").select("query_id", "status")
    return SearchResult(ranked.select("query_id", "notebook_id", "rank", "path", "score"), rejected)


# --------------------------------------------------------------------------
# Single queries with literal operands
# --------------------------------------------------------------------------

def analyse_literal(spark: SparkSession, text: str,
                    max_token_bytes: int = MAX_TOKEN_BYTES) -> list[str]:
    """Analysed terms of a literal operand (a one-row Spark job)."""
    row = spark.range(1).select(analysed_terms(F.lit(text), max_token_bytes).alias("t")).first()
    return [r["term"] for r in row["t"]]


def literal_clauses(spark: SparkSession, should=(), must=(), must_not=(),
                    field: str = DEFAULT_FIELD) -> list[tuple]:
    """Clause rows ``(clause_id, occur, field, text, boost)`` from operand lists.

    An operand is a string or a ``(text, field, boost)`` tuple.
    """
    rows = []
    for occur, ops in (("should", should), ("must", must), ("must_not", must_not)):
        for op in ops:
            if isinstance(op, str):
                text, f, boost = op, field, 1.0
            else:
                text = op[0]
                f = op[1] if len(op) > 1 and op[1] else field
                boost = op[2] if len(op) > 2 else 1.0
            rows.append((len(rows), occur, f, text, float(boost)))
    return rows


def _shift_by(rel: int):
    """Element function subtracting ``rel`` (one parameter, as ``transform`` expects)."""
    return lambda x: x - F.lit(rel)


def _literal_clause_hits(ix: Index, clause: tuple, toks: list[tuple[int, str]],
                         k1: float, b: float) -> DataFrame:
    """Hits of one literal clause: ``notebook_id, path, score``.

    Every postings access filters ``field`` and ``term`` with literals, which
    Parquet uses to skip row groups of the sorted postings.
    """
    _, occur, field, text, boost = clause
    fs = ix.field_stats.filter(F.col("field") == field).select("notebook_id", "n_docs", "avgdl")
    if field == KEY_FIELD:
        body_n = ix.field_stats.filter(F.col("field") == DEFAULT_FIELD).select("notebook_id", "n_docs")
        hits = ix.notes.filter(F.col("path") == F.lit(text)).select("notebook_id", "path").join(
            body_n, "notebook_id")
        return hits.select("notebook_id", "path",
                           (F.lit(boost) * idf(F.col("n_docs"), F.lit(1))).alias("score"))
    post = ix.postings.filter(F.col("field") == F.lit(field))
    ts = ix.term_stats.filter(F.col("field") == F.lit(field))
    if len(toks) == 1:
        term = toks[0][1]
        p = post.filter(F.col("term") == F.lit(term)).select("notebook_id", "path", "tf", "dl_q")
        t = ts.filter(F.col("term") == F.lit(term)).select("notebook_id", "idf")
        j = p.join(t, "notebook_id").join(fs, "notebook_id")
        return j.select("notebook_id", "path", (F.lit(boost) * bm25(
            F.col("tf"), F.col("idf"), F.col("dl_q"), F.col("avgdl"), k1, b)).alias("score"))
    joined = None
    idf_sum = None
    for i, (rel, term) in enumerate(toks):
        p = post.filter(F.col("term") == F.lit(term)).select(
            "notebook_id", "path", F.col("dl_q").alias(f"_d{i}"),
            F.transform("positions", _shift_by(rel)).alias(f"_s{i}"))
        joined = p if joined is None else joined.join(p, ["notebook_id", "path"])
        t = ts.filter(F.col("term") == F.lit(term)).select("notebook_id", F.col("idf").alias(f"_i{i}"))
        idf_sum = t if idf_sum is None else idf_sum.join(t, "notebook_id")
    starts = F.col("_s0")
    for i in range(1, len(toks)):
        starts = F.array_intersect(starts, F.col(f"_s{i}"))
    total_idf = sum((F.col(f"_i{i}") for i in range(1, len(toks))), F.col("_i0"))
    j = (joined.withColumn("tf", F.size(starts)).filter(F.col("tf") > 0)
         .join(idf_sum.select("notebook_id", total_idf.alias("idf")), "notebook_id")
         .join(fs, "notebook_id"))
    return j.select("notebook_id", "path", (F.lit(boost) * bm25(
        F.col("tf"), F.col("idf"), F.col("_d0"), F.col("avgdl"), k1, b)).alias("score"))


def literal_hits(ix: Index, rows: list[tuple], analysed: dict[int, list[tuple[int, str]]],
                 k1: float = K1, b: float = B) -> DataFrame:
    """Notes matching one query of literal clauses, per collection, unranked.

    ``rows`` are ``(clause_id, occur, field, text, boost)``; ``analysed`` maps
    each clause id to its ``(rel, term)`` tokens (ignored for ``path``).
    Clauses without tokens are dropped. Returns ``notebook_id, path, score``.
    """
    spark = ix.notes.sparkSession
    kept = [r for r in rows if r[2] == KEY_FIELD or analysed.get(r[0])]
    if not kept:
        return spark.createDataFrame([], "notebook_id bigint, path string, score double")
    n_must = sum(1 for r in kept if r[1] == "must")
    parts = [_literal_clause_hits(ix, r, analysed.get(r[0], []), k1, b)
             .select("notebook_id", "path", F.lit(r[1]).alias("occur"), "score") for r in kept]
    u = parts[0]
    for part in parts[1:]:
        u = u.unionByName(part)
    g = u.groupBy("notebook_id", "path").agg(
        F.sum(F.when(F.col("occur") != "must_not", F.col("score"))).alias("score"),
        F.count(F.when(F.col("occur") == "must", 1)).alias("must_hits"),
        F.count(F.when(F.col("occur") == "should", 1)).alias("should_hits"),
        F.max(F.col("occur") == "must_not").alias("excluded"))
    cond = (F.col("must_hits") == n_must) if n_must else (F.col("should_hits") > 0)
    return g.filter(~F.col("excluded") & cond).select("notebook_id", "path", "score")


def analyse_literal_tokens(spark: SparkSession, text: str,
                           max_token_bytes: int = MAX_TOKEN_BYTES) -> list[tuple[int, str]]:
    """``(rel, term)`` tokens of a literal operand, positions relative to the first."""
    return analyse_literals(spark, [text], max_token_bytes)[0]


def analyse_literals(spark: SparkSession, texts: list[str],
                     max_token_bytes: int = MAX_TOKEN_BYTES) -> list[list[tuple[int, str]]]:
    """Analyse several literal operands in one small Spark job (same rules as notes)."""
    if not texts:
        return []
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string")
    got = {r["i"]: r["t"] for r in
           df.select("i", analysed_terms(F.col("text"), max_token_bytes).alias("t")).collect()}
    out = []
    for i in range(len(texts)):
        toks = [(r["pos"], r["term"]) for r in got[i]]
        base = toks[0][0] if toks else 0
        out.append([(p - base, t) for p, t in toks])
    return out


def search(ix: Index, should=(), must=(), must_not=(), notebook_id: int | None = None,
           k: int = TOP_K, with_snippets: bool = True, field: str = DEFAULT_FIELD,
           k1: float = K1, b: float = B, snippet_bytes: int = SNIPPET_BYTES) -> DataFrame:
    """Run one query with literal operands; return ``rank, path, score, snippet``.

    ``notebook_id`` picks the collection (default: every collection of
    ``ix``, each ranked separately, with a ``notebook_id`` column). A query of
    only ``must_not`` operands is an error; no operands give no rows.
    """
    spark = ix.notes.sparkSession
    rows = literal_clauses(spark, should, must, must_not, field)
    toks = analyse_literals(spark, [r[3] for r in rows])
    analysed = {r[0]: ([] if r[2] == KEY_FIELD else t) for r, t in zip(rows, toks)}
    kept = [r for r in rows if r[2] == KEY_FIELD or analysed[r[0]]]
    if kept and all(r[1] == "must_not" for r in kept):
        raise ValueError("a query of only must_not clauses matches nothing by itself")
    if notebook_id is not None:
        ix = _restrict(ix, notebook_id)
    hits = literal_hits(ix, rows, analysed, k1, b)
    res = top_k(hits, k, "notebook_id")
    if with_snippets:
        body_terms = sorted({t for r in rows if r[2] == DEFAULT_FIELD and r[1] != "must_not"
                             for _, t in analysed[r[0]]})
        res = snippets(ix, res, body_terms, snippet_bytes)
    cols = ["rank", "path", "score"] + (["snippet"] if with_snippets else [])
    if notebook_id is None:
        cols = ["notebook_id"] + cols
    return res.select(*cols)


def _restrict(ix: Index, notebook_id: int) -> Index:
    cond = F.col("notebook_id") == F.lit(notebook_id)
    return Index(ix.notes.filter(cond), ix.postings.filter(cond), ix.doc_lengths.filter(cond),
                 ix.term_stats.filter(cond), ix.field_stats.filter(cond))


# --------------------------------------------------------------------------
# Results: stored fields and snippets
# --------------------------------------------------------------------------

def fetch_stored(ix: Index, hits: DataFrame) -> DataFrame:
    """Attach ``title, body, section`` of each hit's live note; drop others.

    Hits are normally a top-k result, small next to the notes table.
    """
    stored = ix.notes.select("notebook_id", "path", "title", "body", "section")
    return hits.join(stored, ["notebook_id", "path"])


def term_weights(ix: Index, hits: DataFrame, terms: list[str] | DataFrame,
                 field: str = DEFAULT_FIELD) -> DataFrame:
    """Per collection of ``hits``: map of query term to ``1 / (1 + df)``."""
    ts = ix.term_stats.filter(F.col("field") == field)
    if isinstance(terms, list):
        ts = ts.filter(F.col("term").isin(terms))
    else:
        ts = ts.join(terms.select("term").distinct(), "term", "left_semi")
    # A term absent from a notebook occurs in none of its notes, so it needs no weight.
    w = ts.join(hits.select("notebook_id").distinct(), "notebook_id", "left_semi").select(
        "notebook_id", "term", (F.lit(1.0) / (F.lit(1.0) + F.col("df"))).alias("w"))
    return w.groupBy("notebook_id").agg(
        F.map_from_entries(F.collect_list(F.struct("term", "w"))).alias("weights"))


def snippets(ix: Index, hits: DataFrame, terms: list[str] | DataFrame,
             max_bytes: int = SNIPPET_BYTES) -> DataFrame:
    """Add each hit's best body passage for the query's body ``terms``."""
    stored = ix.notes.select("notebook_id", "path", "body")
    with_body = hits.join(stored, ["notebook_id", "path"], "left")
    weights = term_weights(ix, hits, terms)
    out = with_body.join(weights, "notebook_id", "left")
    empty = F.create_map().cast("map<string,double>")
    snip = best_fragment(F.col("body"), F.coalesce(F.col("weights"), empty), max_bytes)
    return out.withColumn("snippet", snip).drop("body", "weights")


# --------------------------------------------------------------------------
# Query tables
# --------------------------------------------------------------------------

def token_clauses(items: DataFrame, collection: int = 0, field: str = DEFAULT_FIELD) -> DataFrame:
    """One ``should`` clause per analysed token of each item's ``text``.

    ``items`` has ``query_id, text``; repeated tokens stay separate clauses.
    """
    toks = items.select("query_id", F.posexplode(
        F.transform(analysed_terms(F.col("text")), lambda s: s["term"])).alias("clause_id", "text"))
    return toks.select("query_id", F.lit(collection).cast("bigint").alias("notebook_id"),
                       F.col("clause_id").cast("int"), F.lit("should").alias("occur"),
                       F.lit(field).alias("field"), "text", F.lit(1.0).alias("boost"))


def query_term_frequency(clauses: DataFrame, field_kinds: DataFrame) -> DataFrame:
    """How often each analysed term is searched: distinct queries and occurrences.

    Counts clauses on text fields (NULL means the default field); phrases
    contribute each of their tokens.
    """
    text_fields = F.broadcast(field_kinds.filter(F.col("kind") == "text").select("field"))
    c = (clauses.withColumn("field", F.coalesce(F.col("field"), F.lit(DEFAULT_FIELD)))
         .join(text_fields, "field", "left_semi"))
    terms = c.select("query_id", F.explode(
        F.transform(analysed_terms(F.col("text")), lambda s: s["term"])).alias("term"))
    return terms.groupBy("term").agg(F.count_distinct("query_id").alias("queries"),
                                     F.count(F.lit(1)).alias("occurrences"))
