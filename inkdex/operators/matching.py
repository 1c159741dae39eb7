"""Single-clause predicates and the Boolean algebra over their hits.

Every predicate returns *hits*: ``notebook_id, path, score``, one row per
matching live note of every collection in the index. The combinators take
and return hits, so a parenthesised query is plain function composition::

    all_of(any_of(match_term(ix, "jumps"), match_term(ix, "wine")),
           match_term(ix, "red"))

Term, phrase, field and path predicates reuse the query engine of
:mod:`inkdex.operators.search`, with the analysed operand pushed into the
postings scan as a term filter.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkdex.functions.text import DEFAULT_FIELD, KEY_FIELD, TEXT_FIELDS, idf
from inkdex.operators.indexing import Index
from inkdex.operators.search import analyse_literal, analyse_literals, literal_hits

HIT_COLUMNS = ["notebook_id", "path", "score"]


def text_fields_of(field_kinds: DataFrame | None) -> list[str]:
    """Names of the analysed fields in a ``field, kind`` schema table.

    The schema table is a fixed handful of rows, so it is read on the driver.
    """
    if field_kinds is None:
        return list(TEXT_FIELDS)
    return [r["field"] for r in field_kinds.filter(F.col("kind") == "text").select("field").collect()]


def _require_text_field(field: str, field_kinds: DataFrame | None) -> None:
    if field not in text_fields_of(field_kinds):
        raise ValueError(f"not a text field of the index schema: {field!r}")


def _empty_hits(ix: Index) -> DataFrame:
    return ix.notes.sparkSession.createDataFrame([], "notebook_id bigint, path string, score double")


def _run(ix: Index, rows: list[tuple], terms: list[str]) -> DataFrame:
    spark = ix.notes.sparkSession
    toks = analyse_literals(spark, [r[3] for r in rows])
    analysed = {r[0]: ([] if r[2] == KEY_FIELD else t) for r, t in zip(rows, toks)}
    return literal_hits(ix, rows, analysed).select(*HIT_COLUMNS)


def match_term(ix: Index, word: str, field: str = DEFAULT_FIELD,
               field_kinds: DataFrame | None = None) -> DataFrame:
    """Notes whose ``field`` holds the analysed ``word``, scored by BM25.

    ``word`` must analyse to at most one token: none gives no rows, several
    is an error (use :func:`match_phrase`).
    """
    _require_text_field(field, field_kinds)
    terms = analyse_literal(ix.notes.sparkSession, word)
    if not terms:
        return _empty_hits(ix)
    if len(terms) > 1:
        raise ValueError(f"{word!r} analyses to several tokens; use match_phrase")
    return _run(ix, [(0, "should", field, word, 1.0)], terms)


def match_phrase(ix: Index, text: str, field: str = DEFAULT_FIELD,
                 field_kinds: DataFrame | None = None) -> DataFrame:
    """Notes holding the analysed words of ``text`` adjacent and in order.

    ``tf`` counts start positions, overlaps included; the IDF is the sum of
    the tokens' IDFs. One token behaves as :func:`match_term`.
    """
    _require_text_field(field, field_kinds)
    terms = analyse_literal(ix.notes.sparkSession, text)
    if not terms:
        return _empty_hits(ix)
    return _run(ix, [(0, "should", field, text, 1.0)], terms)


def match_field(ix: Index, field: str, text: str,
                field_kinds: DataFrame | None = None) -> DataFrame:
    """Search one named text field with that field's own statistics."""
    return match_phrase(ix, text, field, field_kinds)


def match_path(ix: Index, key: str) -> DataFrame:
    """The note whose path equals ``key`` exactly, in every collection.

    Scores the IDF at ``df = 1``, since term frequency and both lengths are 1.
    """
    return _run(ix, [(0, "should", KEY_FIELD, key, 1.0)], [])


def path_hits(notes: DataFrame, key: str) -> DataFrame:
    """Like :func:`match_path`, from the live notes alone, without an index."""
    counts = notes.groupBy("notebook_id").agg(F.count(F.lit(1)).alias("n_docs"))
    found = notes.filter(F.col("path") == key).select("notebook_id", "path")
    return found.join(counts, "notebook_id").select("notebook_id", "path", idf(F.col("n_docs"), F.lit(1)).alias("score"))


def match_range(ix: Index, field: str = DEFAULT_FIELD, lo: str | None = None,
                hi: str | None = None, include_lo: bool = True, include_hi: bool = True,
                field_kinds: DataFrame | None = None) -> DataFrame:
    """Notes with any term of ``field`` between ``lo`` and ``hi``; score 1.

    Terms compare in UTF-8 byte order. Bounds of a text field are analysed
    and must give exactly one token each; ``path`` bounds are raw. ``None``
    leaves that end open.
    """
    spark = ix.notes.sparkSession
    if field == KEY_FIELD:
        lo_t, hi_t, col, src = lo, hi, F.col("path"), ix.notes
    else:
        _require_text_field(field, field_kinds)
        bounds = []
        for bound in (lo, hi):
            if bound is None:
                bounds.append(None)
                continue
            toks = analyse_literal(spark, bound)
            if len(toks) != 1:
                raise ValueError(f"range bound {bound!r} must analyse to exactly one token")
            bounds.append(toks[0])
        lo_t, hi_t = bounds
        col, src = F.col("term"), ix.postings.filter(F.col("field") == field)
    cond = F.lit(True)
    if lo_t is not None:
        cond = cond & ((col >= F.lit(lo_t)) if include_lo else (col > F.lit(lo_t)))
    if hi_t is not None:
        cond = cond & ((col <= F.lit(hi_t)) if include_hi else (col < F.lit(hi_t)))
    matched = src.filter(cond).select("notebook_id", "path").distinct()
    return matched.withColumn("score", F.lit(1.0))


def match_all(ix: Index) -> DataFrame:
    """Every live note with score 1, empty notes included."""
    return ix.notes.select("notebook_id", "path", F.lit(1.0).alias("score"))


def any_of(*hits: DataFrame) -> DataFrame:
    """Union of hits; scores of notes matched more than once add up."""
    u = reduce(lambda a, b: a.unionByName(b), [h.select(*HIT_COLUMNS) for h in hits])
    return u.groupBy("notebook_id", "path").agg(F.sum("score").alias("score"))


def all_of(*hits: DataFrame) -> DataFrame:
    """Intersection of hits; scores add up.

    Implemented as a union and a count per note rather than a chain of joins,
    so the plan is one aggregation whatever the number of inputs.
    """
    n = len(hits)
    u = reduce(lambda a, b: a.unionByName(b), [h.select(*HIT_COLUMNS) for h in hits])
    g = u.groupBy("notebook_id", "path").agg(F.sum("score").alias("score"),
                                               F.count(F.lit(1)).alias("_n"))
    return g.filter(F.col("_n") == n).select(*HIT_COLUMNS)


def exclude(hits: DataFrame, unwanted: DataFrame) -> DataFrame:
    """Hits whose note is absent from ``unwanted``; scores unchanged."""
    return hits.select(*HIT_COLUMNS).join(
        unwanted.select("notebook_id", "path"), ["notebook_id", "path"], "left_anti")


def prefer(required: DataFrame, optional: DataFrame) -> DataFrame:
    """Required hits, raised by the score of optional hits on the same note."""
    opt = optional.select("notebook_id", "path", F.col("score").alias("_opt"))
    return (required.select(*HIT_COLUMNS).join(opt, ["notebook_id", "path"], "left")
            .select("notebook_id", "path",
                    (F.col("score") + F.coalesce(F.col("_opt"), F.lit(0.0))).alias("score")))


def boost(hits: DataFrame, factor: float = 3.0) -> DataFrame:
    """Multiply every score by a non-negative ``factor``."""
    if factor < 0:
        raise ValueError("boost factor must be non-negative")
    return hits.select("notebook_id", "path", (F.col("score") * F.lit(float(factor))).alias("score"))

