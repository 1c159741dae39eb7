"""Merging two copies of a notebook that were edited apart from each other.

Both copies began as the same *base*. Notes are merged line by line: a copy's edit is the block
of base lines that is left between the leading and the trailing lines it still shares with the
base. Edits of two blocks with at least one untouched line between them both apply; edits that
touch or overlap conflict, and so does an edit of a note that the other copy deleted.

All of it runs as column expressions; each copy is shuffled once, by notebook and path.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEY = ["notebook_id", "path"]


def _shared(a: Column, b: Column) -> Column:
    """How many leading elements two arrays share."""
    same = F.zip_with(a, b, lambda x, y: F.coalesce(x == y, F.lit(False)))
    first = F.array_position(same, F.lit(False))
    return F.when(first > 0, first - 1).otherwise(F.size(same)).cast("int")


def _edit(base: Column, copy: Column) -> Column:
    """The base lines that a copy replaced, as ``start`` and ``end`` from 0, and the ``lines`` it has there."""
    start = _shared(base, copy)
    rest = lambda lines: F.slice(lines, start + 1, F.size(lines))
    trailing = _shared(F.reverse(rest(base)), F.reverse(rest(copy)))
    return F.struct(start.alias("start"), (F.size(base) - trailing).cast("int").alias("end"),
                    F.slice(copy, start + 1, F.size(copy) - trailing - start).alias("lines"))


def merge_copies(base: DataFrame, a: DataFrame, b: DataFrame) -> DataFrame:
    """One row per note of any copy: ``notebook_id, path, outcome, merged_body, a_body, b_body``.

    Each input has ``notebook_id, path, body`` (a NULL body is empty). ``outcome`` is ``kept``
    (neither copy changed the note), ``a`` or ``b`` (only that one did), ``same`` (both ended alike),
    ``merged`` or ``conflict``. ``merged_body`` is NULL for deleted and for conflicting notes; ``a_body``
    and ``b_body`` are NULL where a copy lacks the note.
    """
    named = [df.select(*KEY, F.coalesce("body", F.lit("")).alias(name)) for df, name in ((base, "o"), (a, "a"), (b, "b"))]
    notes = named[0].join(named[1], KEY, "full").join(named[2], KEY, "full")
    a_kept, b_kept = F.col("a").eqNullSafe(F.col("o")), F.col("b").eqNullSafe(F.col("o"))
    simple = (F.when(a_kept & b_kept, "kept").when(b_kept, "a").when(a_kept, "b")
              .when(F.col("a").eqNullSafe(F.col("b")), "same"))
    both = simple.isNull() & F.col("o").isNotNull() & F.col("a").isNotNull() & F.col("b").isNotNull()
    lines = {c: F.split(F.col(c), "\n", -1) for c in "oab"}
    edits = (notes.withColumn("simple", simple)
             .withColumn("lines", F.when(both, lines["o"]))
             .withColumn("x", F.when(both, _edit(F.col("lines"), lines["a"])))
             .withColumn("y", F.when(both, _edit(F.col("lines"), lines["b"])))
             .withColumn("x_first", F.col("x.start") < F.col("y.start")))
    edits = (edits.withColumn("first", F.when(F.col("x_first"), F.col("x")).otherwise(F.col("y")))
             .withColumn("second", F.when(F.col("x_first"), F.col("y")).otherwise(F.col("x"))))
    apart = F.coalesce(F.col("first.end") < F.col("second.start"), F.lit(False))
    base_lines = lambda start, end: F.slice("lines", start + 1, end - start)
    text = F.array_join(F.concat(
        base_lines(F.lit(0), F.col("first.start")), F.col("first.lines"),
        base_lines(F.col("first.end"), F.col("second.start")), F.col("second.lines"),
        base_lines(F.col("second.end"), F.size("lines"))), "\n")
    outcome = F.coalesce("simple", F.when(apart, "merged").otherwise("conflict"))
    result = F.when(F.col("outcome").isin("a", "same"), F.col("a")).when(F.col("outcome").isin("b", "kept"), F.col("b"))
    return (edits.withColumn("outcome", outcome)
            .select(*KEY, "outcome", result.when(F.col("outcome") == "merged", text).alias("merged_body"),
                    F.col("a").alias("a_body"), F.col("b").alias("b_body")))
