"""Search results by how close together the searched words stand.

Notes are matched part by part, see :mod:`inkdex.operators.batch_matching`. A part has the positions
of the searched words in text order. At each, the last places of all words are known; the earliest of
these begins a stretch that holds them all, and each note's shortest one counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from inkdex.operators.batch_matching import closest_matches
from inkdex.operators.indexing import Index
from inkdex.operators.search import TOP_K, words_to_match
from inkdex.operators.spelling import searched_words


def closest_notes(ix: Index, clauses: DataFrame, queries: DataFrame | None = None, field_kinds: DataFrame | None = None,
                  k: int = TOP_K) -> DataFrame:
    """The ``k`` matching notes per query whose body holds all its words in the shortest stretch.

    Takes the tables of batch search. Words are those of ``must`` and ``should`` clauses on the
    body; queries with fewer than two give no rows. Returns ``query_id, rank, path, span,
    start_pos``; equal spans are ordered by path.
    """
    (words, postings, notes), _ = words_to_match(ix, clauses, queries, field_kinds)
    near = searched_words(clauses).join(clauses.select("query_id", "notebook_id").distinct(), "query_id")
    several = near.groupBy("query_id").agg(F.count("*").alias("n_words")).filter("n_words > 1")
    spans = closest_matches(words, near.join(several, "query_id", "left_semi"), postings, notes, k)
    order = Window.partitionBy("query_id").orderBy("span", "path")
    return (spans.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "path", "span", "start_pos"))
