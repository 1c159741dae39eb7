"""Estimates with stated error bounds, computed in one pass with sketches.

* Vocabulary size per notebook: HyperLogLog++ (``approx_count_distinct``)
  with a 1% relative standard deviation.
* Body-length quantiles per notebook: Greenwald-Khanna summaries
  (``percentile_approx``) with rank error below 1/accuracy.
* Frequent terms: an exact distributed count (map-side combined), which
  trivially meets any error bound and costs one aggregation.
* Hits per query: exact counts from the matching plan without the top-k cut.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

QUANTILES = (0.5, 0.9, 0.99)


def approx_distinct_terms(tokens: DataFrame, field: str = "body", rsd: float = 0.01) -> DataFrame:
    """Estimated distinct terms of ``field`` per notebook, from tokens or postings."""
    return (tokens.filter(F.col("field") == field).groupBy("notebook_id")
            .agg(F.approx_count_distinct("term", rsd).cast("bigint").alias("est_terms")))


def approx_note_length_quantiles(doc_lens: DataFrame, field: str = "body",
                                 quantiles=QUANTILES, accuracy: int = 10000) -> DataFrame:
    """Estimated quantiles of kept-token length per notebook."""
    qs = list(quantiles)
    per = (doc_lens.filter(F.col("field") == field).groupBy("notebook_id")
           .agg(F.percentile_approx("dl", qs, accuracy).alias("v")))
    qarr = F.array(*[F.lit(float(q)) for q in qs])
    return per.select("notebook_id", F.inline(F.arrays_zip(qarr.alias("q"), F.col("v").alias("dl_est")))) \
        .select("notebook_id", F.col("q").cast("double").alias("q"),
                F.col("dl_est").cast("bigint").alias("dl_est"))


def top_terms_overall(tokens: DataFrame, n: int = 100, field: str = "body") -> DataFrame:
    """The ``n`` most frequent terms over all notebooks with their counts."""
    cf = tokens.filter(F.col("field") == field).groupBy("term").agg(F.count(F.lit(1)).alias("est_cf"))
    return cf.orderBy(F.desc("est_cf"), F.asc("term")).limit(n)


def hit_counts(hits: DataFrame, queries: DataFrame) -> DataFrame:
    """Matches per query before any top-k cut; 0 for queries with none.

    A row of ``hits`` stands for one match, or for as many as its ``notes`` says.
    """
    matches = F.sum("notes") if "notes" in hits.columns else F.count(F.lit(1))
    counts = hits.groupBy("query_id").agg(matches.alias("est_hits"))
    return (queries.select("query_id").join(counts, "query_id", "left")
            .select("query_id", F.coalesce("est_hits", F.lit(0)).cast("bigint").alias("est_hits")))
