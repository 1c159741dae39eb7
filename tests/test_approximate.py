"""Estimates stay within their stated error bounds on the revision log."""

from pyspark.sql import functions as F

from inkdex.operators import approximate as A
from inkdex.operators import versions
from inkdex.operators.indexing import NOTE_COLUMNS, build_index, doc_lengths, term_dictionary


def test_distinct_terms_within_five_percent(spark, data_dir):
    log = spark.read.parquet(f"{data_dir}/sf0.01/note_versions.parquet")
    ix = build_index(versions.snapshot(log).select(*NOTE_COLUMNS))
    est = A.approx_distinct_terms(ix.postings)
    exact = term_dictionary(ix.postings).groupBy("notebook_id").agg(F.count(F.lit(1)).alias("n"))
    rows = est.join(exact, "notebook_id").collect()
    within = [abs(r["est_terms"] - r["n"]) <= 0.05 * r["n"] for r in rows]
    assert sum(within) >= 0.95 * len(rows)
    assert all(r["est_terms"] > 0 for r in rows)


def test_length_quantiles_have_bounded_rank_error(spark, data_dir):
    log = spark.read.parquet(f"{data_dir}/sf0.01/note_versions.parquet")
    lens = doc_lengths(versions.snapshot(log).select(*NOTE_COLUMNS)).filter(F.col("field") == "body")
    est = {(r["notebook_id"], r["q"]): r["dl_est"] for r in A.approx_note_length_quantiles(lens).collect()}
    per_nb = {}
    for r in lens.select("notebook_id", "dl").collect():
        per_nb.setdefault(r["notebook_id"], []).append(r["dl"])
    for nb, values in per_nb.items():
        values.sort()
        n = len(values)
        for q in (0.5, 0.9, 0.99):
            v = est[(nb, q)]
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, (nb, q, v)
            assert min(abs(rk - q * n) for rk in ranks) <= max(1, 0.01 * n)
