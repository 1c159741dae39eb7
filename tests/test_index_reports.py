"""Index reports: most widespread terms and index size, against direct counts."""

from pyspark.sql import functions as F

from inkdex.operators import versions
from inkdex.operators.indexing import NOTE_COLUMNS, build_index, index_size, term_dictionary, top_terms


def test_top_terms_order_and_cut(spark, data_dir):
    log = spark.read.parquet(f"{data_dir}/sf0.01/note_versions.parquet")
    ix = build_index(versions.snapshot(log).select(*NOTE_COLUMNS))
    got = top_terms(ix.postings).collect()
    by_nb = {}
    for r in got:
        by_nb.setdefault(r["notebook_id"], []).append(r)
    exact = {}
    for r in term_dictionary(ix.postings).collect():
        exact.setdefault(r["notebook_id"], []).append((-r["df"], -r["cf"], r["term"]))
    for nb, rows in by_nb.items():
        rows.sort(key=lambda r: r["rank"])
        assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1))
        want = sorted(exact[nb])[:20]
        assert [(-r["df"], -r["cf"], r["term"]) for r in rows] == want


def test_index_size_matches_tables(spark, data_dir):
    log = spark.read.parquet(f"{data_dir}/sf0.001/note_versions.parquet")
    ix = build_index(versions.snapshot(log).select(*NOTE_COLUMNS))
    got = {r["notebook_id"]: r for r in index_size(ix).collect()}
    posts = {r["notebook_id"]: r["count"] for r in ix.postings.groupBy("notebook_id").count().collect()}
    notes = {r["notebook_id"]: r["count"] for r in ix.notes.groupBy("notebook_id").count().collect()}
    toks = {r["notebook_id"]: r["t"] for r in
            ix.doc_lengths.groupBy("notebook_id").agg(F.sum("dl").alias("t")).collect()}
    for nb, r in got.items():
        assert r["live_notes"] == notes[nb]
        assert r["postings"] == posts.get(nb, 0)
        assert r["tokens"] == toks[nb]
