"""Saving, reopening and refusing to overwrite an index; sync equals rebuild."""

import pytest
from pyspark.sql import functions as F

from inkdex.operators import indexing, maintenance, versions
from inkdex.operators.indexing import NOTE_COLUMNS, build_index
from inkdex.operators.search import search
from inkdex.sources.storage import IndexStore, fresh_dir, index_notes, load_extra, load_index, parent_version, save_index

SCHEMA = "notebook_id bigint, path string, title string, body string, mtime string, section string"


def test_empty_index_round_trip(spark):
    ix = build_index(spark.createDataFrame([], SCHEMA))
    target = fresh_dir(spark, "empty")
    saved = save_index(ix, target)
    again = load_index(spark, target)
    for name, df in again.tables().items():
        assert df.count() == 0
        assert df.schema.simpleString() == saved.tables()[name].schema.simpleString()
    assert search(again, should=["x"], notebook_id=0).count() == 0
    with pytest.raises(FileExistsError):
        save_index(again, target)


def test_round_trip_keeps_postings(spark, data_dir):
    log = spark.read.parquet(f"{data_dir}/sf0.001/note_versions.parquet")
    ix = build_index(versions.snapshot(log).select(*NOTE_COLUMNS))
    saved = save_index(ix, fresh_dir(spark, "ix"))
    a, b = ix.public_postings(), saved.public_postings()
    assert a.schema.simpleString() == b.schema.simpleString()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _rebuild(log):
    return build_index(versions.snapshot(log).select(*NOTE_COLUMNS))


def test_sync_equals_rebuild_and_replays(spark, data_dir):
    d = f"{data_dir}/sf0.001"
    log = spark.read.parquet(f"{d}/note_versions.parquet")
    commits = spark.read.parquet(f"{d}/commits.parquet")
    cursors = spark.read.parquet(f"{d}/notebooks.parquet").select("notebook_id", "indexed_rev")
    store = IndexStore(spark, fresh_dir(spark, "store"))
    maintenance.initialize_store(store, log, cursors, commits)
    report, path = maintenance.sync_store(store, log, commits)
    synced = load_index(spark, path)
    bad = {r["notebook_id"] for r in report.filter(F.col("status") == "bad_cursor").collect()}
    rebuilt = _rebuild(log)
    keep = F.col("notebook_id").isin(list(bad)) if bad else F.lit(False)
    cols = ["notebook_id", "field", "term", "path", "tf", "positions"]
    a = synced.postings.filter(~keep).select(*cols)
    b = rebuilt.postings.filter(~keep).select(*cols)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    ts_a = synced.term_stats.filter(~keep).select("notebook_id", "field", "term", "df")
    ts_b = rebuilt.term_stats.filter(~keep).select("notebook_id", "field", "term", "df")
    assert ts_a.exceptAll(ts_b).count() == 0
    second, unchanged = maintenance.sync_store(store, log, commits)
    assert unchanged == path and store.latest()[1] == path
    ok = second.filter(F.col("status") == "ok")
    assert ok.filter((F.col("added") + F.col("modified") + F.col("deleted")) != 0).count() == 0
    assert load_extra(spark, store.latest()[1], "cursors").count() == cursors.count()


def test_step_by_step_sync_matches_one_shot(spark, data_dir):
    d = f"{data_dir}/sf0.001"
    log = spark.read.parquet(f"{d}/note_versions.parquet")
    commits = spark.read.parquet(f"{d}/commits.parquet")
    nb = commits.groupBy("notebook_id").count().orderBy("count", "notebook_id").first()["notebook_id"]
    cursors = spark.createDataFrame([(nb, None)], "notebook_id bigint, indexed_rev bigint")
    c1 = commits.filter(F.col("notebook_id") == nb)
    steps = IndexStore(spark, fresh_dir(spark, "steps"))
    maintenance.initialize_store(steps, log, cursors, c1)
    maintenance.sync_revision_steps(steps, log, c1, max_steps=2)   # stop part way
    maintenance.sync_revision_steps(steps, log, c1)                # and resume
    batch = IndexStore(spark, fresh_dir(spark, "batch"))
    maintenance.initialize_store(batch, log, cursors, c1)
    out = maintenance.sync_each_revision(batch, log, c1).collect()
    assert out[0]["revisions_applied"] == c1.count()
    cols = ["notebook_id", "field", "term", "path", "tf", "positions"]
    a = load_index(spark, steps.latest()[1]).postings.select(*cols)
    b = load_index(spark, batch.latest()[1]).postings.select(*cols)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_delta_chain_matches_rebuild(spark, data_dir):
    d = f"{data_dir}/sf0.001"
    log = spark.read.parquet(f"{d}/note_versions.parquet")
    commits = spark.read.parquet(f"{d}/commits.parquet")
    nb = commits.groupBy("notebook_id").count().filter(F.col("count") >= 6) \
        .orderBy("count", "notebook_id").first()["notebook_id"]
    c1 = commits.filter(F.col("notebook_id") == nb)
    cursors = spark.createDataFrame([(nb, None)], "notebook_id bigint, indexed_rev bigint")
    store = IndexStore(spark, fresh_dir(spark, "chain"))
    maintenance.initialize_store(store, log, cursors, c1)
    maintenance.sync_revision_steps(store, log, c1)
    assert parent_version(spark, store.latest()[1]) is not None
    cols = ["notebook_id", "field", "term", "path", "tf", "positions"]
    got = load_index(spark, store.latest()[1])
    want = _rebuild(log.filter(F.col("notebook_id") == nb))
    a, b = got.postings.select(*cols), want.postings.select(*cols)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    ta = got.term_stats.select("notebook_id", "field", "term", "df", F.round("idf", 9))
    tb = want.term_stats.select("notebook_id", "field", "term", "df", F.round("idf", 9))
    assert ta.exceptAll(tb).count() == 0 and tb.exceptAll(ta).count() == 0
    assert sorted(got.field_stats.collect()) == sorted(want.field_stats.collect())
    full = maintenance.compact_store(store)
    assert parent_version(spark, full) is None
    c = load_index(spark, full).postings.select(*cols)
    assert c.exceptAll(b).count() == 0 and b.exceptAll(c).count() == 0
    assert load_extra(spark, full, "cursors").first()["indexed_rev"] == c1.agg(F.max("rev")).first()[0]


def test_sync_with_a_cursor_naming_no_commit(spark, data_dir):
    d = f"{data_dir}/sf0.001"
    log = spark.read.parquet(f"{d}/note_versions.parquet")
    commits = spark.read.parquet(f"{d}/commits.parquet")
    nb = commits.select("notebook_id").first()["notebook_id"]
    c1 = commits.filter(F.col("notebook_id") == nb)
    # A cursor value chosen to match no commit of the notebook.
    cursors = spark.createDataFrame([(nb, -5)], "notebook_id bigint, indexed_rev bigint")
    store = IndexStore(spark, fresh_dir(spark, "bad-cursor"))
    maintenance.initialize_store(store, log, cursors, c1)
    report, path = maintenance.sync_store(store, log, c1)
    row = report.collect()[0]
    assert (row["status"], row["new_rev"], row["added"]) == ("bad_cursor", -5, None)
    assert load_extra(spark, path, "cursors").collect()[0]["indexed_rev"] == -5
    assert load_index(spark, path).notes.count() == 0


def test_pending_changes_are_what_sync_applies(spark, data_dir):
    d = f"{data_dir}/sf0.001"
    log = spark.read.parquet(f"{d}/note_versions.parquet")
    commits = spark.read.parquet(f"{d}/commits.parquet")
    cursors = spark.read.parquet(f"{d}/notebooks.parquet").select("notebook_id", "indexed_rev")
    pending, bad = maintenance.pending_changes(log, cursors, commits)
    counts = {(r["notebook_id"], r["status"]): r["count"]
              for r in pending.groupBy("notebook_id", "status").count().collect()}
    store = IndexStore(spark, fresh_dir(spark, "pending"))
    maintenance.initialize_store(store, log, cursors, commits)
    report, _ = maintenance.sync_store(store, log, commits)
    bad_ids = {r["notebook_id"] for r in bad.collect()}
    for r in report.collect():
        if r["notebook_id"] in bad_ids:
            assert r["status"] == "bad_cursor"
            continue
        for s in ("added", "modified", "deleted"):
            assert r[s] == counts.get((r["notebook_id"], s), 0)


def test_more_text_gives_more_tasks_not_larger_ones(spark, monkeypatch):
    monkeypatch.setattr(indexing, "TASK_BYTES", 1000)
    notes = spark.range(200).selectExpr("1L notebook_id", "concat('n', id) path", "'t' title", "repeat('b a B ', 20) body",
                                        "string(null) mtime", "'' section")
    folder = fresh_dir(spark, "many-tasks")
    postings = index_notes(notes, folder).postings
    assert len(postings.inputFiles()) > 20  # 24,000 bytes of text
    assert postings.count() == 600
    a = postings.filter("path = 'n7' and term = 'a'").first()
    assert (a.tf, a.positions, a.dl_q) == (20, list(range(1, 60, 3)), 60)
