"""Revision-log operators on the three-revision history and its diffs."""

import datetime as dt

import pytest

from inkdex.operators import versions as V
from inkdex.operators.maintenance import apply_changes
from inkdex.operators.indexing import build_index

LOG_SCHEMA = ("notebook_id bigint, rev bigint, path string, title string, body string, "
              "mtime string, section string, deleted boolean, committed_at timestamp_ntz")


def _log(spark):
    t = [dt.datetime(2024, 1, d) for d in (1, 2, 3)]
    return spark.createDataFrame([
        (1, 1, "a", None, "", None, None, False, t[0]),
        (1, 2, "b", None, "", None, None, False, t[1]),
        (1, 2, "c", None, "", None, None, False, t[1]),
        (1, 3, "b", None, None, None, None, True, t[2]),
        # a repeated delivery of the same change
        (1, 3, "b", None, None, None, None, True, t[2]),
    ], LOG_SCHEMA)


def _diff(spark, old, new):
    revs = spark.createDataFrame([(1, old, new)], "notebook_id bigint, old_rev bigint, new_rev bigint")
    return sorted((r["status"], r["path"]) for r in V.revision_diff(_log(spark), revs).collect())


def test_history_diffs(spark):
    assert _diff(spark, 1, 3) == [("added", "c")]
    assert _diff(spark, None, 3) == [("added", "a"), ("added", "c")]
    assert _diff(spark, 1, 2) == [("added", "b"), ("added", "c")]
    assert _diff(spark, 2, 3) == [("deleted", "b")]
    assert _diff(spark, 3, 3) == []


def test_snapshots_and_instants(spark):
    log = _log(spark)
    assert sorted(r["path"] for r in V.snapshot(log).collect()) == ["a", "c"]
    assert sorted(r["path"] for r in V.snapshot(log, dt.datetime(2024, 1, 2)).collect()) == ["a", "b", "c"]
    d = V.snapshot_diff(log, dt.datetime(2024, 1, 2), dt.datetime(2024, 1, 2))
    assert d.count() == 0


def test_edit_then_restore_is_no_change(spark):
    t = dt.datetime(2024, 1, 1)
    log = spark.createDataFrame([
        (1, 1, "x", None, "one", None, None, False, t),
        (1, 2, "x", None, "two", None, None, False, t + dt.timedelta(days=1)),
        (1, 3, "x", None, "one", None, None, False, t + dt.timedelta(days=2)),
        (1, 3, "y", None, None, None, None, True, t + dt.timedelta(days=2)),
    ], LOG_SCHEMA)
    assert V.snapshot_diff(log, t, t + dt.timedelta(days=3)).count() == 0


def test_diff_applied_to_old_gives_new(spark):
    log = _log(spark)
    t1, t2 = dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 3)
    old = build_index(V.snapshot(log, t1).drop("rev"))
    new = build_index(V.snapshot(log, t2).drop("rev"))
    changes = V.snapshot_diff(log, t1, t2)
    once = apply_changes(old, changes)
    twice = apply_changes(once, changes)
    for got in (once, twice):
        assert sorted(r["path"] for r in got.notes.collect()) == sorted(
            r["path"] for r in new.notes.collect())
        assert got.doc_lengths.exceptAll(new.doc_lengths).count() == 0


def test_append_revision(spark):
    log = _log(spark)
    commits = spark.createDataFrame([(1, r) for r in (1, 2, 3)], "notebook_id bigint, rev bigint")
    edits = spark.createDataFrame([(1, "a", None, "new", None, None, False),
                                   (1, "c", None, None, None, None, True)],
                                  "notebook_id bigint, path string, title string, body string, "
                                  "mtime string, section string, deleted boolean")
    rows = V.append_revision(commits, edits)
    got = sorted((r["rev"], r["path"], r["body"], r["deleted"]) for r in rows.collect())
    assert got == [(4, "a", "new", False), (4, "c", None, True)]


@pytest.mark.parametrize("sf", ["sf0.001"])
def test_snapshot_ignores_arrival_order(spark, data_dir, sf):
    log = spark.read.parquet(f"{data_dir}/{sf}/note_versions.parquet")
    a = V.snapshot(log)
    b = V.snapshot(log.orderBy("ingested_at").repartition(3))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _commits(spark):
    # Notebook 2 has a revision 9 that notebook 1 lacks.
    return spark.createDataFrame([(1, 1), (1, 2), (1, 3), (2, 9)], "notebook_id bigint, rev bigint")


def test_snapshot_at_revision(spark):
    def paths(rev):
        revs = spark.createDataFrame([(1, rev)], "notebook_id bigint, rev bigint")
        notes, unknown = V.snapshot_at_revision(_log(spark), _commits(spark), revs)
        return sorted((r["path"], r["at_rev"]) for r in notes.collect()), unknown.count()

    assert paths(2) == ([("a", 2), ("b", 2), ("c", 2)], 0)
    assert paths(None) == ([("a", 3), ("c", 3)], 0)
    assert paths(9) == ([], 1)


def test_named_revision_diff(spark):
    def changes(old, new):
        revs = spark.createDataFrame([(1, old, new)], "notebook_id bigint, old_rev bigint, new_rev bigint")
        rows, unknown = V.named_revision_diff(_log(spark), _commits(spark), revs)
        return sorted((r["status"], r["path"]) for r in rows.collect()), unknown.count()

    assert changes(1, None) == ([("added", "c")], 0)
    assert changes(3, 2) == ([("added", "b")], 0)
    assert changes(2, 3) == ([("deleted", "b")], 0)
    assert changes(9, 3) == changes(1, 9) == ([], 1)


def test_diff_law_on_the_revision_log(spark, data_dir):
    log = spark.read.parquet(f"{data_dir}/sf0.01/note_versions.parquet")
    t1, t2 = dt.datetime(2025, 1, 1), dt.datetime(2026, 1, 1)
    cols = ["notebook_id", "path", "title", "body", "mtime", "section"]
    old = V.snapshot(log, t1).select(*cols)
    new = V.snapshot(log, t2).select(*cols)
    d = V.snapshot_diff(log, t1, t2)
    applied = (old.join(d.select("notebook_id", "path"), ["notebook_id", "path"], "left_anti")
               .unionByName(d.filter(d.status != "deleted").select(*cols)))
    assert applied.exceptAll(new).count() == 0 and new.exceptAll(applied).count() == 0


def test_apply_changes_equals_rebuild_on_the_revision_log(spark, data_dir):
    log = spark.read.parquet(f"{data_dir}/sf0.001/note_versions.parquet")
    t1, t2 = dt.datetime(2025, 1, 1), dt.datetime(2026, 1, 1)
    cols = ["notebook_id", "path", "title", "body", "mtime", "section"]
    start = build_index(V.snapshot(log, t1).select(*cols))
    changes = V.snapshot_diff(log, t1, t2)
    twice = apply_changes(apply_changes(start, changes), changes)
    want = build_index(V.snapshot(log, t2).select(*cols))
    keys = ["notebook_id", "field", "term", "path", "tf", "positions"]
    a, b = twice.postings.select(*keys), want.postings.select(*keys)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    sa = twice.term_stats.select("notebook_id", "field", "term", "df")
    sb = want.term_stats.select("notebook_id", "field", "term", "df")
    assert sa.exceptAll(sb).count() == 0 and sb.exceptAll(sa).count() == 0
