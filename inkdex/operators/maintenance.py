"""Keeping a saved index current with the revision log.

A sync reads each notebook's cursor (the last revision its index reflects),
fixes the target revision (the notebook's highest commit) once, computes the
net change between the two snapshots in one aggregation, and applies it:
changed paths leave every index table and added or modified notes are
analysed anew. Only changed notes are tokenized. The new index and the
advanced cursors are written together as a new committed version, so the
cursor never runs ahead of the index and a replay is harmless.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inkdex.operators.indexing import (
    NOTE_COLUMNS,
    Index,
    build_postings,
    doc_lengths,
    field_stats,
    tasks_for,
    term_stats,
)
from inkdex.operators.ordered import neighbours, running
from inkdex.operators.versions import NOTE_FIELDS, dedupe_log, revision_diff, snapshot_at_revisions
from inkdex.operators.worktree import commit_working_tree
from inkdex.sources.revisions import RevisionLog
from inkdex.sources.storage import IndexStore, load_extra, load_index, materialize, save_table


def change_rows(changes: DataFrame):
    """The rows a change set adds: ``(removed_keys, notes, postings, doc_lengths)``.

    Only added and modified notes are analysed.
    """
    keys = changes.select("notebook_id", "path").distinct()
    upserts = changes.filter(F.col("status").isin("added", "modified")).select(*NOTE_COLUMNS)
    return keys, upserts, build_postings(upserts, tasks=tasks_for(changes)), doc_lengths(upserts)


def apply_changes(ix: Index, changes: DataFrame) -> Index:
    """Update ``ix`` with net ``changes`` (``notebook_id, path, status`` + fields).

    Every changed path leaves all tables; added and modified notes are
    indexed again. Statistics are recomputed from live notes only, so the
    result equals a rebuild. Applying the same changes twice is harmless and
    deleting an absent path does nothing.
    """
    keys, upserts, new_postings, new_lens = change_rows(changes)
    notes = ix.notes.join(keys, ["notebook_id", "path"], "left_anti").unionByName(upserts)
    # Old postings are dealt like new ones, so that joining and sorting them stays small too.
    postings = (ix.postings.repartition(tasks_for(ix.notes), "notebook_id", "path")
                .join(keys, ["notebook_id", "path"], "left_anti")
                .unionByName(new_postings))
    lens = (ix.doc_lengths.join(keys, ["notebook_id", "path"], "left_anti")
            .unionByName(new_lens))
    fstats = field_stats(lens)
    return Index(notes, postings, lens, term_stats(postings, fstats), fstats)


def latest_revisions(commits: DataFrame) -> DataFrame:
    """Each notebook's highest committed revision: ``notebook_id, target_rev``."""
    return commits.groupBy("notebook_id").agg(F.max("rev").alias("target_rev"))


def check_cursors(cursors: DataFrame, commits: DataFrame,
                  valid_in: DataFrame | None = None) -> DataFrame:
    """Cursors with ``target_rev`` and ``cursor_valid``.

    A cursor is valid when NULL (nothing indexed yet) or naming a commit of
    its own notebook, looked up in ``valid_in`` (default: ``commits``).
    """
    known = (commits if valid_in is None else valid_in).select("notebook_id", F.col("rev").alias("indexed_rev"),
                           F.lit(True).alias("_known")).distinct()
    c = (cursors.select("notebook_id", "indexed_rev")
         .join(known, ["notebook_id", "indexed_rev"], "left")
         .join(latest_revisions(commits), "notebook_id", "left"))
    valid = F.col("indexed_rev").isNull() | F.col("_known").isNotNull()
    return c.select("notebook_id", "indexed_rev", "target_rev", valid.alias("cursor_valid"))


def pending_changes(log: DataFrame, cursors: DataFrame, commits: DataFrame):
    """Net changes each notebook's next sync applies: ``(changes, bad_cursors)``.

    ``changes`` has ``notebook_id, path, status`` and the new note fields.
    """
    checked = check_cursors(cursors, commits)
    ok = checked.filter(F.col("cursor_valid") & F.col("target_rev").isNotNull())
    changes = revision_diff(log, ok, "indexed_rev", "target_rev")
    bad = checked.filter(~F.col("cursor_valid")).select("notebook_id", "indexed_rev")
    return changes, bad


def plan_sync(cursors: DataFrame, log: DataFrame, commits: DataFrame,
              valid_in: DataFrame | None = None):
    """The net changes to apply, the new cursors and the per-notebook report.

    Returns ``(changes, cursors, report)``. The changes are saved once in the
    scratch folder, and everything later reads them from there. A notebook
    whose cursor is at its target has none, so its log rows are not compared.
    """
    checked = materialize(check_cursors(cursors, commits, valid_in))
    behind = checked.filter(F.col("cursor_valid") & F.col("target_rev").isNotNull()
                            & ~F.col("indexed_rev").eqNullSafe(F.col("target_rev")))
    changes = save_table(revision_diff(log, behind, "indexed_rev", "target_rev"), "changes")
    counts = changes.groupBy("notebook_id").agg(
        *[F.count(F.when(F.col("status") == s, 1)).alias(s) for s in ("added", "modified", "deleted")])
    valid = F.col("cursor_valid")
    report = checked.join(counts, "notebook_id", "left").select(
        "notebook_id",
        F.when(valid, F.coalesce(F.col("target_rev"), F.col("indexed_rev")))
        .otherwise(F.col("indexed_rev")).alias("new_rev"),
        *[F.when(valid, F.coalesce(F.col(s), F.lit(0))).cast("bigint").alias(s)
          for s in ("added", "modified", "deleted")],
        F.when(valid, F.lit("ok")).otherwise(F.lit("bad_cursor")).alias("status"))
    new_cursors = checked.select("notebook_id", F.when(
        valid, F.coalesce("target_rev", "indexed_rev")).otherwise(F.col("indexed_rev")).alias("indexed_rev"))
    return changes, new_cursors, report


def initialize_store(store: IndexStore, log: DataFrame, cursors: DataFrame,
                     commits: DataFrame) -> str:
    """First version of a store: each notebook indexed at its own cursor.

    Notebooks whose cursor names no commit start empty and keep the cursor.
    """
    checked = check_cursors(cursors, commits).filter(F.col("cursor_valid"))
    notes = snapshot_at_revisions(log, checked.filter(F.col("indexed_rev").isNotNull()),
                                  "indexed_rev").select(*NOTE_COLUMNS)
    return store.publish_notes(notes, extra={"cursors": cursors.select("notebook_id", "indexed_rev")})


def publish_changes(store: IndexStore, parent: str, changes: DataFrame,
                    extra: dict[str, DataFrame]) -> str:
    """Publish saved ``changes`` as a delta version over the one at ``parent``."""
    keys, notes, postings, lens = change_rows(changes)
    _, path = store.publish_delta(parent, keys, notes, postings, lens, extra=extra)
    return path


def compact_store(store: IndexStore) -> str:
    """Publish the latest version once more as a full index, with its cursors.

    Searches read every delta since the last full version; run this from time
    to time, as its cost grows with the whole index.
    """
    _, path = _latest(store)
    _, new_path = store.publish(load_index(store.spark, path),
                                extra={"cursors": load_extra(store.spark, path, "cursors")})
    return new_path


def _latest(store: IndexStore) -> tuple[int, str]:
    latest = store.latest()
    if latest is None:
        raise FileNotFoundError(f"no committed index version under {store.root}")
    return latest


def sync_store(store: IndexStore, log: DataFrame, commits: DataFrame,
               valid_in: DataFrame | None = None) -> tuple[DataFrame, str]:
    """Sync the latest committed version of ``store`` and publish the result.

    Returns the report (``notebook_id, new_rev, added, modified, deleted,
    status``) and the folder of the current version. A sync that moves no
    cursor publishes nothing. Cursors must name a commit in ``valid_in``
    (default: ``commits``).
    """
    _, path = _latest(store)
    cursors = load_extra(store.spark, path, "cursors")
    changes, new_cursors, report = plan_sync(cursors, log, commits, valid_in)
    report = materialize(report)
    if new_cursors.exceptAll(cursors.select(*new_cursors.columns)).isEmpty():
        return report, path
    return report, publish_changes(store, path, changes, {"cursors": new_cursors, "report": report})


def commit_and_sync(store: IndexStore, history: RevisionLog, files: DataFrame,
                    notebooks: DataFrame) -> DataFrame:
    """Commit all working directories to ``history``, then sync ``store`` with it.

    A cursor that named no commit before this one stays bad: its notebook's files are
    committed, its index is left alone. Returns per notebook ``head_rev``, the number of
    paths ``committed``, ``status`` and, unless the cursor is bad, the paths ``indexed``
    and the ``live_notes`` and ``postings`` of the index afterwards.
    """
    before = materialize(history.commits)
    rows = history.append(commit_working_tree(files, notebooks, before, history.log))
    report, path = sync_store(store, history.log, history.commits, valid_in=before)
    ix = load_index(store.spark, path)
    committed = rows.groupBy("notebook_id").agg(F.count(F.lit(1)).alias("committed"))
    notes = ix.field_stats.filter("field = 'body'").select("notebook_id", F.col("n_docs").alias("live_notes"))
    postings = ix.term_stats.groupBy("notebook_id").agg(F.sum("df").alias("postings"))
    out = notebooks.select("notebook_id")
    for part in (latest_revisions(history.commits), committed, report, notes, postings):
        out = out.join(part, "notebook_id", "left")

    def if_ok(value) -> Column:
        return F.when(F.col("status") == "ok", F.coalesce(value, F.lit(0))).cast("bigint")

    return out.select(
        "notebook_id", F.col("target_rev").alias("head_rev"),
        F.coalesce("committed", F.lit(0)).cast("bigint").alias("committed"), "status",
        if_ok(F.col("added") + F.col("modified") + F.col("deleted")).alias("indexed"),
        if_ok(F.col("live_notes")).alias("live_notes"), if_ok(F.col("postings")).alias("postings"))


def sync_revision_steps(store: IndexStore, log: DataFrame, commits: DataFrame,
                        max_steps: int | None = None) -> DataFrame:
    """Catch up one revision at a time, publishing a version after each step.

    Step ``i`` applies, for every notebook still behind, its next pending
    commit (empty commits advance the cursor and change nothing). Progress
    is the cursors table of the latest committed version, so a stopped run
    resumes where it ended. Returns ``notebook_id, final_rev,
    revisions_applied`` for the notebooks with a valid starting cursor.
    """
    spark = log.sparkSession
    start = load_extra(spark, _latest(store)[1], "cursors")
    start_checked = check_cursors(start, commits).filter(F.col("cursor_valid"))
    log = dedupe_log(log)
    revs = commits.select("notebook_id", "rev").distinct()
    steps = 0
    while max_steps is None or steps < max_steps:
        _, path = store.latest()
        cursors = load_extra(spark, path, "cursors")
        checked = check_cursors(cursors, commits).filter(F.col("cursor_valid"))
        nxt = (checked.join(revs, "notebook_id")
               .filter(F.col("indexed_rev").isNull() | (F.col("rev") > F.col("indexed_rev")))
               .groupBy("notebook_id").agg(F.min("rev").alias("next_rev")))
        step = checked.join(nxt, "notebook_id").select("notebook_id", "indexed_rev", "next_rev")
        if step.isEmpty():
            break
        changes = save_table(revision_diff(log, step, "indexed_rev", "next_rev"), "changes")
        moved = step.select("notebook_id", F.col("next_rev").alias("_n"))
        new_cursors = (cursors.join(moved, "notebook_id", "left")
                       .select("notebook_id", F.coalesce("_n", "indexed_rev").alias("indexed_rev")))
        publish_changes(store, path, changes, {"cursors": new_cursors})
        steps += 1
    _, path = store.latest()
    final = load_extra(spark, path, "cursors")
    applied = (start_checked.join(revs, "notebook_id")
               .filter(F.col("indexed_rev").isNull() | (F.col("rev") > F.col("indexed_rev")))
               .groupBy("notebook_id").agg(F.count(F.lit(1)).alias("revisions_applied")))
    return (start_checked.select("notebook_id")
            .join(final.withColumnRenamed("indexed_rev", "final_rev"), "notebook_id")
            .join(applied, "notebook_id", "left")
            .select("notebook_id", "final_rev",
                    F.coalesce("revisions_applied", F.lit(0)).cast("bigint").alias("revisions_applied")))


def revision_changes(log: DataFrame, pending: DataFrame) -> DataFrame:
    """Net change of each pending revision against the revision before it.

    ``pending`` lists ``notebook_id, rev``. Each log row of a pending revision
    is compared with the previous row of its path: ``added`` (path not live
    before), ``modified`` (any field differs), ``deleted`` (a tombstone of a
    live path); rows that change nothing are left out.
    """
    rows = dedupe_log(log, ["deleted", *NOTE_FIELDS])
    prev = neighbours(rows, ["notebook_id", "path"], "rev").select(
        "notebook_id", "path", "rev", "prev_rev")
    before = rows.select("notebook_id", "path", F.col("rev").alias("prev_rev"),
                         F.struct("deleted", *NOTE_FIELDS).alias("_p"))
    rows = (rows.join(pending.select("notebook_id", "rev"), ["notebook_id", "rev"])
            .join(prev, ["notebook_id", "path", "rev"])
            .join(before, ["notebook_id", "path", "prev_rev"], "left"))
    was_live = F.col("_p").isNotNull() & ~F.col("_p.deleted")
    differs = F.lit(False)
    for f in NOTE_FIELDS:
        differs = differs | ~F.col(f).eqNullSafe(F.col("_p")[f])
    status = (F.when(F.col("deleted"), F.when(was_live, F.lit("deleted")))
              .when(~was_live, F.lit("added"))
              .when(differs, F.lit("modified")))
    return (rows.withColumn("status", status).filter(F.col("status").isNotNull())
            .select("notebook_id", "rev", "path", "status"))


def sync_each_revision(store: IndexStore, log: DataFrame, commits: DataFrame) -> DataFrame:
    """Catch up revision by revision, in one job and one published version.

    Every pending commit (rev above the cursor; empty commits included) is
    applied in revision order. The change each revision makes is computed
    for all revisions at once from the log, and applying them in order equals
    applying their composition, the net change from cursor to target. The new
    version records the per-revision changes and the cursor after each
    revision beside the index and the final cursors. Returns
    ``notebook_id, final_rev, revisions_applied``.
    """
    spark = log.sparkSession
    latest = _latest(store)
    cursors = load_extra(spark, latest[1], "cursors")
    checked = check_cursors(cursors, commits)
    valid = checked.filter(F.col("cursor_valid"))
    pending = (commits.select("notebook_id", "rev").distinct()
               .join(valid.select("notebook_id", "indexed_rev"), "notebook_id")
               .filter(F.col("indexed_rev").isNull() | (F.col("rev") > F.col("indexed_rev")))
               .select("notebook_id", "rev"))
    progress = running(pending.withColumn("_one", F.lit(1)), ["notebook_id"], ["rev"],
                       {"step": ("count", "_one")}).select(
        "notebook_id", F.col("step").cast("bigint"), F.col("rev").alias("indexed_rev"))
    ok = valid.filter(F.col("target_rev").isNotNull())
    net = save_table(revision_diff(log, ok, "indexed_rev", "target_rev"), "changes")
    final = checked.select("notebook_id", F.when(
        F.col("cursor_valid"), F.coalesce("target_rev", "indexed_rev")).otherwise(
        F.col("indexed_rev")).alias("indexed_rev"))
    path = publish_changes(store, latest[1], net, {
        "cursors": final, "cursor_progress": progress,
        "revision_changes": revision_changes(log, pending)})
    applied = load_extra(spark, path, "cursor_progress").groupBy("notebook_id").agg(
        F.count(F.lit(1)).alias("revisions_applied"))
    return (valid.select("notebook_id")
            .join(load_extra(spark, path, "cursors").withColumnRenamed("indexed_rev", "final_rev"),
                  "notebook_id")
            .join(applied, "notebook_id", "left")
            .select("notebook_id", "final_rev",
                    F.coalesce("revisions_applied", F.lit(0)).cast("bigint").alias("revisions_applied")))


def cursor_lag(notebooks: DataFrame, commits: DataFrame, log: DataFrame) -> DataFrame:
    """How far each notebook's index trails its history."""
    checked = check_cursors(notebooks.select("notebook_id", "indexed_rev"), commits)
    c = commits.select("notebook_id", "rev", "committed_at")
    latest_at = c.groupBy("notebook_id").agg(F.max_by("committed_at", "rev").alias("latest_at"))
    cursor_at = c.select("notebook_id", F.col("rev").alias("indexed_rev"),
                         F.col("committed_at").alias("cursor_at"))
    behind = (c.join(checked.select("notebook_id", "indexed_rev"), "notebook_id")
              .filter(F.col("indexed_rev").isNull() | (F.col("rev") > F.col("indexed_rev")))
              .groupBy("notebook_id").agg(F.count(F.lit(1)).alias("revs_behind")))
    rows = dedupe_log(log, []).join(checked.select("notebook_id", "indexed_rev"), "notebook_id")
    changed = (rows.filter(F.col("indexed_rev").isNull() | (F.col("rev") > F.col("indexed_rev")))
               .select("notebook_id", "path").distinct()
               .groupBy("notebook_id").agg(F.count(F.lit(1)).alias("changed_paths")))
    j = (notebooks.select("notebook_id", "created_at")
         .join(checked, "notebook_id", "left")
         .join(latest_at, "notebook_id", "left")
         .join(cursor_at, ["notebook_id", "indexed_rev"], "left")
         .join(behind, "notebook_id", "left")
         .join(changed, "notebook_id", "left"))
    since = F.coalesce(F.col("cursor_at"), F.col("created_at"))
    micros = (F.unix_micros(F.to_timestamp(F.col("latest_at")))
              - F.unix_micros(F.to_timestamp(since)))
    valid = F.col("cursor_valid")
    return j.select(
        "notebook_id", F.col("target_rev").alias("latest_rev"), valid.alias("cursor_valid"),
        F.when(valid, F.coalesce("revs_behind", F.lit(0))).cast("bigint").alias("revs_behind"),
        F.when(valid, F.coalesce("changed_paths", F.lit(0))).cast("bigint").alias("changed_paths"),
        F.when(valid, F.floor(micros / F.lit(1_000_000))).cast("bigint").alias("lag_seconds"))