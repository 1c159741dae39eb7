"""Revision-log operators: deduplication, snapshots, diffs and new revisions.

The revision log (``note_versions``) holds one row per path changed in a
revision: ``notebook_id, rev, path, title, body, mtime, section, deleted,
committed_at, ingested_at``. A path keeps its state until a later revision
changes it, and a tombstone (``deleted``) removes it.

Snapshots are computed with one grouped aggregation per ``(notebook_id,
path)``: the maximum of ``struct(rev, ...)`` keeps the newest row. Spark aggregates
partially before it gathers a path, so a path edited millions of times is reduced to
one row per task instead of landing whole in one task.
Repeated rows (same notebook, path and revision) collapse for free.

Aggregating text means sorting it. A task that reads the log may get a whole row group of
a large file, so the rows are dealt out first and every task sorts a small share.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LOG_KEY = ["notebook_id", "path", "rev"]
NOTE_FIELDS = ["title", "body", "mtime", "section"]
NOTE_COLUMNS = ["notebook_id", "path", *NOTE_FIELDS]


def dedupe_log(log: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Drop repeated deliveries of a log row.

    Rows that agree on notebook, path and revision are copies of one change,
    so the key alone identifies a row. ``columns`` projects first, so the
    shuffle carries only what the caller needs.
    """
    cols = columns or log.columns
    keep = list(dict.fromkeys([*LOG_KEY, *cols]))
    return _dealt(log.select(*keep)).dropDuplicates(LOG_KEY)


def _dealt(log: DataFrame) -> DataFrame:
    """Log rows spread over the tasks of a shuffle, the revisions of one path too."""
    return log.repartition(*LOG_KEY)


def _state(cols: list[str]) -> Column:
    return F.struct(*[F.col(c) for c in cols])


def latest_rows(log: DataFrame, keys: list[str] | None = None,
                extra: list[str] | None = None) -> DataFrame:
    """Newest row per ``keys`` (default notebook and path), tombstones included.

    Returns the key columns, ``rev``, ``deleted``, the note fields and any
    ``extra`` log columns.
    """
    keys = keys or ["notebook_id", "path"]
    carried = ["rev", "deleted", *NOTE_FIELDS, *(extra or [])]
    carried = [c for c in dict.fromkeys(carried) if c not in keys]
    # rev leads the struct, so the struct maximum is the newest row.
    latest = _dealt(log).groupBy(*keys).agg(F.max(_state(carried)).alias("s"))
    return latest.select(*keys, *[F.col("s")[c].alias(c) for c in carried])


def instant(at: _dt.datetime | str) -> Column:
    """A UTC wall-clock instant, whatever the driver's or the session's time zone."""
    return F.lit(str(at)).cast("timestamp_ntz")


def utc_now() -> _dt.datetime:
    """The current time as a UTC wall-clock value."""
    return _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)


def snapshot(log: DataFrame, as_of: _dt.datetime | str | None = None,
             extra: list[str] | None = None) -> DataFrame:
    """Live notes of every notebook, latest or as of an instant.

    ``as_of`` keeps only rows committed at or before it; arrival time does
    not matter. Returns ``notebook_id, path, rev, title, body, mtime,
    section`` plus ``extra`` columns.
    """
    rows = log
    if as_of is not None:
        rows = rows.filter(F.col("committed_at") <= instant(as_of))
    latest = latest_rows(rows, extra=extra)
    return latest.filter(~F.col("deleted")).select(
        "notebook_id", "path", "rev", *NOTE_FIELDS, *(extra or []))


def snapshot_at_revisions(log: DataFrame, cursors: DataFrame,
                          rev_col: str = "rev") -> DataFrame:
    """Live notes of each notebook at its own revision.

    ``cursors`` has ``notebook_id`` and ``rev_col``; a NULL revision means the
    empty collection. Rows newer than a notebook's cursor are ignored.
    """
    c = cursors.select("notebook_id", F.col(rev_col).alias("_upto"))
    rows = log.join(c, "notebook_id").filter(F.col("rev") <= F.col("_upto")).drop("_upto")
    return snapshot(rows)


def check_revisions(revs: DataFrame, commits: DataFrame, column: str = "rev"):
    """Split named revisions into known and unknown ones: ``(known, unknown)``.

    Revision numbers belong to a notebook: one that no commit of that same notebook
    has is unknown. A NULL in ``column`` stands for the notebook's latest revision.
    """
    latest = commits.groupBy("notebook_id").agg(F.max("rev").alias("_latest"))
    named = (revs.join(latest, "notebook_id", "left")
             .withColumn(column, F.coalesce(F.col(column), "_latest")).drop("_latest"))
    there = commits.select("notebook_id", F.col("rev").alias(column))
    return (named.join(there, ["notebook_id", column], "left_semi"),
            named.join(there, ["notebook_id", column], "left_anti"))


def snapshot_at_revision(log: DataFrame, commits: DataFrame, revs: DataFrame):
    """Each notebook's notes at a revision of its own: ``(notes, unknown)``.

    ``revs`` holds ``notebook_id, rev`` (NULL: the latest). Notes have ``at_rev``, the
    named revision, beside the columns of :func:`snapshot`; notebooks whose revision is
    unknown have none and are listed in ``unknown``.
    """
    known, unknown = check_revisions(revs.select("notebook_id", "rev"), commits)
    rows = log.join(known.withColumnRenamed("rev", "at_rev"), "notebook_id").filter("rev <= at_rev")
    return snapshot(rows, extra=["at_rev"]), unknown


def _fields_differ(a: str, b: str) -> Column:
    """True when any note field differs between structs ``a`` and ``b``."""
    cond = F.lit(False)
    for f in NOTE_FIELDS:
        cond = cond | ~F.col(a)[f].eqNullSafe(F.col(b)[f])
    return cond


def _two_state_diff(log: DataFrame, old_filter: Column | None,
                    new_filter: Column | None, keys: list[str]) -> DataFrame:
    """Net change per key between two cuts of the log, in one aggregation.

    Each cut is a boolean over log rows (``None``: no rows for the old side,
    every row for the new side). A single ``groupBy`` computes both end states
    of each path, so the diff needs no join between two snapshots.
    """
    state = _state(["rev", "deleted", *NOTE_FIELDS])
    # rev leads the struct, so each maximum is the newest row of its cut.
    old = F.max(F.when(old_filter if old_filter is not None else F.lit(False), state))
    new = F.max(F.when(new_filter, state)) if new_filter is not None else F.max(state)
    ends = _dealt(log).groupBy(*keys).agg(old.alias("o"), new.alias("n"))
    o_live = F.col("o").isNotNull() & ~F.coalesce(F.col("o")["deleted"], F.lit(True))
    n_live = F.col("n").isNotNull() & ~F.coalesce(F.col("n")["deleted"], F.lit(True))
    status = (F.when(~o_live & n_live, F.lit("added"))
              .when(o_live & ~n_live, F.lit("deleted"))
              .when(o_live & n_live & _fields_differ("o", "n"), F.lit("modified")))
    out = ends.withColumn("status", status).filter(F.col("status").isNotNull())
    return out.select(
        *keys, "status",
        *[F.when(F.col("status") != "deleted", F.col("n")[f]).alias(f) for f in NOTE_FIELDS],
        F.when(n_live, F.col("n")["rev"]).alias("rev"),
        F.when(o_live, F.col("o")["body"]).alias("old_body"),
    )


def snapshot_diff(log: DataFrame, t1: _dt.datetime | str | None,
                  t2: _dt.datetime | str | None = None) -> DataFrame:
    """Net added, modified and deleted notes between two instants.

    ``t1=None`` compares against the empty collection; ``t2=None`` means the
    latest state. Returns ``notebook_id, path, status`` and the new note
    fields (NULL for deletions). A note deleted and restored, or edited and
    restored, between the two instants does not appear.
    """
    ts = F.col("committed_at")
    old = None if t1 is None else ts <= instant(t1)
    new = None if t2 is None else ts <= instant(t2)
    return _two_state_diff(log, old, new, ["notebook_id", "path"]).drop("old_body")


def revision_diff(log: DataFrame, revs: DataFrame, old_col: str = "old_rev",
                  new_col: str = "new_rev") -> DataFrame:
    """Net change of each notebook between two of its revisions.

    ``revs`` holds ``notebook_id`` with an old (NULL: empty collection) and a
    new revision. Only notebooks listed in ``revs`` appear.
    """
    return _between_revisions(log, revs, old_col, new_col).drop("old_body")


def _between_revisions(log: DataFrame, revs: DataFrame, old_col: str, new_col: str) -> DataFrame:
    r = revs.select("notebook_id", F.col(old_col).alias("_old"), F.col(new_col).alias("_new"))
    # ``greatest`` skips NULLs; the old revision may be later than the new one.
    rows = log.join(r, "notebook_id").filter(F.col("rev") <= F.greatest("_old", "_new"))
    old = F.col("_old").isNotNull() & (F.col("rev") <= F.col("_old"))
    new = F.col("rev") <= F.col("_new")
    return _two_state_diff(rows, old, new, ["notebook_id", "path"])


def named_revision_diff(log: DataFrame, commits: DataFrame, revs: DataFrame):
    """Net change between two named revisions of each notebook: ``(changes, unknown)``.

    ``revs`` holds ``notebook_id, old_rev, new_rev``; without an old revision all notes
    are added, without a new one the latest is taken. Changes are ``notebook_id, path,
    status, old_body, new_body``. Notebooks naming an unknown revision have none and are
    listed in ``unknown``.
    """
    known, unknown_new = check_revisions(revs.select("notebook_id", "old_rev", "new_rev"), commits, "new_rev")
    there = commits.select("notebook_id", F.col("rev").alias("old_rev"))
    unknown_old = known.filter("old_rev IS NOT NULL").join(there, ["notebook_id", "old_rev"], "left_anti")
    unknown = unknown_new.unionByName(unknown_old)
    changes = _between_revisions(log, known.join(unknown_old, "notebook_id", "left_anti"), "old_rev", "new_rev")
    return changes.select("notebook_id", "path", "status", "old_body", F.col("body").alias("new_body")), unknown


def append_revision(commits: DataFrame, edits: DataFrame) -> DataFrame:
    """New log rows recording ``edits`` as each notebook's next revision.

    ``edits`` holds ``notebook_id, path, title, body, mtime, section,
    deleted``: new text for edited or added notes, and ``deleted`` true for
    removals. Each notebook with edits gets revision ``max(commits.rev) + 1``
    (``1`` for a notebook without commits); notes not named carry over
    unchanged, so nothing else is written. Returns the rows to append with
    ``rev``; deletion rows hold NULL fields.
    """
    next_rev = commits.groupBy("notebook_id").agg((F.max("rev") + 1).alias("rev"))
    e = edits.join(next_rev, "notebook_id", "left").withColumn(
        "rev", F.coalesce(F.col("rev"), F.lit(1).cast("bigint")))
    deleted = F.coalesce(F.col("deleted"), F.lit(False))
    return e.select(
        "notebook_id", "rev", "path",
        *[F.when(~deleted, F.col(f)).alias(f) for f in NOTE_FIELDS],
        deleted.alias("deleted"),
    )


def new_commit_rows(rows: DataFrame, committed_at: Column, message: str = "auto") -> DataFrame:
    """One ``commits`` row per new ``(notebook_id, rev)`` in ``rows``."""
    revs = rows.groupBy("notebook_id", "rev").agg(F.max(committed_at).alias("committed_at"))
    committed_at = F.col("committed_at")
    commit_id = F.sha1(F.concat_ws(":", F.col("notebook_id").cast("string"),
                                   F.col("rev").cast("string"), committed_at.cast("string")))
    return revs.select(commit_id.alias("commit_id"), "notebook_id", "rev",
                       committed_at.alias("committed_at"), F.lit(message).alias("message"))

