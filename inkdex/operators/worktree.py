"""Working directories: reading, status, committing and checking out notes.

A working directory is a file listing ``path, modification_time, length,
content`` (the shape of Spark's ``binaryFile`` source) under each
notebook's ``root_uri``. Files are matched to notebooks by generating each
path's ancestor folders and equi-joining them with the roots, so matching
costs a few rows per file rather than a comparison with every root.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from inkdex.functions.text import valid_utf8
from inkdex.operators.versions import instant, snapshot, utc_now
from inkdex.sources.storage import arrow_uri

STATE_DIR = ".nb"


def _ancestors(path: Column) -> Column:
    """Every proper folder prefix of ``path`` (text before each '/')."""
    parts = F.split(path, "/")
    n = F.size(parts)
    return F.when(n > 1, F.transform(
        F.sequence(F.lit(1), n - 1), lambda k: F.array_join(F.slice(parts, 1, k), "/")
    )).otherwise(F.array().cast("array<string>"))


def assign_roots(files: DataFrame, notebooks: DataFrame) -> DataFrame:
    """Attach ``notebook_id`` and relative ``rel_path`` (NULL when no root matches).

    The longest matching root wins. Returns the file columns plus those two.
    """
    roots = notebooks.select("notebook_id", F.col("root_uri").alias("_root"))
    cands = files.select("path", F.explode(_ancestors(F.col("path"))).alias("_root"))
    best = (cands.join(roots, "_root")
            .groupBy("path").agg(F.max_by(F.struct("notebook_id", "_root"), F.length("_root")).alias("m")))
    out = files.join(best, "path", "left")
    rel = F.expr("substring(path, length(m._root) + 2)")
    return out.select(*files.columns, F.col("m.notebook_id").alias("notebook_id"),
                      F.when(F.col("m").isNotNull(), rel).alias("rel_path"))


def _in_state_dir(rel: Column) -> Column:
    return rel.startswith(STATE_DIR + "/")


def read_notes(files: DataFrame, notebooks: DataFrame):
    """Notes of every working directory and the quarantined files.

    Returns ``(notes, quarantine)``. Notes are ``notebook_id, path, title,
    body, mtime, section`` with ``body`` the decoded content (``''`` for an
    empty file) and the other fields NULL. Files under a root's ``.nb/``
    state folder are skipped; files under no root or with invalid UTF-8 go
    to quarantine with a ``reason``.
    """
    f = assign_roots(files, notebooks)
    f = f.filter(F.col("rel_path").isNull() | ~_in_state_dir(F.col("rel_path")))
    f = f.withColumn("_ok", valid_utf8(F.col("content")))
    reason = (F.when(F.col("notebook_id").isNull(), F.lit("no_root"))
              .when(~F.col("_ok"), F.lit("invalid_utf8")))
    f = f.withColumn("reason", reason)
    null = F.lit(None).cast("string")
    notes = f.filter(F.col("reason").isNull()).select(
        "notebook_id", F.col("rel_path").alias("path"), null.alias("title"),
        F.col("content").cast("string").alias("body"), null.alias("mtime"), null.alias("section"))
    quarantine = f.filter(F.col("reason").isNotNull()).select(
        "path", "notebook_id", F.col("rel_path").alias("relative_path"), "length", "reason")
    return notes, quarantine


def working_tree(files: DataFrame, notebooks: DataFrame) -> DataFrame:
    """Files of each working directory with relative paths and UTF-8 validity."""
    f = assign_roots(files, notebooks).filter(F.col("notebook_id").isNotNull())
    f = f.filter(~_in_state_dir(F.col("rel_path")))
    return f.select("notebook_id", F.col("rel_path").alias("path"), "content",
                    valid_utf8(F.col("content")).alias("valid"))


def status_working_tree(files: DataFrame, notebooks: DataFrame, log: DataFrame) -> DataFrame:
    """Uncommitted differences between each working directory and its snapshot.

    ``added``: a file with no live note; ``modified``: file bytes differ from
    the UTF-8 bytes of the body (NULL body is empty); ``deleted``: a live
    note with no file. Comparison is byte-exact.
    """
    tree = working_tree(files, notebooks)
    snap = (snapshot(log).join(notebooks.select("notebook_id"), "notebook_id", "left_semi")
            .select("notebook_id", "path",
                    F.encode(F.coalesce(F.col("body"), F.lit("")), "UTF-8").alias("_bytes")))
    j = tree.join(snap, ["notebook_id", "path"], "full_outer")
    status = (F.when(F.col("content").isNull(), F.lit("deleted"))
              .when(F.col("_bytes").isNull(), F.lit("added"))
              .when(F.col("content") != F.col("_bytes"), F.lit("modified")))
    return (j.withColumn("status", status).filter(F.col("status").isNotNull())
            .select("notebook_id", "path", "status",
                    F.when(F.col("status") != "deleted", ~F.col("valid")).alias("invalid_utf8")))


def commit_working_tree(files: DataFrame, notebooks: DataFrame, commits: DataFrame,
                        log: DataFrame, committed_at: Column | None = None) -> DataFrame:
    """New log rows recording each notebook's uncommitted changes as one revision.

    Undecodable files leave their notes unchanged. Each notebook with
    changes gets revision ``max(commits.rev) + 1``. Returns ``notebook_id,
    rev, path, body, deleted, committed_at``.
    """
    when = committed_at if committed_at is not None else instant(utc_now())
    tree = working_tree(files, notebooks)
    snap = (snapshot(log).join(notebooks.select("notebook_id"), "notebook_id", "left_semi")
            .select("notebook_id", "path", F.col("body").alias("_old"), F.lit(True).alias("_s")))
    j = tree.join(snap, ["notebook_id", "path"], "full_outer")
    new_body = F.col("content").cast("string")
    in_tree = F.col("content").isNotNull()
    in_snap = F.col("_s").isNotNull()
    status = (F.when(in_tree & ~F.col("valid"), F.lit(None))
              .when(in_tree & ~in_snap, F.lit("added"))
              .when(in_tree & in_snap & (new_body != F.coalesce(F.col("_old"), F.lit(""))),
                    F.lit("modified"))
              .when(~in_tree & in_snap, F.lit("deleted")))
    changes = j.withColumn("status", status).filter(F.col("status").isNotNull())
    next_rev = commits.groupBy("notebook_id").agg((F.max("rev") + 1).alias("rev"))
    deleted = F.col("status") == "deleted"
    return (changes.join(next_rev, "notebook_id", "left")
            .select("notebook_id", F.coalesce(F.col("rev"), F.lit(1)).cast("bigint").alias("rev"),
                    "path", F.when(~deleted, new_body).alias("body"), deleted.alias("deleted"),
                    when.alias("committed_at")))


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """File listing of a folder tree as ``path, modification_time, length, content``.

    Unlike Spark's ``binaryFile`` source this keeps names starting with
    ``.`` or ``_`` (such as ``.gitignore``). Paths are listed once on the
    driver, as Spark's own file index does; contents are read by tasks.
    """
    import pyarrow.fs as pafs

    fs, base = pafs.FileSystem.from_uri(arrow_uri(root))
    infos = fs.get_file_info(pafs.FileSelector(base, recursive=True))
    rows = [(i.path[len(base.rstrip("/")) + 1:],) for i in infos if i.type == pafs.FileType.File]
    paths = spark.createDataFrame(rows, "rel string")
    schema = "path string, modification_time timestamp_ntz, length bigint, content binary"
    top = root.rstrip("/")

    def read(batches):
        import pandas as pd
        import pyarrow.fs as pafs2

        f2, inner_base = pafs2.FileSystem.from_uri(arrow_uri(top))
        for pdf in batches:
            out = []
            for rel in pdf["rel"]:
                inner = f"{inner_base.rstrip('/')}/{rel}"
                info = f2.get_file_info(inner)
                with f2.open_input_stream(inner) as s:
                    data = s.read()
                mtime = pd.Timestamp(info.mtime).tz_localize(None) if info.mtime else None
                out.append((f"{top}/{rel}", mtime, len(data), data))
            yield pd.DataFrame({
                "path": pd.Series([o[0] for o in out], dtype=object),
                "modification_time": pd.Series([o[1] for o in out], dtype="datetime64[us]"),
                "length": pd.Series([o[2] for o in out], dtype="int64"),
                "content": pd.Series([o[3] for o in out], dtype=object)})

    return paths.mapInPandas(read, schema)


def checkout(notes: DataFrame, folder: str, manifest: str) -> DataFrame:
    """Write each note as ``<folder>/<notebook_id>/<path>`` holding its body bytes.

    Fails if ``folder`` exists. Files are written by tasks through Arrow's
    file systems; the manifest of files written (``notebook_id, path,
    bytes``) is saved at ``manifest`` and returned.
    """
    import pyarrow.fs as pafs

    fs, base = pafs.FileSystem.from_uri(arrow_uri(folder))
    if fs.get_file_info(base).type != pafs.FileType.NotFound:
        raise FileExistsError(f"checkout target already exists: {folder}")
    fs.create_dir(base, recursive=True)
    target = folder.rstrip("/")

    def write(batches):
        import pandas as pd
        import pyarrow.fs as pafs2

        f2, inner_base = pafs2.FileSystem.from_uri(arrow_uri(target))
        for pdf in batches:
            out = []
            for nb, path, body in zip(pdf["notebook_id"], pdf["path"], pdf["body"]):
                if ".." in path.split("/"):
                    raise ValueError(f"note path leaves its notebook's folder: {path}")
                inner = f"{inner_base.rstrip('/')}/{nb}/{path}"
                f2.create_dir(inner.rsplit("/", 1)[0], recursive=True)
                data = (body or "").encode("utf-8")
                with f2.open_output_stream(inner) as s:
                    s.write(data)
                out.append((int(nb), str(path), len(data)))
            yield pd.DataFrame({
                "notebook_id": pd.Series([o[0] for o in out], dtype="int64"),
                "path": pd.Series([o[1] for o in out], dtype=object),
                "bytes": pd.Series([o[2] for o in out], dtype="int64")})

    written = notes.select("notebook_id", "path", "body").mapInPandas(
        write, "notebook_id bigint, path string, bytes bigint")
    written.write.mode("errorifexists").parquet(manifest)
    return notes.sparkSession.read.parquet(manifest)

