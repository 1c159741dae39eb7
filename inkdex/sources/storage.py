"""Persisting indexes and finding shared scratch space.

An index is saved as five Parquet tables under one folder. Parquet has no
multi-table commit, so a folder becomes visible only when a ``_COMMITTED``
marker is written after every table; readers refuse folders without it.
Saving never overwrites: an existing target is an error.

Tables are laid out for lookups: every file of postings is sorted by
``(notebook_id, field, term, path)``, so a term filter reads only the matching
pages of each file through Parquet's statistics. Files follow the notes'
partitioning, which spreads a frequent term over all of them and saves the
postings without another shuffle.

File-system calls go through Hadoop's ``FileSystem`` so the same code works
on HDFS, object stores and local disks.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkdex.operators.indexing import NOTE_COLUMNS, Index, build_index, field_stats, tasks_for, term_stats, with_idf, with_mean_length

MARKER = "_COMMITTED"
INDEX_TABLES = ("notes", "postings", "doc_lengths", "term_stats", "field_stats")
# Tables a delta version writes: the changed notes' rows, the keys it replaces and
# the statistics of the whole index after the change.
DELTA_TABLES = ("notes", "postings", "doc_lengths", "removed", "term_stats", "field_stats")
LINEAGE = "_PARENT"


def _jpath(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _jpath(spark, path)
    return bool(fs.exists(p))


def is_file(spark: SparkSession, path: str) -> bool:
    fs, p = _jpath(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isFile())


def arrow_uri(uri: str) -> str:
    """A path or URI as Spark takes it, in the form that Arrow's file systems take."""
    if uri.startswith("file:/"):
        return uri.removeprefix("file:")
    scheme, mark, rest = uri.partition("://")
    return f"s3://{rest}" if mark and scheme in ("s3a", "s3n") else uri


def write_marker(spark: SparkSession, folder: str, name: str = MARKER) -> None:
    """Create an empty marker file, failing if it already exists."""
    fs, p = _jpath(spark, folder.rstrip("/") + "/" + name)
    fs.create(p, False).close()


def list_children(spark: SparkSession, folder: str) -> list[str]:
    """Names of the entries directly under ``folder`` (empty when missing)."""
    fs, p = _jpath(spark, folder)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def scratch_root(spark: SparkSession) -> str:
    """Shared folder for intermediate tables: the session's checkpoint folder.

    Clusters name it in ``spark.checkpoint.dir``. Only when the session has
    none is a folder below the warehouse set, which executors share too.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    sc.setCheckpointDir(f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/checkpoints")
    return sc.getCheckpointDir()


def materialize(df: DataFrame) -> DataFrame:
    """Cut ``df``'s lineage with a reliable checkpoint in the shared folder.

    Used for small intermediate tables that many branches of a plan read, so
    Spark computes them once instead of once per branch.
    """
    scratch_root(df.sparkSession)
    return df.checkpoint(eager=True)


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, not yet existing folder under the shared scratch root."""
    return f"{scratch_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def save_table(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared scratch folder and read it back.

    For tables of any size that several later steps read, so their input's
    work runs once.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


_SORT_KEYS = {
    "postings": ["notebook_id", "field", "term", "path"],
    "doc_lengths": ["notebook_id", "path", "field"],
    "notes": ["notebook_id", "path"],
    "removed": ["notebook_id", "path"],
    "term_stats": ["notebook_id", "field", "term"],
}


def _sorted(name: str, df: DataFrame) -> DataFrame:
    keys = _SORT_KEYS.get(name)
    return df.sortWithinPartitions(*keys) if keys else df


def _new_folder(spark: SparkSession, path: str) -> str:
    if path_exists(spark, path):
        raise FileExistsError(f"index target already exists: {path}")
    return path.rstrip("/")


def _write(base: str, tables: dict[str, DataFrame]) -> None:
    for name, df in tables.items():
        _sorted(name, df).write.mode("errorifexists").parquet(f"{base}/{name}")


def _finish(spark: SparkSession, base: str, extra: dict[str, DataFrame] | None) -> Index:
    """Derive the statistics of a full index from its written tables and commit it."""
    _write(base, {"field_stats": field_stats(spark.read.parquet(f"{base}/doc_lengths"))})
    _write(base, {"term_stats": term_stats(spark.read.parquet(f"{base}/postings"),
                                           spark.read.parquet(f"{base}/field_stats")), **(extra or {})})
    write_marker(spark, base)
    return load_index(spark, base)


def save_index(ix: Index, path: str, extra: dict[str, DataFrame] | None = None) -> Index:
    """Write ``ix`` to the new folder ``path`` and return the saved index.

    The statistics are recomputed from the written postings and lengths, so
    the text is analysed once. ``extra`` tables (such as sync cursors) are
    written in the same commit. Raises ``FileExistsError`` if ``path`` exists.
    """
    spark = ix.notes.sparkSession
    base = _new_folder(spark, path)
    _write(base, {name: getattr(ix, name) for name in ("notes", "postings", "doc_lengths")})
    return _finish(spark, base, extra)


def index_notes(notes: DataFrame, path: str, extra: dict[str, DataFrame] | None = None) -> Index:
    """Index ``notes`` into the new folder ``path`` and return the saved index.

    The notes are written first and every other table is built from the
    written ones, so whatever produced them (such as a snapshot of the
    revision log) runs once.
    """
    spark = notes.sparkSession
    base = _new_folder(spark, path)
    _write(base, {"notes": notes.select(*NOTE_COLUMNS)})
    saved = spark.read.parquet(f"{base}/notes")
    ix = build_index(saved, tasks=tasks_for(saved))
    _write(base, {"postings": ix.postings, "doc_lengths": ix.doc_lengths})
    return _finish(spark, base, extra)


def save_delta(spark: SparkSession, path: str, parent: str, removed: DataFrame,
               notes: DataFrame, postings: DataFrame, lens: DataFrame,
               extra: dict[str, DataFrame] | None = None) -> Index:
    """Write a delta version over the committed index at ``parent``.

    ``removed`` lists the ``(notebook_id, path)`` keys whose earlier rows stop
    counting (every changed note: deleted, modified or added); ``notes``,
    ``postings`` and ``lens`` are the rows of the added and modified notes.
    Statistics are the parent's, less those of replaced rows, plus those of new ones.
    """
    base = _new_folder(spark, path)
    before = load_index(spark, parent)
    _write(base, {"removed": removed.select("notebook_id", "path").distinct(), "notes": notes,
                  "postings": postings, "doc_lengths": lens})
    new = {n: spark.read.parquet(f"{base}/{n}") for n in ("removed", "postings", "doc_lengths")}

    def changed(name: str, keys: list[str], old: DataFrame, sums: dict) -> DataFrame:
        gone = getattr(before, name).join(new["removed"], ["notebook_id", "path"], "left_semi")
        parts = [old.select(*keys, *sums)]
        for rows, sign in ((gone, -1), (new[name], 1)):
            counts = rows.groupBy(*keys).agg(*[agg.alias(c) for c, agg in sums.items()])
            parts.append(counts.select(*keys, *[(F.col(c) * sign).alias(c) for c in sums]))
        total = parts[0].unionByName(parts[1]).unionByName(parts[2]).groupBy(*keys)
        return total.agg(*[F.sum(c).cast("bigint").alias(c) for c in sums]).filter(F.col(next(iter(sums))) > 0)

    lengths = changed("doc_lengths", ["notebook_id", "field"], before.field_stats,
                      {"n_docs": F.count(F.lit(1)), "n_tokens": F.sum("dl")})
    _write(base, {"field_stats": with_mean_length(lengths)})
    terms = changed("postings", ["notebook_id", "field", "term"], before.term_stats, {"df": F.count(F.lit(1))})
    _write(base, {"term_stats": with_idf(terms, spark.read.parquet(f"{base}/field_stats")), **(extra or {})})
    _write_text(spark, f"{base}/{LINEAGE}", f"{parent.rstrip('/')}\n")
    write_marker(spark, base)
    return load_index(spark, base)


def parent_version(spark: SparkSession, path: str) -> str | None:
    """The version that the delta at ``path`` changes; ``None`` for a full index."""
    base = path.rstrip("/")
    if not path_exists(spark, f"{base}/{LINEAGE}"):
        return None
    return _read_text(spark, f"{base}/{LINEAGE}").splitlines()[0]


def _write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, p = _jpath(spark, path)
    out = fs.create(p, False)
    out.write(bytearray(text.encode("utf-8")))
    out.close()


def _read_text(spark: SparkSession, path: str) -> str:
    fs, p = _jpath(spark, path)
    jio = spark.sparkContext._jvm.java.io
    reader = jio.BufferedReader(jio.InputStreamReader(fs.open(p), "UTF-8"))
    lines = []
    line = reader.readLine()
    while line is not None:
        lines.append(line)
        line = reader.readLine()
    reader.close()
    return "\n".join(lines)


def load_index(spark: SparkSession, path: str) -> Index:
    """Open a committed index folder, full or a delta over earlier versions.

    For a chain of deltas, each table is the union of the base and every
    delta, each row tagged with its segment number; a row counts unless a
    later segment lists its key as removed, which is one join per table
    whatever the chain length. Each version stores its own statistics, and
    filters on ``term`` still reach the postings scans.
    """
    base = path.rstrip("/")
    if not path_exists(spark, f"{base}/{MARKER}"):
        raise FileNotFoundError(f"no committed index at {path}")
    chain = [base]
    while (parent := parent_version(spark, chain[-1])) is not None:
        if not path_exists(spark, f"{parent}/{MARKER}"):
            raise FileNotFoundError(f"missing committed parent version {parent}")
        chain.append(parent)
    if len(chain) == 1:
        t = {n: spark.read.parquet(f"{base}/{n}") for n in INDEX_TABLES}
        return Index(t["notes"], t["postings"], t["doc_lengths"], t["term_stats"], t["field_stats"])
    chain.reverse()  # base first
    touched = None
    for seq, folder in enumerate(chain[1:], start=1):
        r = spark.read.parquet(f"{folder}/removed").withColumn("_seq", F.lit(seq))
        touched = r if touched is None else touched.unionByName(r)
    touched = touched.groupBy("notebook_id", "path").agg(F.max("_seq").alias("_touched"))

    def visible(name: str) -> DataFrame:
        parts = None
        for seq, folder in enumerate(chain):
            df = spark.read.parquet(f"{folder}/{name}").withColumn("_seq", F.lit(seq))
            parts = df if parts is None else parts.unionByName(df)
        j = parts.join(touched, ["notebook_id", "path"], "left")
        return (j.filter(F.col("_touched").isNull() | (F.col("_seq") >= F.col("_touched")))
                .drop("_seq", "_touched"))

    return Index(visible("notes"), visible("postings"), visible("doc_lengths"),
                 spark.read.parquet(f"{base}/term_stats"), spark.read.parquet(f"{base}/field_stats"))


def load_extra(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a table saved beside an index through ``save_index(extra=...)``."""
    return spark.read.parquet(f"{path.rstrip('/')}/{name}")


class IndexStore:
    """A sequence of committed index versions under one root folder.

    Each version is a full or delta index in ``<root>/v<NNNNNNNNNN>`` and is visible
    once committed; a failed write leaves an uncommitted folder that readers
    skip and later versions step over.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _versions(self) -> list[int]:
        out = []
        for name in list_children(self.spark, self.root):
            if name.startswith("v") and name[1:].isdigit():
                out.append(int(name[1:]))
        return sorted(out)

    def committed_versions(self) -> list[int]:
        return [v for v in self._versions()
                if path_exists(self.spark, f"{self.root}/v{v:010d}/{MARKER}")]

    def latest(self) -> tuple[int, str] | None:
        done = self.committed_versions()
        if not done:
            return None
        v = done[-1]
        return v, f"{self.root}/v{v:010d}"

    def next_path(self) -> str:
        existing = self._versions()
        v = (existing[-1] + 1) if existing else 1
        return f"{self.root}/v{v:010d}"

    def publish(self, ix: Index, extra: dict[str, DataFrame] | None = None) -> tuple[Index, str]:
        target = self.next_path()
        return save_index(ix, target, extra), target

    def publish_notes(self, notes: DataFrame, extra: dict[str, DataFrame] | None = None) -> str:
        target = self.next_path()
        index_notes(notes, target, extra)
        return target

    def publish_delta(self, parent: str, removed: DataFrame, notes: DataFrame,
                      postings: DataFrame, lens: DataFrame,
                      extra: dict[str, DataFrame] | None = None) -> tuple[Index, str]:
        target = self.next_path()
        return save_delta(self.spark, target, parent, removed, notes, postings, lens, extra), target
