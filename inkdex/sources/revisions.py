"""A revision log that accepts new revisions.

The history of the notebooks is two tables: the log (``note_versions``) and its
``commits``. Appended revisions are Parquet files under one folder, each append in a
subfolder of its own that counts once its marker is written, so a failed append leaves
nothing behind and readers never see half a revision.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkdex.operators.versions import instant, new_commit_rows, utc_now
from inkdex.sources.storage import MARKER, fresh_dir, list_children, path_exists, write_marker


class RevisionLog:
    """The rows of ``log`` and ``commits`` and all revisions appended under ``folder``."""

    def __init__(self, folder: str, log: DataFrame, commits: DataFrame):
        self.spark = log.sparkSession
        self.folder = folder.rstrip("/")
        self._base = {"note_versions": log, "commits": commits}

    def _table(self, name: str) -> DataFrame:
        base = self._base[name]
        parts = [f"{self.folder}/{child}" for child in list_children(self.spark, self.folder)]
        added = [f"{part}/{name}" for part in parts if path_exists(self.spark, f"{part}/{MARKER}")]
        return base.unionByName(self.spark.read.schema(base.schema).parquet(*added)) if added else base

    @property
    def log(self) -> DataFrame:
        return self._table("note_versions")

    @property
    def commits(self) -> DataFrame:
        return self._table("commits")

    def append(self, rows: DataFrame, message: str = "auto") -> DataFrame:
        """Append ``rows`` (``notebook_id, rev, path, deleted`` and note fields) and their commits.

        Fields that ``rows`` lacks are NULL; commit and arrival time are now unless
        given. Returns the log rows as written.
        """
        part = fresh_dir(self.spark, "revision").rsplit("/", 1)[1]
        now = instant(utc_now())
        given = {"committed_at": now, "ingested_at": now} | {c: F.col(c) for c in rows.columns}
        schema = self._base["note_versions"].schema
        target = f"{self.folder}/{part}"
        rows.select(*[given.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in schema]) \
            .write.parquet(f"{target}/note_versions")
        written = self.spark.read.schema(schema).parquet(f"{target}/note_versions")
        new_commit_rows(written, F.col("committed_at"), message).write.parquet(f"{target}/commits")
        write_marker(self.spark, target)
        return written
