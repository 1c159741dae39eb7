"""Reports saved beside results, UTC instants and notes that end in long punctuation."""

import datetime as dt
import glob
import time

import pytest
from pyspark.sql import functions as F

from inkdex.functions.text import PIECE_REGEX
from inkdex.operators import versions, worktree
from inkdex.plans import jobs


def _report(spark, name):
    root = spark.sparkContext.getCheckpointDir().removeprefix("file:")
    return spark.read.parquet(max(glob.glob(f"{root}/{name}-*/report")))


def test_reports_are_saved_beside_results(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    assert jobs.revision_index(spark, folder).count() > 0
    _report(spark, "revision-index").count()
    jobs.pending_changes(spark, folder)
    notebooks, commits = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("notebooks", "commits"))
    known = commits.select("notebook_id", F.col("rev").alias("indexed_rev")).distinct()
    bad = notebooks.filter("indexed_rev is not null").join(known, ["notebook_id", "indexed_rev"], "left_anti")
    assert _report(spark, "pending-changes").count() == bad.count()


def test_instants_do_not_follow_the_drivers_zone(spark, monkeypatch):
    monkeypatch.setenv("TZ", "America/New_York")
    time.tzset()
    try:
        at = spark.range(1).select(versions.instant(dt.datetime(2025, 1, 1)).cast("string")).first()[0]
    finally:
        monkeypatch.undo()
        time.tzset()
    assert at == "2025-01-01 00:00:00"


def test_pieces_of_a_note_that_ends_in_punctuation(spark):
    body = "--one, two" + "-" * 400_000
    row = spark.createDataFrame([(body,)], "body string").select(
        F.regexp_extract_all("body", F.lit(PIECE_REGEX), 1).alias("gaps"),
        F.regexp_extract_all("body", F.lit(PIECE_REGEX), 2).alias("tokens")).first()
    assert (row.gaps, row.tokens) == (["--", ", "], ["one", "two"])


def test_checkout_stays_in_its_folder(spark, tmp_path):
    notes = spark.createDataFrame([(1, "../out.txt", "x")], "notebook_id long, path string, body string")
    with pytest.raises(Exception, match="leaves its notebook"):
        worktree.checkout(notes, f"{tmp_path}/tree", f"{tmp_path}/manifest")
