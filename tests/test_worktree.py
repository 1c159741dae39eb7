"""Working directories: reading, status, committing and checking out notes."""

from pyspark.sql import functions as F

from inkdex.operators import versions, worktree
from inkdex.operators.indexing import NOTE_COLUMNS
from inkdex.sources.storage import arrow_uri, fresh_dir


def _tables(spark, data_dir, sf="sf0.01"):
    d = f"{data_dir}/{sf}"
    return (spark.read.parquet(f"{d}/note_files.parquet"), spark.read.parquet(f"{d}/notebooks.parquet"),
            spark.read.parquet(f"{d}/commits.parquet"), spark.read.parquet(f"{d}/note_versions.parquet"))


def test_read_notes_accounts_for_every_file(spark, data_dir):
    files, notebooks, _, _ = _tables(spark, data_dir)
    notes, quarantine = worktree.read_notes(files, notebooks)
    assigned = worktree.assign_roots(files, notebooks)
    outside_state = assigned.filter(F.col("rel_path").isNull() | ~F.col("rel_path").startswith(".nb/"))
    assert notes.count() + quarantine.count() == outside_state.count()
    assert notes.filter(F.col("path").startswith(".nb/")).count() == 0
    assert notes.groupBy("notebook_id", "path").count().filter(F.col("count") > 1).count() == 0
    assert set(r["reason"] for r in quarantine.select("reason").distinct().collect()) <= {
        "no_root", "invalid_utf8"}


def test_commit_makes_the_snapshot_equal_the_tree(spark, data_dir):
    files, notebooks, commits, log = _tables(spark, data_dir)
    rows = worktree.commit_working_tree(files, notebooks, commits, log,
                                        F.lit("2030-01-01 00:00:00").cast("timestamp_ntz"))
    new_log = log.unionByName(rows.withColumn("ingested_at", F.col("committed_at")),
                              allowMissingColumns=True)
    after = versions.snapshot(new_log).select("notebook_id", "path", F.coalesce("body", F.lit("")).alias("b"))
    tree = worktree.working_tree(files, notebooks)
    bad = tree.filter(~F.col("valid")).select("notebook_id", "path")
    good = tree.filter(F.col("valid")).select("notebook_id", "path", F.col("content").cast("string").alias("b"))
    kept = after.join(bad, ["notebook_id", "path"], "left_anti").join(
        notebooks.select("notebook_id"), "notebook_id", "left_semi")
    assert kept.exceptAll(good).count() == 0 and good.exceptAll(kept).count() == 0
    again = worktree.status_working_tree(files, notebooks, new_log)
    assert again.join(bad, ["notebook_id", "path"], "left_anti").count() == 0


def test_checkout_reads_back_the_same_notes(spark, data_dir):
    _, notebooks, _, log = _tables(spark, data_dir, "sf0.001")
    notes = versions.snapshot(log).select(*NOTE_COLUMNS)
    out = fresh_dir(spark, "checkout")
    written = worktree.checkout(notes, f"{out}/tree", f"{out}/manifest")
    assert written.count() == notes.count()
    listing = worktree.list_files(spark, f"{out}/tree")
    roots = notes.select("notebook_id").distinct().select(
        "notebook_id", F.concat(F.lit(f"{out}/tree/"), F.col("notebook_id").cast("string")).alias("root_uri"))
    back, quarantine = worktree.read_notes(listing, roots)
    want = notes.select("notebook_id", "path", F.coalesce("body", F.lit("")).alias("body"))
    got = back.select("notebook_id", "path", "body")
    assert quarantine.count() == 0
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_object_store_paths_reach_arrow():
    assert arrow_uri("s3a://notes/tree/a b") == arrow_uri("s3n://notes/tree/a b") == "s3://notes/tree/a b"
    assert arrow_uri("file:/tmp/x") == "/tmp/x" and arrow_uri("file:///tmp/x") == "///tmp/x"
    assert arrow_uri("/tmp/s3a://x") == "/tmp/s3a://x" and arrow_uri("hdfs://host/x") == "hdfs://host/x"
