"""Physical plans: pushdown, shuffles, limits and the absence of Python UDFs."""

import contextlib
import io
import re

import pytest

from inkdex.operators import versions
from inkdex.operators.indexing import NOTE_COLUMNS, build_index, build_postings
from inkdex.operators.search import CLAUSE_COLUMNS, search, search_many, top_k


def plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_results_do_not_depend_on_partition_count(spark, data_dir):
    d = f"{data_dir}/sf0.001"
    log = spark.read.parquet(f"{d}/note_versions.parquet")
    searches = spark.read.parquet(f"{d}/searches.parquet")
    clauses = (spark.read.parquet(f"{d}/search_clauses.parquet")
               .join(searches.select("query_id", "notebook_id"), "query_id").select(*CLAUSE_COLUMNS))

    def run():
        ix2 = build_index(versions.snapshot(log).select(*NOTE_COLUMNS))
        r = search_many(ix2, clauses, searches.select("query_id")).results.collect()
        return sorted((x["query_id"], x["rank"], x["path"], round(x["score"], 9)) for x in r)

    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = run()
        spark.conf.set("spark.sql.shuffle.partitions", "11")
        b = run()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert a == b


def test_log_rows_are_dealt_out_before_their_text_is_sorted(spark, data_dir):
    log = spark.read.parquet(f"{data_dir}/sf0.001/note_versions.parquet")
    for df in (versions.snapshot(log), versions.dedupe_log(log), versions.snapshot_diff(log, "2025-01-01", "2026-01-01")):
        steps = re.findall(r"^\(\d+\) (\w+)", plan(df), re.M)  # from the scan upwards
        below = steps[steps.index("Scan"):steps.index("Exchange")]
        assert not {"Sort", "SortAggregate", "ObjectHashAggregate"} & set(below)
