"""Jobs against their reference SQL, run by DuckDB over the same tables."""

import math

import duckdb
import pytest

from inkdex.plans import jobs, reference_sql

TABLES = ["notebooks", "commits", "note_versions", "note_files", "searches", "search_clauses",
          "judgments", "field_specs", "documents", "benchmark"]
CASES = {
    "snapshot_as_of": (jobs.snapshot_as_of, reference_sql.SNAPSHOT_AS_OF),
    "snapshot_diff": (jobs.snapshot_diff, reference_sql.SNAPSHOT_DIFF),
    "note_history": (jobs.note_history, reference_sql.NOTE_HISTORY),
    "empty_commits": (jobs.empty_commits, reference_sql.EMPTY_COMMITS),
    "deleted_notes": (jobs.deleted_notes, reference_sql.DELETED_NOTES),
    "match_all": (jobs.match_all, reference_sql.MATCH_ALL),
    "match_path": (jobs.match_path, reference_sql.MATCH_PATH),
    "revision_index": (jobs.revision_index, reference_sql.REVISION_INDEX),
    "to_notes_documents": (jobs.to_notes_documents, reference_sql.TO_NOTES_DOCUMENTS),
    "cursor_lag": (jobs.cursor_lag, reference_sql.CURSOR_LAG),
    "term_dictionary": (jobs.term_dictionary, reference_sql.TERM_DICTIONARY),
    "doc_lengths": (jobs.doc_lengths, reference_sql.DOC_LENGTHS),
    "field_stats": (jobs.field_stats, reference_sql.FIELD_STATS),
    "term_stats": (jobs.term_stats, reference_sql.TERM_STATS),
    "over_long_tokens": (jobs.over_long_tokens, reference_sql.OVER_LONG_TOKENS),
    "notebook_activity": (jobs.notebook_activity, reference_sql.NOTEBOOK_ACTIVITY),
    "late_version_rows": (jobs.late_version_rows, reference_sql.LATE_VERSION_ROWS),
    "query_term_frequency": (jobs.query_term_frequency, reference_sql.QUERY_TERM_FREQUENCY),
    "match_term": (jobs.match_term, reference_sql.MATCH_TERM),
}


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if hasattr(v, "isoformat"):
        return v.isoformat()
    return v


def _key(row):
    return tuple((x is None, "" if x is None else str(x)) for x in row)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, data_dir, sf, name):
    job, sql = CASES[name]
    folder = f"{data_dir}/{sf}"
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    df = job(spark, folder)
    cols = df.columns
    expected = con.execute(f"SELECT {', '.join(cols)} FROM ({sql})").fetchall()
    got = [tuple(r[c] for c in cols) for r in df.collect()]
    exp = sorted((tuple(_norm(v) for v in r) for r in expected), key=_key)
    act = sorted((tuple(_norm(v) for v in r) for r in got), key=_key)
    assert act == exp
