"""Ready-made jobs over a data folder: one function ``(spark, folder)`` per job.

Each job reads the note-service tables (``notebooks``, ``commits``,
``note_versions``, ``note_files``, ``searches``, ``search_clauses``,
``judgments``, ``field_specs``) or the shared ``documents`` and ``benchmark``
tables from ``folder`` and returns a DataFrame. Jobs that write (index
builds, syncs, streams, check-outs) write under fresh folders of the
session's checkpoint directory and return what they wrote, read back.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkdex.operators import approximate as approx
from inkdex.operators import evaluation, history, indexing, maintenance, matching, ordered, search
from inkdex.operators import batch_matching, closeness, facets, merging, spelling, timetravel, versions, worktree
from inkdex.sources.documents import documents_as_notes
from inkdex.sources.revisions import RevisionLog
from inkdex.sources.storage import (
    IndexStore,
    fresh_dir,
    index_notes,
    load_index,
    save_index,
    save_table,
)
from inkdex.sources.tables import table, table_path
from inkdex.streaming import jobs as streams

# Default instants of the snapshot jobs (UTC wall-clock).
T1 = _dt.datetime(2025, 1, 1)
T2 = _dt.datetime(2026, 1, 1)
# Default collection of the single-notebook jobs: the large shared notebook.
DEFAULT_NOTEBOOK = 7
# Default operands of the single-query jobs: frequent words of the sample notes.
DEFAULT_WORD = "fenek"
OTHER_WORD = "cheriomae"
DEFAULT_PHRASE = "fenek cheriomae"
DEFAULT_SHOULD = ("fenek", "vionaedraethim")
DEFAULT_MUST = ("cheriomae",)
DEFAULT_MUST_NOT = ("keapu",)
FLAGSHIP = ("anea", "eriner", "thanedble")

HITS = ["notebook_id", "path", "score"]


def _log(spark, d):
    return table(spark, d, "note_versions")


def _history(spark, d) -> RevisionLog:
    """The folder's revision log, with new revisions going to the scratch folder."""
    return RevisionLog(fresh_dir(spark, "revisions"), _log(spark, d), table(spark, d, "commits"))


def _latest_notes(spark, d) -> DataFrame:
    return versions.snapshot(_log(spark, d)).select(*indexing.NOTE_COLUMNS)


def _latest_index(spark, d) -> indexing.Index:
    """The latest snapshot's index, saved once under the scratch folder.

    Saving lets every later access read Parquet (term filters reach the
    scans) instead of re-analysing the notes for each table that uses them.
    """
    return index_notes(_latest_notes(spark, d), fresh_dir(spark, "latest-index"))


def _latest_tables(spark, d) -> indexing.Index:
    """The latest snapshot's index tables, none of them worked out before it is read."""
    return indexing.build_index(_latest_notes(spark, d))


def _kinds(spark, d) -> DataFrame:
    return table(spark, d, "field_specs").select("field", "kind")


def _logged_clauses(spark, d) -> tuple[DataFrame, DataFrame]:
    searches = table(spark, d, "searches")
    clauses = (table(spark, d, "search_clauses").distinct()
               .join(searches.select("query_id", "notebook_id"), "query_id"))
    return searches, clauses.select(*search.CLAUSE_COLUMNS)


# -- sources -----------------------------------------------------------------

def read_notes(spark: SparkSession, d: str) -> DataFrame:
    notes, quarantine = worktree.read_notes(table(spark, d, "note_files"), table(spark, d, "notebooks"))
    out = fresh_dir(spark, "read-notes")
    notes.write.parquet(f"{out}/notes")
    quarantine.write.parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/notes")


def to_notes_documents(spark: SparkSession, d: str) -> DataFrame:
    return documents_as_notes(table(spark, d, "documents")).drop("notebook_id")


def build_index(spark: SparkSession, d: str) -> DataFrame:
    return _latest_index(spark, d).public_postings()


def save_and_reopen_index(spark: SparkSession, d: str) -> DataFrame:
    target = fresh_dir(spark, "index")
    index_notes(_latest_notes(spark, d), target)
    reopened = load_index(spark, target)
    try:
        save_index(reopened, target)
    except FileExistsError:
        pass
    else:
        raise RuntimeError("a second save to the same place must fail")
    return reopened.public_postings()


# -- analysis and statistics --------------------------------------------------

def tokenize(spark, d):
    return indexing.tokenize(_latest_notes(spark, d)).select(
        "notebook_id", "path", "field", F.col("pos").cast("int"), "term")


def build_postings(spark, d):
    return indexing.build_index(_latest_notes(spark, d)).public_postings()


def doc_lengths(spark, d):
    return indexing.doc_lengths(_latest_notes(spark, d))


def term_stats(spark, d):
    return _latest_index(spark, d).term_stats


def field_stats(spark, d):
    return _latest_tables(spark, d).field_stats


def over_long_tokens(spark, d):
    return indexing.over_long_tokens(_latest_notes(spark, d))


def term_dictionary(spark, d):
    return indexing.term_dictionary(_latest_index(spark, d).postings)


def top_terms(spark, d):
    return indexing.top_terms(_latest_index(spark, d).postings)


def index_size(spark, d):
    return indexing.index_size(_latest_index(spark, d))


# -- predicates and combinators ---------------------------------------------------

def match_term(spark, d, word: str = DEFAULT_WORD, field: str = "body"):
    return matching.match_term(_latest_index(spark, d), word, field, _kinds(spark, d))


def match_phrase(spark, d, text: str = DEFAULT_PHRASE, field: str = "body"):
    return matching.match_phrase(_latest_index(spark, d), text, field, _kinds(spark, d))


def match_field(spark, d, field: str = "title", text: str = "bo"):
    return matching.match_field(_latest_index(spark, d), field, text, _kinds(spark, d))


def match_path(spark, d, key: str = "inbox.md"):
    return matching.path_hits(_latest_notes(spark, d), key)


def match_range(spark, d, field: str = "body", lo: str | None = "fenek", hi: str | None = "fenel",
                include_lo: bool = True, include_hi: bool = False):
    return matching.match_range(_latest_index(spark, d), field, lo, hi, include_lo, include_hi,
                                _kinds(spark, d))


def match_all(spark, d):
    return matching.match_all(_latest_tables(spark, d))


def _two(spark, d):
    ix = _latest_index(spark, d)
    return matching.match_term(ix, DEFAULT_WORD), matching.match_term(ix, OTHER_WORD)


def any_of(spark, d):
    return matching.any_of(*_two(spark, d))


def all_of(spark, d):
    return matching.all_of(*_two(spark, d))


def exclude(spark, d):
    return matching.exclude(*_two(spark, d))


def prefer(spark, d):
    return matching.prefer(*_two(spark, d))


def boost(spark, d, factor: float = 3.0):
    return matching.boost(_two(spark, d)[0], factor)


def top_k(spark, d, k: int = 10):
    hits = matching.any_of(*_two(spark, d))
    return search.top_k(hits, k, "notebook_id").select("notebook_id", "rank", "path", "score")


def fetch_stored(spark, d):
    ix = _latest_index(spark, d)
    hits = search.top_k(matching.match_term(ix, DEFAULT_WORD), 10, "notebook_id")
    return search.fetch_stored(ix, hits.select(*HITS))


def snippets(spark, d):
    ix = _latest_index(spark, d)
    hits = search.top_k(matching.any_of(matching.match_term(ix, DEFAULT_WORD),
                                        matching.match_term(ix, OTHER_WORD)), 10, "notebook_id")
    return search.snippets(ix, hits.select(*HITS), [DEFAULT_WORD, OTHER_WORD]).select(
        "notebook_id", "path", "snippet")


# -- search -------------------------------------------------------------------

def search_notebook(spark, d, notebook_id: int = DEFAULT_NOTEBOOK, should=DEFAULT_SHOULD,
                    must=DEFAULT_MUST, must_not=DEFAULT_MUST_NOT, k: int = 10):
    # Only the notebook searched is indexed.
    log = _log(spark, d).filter(F.col("notebook_id") == notebook_id)
    ix = index_notes(versions.snapshot(log).select(*indexing.NOTE_COLUMNS), fresh_dir(spark, "notebook-index"))
    return search.search(ix, should=should, must=must, must_not=must_not,
                         notebook_id=notebook_id, k=k)


def search_fresh(spark, d, notebook_id: int = DEFAULT_NOTEBOOK, should=DEFAULT_SHOULD,
                 must=DEFAULT_MUST, must_not=DEFAULT_MUST_NOT, k: int = 10):
    log, commits = _log(spark, d), table(spark, d, "commits")
    cursors = (table(spark, d, "notebooks").filter(F.col("notebook_id") == notebook_id)
               .select("notebook_id", "indexed_rev"))
    store = IndexStore(spark, fresh_dir(spark, "fresh"))
    maintenance.initialize_store(store, log, cursors, commits)
    report, path = maintenance.sync_store(store, log, commits)
    if report.filter(F.col("status") != "ok").count():
        return spark.createDataFrame([], "rank int, path string, score double, snippet string")
    return search.search(load_index(spark, path), should=should, must=must, must_not=must_not,
                         notebook_id=notebook_id, k=k)


def _with_report(result: DataFrame, report: DataFrame, name: str) -> DataFrame:
    """Save ``result`` with its ``report`` of rows left out beside it; returns the result."""
    out = fresh_dir(result.sparkSession, name)
    report.write.parquet(f"{out}/report")
    result.write.parquet(f"{out}/result")
    return result.sparkSession.read.parquet(f"{out}/result")


def search_many(spark, d):
    searches, clauses = _logged_clauses(spark, d)
    res = search.search_many(_latest_index(spark, d), clauses, searches.select("query_id"),
                             _kinds(spark, d))
    return _with_report(res.results.select("query_id", "rank", "path", "score"), res.rejected, "search-many")


def validate_search_clauses(spark, d):
    searches, clauses = _logged_clauses(spark, d)
    analysed = search.analyse_clauses(clauses, _kinds(spark, d))
    return search.validate_queries(analysed, searches.select("query_id")).select(
        "query_id", "n_clauses", "status")


def query_term_frequency(spark, d):
    return search.query_term_frequency(table(spark, d, "search_clauses").distinct(), _kinds(spark, d))


def search_facets(spark, d):
    searches, clauses = _logged_clauses(spark, d)
    side, _ = search.words_to_match(_latest_index(spark, d), clauses, searches.select("query_id"), _kinds(spark, d))
    # Facets need no text, so none is read for them.
    log = _log(spark, d).withColumn("body", F.lit(None).cast("string"))
    return batch_matching.count_values(*side, facets.facet_values(versions.snapshot(log, extra=["committed_at"])))


def search_by_closeness(spark, d):
    searches, clauses = _logged_clauses(spark, d)
    return closeness.closest_notes(_latest_index(spark, d), clauses, searches.select("query_id"), _kinds(spark, d))


def suggest_spellings(spark, d):
    return spelling.suggest_spellings(_log(spark, d), table(spark, d, "searches"), table(spark, d, "search_clauses"))


def approx_hit_counts(spark, d):
    searches, clauses = _logged_clauses(spark, d)
    side, _ = search.words_to_match(_latest_index(spark, d), clauses, searches.select("query_id"), _kinds(spark, d))
    return approx.hit_counts(batch_matching.best_matches(*side, 1), searches)


def _documents_index(spark, d) -> indexing.Index:
    return index_notes(documents_as_notes(table(spark, d, "documents")), fresh_dir(spark, "documents-index"))


def search_documents_flagship(spark, d):
    ix = _documents_index(spark, d)
    return search.search(ix, should=FLAGSHIP, notebook_id=0)


def search_many_benchmark(spark, d):
    items = table(spark, d, "benchmark")
    clauses = search.token_clauses(items.select(F.col("item_id").alias("query_id"), "text"))
    ix = _documents_index(spark, d)
    res = search.search_many(ix, clauses, items.select(F.col("item_id").alias("query_id")))
    return res.results.select(F.col("query_id").alias("item_id"), "rank", "path", "score")


def search_as_of_issue(spark, d):
    searches, clauses = _logged_clauses(spark, d)
    res = timetravel.search_as_of_issue(_log(spark, d), searches, clauses, _kinds(spark, d))
    return _with_report(res.results, res.rejected, "search-as-of-issue")


def zero_result_searches(spark, d):
    searches, clauses = _logged_clauses(spark, d)
    return timetravel.zero_result_searches(_log(spark, d), searches, clauses, _kinds(spark, d))


def search_quality_ndcg(spark, d):
    searches, clauses = _logged_clauses(spark, d)
    labels = evaluation.relevance_labels(table(spark, d, "judgments").distinct())
    searches, clauses = (t.join(labels, "query_id", "left_semi") for t in (searches, clauses))
    res = timetravel.search_as_of_issue(_log(spark, d), searches, clauses, _kinds(spark, d)).results
    return evaluation.ndcg(res, labels).select("query_id", "judged", "dcg", "ndcg")


def tune_bm25(spark, d):
    searches, clauses = _logged_clauses(spark, d)
    return evaluation.tune_bm25(_log(spark, d), searches, clauses, table(spark, d, "judgments"),
                                _kinds(spark, d))


def learn_to_rank(spark, d):
    searches, clauses = _logged_clauses(spark, d)
    reranked, quality = evaluation.learn_to_rank(_log(spark, d), searches, clauses,
                                                 table(spark, d, "judgments"), _kinds(spark, d))
    return _with_report(reranked, quality, "learn-to-rank")


# -- versions -----------------------------------------------------------------------

def snapshot_as_of(spark, d, at=T1):
    return versions.snapshot(_log(spark, d), at).select(
        "notebook_id", "path", "rev", "title", "body", "mtime", "section")


def snapshot_diff(spark, d, t1=T1, t2=T2):
    return versions.snapshot_diff(_log(spark, d), t1, t2).select(
        "notebook_id", "path", "status", F.col("body").alias("new_body"))


def snapshot_at_revision(spark, d):
    """Every notebook's notes at the revision that its search index reflects."""
    revs = table(spark, d, "notebooks").select("notebook_id", F.col("indexed_rev").alias("rev"))
    notes, unknown = versions.snapshot_at_revision(_log(spark, d), table(spark, d, "commits"), revs)
    return _with_report(notes.select("notebook_id", "at_rev", "path", "rev", *versions.NOTE_FIELDS),
                        unknown, "snapshot-at-revision")


def revision_diff(spark, d):
    """What changed in every notebook since the middle one of its revisions."""
    commits = table(spark, d, "commits")
    revs = commits.select("notebook_id", "rev").distinct()
    middle = revs.groupBy("notebook_id").agg(F.floor(F.count("rev") / 2).alias("place"))
    placed = ordered.running(revs, ["notebook_id"], ["rev"], {"place": ("count", "rev")})
    old = placed.join(middle, ["notebook_id", "place"]).select("notebook_id", F.col("rev").alias("old_rev"))
    named = middle.select("notebook_id", F.lit(None).cast("bigint").alias("new_rev")).join(old, "notebook_id", "left")
    changes, unknown = versions.named_revision_diff(_log(spark, d), commits, named)
    return _with_report(changes, unknown, "revision-diff")


def history_search_index(spark, d):
    """Postings of every note version with the time each was current, saved for as-of searches."""
    postings, _, _ = timetravel.save_history_index(_log(spark, d), fresh_dir(spark, "history-index"))
    return postings.select("notebook_id", "field", "term", "path", F.col("from_rev").alias("rev"),
                           "tf", "positions", "valid_from", "valid_to")


def annotate_lines(spark, d):
    return history.annotate_lines(_log(spark, d))


def merge_copies(base: DataFrame, a: DataFrame, b: DataFrame) -> DataFrame:
    """Merge two copies of notebooks; both texts of each conflicting note are saved beside the result."""
    merged = save_table(merging.merge_copies(base, a, b), "merged-copies")
    conflicts = merged.filter("outcome = 'conflict'").select("notebook_id", "path", "a_body", "b_body")
    return _with_report(merged.drop("a_body", "b_body"), conflicts, "merge-copies")


def ingest_version_log(spark, d):
    clean, quarantine = history.ingest_version_log(_log(spark, d), table(spark, d, "commits"))
    out = fresh_dir(spark, "clean-log")
    clean.write.parquet(f"{out}/note_versions")
    quarantine.write.parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/note_versions")


def revision_index(spark, d):
    revisions, violations = history.revision_index(table(spark, d, "commits"), _log(spark, d))
    return _with_report(revisions, violations, "revision-index")


def note_history(spark, d):
    return history.note_history(_log(spark, d))


def notebook_activity(spark, d):
    return history.notebook_activity(table(spark, d, "commits"), _log(spark, d))


def empty_commits(spark, d):
    return history.empty_commits(table(spark, d, "commits"), _log(spark, d))


def late_version_rows(spark, d):
    return history.late_version_rows(_log(spark, d))


def deleted_notes(spark, d):
    return history.deleted_notes(_log(spark, d))


def live_notes_growth(spark, d):
    return history.live_notes_growth(_log(spark, d))


def approx_distinct_terms(spark, d):
    return approx.approx_distinct_terms(indexing.tokenize(_latest_notes(spark, d), ["body"]))


def approx_top_terms(spark, d):
    return approx.top_terms_overall(indexing.tokenize(_latest_notes(spark, d), ["body"]))


def approx_note_length_quantiles(spark, d):
    return approx.approx_note_length_quantiles(indexing.doc_lengths(_latest_notes(spark, d)))


# -- working directories --------------------------------------------------------------

def status_working_tree(spark, d):
    return worktree.status_working_tree(table(spark, d, "note_files"), table(spark, d, "notebooks"),
                                        _log(spark, d))


def commit_working_tree(spark, d):
    revisions = _history(spark, d)
    rows = revisions.append(worktree.commit_working_tree(
        table(spark, d, "note_files"), table(spark, d, "notebooks"), revisions.commits, revisions.log))
    return rows.select("notebook_id", "rev", "path", "body", "deleted", "committed_at")


def commit_and_sync(spark, d):
    """Commit uncommitted files, then bring every index up to date with them."""
    files, notebooks = table(spark, d, "note_files"), table(spark, d, "notebooks")
    worktree.read_notes(files, notebooks)[1].write.parquet(fresh_dir(spark, "quarantine"))
    return maintenance.commit_and_sync(_store_at_cursors(spark, d), _history(spark, d), files, notebooks)


def checkout_latest(spark, d):
    out = fresh_dir(spark, "checkout")
    return worktree.checkout(_latest_notes(spark, d), f"{out}/tree", f"{out}/manifest")


# -- index maintenance ------------------------------------------------------------------

def apply_changes(spark, d, t1=T1, t2=T2):
    log = _log(spark, d)
    start = index_notes(versions.snapshot(log, t1), fresh_dir(spark, "index-t1"))
    changes = save_table(versions.snapshot_diff(log, t1, t2), "changes")
    updated = save_index(maintenance.apply_changes(start, changes), fresh_dir(spark, "index-t2"))
    return updated.public_postings()


def pending_changes(spark, d):
    changes, bad_cursors = maintenance.pending_changes(
        _log(spark, d), table(spark, d, "notebooks"), table(spark, d, "commits"))
    return _with_report(changes.select("notebook_id", "path", "status"), bad_cursors, "pending-changes")


def cursor_lag(spark, d):
    return maintenance.cursor_lag(table(spark, d, "notebooks"), table(spark, d, "commits"),
                                  _log(spark, d))


def _store_at_cursors(spark, d) -> IndexStore:
    store = IndexStore(spark, fresh_dir(spark, "store"))
    cursors = table(spark, d, "notebooks").select("notebook_id", "indexed_rev")
    maintenance.initialize_store(store, _log(spark, d), cursors, table(spark, d, "commits"))
    return store


def sync_index(spark, d):
    store = _store_at_cursors(spark, d)
    report, _ = maintenance.sync_store(store, _log(spark, d), table(spark, d, "commits"))
    return report


def sync_each_revision(spark, d):
    store = _store_at_cursors(spark, d)
    return maintenance.sync_each_revision(store, _log(spark, d), table(spark, d, "commits"))


# -- streams ---------------------------------------------------------------------------------

def sync_stream(spark, d):
    root = fresh_dir(spark, "stream")
    latest = streams.sync_stream(spark, table_path(d, "note_versions"), f"{root}/index",
                                 f"{root}/checkpoint")
    return load_index(spark, latest).public_postings()


def ingest_version_stream(spark, d):
    root = fresh_dir(spark, "ingest")
    return streams.ingest_version_stream(spark, table_path(d, "note_versions"), f"{root}/table",
                                         f"{root}/checkpoint")


def stream_cursor_progress(spark, d):
    root = fresh_dir(spark, "progress")
    return streams.stream_cursor_progress(spark, table_path(d, "note_versions"), f"{root}/out",
                                          f"{root}/checkpoint")


def stream_search_log(spark, d):
    root = fresh_dir(spark, "search-stream")
    searches, clauses = _logged_clauses(spark, d)
    return streams.stream_search_log(spark, table_path(d, "searches"), _log(spark, d), clauses,
                                     f"{root}/out", f"{root}/checkpoint", _kinds(spark, d))


def stream_search_alerts(spark, d):
    root = fresh_dir(spark, "alerts")
    searches, clauses = _logged_clauses(spark, d)
    return streams.stream_search_alerts(spark, table_path(d, "note_versions"), searches, clauses,
                                        f"{root}/out", f"{root}/checkpoint", _kinds(spark, d))
