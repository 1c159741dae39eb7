"""Search semantics on a six-note corpus and snippet selection on five notes."""

import pytest

from inkdex.operators import matching as M
from inkdex.operators.indexing import build_index
from inkdex.operators.search import search, snippets, top_k

SCHEMA = "notebook_id bigint, path string, title string, body string, mtime string, section string"
CORPUS = [
    (0, "a.md", "Wine notes", "red fox jumps", None, None),
    (0, "b.md", None, "Red red RED wine", None, None),
    (0, "c.md", None, "fox, red-fox!", None, None),
    (0, "d.md", None, "", None, None),
    (0, "sub/E.md", "Menu", "Café wine list", None, None),
    (0, "z.md", None, "red fox jumps", None, None),
]


@pytest.fixture(scope="module")
def ix(spark):
    return build_index(spark.createDataFrame(CORPUS, SCHEMA))


def _got(df):
    return sorted((r["path"], round(r["score"], 6)) for r in df.collect())


def _run(ix, **kw):
    return _got(search(ix, notebook_id=0, with_snippets=False, **kw))


def test_single_terms(ix):
    assert _run(ix, should=["red"]) == [("a.md", 0.420338), ("b.md", 0.627117),
                                        ("c.md", 0.420338), ("z.md", 0.420338)]
    assert _run(ix, should=["CAFÉ"]) == [("sub/E.md", 1.465504)]
    assert _run(ix, should=["cafe"]) == []
    assert _run(ix, should=["jump"]) == []


def test_boolean_forms(ix):
    assert _run(ix, should=["red", "wine"]) == [
        ("a.md", 0.420338), ("b.md", 1.481896), ("c.md", 0.420338), ("sub/E.md", 0.97953),
        ("z.md", 0.420338)]
    assert _run(ix, must=["red", "wine"]) == [("b.md", 1.481896)]
    assert _run(ix, should=["red"], must_not=["wine"]) == [
        ("a.md", 0.420338), ("c.md", 0.420338), ("z.md", 0.420338)]
    assert _run(ix, must=["wine"], should=["red"]) == [("b.md", 1.481896), ("sub/E.md", 0.97953)]


def test_phrases(ix):
    assert _run(ix, should=['red fox']) == [("a.md", 1.079765), ("c.md", 1.079765), ("z.md", 1.079765)]
    assert _run(ix, should=['fox red']) == [("c.md", 1.079765)]
    assert _run(ix, should=['red red']) == [("b.md", 1.065241)]


def test_boost_field_and_path(ix):
    assert _run(ix, should=[("fox", "body", 3.0), "wine"]) == [
        ("a.md", 1.97828), ("b.md", 0.854778), ("c.md", 2.762126), ("sub/E.md", 0.97953),
        ("z.md", 1.97828)]
    assert _run(ix, should=[("wine", "title")]) == [("a.md", 0.691628)]
    assert _run(ix, should=[("sub/E.md", "path")]) == [("sub/E.md", 1.540445)]
    assert _run(ix, should=[("sub/e.md", "path")]) == []


def test_composed_operators(ix):
    q = M.all_of(M.any_of(M.match_term(ix, "jumps"), M.match_term(ix, "wine")), M.match_term(ix, "red"))
    assert _got(q) == [("a.md", 1.399868), ("b.md", 1.481896), ("z.md", 1.399868)]
    assert _got(M.match_range(ix, "body", "jumps", "list")) == [("a.md", 1.0), ("sub/E.md", 1.0),
                                                                 ("z.md", 1.0)]
    assert _got(M.match_range(ix, "body", "jumps", "list", include_lo=False)) == [("sub/E.md", 1.0)]
    assert len(_got(M.match_all(ix))) == 6
    assert _got(M.exclude(M.match_term(ix, "red"), M.match_term(ix, "wine"))) == [
        ("a.md", 0.420338), ("c.md", 0.420338), ("z.md", 0.420338)]
    assert _got(M.prefer(M.match_term(ix, "wine"), M.match_term(ix, "red"))) == [
        ("b.md", 1.481896), ("sub/E.md", 0.97953)]
    assert _got(M.boost(M.match_term(ix, "wine"), 1.0)) == _got(M.match_term(ix, "wine"))


def test_errors(ix):
    with pytest.raises(ValueError):
        search(ix, must_not=["red"], notebook_id=0)
    with pytest.raises(ValueError):
        M.match_term(ix, "red fox")
    with pytest.raises(ValueError):
        M.match_range(ix, "body", "red fox", None)
    assert search(ix, notebook_id=0).count() == 0


def test_phrase_hits_within_and_within_or(ix):
    def keys(df):
        return {r["path"] for r in df.collect()}
    phrase = keys(M.match_phrase(ix, "red fox"))
    both = keys(M.all_of(M.match_term(ix, "red"), M.match_term(ix, "fox")))
    either = keys(M.any_of(M.match_term(ix, "red"), M.match_term(ix, "fox")))
    assert phrase <= both <= either


def test_top_k_breaks_ties_by_path(ix):
    hits = M.match_term(ix, "red")
    got = [(r["rank"], r["path"]) for r in top_k(hits, 3, "notebook_id").orderBy("rank").collect()]
    assert got == [(1, "b.md"), (2, "a.md"), (3, "c.md")]


def test_snippets(spark):
    notes = [
        (0, "s1", None, "  (fox) runs.", None, None),
        (0, "s2", None, "fox " + "pad " * 40 + "owl", None, None),
        (0, "s3", None, "fox " + "pad " * 40 + "fox", None, None),
        (0, "s4", None, "éé " * 40 + "fox", None, None),
        (0, "s5", None, "nothing here", None, None),
    ]
    ix5 = build_index(spark.createDataFrame(notes, SCHEMA))
    hits = M.match_all(ix5)
    got = {r["path"]: r["snippet"] for r in snippets(ix5, hits, ["fox", "owl"]).collect()}
    assert got == {
        "s1": "  (fox) runs",
        "s2": "pad " * 4 + "owl",
        "s3": "fox" + " pad" * 36,
        "s4": "éé " * 10 + "fox",
        "s5": "",
    }


def test_query_validation_statuses(spark):
    from inkdex.operators.search import analyse_clauses, default_field_kinds, validate_queries

    # Clause rows made up for the test: one query per outcome.
    rows = [
        (1, 0, 0, "should", None, "red", 1.0),
        (2, 0, 0, "should", "tags", "red", 1.0),
        (3, 0, 0, "should", None, "?!", 1.0),
        (4, 0, 0, "must_not", None, "red", 1.0),
        (5, 0, 0, "should", "path", "?!", 1.0),
        (6, 0, 0, "should", "Title", "red", 1.0),
    ]
    clauses = spark.createDataFrame(rows, "query_id bigint, notebook_id bigint, clause_id int, "
                                          "occur string, field string, text string, boost double")
    queries = spark.createDataFrame([(i,) for i in range(1, 8)], "query_id bigint")
    v = validate_queries(analyse_clauses(clauses, default_field_kinds(spark)), queries)
    got = {r["query_id"]: (r["status"], r["n_clauses"]) for r in v.collect()}
    assert got == {1: ("ok", 1), 2: ("unknown_field", 1), 3: ("blank", 0), 4: ("only_negative", 1),
                   5: ("ok", 1), 6: ("unknown_field", 1), 7: ("blank", 0)}
