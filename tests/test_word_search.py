"""Similar words, closeness of words and facets, against plain Python; all words and notes are made up for the tests."""

import itertools
import random

from inkdex.operators import closeness
from inkdex.operators.indexing import build_index

CLAUSES = "query_id bigint, notebook_id bigint, clause_id int, occur string, field string, text string, boost double"


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_closest_notes_equal_brute_force(spark):
    draw = random.Random(8)
    pool = "red green blue pink grey one two".split() + ["x" * 50]
    notes = {f"n{i:03}": " ".join(draw.choices(pool, k=draw.randrange(0, 25))) for i in range(120)}
    rows = [(1, p, None, text, None, None) for p, text in notes.items()]
    ix = build_index(spark.createDataFrame(rows, "notebook_id bigint, path string, title string, body string, mtime string, section string"))
    asked = {1: ["red", "Green"], 2: ["blue", "red pink", "blue"], 3: ["grey"], 4: ["one", "two", "red", "green"], 5: ["one", "absent"]}
    clauses = [(q, 1, i, "should", None, text, 1.0) for q, texts in asked.items() for i, text in enumerate(texts)]
    clauses.append((1, 1, 9, "must_not", "body", "two", 1.0))
    got = [tuple(r) for r in closeness.closest_notes(ix, spark.createDataFrame(clauses, CLAUSES)).collect()]
    want = []
    for q, texts in asked.items():
        words, found = set(" ".join(texts).lower().split()), []
        for path, text in notes.items():
            body = text.split()
            spans = [(b - a + 1, a) for a in range(len(body)) for b in range(a, len(body)) if words <= set(body[a:b + 1])]
            if len(words) > 1 and spans and not (q == 1 and "two" in body):
                found.append((min(spans)[0], path, min(spans)[1]))
        want += [(q, rank, path, span, start) for rank, (span, path, start) in enumerate(sorted(found)[:10], 1)]
    assert sorted(got) == want and len({r[0] for r in want}) == 3
