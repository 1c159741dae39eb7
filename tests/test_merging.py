"""Three-way merges with results written by hand, and against a plain merge of random texts."""

import random

from inkdex.operators.merging import merge_copies

SCHEMA = "notebook_id long, path string, body string"


def merged(spark, base, a, b):
    frames = [spark.createDataFrame([(1, p, t) for p, t in copy.items()], SCHEMA) for copy in (base, a, b)]
    return {r.path: (r.outcome, r.merged_body) for r in merge_copies(*frames).collect()}


def test_outcomes(spark):
    base = {p: "one\ntwo\nthree\nfour" for p in ("kept", "a", "b", "same", "apart", "touching", "overlap", "deleted", "both gone")}
    base |= {"empty": None, "added lines": "x\ny"}
    a = base | {"a": "", "same": "new", "apart": "ONE\ntwo\nthree\nfour", "touching": "one\nTWO\nthree\nfour", "overlap": "1\n2\nthree\nfour",
                "deleted": "edited", "new": "from a", "both new": "a", "added lines": "x\ny\nend"}
    b = base | {"b": "b", "same": "new", "apart": "one\ntwo\nthree\nfour\nfive", "touching": "one\ntwo\nTHREE\nfour", "overlap": "one\nII\nthree\nfour",
                "both new": "b", "empty": "", "added lines": "first\nx\ny"}
    del a["both gone"], b["both gone"], b["deleted"]
    text = base["kept"]
    assert merged(spark, base, a, b) == {
        "kept": ("kept", text), "a": ("a", ""), "b": ("b", "b"), "same": ("same", "new"),
        "apart": ("merged", "ONE\ntwo\nthree\nfour\nfive"), "touching": ("conflict", None), "overlap": ("conflict", None),
        "deleted": ("conflict", None), "both gone": ("same", None), "empty": ("kept", ""), "new": ("a", "from a"),
        "both new": ("conflict", None), "added lines": ("merged", "first\nx\ny\nend")}


def plain_merge(base, a, b):
    o = base.split("\n")

    def edit(text):
        lines, start, end = text.split("\n"), 0, 0
        while start < min(len(o), len(lines)) and o[start] == lines[start]:
            start += 1
        while end < min(len(o), len(lines)) - start and o[-1 - end] == lines[-1 - end]:
            end += 1
        return start, len(o) - end, lines[start:len(lines) - end]

    if a == base or b == base or a == b:
        return None
    (s1, e1, new1), (s2, e2, new2) = sorted([edit(a), edit(b)])
    return "\n".join(o[:s1] + new1 + o[e1:s2] + new2 + o[e2:]) if e1 < s2 else "conflict"


def test_random_edits_equal_a_plain_merge(spark):
    draw = random.Random(2)
    copies = [{}, {}, {}]
    for i in range(300):
        lines = draw.choices("abc", k=draw.randrange(1, 9))
        copies[0][str(i)] = "\n".join(lines)
        for copy in copies[1:]:
            own = lines.copy()
            at = draw.randrange(len(own) + 1)
            own[at:at + draw.randrange(3)] = draw.choices("abcd", k=draw.randrange(3))
            copy[str(i)] = "\n".join(own)
    got = merged(spark, *copies)
    for path, (outcome, text) in got.items():
        want = plain_merge(*(c[path] for c in copies))
        if outcome in ("merged", "conflict"):
            assert (text or "conflict" if outcome == "conflict" else text) == want
        else:
            assert want is None
    assert {"merged", "conflict"} <= {o for o, _ in got.values()}
