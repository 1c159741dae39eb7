"""Runs against a search of all periods, on texts made up for the test."""

import random

import numpy as np

from inkdex.llm import jobs, periodic_runs


def plain_runs(words, least=24, repeats=3):
    """Start, length and smallest period of each run, by trying every period."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        for i in range(period, len(words) + 1):
            if i == len(words) or words[i] != words[i - period]:
                length = i - start
                if length >= 2 * period and (start, length) not in found:
                    found[start, length] = period
                start = i - period + 1
    return sorted((s, n, p) for (s, n), p in found.items() if n >= max(least, repeats * p))


def repetitive(draw):
    """Random words with phrases said several times, some with a slip."""
    out = []
    for _ in range(draw.randrange(1, 6)):
        out += [draw.choice("abcdefgh") for _ in range(draw.randrange(12))]
        phrase = [draw.choice("abc") for _ in range(draw.randrange(1, 14))]
        again = (phrase * draw.randrange(1, 9))[draw.randrange(3):]
        if again and draw.random() < 0.3:
            again[draw.randrange(len(again))] = "z"
        out += again
    return out


def test_all_runs_of_short_sequences():
    draw = random.Random(3)
    for n in [*range(1, 30)] * 8:
        text = [draw.randrange(draw.choice([1, 2, 3])) for _ in range(n)]
        assert periodic_runs.runs(np.array(text), 2, 2).tolist() == [list(r) for r in plain_runs(text, 2, 2)]


def test_runs_and_collapsed_texts(spark):
    draw = random.Random(4)
    texts = [None, "", " \n ", "one", "ha " * 24, "ha " * 23, "\tla  la\n" * 400, *[" ".join(repetitive(draw)) for _ in range(400)]]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, runs int")
    got = sorted(periodic_runs.find_runs(docs).collect())
    assert len(got) == len(texts) and sum(len(r.runs) for r in got) > 300
    for text, row in zip(texts, got):
        words = (text or "").split()
        want = plain_runs(words)
        assert [tuple(r) for r in row.runs] == want
        gone = {i for s, n, p in want for i in range(s + p, s + n)}
        assert row.collapsed == " ".join(w for i, w in enumerate(words) if i not in gone)


def test_most_repetitive_run(spark):
    docs = spark.createDataFrame([(1, "a b " * 12 + "x " + "c d " * 12 + "y " + "e f g " * 8), (2, "plain")], "doc_id long, text string")
    one, two = sorted(jobs.repetitive_passages(docs).collect())
    assert tuple(one)[1:6] == (3, 0, 24, 2, 12000)
    assert tuple(two)[1:6] == (0, None, None, None, None)
    assert jobs.repetitive_passages(docs.limit(0)).count() == 0


def test_most_repetitive_run_need_not_come_first(spark):
    docs = spark.createDataFrame([(1, "a b c " * 8 + "x " + "d " * 24 + "y " + "e f " * 12)], "doc_id long, text string")
    row = jobs.repetitive_passages(docs).first()
    assert (row.n_runs, row.start, row.length, row.period, row.exponent_milli) == (3, 25, 24, 1, 24000)
