"""Matching a whole log of searches with its notes, so that only the best notes leave a task.

A row per search and matching note would grow with the square of a notebook, as busy notebooks
have both more notes and more searches. So the notes are dealt to parts of about ``PART_NOTES``,
each with its postings of the searched words, and every part answers all searches of its notebook
in one task. What leaves it is, per search, the number of its matches and the best ``k`` of them.
The rules and scores are those of :mod:`inkdex.operators.search`. Counts by value and the closeness
of words are worked out in the same place, with :func:`count_values` and :func:`closest_matches`.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inkdex.functions.text import B, DEFAULT_FIELD, K1, KEY_FIELD, idf

PART_NOTES = 8192
TERM = ["notebook_id", "field", "term"]
ANSWER = "query_id long, pair int, path string, score double, notes long"
_PLACE = 1 << 32  # above any position in a text
_MARKS = 1 << 24  # bits of the table that tells which words are searched
_BREAK = "\u0000"  # between a word's field and the word
_NEAR = "near"


def wanted_words(tokens: DataFrame, paths: DataFrame, stats: DataFrame, token_idf: DataFrame) -> DataFrame:
    """One row per word of each clause with its weights; a path is one word of the field ``path``.

    ``tokens`` and ``paths`` are the clauses on text fields, a row per token, and those on paths.
    ``stats`` has ``query_id, field, n_docs, avgdl``, ``token_idf`` has ``query_id, clause_id, rel, idf``.
    """
    weight = (F.col("boost") * F.col("mult")).alias("weight")
    revision = F.col("eff_rev") if "eff_rev" in tokens.columns else F.lit(0)
    columns = ["query_id", "clause_id", "occur", "n_must", "mult", weight, revision.cast("bigint").alias("eff_rev"),
               "n_tok", "rel", *TERM, "idf", "avgdl"]
    words = (tokens.join(token_idf, ["query_id", "clause_id", "rel"])
             .join(stats.select("query_id", "field", "avgdl"), ["query_id", "field"]).select(*columns))
    n_notes = stats.filter(F.col("field") == DEFAULT_FIELD).select("query_id", "n_docs")
    exact = paths.join(n_notes, "query_id").withColumns({
        "field": F.lit(KEY_FIELD), "term": F.col("text"), "n_tok": F.lit(1), "rel": F.lit(0),
        "idf": idf(F.col("n_docs"), F.lit(1)), "avgdl": F.lit(None).cast("double")})
    return words.unionByName(exact.select(*columns))


def postings_of(words: DataFrame, postings: DataFrame) -> DataFrame:
    """Postings of ``words`` (``notebook_id, field, term``), and a few of others, found without shuffling postings.

    A join with the words would shuffle every posting first, though few words are searched. So each
    word sets a bit at its hash, and a posting stays if its word's bit is set. The bits take
    2 MB however many words there are. Words that share a bit are left to the join that follows.
    """
    at = F.pmod(F.xxhash64(F.col("notebook_id").cast("bigint"), "field", "term"), F.lit(_MARKS))
    slot, bit = F.shiftright(at, 6).alias("_slot"), (at % 64).cast("int")
    marks = (words.select(slot, bit.alias("_bit")).groupBy("_slot")
             .agg(F.bit_or(F.expr("shiftleft(1L, _bit)")).alias("_marks")))
    return (postings.withColumn("_slot", slot).join(F.broadcast(marks), "_slot")
            .filter(F.getbit("_marks", bit) == 1).drop("_slot", "_marks"))


def _answered(words: DataFrame, postings: DataFrame, notes: DataFrame, answer: Callable[[pa.Table, pa.Table], pa.Table],
              schema: str, part_notes: int, values: DataFrame | None = None) -> DataFrame:
    """Deal the notes to parts and have ``answer`` take each part's searches and postings."""
    def interval(df: DataFrame) -> list[Column]:
        have = "from_rev" in df.columns
        return [(F.col(c) if have else F.lit(None)).cast("bigint").alias(c) for c in ("from_rev", "to_rev")]

    parts = notes.groupBy("notebook_id").agg(F.ceil(F.count("*") / part_notes).cast("int").alias("parts"))
    sought = words.groupBy(*TERM).agg(F.max(F.col("n_tok") > 1).alias("in_phrase"))
    found = postings.select(*TERM, "path", *interval(postings), "tf", "dl_q", "positions").unionByName(
        notes.select("notebook_id", F.lit(KEY_FIELD).alias("field"), F.col("path").alias("term"), "path", *interval(notes),
                     F.lit(1).alias("tf"), F.lit(0).alias("dl_q")), allowMissingColumns=True)
    held = found.join(sought, TERM).withColumn("positions", F.when(F.col("in_phrase"), F.col("positions"))).drop("in_phrase")
    if values is not None:
        held = held.unionByName(values, allowMissingColumns=True)
    word = F.concat_ws(_BREAK, "field", "term").alias("word")
    dealt = held.join(parts, "notebook_id").select(
        "notebook_id", F.pmod(F.xxhash64("path"), "parts").cast("int").alias("part"), word, "path", "from_rev", "to_rev",
        F.col("tf").cast("double"), F.col("dl_q").cast("double"), F.col("positions").cast("array<int>"))
    asked = (words.join(parts, "notebook_id").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
             .select("notebook_id", "part", "query_id", "clause_id", "occur", F.col("n_must").cast("bigint"),
                     F.col("mult").cast("bigint"), "weight", "eff_rev", "n_tok", "rel", word, "idf", "avgdl"))
    return (asked.groupBy("notebook_id", "part").cogroup(dealt.groupBy("notebook_id", "part"))
            .applyInArrow(lambda left, right: answer(left, right), schema))


def best_matches(words: DataFrame, postings: DataFrame, notes: DataFrame, k: int,
                 grid: list[tuple[float, float]] | None = None, part_notes: int = PART_NOTES) -> DataFrame:
    """The best ``k`` matches of each search in each part of its notebook: ``query_id, pair, path, score, notes``.

    ``words`` come from :func:`wanted_words`. ``postings`` and ``notes`` (``notebook_id, path``) may have
    ``from_rev, to_rev``, between which they count. ``notes`` of the result is how many notes of the part
    match. ``pair`` numbers the ``(k1, b)`` of ``grid``.
    """
    pairs = grid or [(K1, B)]

    def answer(asked: pa.Table, held: pa.Table) -> pa.Table:
        rows = []
        for part, query, match, score, _ in _matches(asked, held, pairs):
            for pair in range(len(pairs)):
                value = np.floor(score[pair, match] * 1e6 + 0.5)  # ranks compare six decimals
                near = np.flatnonzero(value >= np.partition(value, -k)[-k]) if len(match) > k else np.arange(len(match))
                best = match[near[np.argsort(-value[near], kind="stable")[:k]]]
                rows.append((query, pair, part.paths.take(pa.array(best)), score[pair, best], len(match)))
        return _table(rows, ANSWER)

    return _answered(words, postings, notes, answer, ANSWER, part_notes)


def count_values(words: DataFrame, postings: DataFrame, notes: DataFrame, values: DataFrame,
                 part_notes: int = PART_NOTES) -> DataFrame:
    """``query_id, facet, value, notes``: how many matches of each search have each value.

    ``values`` has ``notebook_id, path, facet, value``, none of them twice.
    """
    marked = values.select("notebook_id", "path", F.lit("").alias("field"), F.concat_ws(_BREAK, "facet", "value").alias("term"))

    def answer(asked: pa.Table, held: pa.Table) -> pa.Table:
        rows = []
        for part, query, match, _, _ in _matches(asked, held, [(K1, B)]):
            matching = np.zeros(len(part.paths), bool)
            matching[match] = True
            count = np.bincount(part.value[matching[part.value_note]], minlength=len(part.words))
            some = np.flatnonzero(count)
            rows.append((query, part.words.take(pa.array(some)), count[some]))
        return _table(rows, "query_id long, word string, notes long")

    counts = _answered(words, postings, notes, answer, "query_id long, word string, notes long", part_notes, marked)
    name = F.split("word", _BREAK, 3)
    return (counts.groupBy("query_id", "word").agg(F.sum("notes").alias("notes"))
            .select("query_id", name[1].alias("facet"), name[2].alias("value"), "notes"))


def closest_matches(words: DataFrame, near: DataFrame, postings: DataFrame, notes: DataFrame, k: int,
                    part_notes: int = PART_NOTES) -> DataFrame:
    """Per part, each search's ``k`` matches with its ``near`` words closest together: ``query_id, path, span, start_pos``.

    ``near`` has ``query_id, notebook_id, word``, words of note bodies; notes without one of them are left out.
    """
    count = near.groupBy("query_id").agg(F.count("*").cast("int").alias("n_tok"))
    together = near.join(count, "query_id").select(
        "query_id", F.lit(-1).alias("clause_id"), F.lit(_NEAR).alias("occur"), "notebook_id",
        F.lit(DEFAULT_FIELD).alias("field"), F.col("word").alias("term"), "n_tok", F.lit(0).alias("rel"))

    def answer(asked: pa.Table, held: pa.Table) -> pa.Table:
        rows = []
        for part, query, match, _, codes in _matches(asked, held, [(K1, B)]):
            note, span, start = part.closest(codes, match)
            best = np.lexsort((note, span))[:k]
            rows.append((query, part.paths.take(pa.array(note[best])), span[best], start[best]))
        return _table(rows, "query_id long, path string, span int, start_pos int")

    return _answered(words.join(count, "query_id", "left_semi").unionByName(together, allowMissingColumns=True), postings, notes,
                     answer, "query_id long, path string, span int, start_pos int", part_notes)


def _table(rows: list[tuple], schema: str) -> pa.Table:
    """Rows of arrays, in which single values count for the whole row, as one table."""
    types = {"long": pa.int64(), "int": pa.int32(), "string": pa.string(), "double": pa.float64()}
    size = [max(len(value) for value in row if hasattr(value, "__len__")) for row in rows]
    columns = {}
    for i, column in enumerate(schema.split(", ")):
        name, kind = column.split()
        own = [row[i] for row in rows]
        if own and not hasattr(own[0], "__len__"):
            columns[name] = pa.array(np.repeat(own, size)).cast(types[kind])
        else:
            columns[name] = pa.chunked_array([pa.array(value).cast(types[kind]) for value in own], types[kind])
    return pa.table(columns)


class Part:
    """The postings of one part, by word."""

    def __init__(self, table: pa.Table) -> None:
        word = table["word"].combine_chunks().dictionary_encode()
        order = np.argsort(word.indices.to_numpy(), kind="stable")
        self.words = word.dictionary
        self.border = np.searchsorted(word.indices.to_numpy()[order], np.arange(len(self.words) + 1))
        path = table["path"].combine_chunks().dictionary_encode()
        by_name = pc.sort_indices(path.dictionary)
        place = np.empty(len(by_name), np.int64)
        place[by_name.to_numpy()] = np.arange(len(by_name))
        self.paths = path.dictionary.take(by_name)  # notes are numbered in the order of their paths
        self.note = place[path.indices.to_numpy()][order]
        self.tf, self.length = table["tf"].to_numpy()[order], table["dl_q"].to_numpy()[order]
        self.begin = pc.fill_null(table["from_rev"], np.iinfo(np.int64).min).to_numpy()[order]
        self.end = pc.fill_null(table["to_rev"], np.iinfo(np.int64).max).to_numpy()[order]
        self.versioned = table["from_rev"].null_count < len(table)
        positions = table["positions"].combine_chunks()
        size = pc.fill_null(pc.list_value_length(positions), 0).to_numpy(zero_copy_only=False)
        self.first, self.size = (np.cumsum(size) - size)[order], size[order]
        self.positions = positions.flatten().to_numpy().astype(np.int64)
        # Values to count are words without a field.
        valued = pc.starts_with(self.words, _BREAK).to_numpy(zero_copy_only=False)
        code = np.repeat(np.arange(len(self.words)), np.diff(self.border))
        self.value, self.value_note = code[valued[code]], self.note[valued[code]]

    def rows(self, word: int, revision: int) -> np.ndarray:
        """The postings of a word that count at a revision, at most one per note."""
        at = np.arange(self.border[word], self.border[word + 1])
        return at[(self.begin[at] <= revision) & (revision < self.end[at])] if self.versioned else at

    def places(self, at: np.ndarray) -> np.ndarray:
        """Where the postings ``at`` have their word, as one number for note and position."""
        size = self.size[at]
        inside = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
        return np.repeat(self.note[at] * _PLACE, size) + self.positions[np.repeat(self.first[at], size) + inside]

    def phrase(self, tokens: list[tuple[int, int]], revision: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Notes that hold ``(word, place)`` tokens side by side, how often, and their lengths."""
        ends, length, last = None, np.zeros(len(self.paths)), max(rel for _, rel in tokens)
        for word, rel in tokens:
            at = self.rows(word, revision)
            length[self.note[at]] = self.length[at]
            own = self.places(at) + last - rel
            ends = own if ends is None else np.intersect1d(ends, own, assume_unique=True)
        note, tf = np.unique(ends // _PLACE, return_counts=True)
        return note, tf.astype(float), length[note]

    def closest(self, words: list[int], match: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The first shortest stretch with all ``words`` in each note of ``match`` that has them: note, span, start."""
        matching = np.zeros(len(self.paths), bool)
        matching[match] = True
        own = [self.places(at[matching[self.note[at]]]) for at in (self.rows(word, 0) for word in words)]
        place, word = np.concatenate(own), np.repeat(np.arange(len(own)), [len(x) for x in own])
        order = np.argsort(place)
        place, word = place[order], word[order]
        # The stretch that ends at a place begins at the earliest of the last places of all words.
        start = np.minimum.reduce([np.maximum.accumulate(np.where(word == w, place, -1)) for w in range(len(own))])
        whole = (start >= 0) & (start // _PLACE == place // _PLACE)
        place, start = place[whole], start[whole]
        note, span = place // _PLACE, place - start + 1
        order = np.lexsort((start, span, note))
        first = order[np.append(True, note[order][1:] != note[order][:-1])] if len(order) else order
        return note[first], span[first], start[first] % _PLACE


def _clauses(asked: pa.Table, words: pa.Array) -> Iterator[tuple[int, int, int, list]]:
    """``query_id, n_must, eff_rev`` and the clauses of each search, each a list of its words' rows.

    Near words come first and have no ``n_must``, so that of the last clause counts.
    """
    asked = asked.append_column("code", pc.fill_null(pc.index_in(asked["word"], value_set=words), -1))
    asked = asked.sort_by([(c, "ascending") for c in ("query_id", "clause_id", "rel")])
    names = ("query_id", "n_must", "eff_rev", "clause_id", "occur", "mult", "weight", "n_tok", "rel", "code", "idf", "avgdl")
    last, clauses = None, []
    for query, n_must, revision, clause, *row in zip(*(asked[c].to_pylist() for c in names)):
        if last is not None and query != last[0]:
            yield *last[:3], clauses
            last, clauses = None, []
        if last is None or clause != last[3]:
            clauses.append([])
        clauses[-1].append(row)
        last = query, n_must, revision, clause
    if last is not None:
        yield *last[:3], clauses


def _matches(asked: pa.Table, held: pa.Table, pairs: list[tuple[float, float]]) -> Iterator[tuple]:
    """Each search with a match in a part: ``(part, query_id, notes, scores, near words)``.

    ``scores`` has a row per pair of ``(k1, b)`` and a column per note of the part.
    """
    if not len(asked) or not len(held):
        return
    part = Part(held)
    k1, b = (np.array(values)[:, None] for values in zip(*pairs))
    for query, n_must, revision, clauses in _clauses(asked, part.words):
        score, near = np.zeros((len(pairs), len(part.paths))), []
        required, optional, excluded = (np.zeros(len(part.paths), np.int64) for _ in range(3))
        for rows in clauses:
            occur, mult, weight, n_tok, _, code, _, avgdl = rows[0]
            if occur == _NEAR:
                near = [row[5] for row in rows]
                continue
            if len(rows) < n_tok or min(row[5] for row in rows) < 0:
                continue
            if n_tok > 1:
                note, tf, length = part.phrase([(row[5], row[4]) for row in rows], revision)
            else:
                at = part.rows(code, revision)
                note, tf, length = part.note[at], part.tf[at], part.length[at]
            {"must": required, "should": optional}.get(occur, excluded)[note] += mult
            if occur != "must_not":
                rarity = sum(row[6] for row in rows)
                score[:, note] += weight * (rarity if avgdl is None else
                                            rarity * (k1 + 1) * tf / (tf + k1 * (1 - b + b * length / avgdl)))
        match = np.flatnonzero((excluded == 0) & (required == n_must if n_must else optional > 0))
        if len(match) and min(near, default=0) >= 0:
            yield part, query, match, score, near
