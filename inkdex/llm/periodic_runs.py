"""Finding stretches of text that repeat themselves, such as a phrase said over and over.

A *run* is a stretch of consecutive words with smallest period q (words q apart are equal)
that no neighbouring word extends. Runs of at least ``LEAST`` words and ``REPEATS`` periods are
found in each text as follows:

1. Every eight-word window of such a run occurs twice in its text. Only stretches of windows
   that do so are looked at further; most texts have none. No run is lost or cut by that.
2. A suffix tree of the stretches, built by Ukkonen's algorithm, and one of their reversal tell
   how far two places read alike forwards and backwards: the least depth between two leaves on
   an Euler tour is that of their lowest common ancestor, looked up in constant time.
3. Each run contains its Lyndon root, the longest Lyndon word from some word on, for one of the
   two orders of words. So there are at most two candidates a word, each extended both ways.

Texts are independent of each other, so no rows are shuffled. A stretch takes about half a
kilobyte of memory a word while it is worked on.

Defined cases: a null or empty text has no runs and collapses to ''; repeated rows give a row
each. Words are runs of characters other than ASCII white space, and compared by 64-bit hashes.
Columns other than doc_id and text are not read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inkdex.llm.textarrays import Texts, chunks, mix, shingles, words

LEAST = 24
REPEATS = 3
WINDOW = 8  # LEAST and REPEATS are large enough for step 1 with windows of up to eight words


class SuffixTree:
    """How long the common beginning of any two suffixes is, and the order of all suffixes.

    ``text`` has non-negative numbers, the last of which occurs once.
    """

    def __init__(self, text: list[int]):
        edges, start, stop = self._build(text, max(text) + 1)
        self._tour(text, edges, start, stop)

    @staticmethod
    def _build(text: list[int], width: int) -> tuple[dict[int, int], list[int], list[int]]:
        """Ukkonen's algorithm. An edge is found by its upper node and first symbol."""
        size = len(text)
        edges, start, stop, link = {}, [0], [0], [0]
        node = at = length = waiting = 0
        for i, symbol in enumerate(text):
            waiting += 1
            made = 0
            while waiting:
                if not length:
                    at = i
                key = node * width + text[at]
                child = edges.get(key)
                if child is None:
                    edges[key] = len(start)
                    start.append(i)
                    stop.append(size)
                    link.append(0)
                    if made:
                        link[made] = node
                        made = 0
                else:
                    begin = start[child]
                    reach = stop[child] - begin
                    if length >= reach:
                        at, length, node = at + reach, length - reach, child
                        continue
                    if text[begin + length] == symbol:
                        length += 1
                        if made:
                            link[made] = node
                        break
                    split = len(start)
                    start += (begin, i)
                    stop += (begin + length, size)
                    link += (0, 0)
                    edges[key] = split
                    edges[split * width + symbol] = split + 1
                    start[child] = begin + length
                    edges[split * width + text[begin + length]] = child
                    if made:
                        link[made] = split
                    made = split
                waiting -= 1
                if node:
                    node = link[node]
                elif length:
                    length -= 1
                    at = i - waiting + 1
        return edges, start, stop

    def _tour(self, text: list[int], edges: dict[int, int], start: list[int], stop: list[int]) -> None:
        """Visit the leaves in order, noting the least depth passed between neighbours."""
        size, width = len(text), max(text) + 1
        key = np.fromiter(edges.keys(), np.int64, len(edges))
        order = np.argsort(-key)  # pushed last, the first symbol's child is visited first
        child = np.fromiter(edges.values(), np.int64, len(edges))[order]
        first = np.searchsorted(-(key[order] // width), -np.arange(len(start) + 1), "left").tolist()
        child = child.tolist()
        leaves, between = [], []
        stack, least = [(0, 0)], 0
        while stack:
            node, above = stack.pop()
            if above < least:
                least = above
            depth = above + stop[node] - start[node]
            if stop[node] == size:
                leaves.append(size - depth)
                between.append(least)
                least = size
            else:
                stack += [(c, depth) for c in child[first[node]:first[node - 1] if node else len(child)]]
        self.rank = np.empty(size, np.int64)
        self.rank[leaves] = np.arange(size)
        self.least = [np.array(between, np.int32)]
        while 2 << (len(self.least) - 1) <= size:
            last, step = self.least[-1], 1 << (len(self.least) - 1)
            self.least.append(np.minimum(last[:-step], last[step:]))

    def common(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """The length of the common beginning of the different suffixes ``i`` and ``j``."""
        low, high = np.minimum(self.rank[i], self.rank[j]) + 1, np.maximum(self.rank[i], self.rank[j])
        level = np.frexp(high - low + 1)[1] - 1
        out = np.empty(len(i), np.int64)
        for k in np.unique(level).tolist():
            at = np.flatnonzero(level == k)
            out[at] = np.minimum(self.least[k][low[at]], self.least[k][high[at] - (1 << k) + 1])
        return out


def lyndon_roots(rank: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Begin and end of the longest Lyndon word from each place on, for both orders of symbols.

    It ends where the next suffix that sorts lower (higher for the reversed order) begins.
    """
    begin, end = [], []
    for sign in (1, -1):
        open_places: list[int] = []
        for j, own in enumerate(rank):
            while open_places and sign * rank[open_places[-1]] > sign * own:
                begin.append(open_places.pop())
                end.append(j)
            open_places.append(j)
    return np.array(begin, np.int64), np.array(end, np.int64)


def runs(text: np.ndarray, least: int = LEAST, repeats: int = REPEATS) -> np.ndarray:
    """All runs of a sequence of non-negative numbers as rows of start, length and period, in order."""
    if len(text) < 2:
        return np.zeros((0, 3), np.int64)
    n, end = len(text), int(text.max()) + 1
    forward, backward = SuffixTree([*text.tolist(), end]), SuffixTree([*text[::-1].tolist(), end])
    i, j = lyndon_roots(forward.rank.tolist())
    inside = j < n
    i, j = i[inside], j[inside]
    left = np.zeros(len(i), np.int64)
    some = i > 0
    left[some] = backward.common(n - i[some], n - j[some])
    length, period = left + forward.common(i, j) + j - i, j - i
    keep = length >= np.maximum(least, max(2, repeats) * period)
    return np.unique(np.stack([(i - left)[keep], length[keep], period[keep]], 1), axis=0)


def repeated_stretches(hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Begin and end of the longest stretches whose every window occurs twice in its text.

    ``first`` has the first word of each text (with the end).
    """
    if len(hashes) < WINDOW:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    window = shingles(hashes, WINDOW)
    text = np.searchsorted(first, np.arange(len(window)), "right") - 1
    inside = np.arange(len(window)) + WINDOW <= first[text + 1]
    place = np.flatnonzero(inside)
    key = mix(window[place] + mix(text[place].astype(np.uint64)))
    order = np.argsort(key)
    same = key[order][1:] == key[order][:-1]
    twice = np.zeros(len(window) + 2, bool)
    twice[place[order[np.append(same, False) | np.append(False, same)]] + 1] = True
    change = np.flatnonzero(twice[1:] != twice[:-1])
    # Texts are parted by windows that reach into the next one, which are never marked.
    return change[::2], change[1::2] + WINDOW - 1


def text_runs(texts: Texts) -> Iterator[tuple[np.ndarray, np.ndarray | None]]:
    """Each text's runs, and which of its words stay when repetitions go (None: all)."""
    found = words(texts)
    begin, end = repeated_stretches(found.hash, found.first)
    long = end - begin >= LEAST
    begin, end = begin[long], end[long]
    at = np.searchsorted(begin, found.first)
    for a, b, x, y in zip(found.first.tolist(), found.first[1:].tolist(), at.tolist(), at[1:].tolist()):
        if x == y:
            yield np.zeros((0, 3), np.int64), None
            continue
        stretches = list(zip(begin[x:y].tolist(), end[x:y].tolist()))
        symbol = np.unique(np.concatenate([found.hash[p:q] for p, q in stretches]), return_inverse=True)[1]
        size = end[x:y] - begin[x:y]
        border = np.cumsum(size)[:-1]
        # A number of its own between stretches keeps runs apart.
        text = np.insert(symbol, border, symbol.max() + 1 + np.arange(len(border)))
        origin = np.cumsum(np.append(0, size[:-1] + 1))
        own = runs(text)
        part = np.searchsorted(origin, own[:, 0], "right") - 1
        own[:, 0] += begin[x:y][part] - a - origin[part]
        stay = np.ones(b - a, bool)
        for start, length, period in own.tolist():
            stay[start + period:start + length] = False
        yield own, stay


def find_runs(docs: DataFrame) -> DataFrame:
    """(doc_id, runs, collapsed) per document.

    ``runs`` lists start (word number from 0), length and period of each run by start and
    period. ``collapsed`` is the text with single spaces between words, in which each run is
    cut down to its first period.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in chunks(batch.column("text")):
                found, collapsed, data = [], [], texts.data.tobytes()
                for x, y, (own, stay) in zip(texts.bounds.tolist(), texts.bounds[1:].tolist(), text_runs(texts)):
                    parts = data[x:y].split()
                    if stay is not None:
                        parts = [parts[k] for k in np.flatnonzero(stay).tolist()]
                    found.append(own)
                    collapsed.append(b" ".join(parts))
                rows = np.concatenate(found)
                lists = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum([len(r) for r in found])), pa.int32()),
                                                 pa.StructArray.from_arrays([pa.array(c) for c in rows.T], ["start", "length", "period"]))
                ids = batch.column("doc_id")[texts.row:texts.row + len(found)].cast(pa.int64())
                yield pa.RecordBatch.from_arrays([ids, lists, pa.array(collapsed, pa.binary()).cast(pa.string())],
                                                 ["doc_id", "runs", "collapsed"])

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string")


def most_repetitive(runs: Column) -> Column:
    """The run with the greatest length in periods; of equal ones the first. Null without runs."""
    return F.aggregate(runs, F.get(runs, F.lit(0)), lambda best, run: F.when(
        run.length * best.period > best.length * run.period, run).otherwise(best))
