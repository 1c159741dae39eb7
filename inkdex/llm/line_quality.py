"""Quality rules and line labels that decide which documents are worth training on.

Fixed rules reject texts that are too short or mostly repeat themselves. All others are read
as a sequence of lines, each content or boilerplate, by a linear-chain conditional random
field: a line's own features count, and so does the label of the line before it. Viterbi
decoding finds the best labelling of the whole text, and the document stays if at least
``CONTENT_SHARE`` of its word characters lie in content lines.

The field is learned from documents labelled good or bad: their lines take the document's
label. ``SAMPLE_TEXTS`` of them are used on average, those of up to ``SAMPLE_LINES`` lines;
this is the only bound. Scoring reads every whole text in one pass without a shuffle.

Defined cases: a null or empty text has no words and fails the rules; lines without a word
are no lines; without labelled documents only the rules decide. Extra columns are kept by
``judge``.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from inkdex.llm.textarrays import Texts, chunks, hashes, mix, words

MIN_WORDS = 50
MAX_REPEATED = 50  # per cent of the words
CONTENT_SHARE = 0.5
SAMPLE_TEXTS = 3000
SAMPLE_LINES = 300
FEATURES = ("always", "words", "signs", "exclamation", "upper case", "digits", "word length", "repeated words",
            "earlier line", "ends a sentence")


def _class(members: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(members)] = True
    return table


_SIGNS, _DIGITS, _ENDS = _class(b"#*$%&|<>"), _class(b"0123456789"), _class(b".!?:;\"')")
_UPPER, _LOWER = _class(bytes(range(65, 91))), _class(bytes(range(97, 123)))


class TextLines(NamedTuple):
    """Counts of each text, and its lines: the first line of each text (with the end), the
    features of every line and the characters of its words."""

    n_words: np.ndarray
    word_chars: np.ndarray
    n_symbols: np.ndarray
    n_dup_lines: np.ndarray
    n_repeat_words: np.ndarray
    first: np.ndarray
    features: np.ndarray
    chars: np.ndarray


def _seen_before(keys: np.ndarray) -> np.ndarray:
    """Whether an equal key stands earlier."""
    out = np.ones(len(keys), bool)
    out[np.unique(keys, return_index=True)[1]] = False
    return out


def read_lines(texts: Texts) -> TextLines:
    data, bounds = texts.data, texts.bounds
    found = words(texts)
    count = lambda mask: np.append(0, np.cumsum(mask, dtype=np.int64))
    between = lambda total, edges: total[edges[1:]] - total[edges[:-1]]
    doc = np.repeat(np.arange(len(bounds) - 1), np.diff(found.first))
    own = mix(np.arange(1, len(bounds)).astype(np.uint64))[doc]

    # Words in windows of three that occur twice or more in their text.
    repeated = np.zeros(len(doc), bool)
    if len(doc) > 2:
        window = mix(mix(mix(own + found.hash)[:-2] + found.hash[1:-1]) + found.hash[2:])
        at = np.flatnonzero(doc[2:] == doc[:-2])
        _, back, n = np.unique(window[at], return_inverse=True, return_counts=True)
        at = at[n[back] > 1]
        for k in range(3):
            repeated[at + k] = True

    # Lines with a word, as wide as they stand between line breaks.
    breaks = np.flatnonzero(data == 10)
    nth = np.searchsorted(breaks, found.start)
    begins = np.ones(len(doc), bool)
    begins[1:] = (nth[1:] != nth[:-1]) | (doc[1:] != doc[:-1])
    head = np.flatnonzero(begins)
    of, nth = doc[head], nth[head]
    edge = np.concatenate(([-1], breaks, [len(data)]))
    start, end = np.maximum(edge[nth] + 1, bounds[of]), np.minimum(edge[nth + 1], bounds[of + 1])
    earlier = _seen_before(mix(own[head] + hashes(data, start, end)))
    first = np.searchsorted(of, np.arange(len(bounds)))

    letters = count((data & 0xC0) != 0x80)
    word_chars = count(letters[found.end] - letters[found.start])
    edges = np.append(head, len(doc))
    per_line = lambda mask: (total := count(mask))[end] - total[start]
    n_words, chars = np.diff(edges), between(word_chars, edges)
    upper, lower = per_line(_UPPER[data]), per_line(_LOWER[data])
    share = lambda part, whole: part / np.maximum(whole, 1)
    last = data[found.end[edges[1:] - 1] - 1] if len(head) else np.zeros(0, np.uint8)
    features = np.column_stack([
        np.ones(len(head)), np.log1p(n_words) / 5, np.minimum(share(per_line(_SIGNS[data]), n_words), 3),
        np.minimum(share(per_line(data == 33), n_words), 2), share(upper, upper + lower), share(per_line(_DIGITS[data]), chars),
        np.minimum(share(chars, n_words) / 10, 3), share(between(count(repeated), edges), n_words), earlier, _ENDS[last]])
    return TextLines(np.diff(found.first), between(word_chars, found.first), between(count(_SIGNS[data]), bounds),
                     between(count(earlier), first), between(count(repeated), found.first), first, features, chars)


class LineField(NamedTuple):
    """A linear-chain conditional random field over two labels, 0 boilerplate and 1 content."""

    weights: np.ndarray  # of features, by label
    steps: np.ndarray  # from one line's label to the next one's

    def decode(self, features: np.ndarray, first: np.ndarray) -> np.ndarray:
        """The best label of every line; texts advance together, line by line."""
        scores, size = features @ self.weights, np.diff(first)
        order = np.argsort(-size, kind="stable")
        begin, size = first[:-1][order], size[order]
        came = np.zeros((len(scores), 2), np.int8)
        best = np.zeros((len(size), 2))
        for k in range(int(size.max(initial=0))):
            n = int(np.searchsorted(-size, -k))  # texts with more than k lines
            if k:
                options = best[:n, :, None] + self.steps
                came[begin[:n] + k] = options.argmax(axis=1)
                best[:n] = options.max(axis=1)
            best[:n] += scores[begin[:n] + k]
        label = np.zeros(len(scores), np.int8)
        state = best.argmax(axis=1)
        for k in range(int(size.max(initial=0)) - 1, -1, -1):
            n = int(np.searchsorted(-size, -k))
            label[begin[:n] + k] = state[:n]
            state[:n] = came[begin[:n] + k, state[:n]]
        return label


def fit(features: list[np.ndarray], labels: list[int], rounds: int = 150, penalty: float = 1e-3) -> LineField:
    """Maximise the likelihood of the lines' labels by gradient steps (Adam)."""
    order = sorted(range(len(features)), key=lambda i: -len(features[i]))
    size = np.array([len(features[i]) for i in order])
    x = np.zeros((int(size.max()), len(order), features[0].shape[1]))
    for i, j in enumerate(order):
        x[:size[i], i] = features[j]
    y = np.array(labels)[order]
    n = [int((size > k).sum()) for k in range(len(x))]
    theta = np.zeros((x.shape[2] + 2, 2))
    mean, square = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, rounds + 1):
        score, steps = x @ theta[:-2], theta[-2:]
        ahead, back = np.zeros(score.shape), np.zeros(score.shape)
        for k in range(len(x)):
            m = n[k]
            ahead[k, :m] = score[k, :m]
            if k:
                ahead[k, :m] += np.logaddexp.reduce(ahead[k - 1, :m, :, None] + steps, axis=1)
        for k in range(len(x) - 2, -1, -1):
            m = n[k + 1]
            back[k, :m] = np.logaddexp.reduce(steps + (score[k + 1, :m] + back[k + 1, :m])[:, None, :], axis=2)
        total = np.logaddexp.reduce(ahead[size - 1, np.arange(len(size))], axis=1)
        slope = -penalty * theta * len(size)
        for k in range(len(x)):
            m = n[k]
            wrong = -np.exp(ahead[k, :m] + back[k, :m] - total[:m, None])
            wrong[np.arange(m), y[:m]] += 1
            slope[:-2] += x[k, :m].T @ wrong
            if k:
                pair = np.exp(ahead[k - 1, :m, :, None] + steps + (score[k, :m] + back[k, :m])[:, None, :] - total[:m, None, None])
                slope[-2:] += np.diag(np.bincount(y[:m], minlength=2)) - pair.sum(axis=0)
        slope /= len(size)
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope ** 2
        theta = theta + 0.1 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    return LineField(theta[:-2], theta[-2:])


def learn(docs: DataFrame, labels: DataFrame, sample_texts: int = SAMPLE_TEXTS) -> LineField | None:
    """Learn from ``labels`` (doc_id, quality: 1 good, 0 bad); None if a label is missing."""
    labels = labels.filter("quality in (0, 1)").select("doc_id", "quality")
    share = min(1.0, sample_texts / max(1, labels.count()))
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1_000_000
    # The sample is bounded by its parameter, so every task can have it.
    sample = docs.select("doc_id", "text").join(F.broadcast(labels.filter(draw < share)), "doc_id")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lines = [lines.features[a:b].astype("<f4").tobytes() for part in chunks(batch.column("text"))
                     for lines in [read_lines(part)] for a, b in zip(lines.first, lines.first[1:])]
            yield pa.RecordBatch.from_arrays([batch.column("quality"), pa.array(lines, pa.binary())], ["quality", "lines"])

    size = 4 * len(FEATURES)
    found = (sample.select(F.col("quality").cast("int").alias("quality"), "text").mapInArrow(run, "quality int, lines binary")
             .filter(F.length("lines").between(size, size * SAMPLE_LINES)).collect())
    if len({r.quality for r in found}) < 2:
        return None
    found.sort()  # the same model whatever order the tasks end in
    return fit([np.frombuffer(r.lines, "<f4").reshape(-1, len(FEATURES)) for r in found], [r.quality for r in found])


def judge(docs: DataFrame, field: LineField | None) -> DataFrame:
    """Add the counts, ``base_failed``, ``content_share`` and ``kept`` to every document."""
    added = {"n_words": T.LongType(), "word_chars": T.LongType(), "n_symbols": T.LongType(), "n_dup_lines": T.LongType(),
             "n_repeat_words": T.LongType(), "base_failed": T.BooleanType(), "content_share": T.DoubleType(),
             "kept": T.BooleanType()}
    rest = [c for c in docs.columns if c not in added]
    schema = T.StructType([docs.schema[c] for c in rest] + [T.StructField(c, t) for c, t in added.items()])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch.column("text")):
                lines = read_lines(part)
                failed = (lines.n_words < MIN_WORDS) | (100 * lines.n_repeat_words > MAX_REPEATED * lines.n_words)
                content = field.decode(lines.features, lines.first) if field else np.ones(len(lines.chars), np.int8)
                total = np.append(0, np.cumsum(lines.chars * content))
                share = (total[lines.first[1:]] - total[lines.first[:-1]]) / np.maximum(lines.word_chars, 1)
                values = [*lines[:5], failed, share, ~failed & (share >= CONTENT_SHARE)]
                rows = slice(part.row, part.row + len(failed))
                yield pa.RecordBatch.from_arrays([*(batch.column(c)[rows] for c in rest), *map(pa.array, values)], schema.names)

    return docs.select(*[F.col(f"`{c}`") for c in rest]).mapInArrow(run, schema)
