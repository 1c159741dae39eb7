"""Language identification by unigram piece models summed over all segmentations.

Each language has a probability for every piece of one fixed, public vocabulary. A word can
be cut into pieces in many ways; its probability is the sum over all of them, which a
forward pass works out without listing them. A text's score is the product over its words,
and the language with the highest score wins.

The probabilities are learned by expectation-maximisation: each round counts pieces by how
likely each segmentation is (a forward and a backward pass) over the words of a bounded
sample of labelled texts, ``SAMPLE_TEXTS`` per language on average.

How it scales: a word is scored once per task and looked up after that, so the cost follows
the number of distinct words; nothing is shuffled to score texts. Learning shuffles word
counts of the sample and collects one number per language and piece.

Words are taken in lower case without digits and signs; a run of more than ``LONGEST``
letters is scored in parts. Defined cases: ``und`` with score 0 for a null text or one
without a letter, or if nothing was learned; ties go to the first language in sorted order.
Extra columns are kept by ``identify``.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from inkdex.llm.components import saved
from inkdex.llm.textarrays import HashTable, WordRows, chunks, mix, words

SAMPLE_TEXTS = 1500
ROUNDS = 3
LONGEST = 40
UNKNOWN = "und"
SPACE = "▁"
_NO_LETTER = re.compile(r"[^\w\n]|[\d_]")
_BASE = np.uint64(0x9E3779B97F4A7C1B)


class LanguageModel(NamedTuple):
    """Languages in sorted order and, for each piece (row) and language, its probability."""

    languages: list[str]
    pieces: np.ndarray


class Lattice:
    """All ways to cut words into pieces: for each length the piece that begins at each letter."""

    def __init__(self, table: HashTable, longest: int, found: list[str]):
        """``found`` are words of lower-case letters with the space mark in front."""
        letters = np.frombuffer("".join(found).encode("utf-32-le"), np.uint32)
        self.size = np.array([len(w) for w in found])
        self.first = np.cumsum(self.size) - self.size
        self.left = np.repeat(self.first + self.size, self.size) - np.arange(len(letters))
        code, key, self.piece = mix(letters), np.zeros(len(letters), np.uint64), []
        for n in range(min(longest, int(self.size.max(initial=0)))):
            key = key[:len(letters) - n] * _BASE + code[n:]
            row = np.full(len(letters), -1, np.int32)
            fits = np.flatnonzero(self.left[:len(key)] > n)
            row[fits] = table.find(key[fits])
            if not n:
                row[row < 0] = -2
            self.piece.append(row)

    def sums(self, chance: np.ndarray, backward: bool = False) -> np.ndarray:
        """For each letter border, the summed probability of all cuts before it (or after it).

        ``chance`` has a row per piece, then one for unknown letters and one of zeros. Word
        ``w`` has its borders from row ``first[w] + w`` on.
        """
        order = np.argsort(-self.size, kind="stable")
        size, first = self.size[order], self.first[order]
        base = first + order
        out = np.zeros((int(self.size.sum()) + len(size), chance.shape[1]))
        out[base + (size if backward else 0)] = 1
        for step in range(1, int(size.max(initial=0)) + 1):
            n = int(np.searchsorted(-size, -step, "right"))
            at = size[:n] - step if backward else np.full(n, step)
            total = np.zeros((n, chance.shape[1]))
            for k in range(min(step, len(self.piece))):
                begin = at if backward else at - k - 1
                piece = self.piece[k][first[:n] + begin]
                some = np.flatnonzero(piece != -1)
                total[some] += chance[piece[some]] * out[base[some] + begin[some] + (k + 1 if backward else 0)]
            out[base[:n] + at] = total
        return out


class Vocabulary:
    """The lower-case pieces of a SentencePiece model file."""

    def __init__(self, path: str):
        from sentencepiece import sentencepiece_model_pb2

        model = sentencepiece_model_pb2.ModelProto()
        with open(path, "rb") as file:
            model.ParseFromString(file.read())
        pieces = sorted({p.piece for p in model.pieces if p.type == p.NORMAL and p.piece == p.piece.lower()})
        self.count, self.longest = len(pieces), max(map(len, pieces))
        keys = np.zeros(len(pieces), np.uint64)
        for n in range(self.longest):
            some = [i for i, p in enumerate(pieces) if len(p) > n]
            keys[some] = keys[some] * _BASE + mix(np.array([ord(pieces[i][n]) for i in some]))
        self.table = HashTable(keys)

    def lattice(self, found: list[str]) -> Lattice:
        return Lattice(self.table, self.longest, found)

    def chance(self, pieces: np.ndarray) -> np.ndarray:
        """Probabilities with the rows that stand for unknown letters (-2) and for no piece (-1)."""
        return np.concatenate([pieces, np.full((1, pieces.shape[1]), 1e-7), np.zeros((1, pieces.shape[1]))])


@lru_cache(maxsize=2)
def vocabulary(path: str) -> Vocabulary:
    return Vocabulary(path)


def letter_parts(new: list[bytes]) -> tuple[list[str], np.ndarray]:
    """The parts to score of each word, and the word that each part belongs to."""
    plain = _NO_LETTER.sub("", b"\n".join(new).decode().lower())
    if not plain.replace("\n", "").isalpha():  # signs such as ½, ² and ① are numbers, though \w takes them
        plain = "".join(c for c in plain if c == "\n" or c.isalpha())
    plain = plain.split("\n")
    parts, owner = [], []
    for i, word in enumerate(plain):
        for k in range(0, len(word), LONGEST):
            parts.append((SPACE if not k else "") + word[k:k + LONGEST])
            owner.append(i)
    return parts, np.array(owner, np.int64)


class Scorer:
    """Log-probabilities of words in every language; a word is worked out once."""

    def __init__(self, model: LanguageModel, path: str):
        self.vocabulary = vocabulary(path)
        self.chance, self.width = self.vocabulary.chance(model.pieces), len(model.languages) + 1
        self._clear()
        self.rows = WordRows(self._add, self._clear)

    def _clear(self) -> None:
        self.scores, self.count = np.zeros((1 << 14, self.width)), 0

    def _add(self, new: list[bytes]) -> None:
        while len(self.scores) < self.count + len(new):
            self.scores = np.concatenate([self.scores, np.zeros_like(self.scores)])
        parts, owner = letter_parts(new)
        if parts:
            lattice = self.vocabulary.lattice(parts)
            whole = lattice.sums(self.chance)[lattice.first + np.arange(len(parts)) + lattice.size]
            values = np.column_stack([np.log(np.maximum(whole, 1e-300)), np.ones(len(parts))])
            np.add.at(self.scores, self.count + owner, values)
        self.count += len(new)

    def texts(self, part) -> np.ndarray:
        """For each text the summed log-probabilities and, last, the number of scored parts."""
        found = words(part)
        total = np.zeros((len(found.hash) + 1, self.width))
        rows = self.rows.rows(part, found)
        np.cumsum(self.scores[rows], axis=0, out=total[1:])
        return total[found.first[1:]] - total[found.first[:-1]]


def learn(labelled: DataFrame, vocabulary_path: str, sample_texts: int = SAMPLE_TEXTS, rounds: int = ROUNDS) -> LanguageModel:
    """Learn from ``labelled`` (doc_id, text, lang), of which a sample fixed by doc_id is used."""
    labelled = labelled.filter("text is not null and lang is not null")
    share = labelled.groupBy("lang").agg((F.lit(sample_texts) / F.count("*")).alias("share"))
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1_000_000
    # A row per language, as many as the model has columns; joining by language would deal all
    # texts to a few tasks.
    sample = labelled.join(F.broadcast(share), "lang").filter(draw < F.col("share"))
    counts = saved(sample.select("lang", F.explode(F.split(F.lower("text"), r"\s+")).alias("word"))
                   .groupBy("lang", "word").count(), "language-words")
    languages = sorted(r[0] for r in counts.select("lang").distinct().collect())
    size = vocabulary(vocabulary_path).count
    pieces = np.full((size, len(languages)), 1 / size)

    def expected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = vocabulary(vocabulary_path)
        chance, total = known.chance(pieces), np.zeros((known.count + 2, len(languages)))
        for batch in batches:
            langs, n = np.array(batch.column("lang").to_pylist()), batch.column("count").to_numpy()
            text = [w.encode() for w in batch.column("word").to_pylist()]
            for i, language in enumerate(languages):
                own = np.flatnonzero(langs == language)
                parts, owner = letter_parts([text[k] for k in own.tolist()])
                if not parts:
                    continue
                lattice, p = known.lattice(parts), chance[:, i:i + 1]
                before, after = lattice.sums(p)[:, 0], lattice.sums(p, backward=True)[:, 0]
                word = np.repeat(np.arange(len(parts)), lattice.size)
                weight = n[own[owner]] / np.maximum(after[lattice.first + np.arange(len(parts))], 1e-300)
                for k, piece in enumerate(lattice.piece):
                    at = np.flatnonzero(piece >= 0)
                    border = at + word[at]
                    total[:, i] += np.bincount(piece[at], before[border] * p[piece[at], 0] * after[border + k + 1] * weight[word[at]],
                                               minlength=len(total))
        piece, language = np.nonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(piece), pa.array(language), pa.array(total[piece, language])],
                                         ["piece", "language", "n"])

    for _ in range(rounds if languages else 0):
        found = (counts.mapInArrow(expected, "piece long, language long, n double")
                 .groupBy("piece", "language").agg(F.sum("n").alias("n")).toPandas())
        total = np.full((size, len(languages)), 0.05)
        total[found["piece"], found["language"]] += found["n"]
        pieces = total / total.sum(axis=0)
    return LanguageModel(languages, pieces)


def identify(docs: DataFrame, model: LanguageModel, vocabulary_path: str) -> DataFrame:
    """Add ``lang_pred`` and ``score``, the probability of that language given the text."""
    rest = [c for c in docs.columns if c not in ("lang_pred", "score")]
    schema = T.StructType([docs.schema[c] for c in rest] + [T.StructField("lang_pred", T.StringType()),
                                                           T.StructField("score", T.DoubleType())])
    names = np.array([*model.languages, UNKNOWN], object)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(shared.value, vocabulary_path)
        for batch in batches:
            best, score = [], []
            for part in chunks(batch.column("text")):
                total = scorer.texts(part)
                values, some = total[:, :-1], total[:, -1] > 0
                if values.shape[1]:
                    odds = np.exp(values - values.max(axis=1, keepdims=True))
                    best.append(np.where(some, values.argmax(axis=1), len(names) - 1))
                    score.append(np.where(some, 1 / odds.sum(axis=1), 0.0))
                else:
                    best.append(np.zeros(len(total), int))
                    score.append(np.zeros(len(total)))
            best, score = (np.concatenate(x) if x else np.zeros(0, int) for x in (best, score))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in rest), pa.array(names[best], pa.string()),
                                              pa.array(score, pa.float64())], [*rest, "lang_pred", "score"])

    return docs.select(*[F.col(f"`{c}`") for c in rest]).mapInArrow(run, schema)


def held_out() -> Column:
    """Whether a document is kept from learning: a fifth of them, by a checksum of doc_id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
