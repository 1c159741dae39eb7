"""Packing documents into training sequences next to lexically similar documents.

Every document is cut into pieces: full windows, which are sequences of their own, and a
rest. Rests are packed by retrieval: the longest unused rest of an index shard seeds a
sequence, a BM25 inverted index over the shard's documents returns its nearest unused
neighbours by all of the seed's terms, and these fill the window greedily. Where no neighbour
that shares a term fits, the longest rest that fits is taken, which keeps padding low.

How it scales: documents are tokenised once and saved as one row each (term counts, not
ids); document frequencies and the mean length are summed over all documents into one
array of the vocabulary's size. Similar documents are then brought together: a document's
weighted terms are projected to ``DIMENSIONS`` numbers, a sample of these is halved again
and again along its widest direction, and documents are shuffled once in the order of the
resulting parts. Shards are runs of up to ``SHARD`` rows in that order, equal documents are
dealt by their place in the input, and so a task holds few shards whatever the data's skew.
Neighbours that the order puts into another shard are not seen.

Defined cases: a null or empty text is the end token alone; repeated rows are packed once
each; columns other than doc_id and text are not read.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkdex.llm.textarrays import chunks
from inkdex.llm.word_bpe import word_tokenizer
from inkdex.sources.storage import fresh_dir

WINDOW = 2048
SHARD = 8192
DIMENSIONS = 64
SAMPLE = 50_000  # documents from which the order is learned
COMMON = 32  # terms in more than one in so many documents of a shard are common
SEEDS = 64  # scored at once
END_ID = 1
K1, B = 1.2, 0.75

TOKENISED = "doc_id long, doc_tokens long, checksums binary, terms binary, counts binary"
PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


def tokenise(docs: DataFrame, tokenizer_path: str, window: int = WINDOW, end_id: int = END_ID) -> DataFrame:
    """One row per document: token count, CRC-32 of each piece's ids, and term counts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokenizer(tokenizer_path)
        for batch in batches:
            for texts in chunks(batch.column("text")):
                ids, begin = tokenizer.encode(texts)
                sizes, sums, terms, counts = [], [], [], []
                for a, b in zip(begin.tolist(), begin[1:].tolist()):
                    own = np.append(ids[a:b], end_id).astype("<u4")
                    term, count = np.unique(own, return_counts=True)
                    sizes.append(len(own))
                    sums.append(np.array([zlib.crc32(own[k:k + window]) for k in range(0, len(own), window)], "<u4").tobytes())
                    terms.append(term.tobytes() if tokenizer.size > 1 << 16 else term.astype("<u2").tobytes())
                    counts.append(count.astype("<u4").tobytes())
                rows = batch.column("doc_id")[texts.row:texts.row + len(sizes)].cast(pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [rows, pa.array(sizes, pa.int64()), *(pa.array(x, pa.binary()) for x in (sums, terms, counts))],
                    ["doc_id", "doc_tokens", "checksums", "terms", "counts"])

    return docs.select("doc_id", "text").mapInArrow(run, TOKENISED)


def document_frequencies(tokenised: DataFrame, kind: str) -> tuple[np.ndarray, int, float]:
    """For each term the number of documents that have it; all documents; their mean length.

    Each task adds up an array of the vocabulary's size, so what is summed and collected
    is bounded by the vocabulary.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << 16, np.int64)
        for batch in batches:
            found = np.bincount(np.frombuffer(b"".join(batch.column(0).to_pylist()), kind))
            if len(found) > len(total):
                total = np.append(total, np.zeros(len(found) - len(total), np.int64))
            total[:len(found)] += found
        term = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(term), pa.array(total[term])], ["term", "n"])

    sums = tokenised.select("terms").mapInArrow(run, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
    found = sums.toPandas()
    n, mean = tokenised.agg(F.count("*"), F.avg("doc_tokens")).first()
    frequency = np.zeros(int(found["term"].max()) + 1 if len(found) else 1, np.int64)
    frequency[found["term"]] = found["n"]
    return frequency, n, mean or 1.0


def bm25(term: np.ndarray, count: np.ndarray, size: np.ndarray, doc_tokens: np.ndarray, idf: np.ndarray, mean: float) -> np.ndarray:
    """The weight of every term of documents that have ``size`` terms each."""
    norm = np.repeat(K1 * (1 - B + B * doc_tokens / mean), size)
    return (idf[term] * count * (K1 + 1) / (count + norm)).astype(np.float32)


@lru_cache(maxsize=1)
def _projection(terms: int) -> np.ndarray:
    return np.random.default_rng(0).standard_normal((terms, DIMENSIONS), np.float32)


class Order:
    """Places documents on a line so that similar ones lie near each other."""

    def __init__(self, points: np.ndarray, parts: int):
        self.depth = max(0, min(int(parts).bit_length() + 1, int(len(points) / DIMENSIONS).bit_length() - 1))
        self.direction = np.zeros((2 << self.depth, DIMENSIONS), np.float32)
        self.middle = np.zeros(2 << self.depth, np.float32)
        self._halve(points, 1)

    def _halve(self, points: np.ndarray, node: int) -> None:
        if len(points) < 2 or node >= len(self.middle):
            return
        away = points - points.mean(0)
        self.direction[node] = np.linalg.eigh(away.T @ away)[1][:, -1]
        along = points @ self.direction[node]
        self.middle[node] = np.median(along)
        self._halve(points[along < self.middle[node]], 2 * node)
        self._halve(points[along >= self.middle[node]], 2 * node + 1)

    def place(self, points: np.ndarray) -> np.ndarray:
        """The part of each point, and as a fraction its place within the part."""
        node = np.ones(len(points), np.int64)
        for _ in range(self.depth):
            node = 2 * node + (np.einsum("ij,ij->i", points, self.direction[node]) >= self.middle[node])
        along = np.einsum("ij,ij->i", points, self.direction[node]) - self.middle[node]
        return node + 0.5 + np.arctan(along.astype(float)) / 4


def gathered(tokenised: DataFrame, kind: str, idf: np.ndarray, n: int, mean: float, shard: int = SHARD) -> DataFrame:
    """The rows shuffled so that similar documents are neighbours, about a shard in each partition."""
    def points(batch: pa.RecordBatch) -> np.ndarray:
        terms = [np.frombuffer(x, kind) for x in batch.column("terms").to_pylist()]
        size = np.array([len(t) for t in terms])
        term = np.concatenate(terms).astype(np.int64)
        count = np.frombuffer(b"".join(batch.column("counts").to_pylist()), "<u4").astype(np.float32)
        weight = bm25(term, count, size, batch.column("doc_tokens").to_numpy(), idf, mean)
        end = np.cumsum(size).tolist()
        project = _projection(len(idf))
        out = np.stack([weight[a:b] @ project[term[a:b]] for a, b in zip([0, *end], end)])
        return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-9)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_arrays([pa.array([p.tobytes() for p in points(batch)], pa.binary())], ["point"])

    some = tokenised.sample(min(1.0, SAMPLE / max(1, n)), seed=0).mapInArrow(sketch, "point binary").toArrow()["point"].to_pylist()
    parts = max(1, -(-5 * n // (4 * shard)))  # ranges are cut by a sample, so most stay within a shard
    order = Order(np.frombuffer(b"".join(some), np.float32).reshape(-1, DIMENSIONS), parts)

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(order.place(points(batch)), pa.float64())],
                                                 [*batch.schema.names, "place"])

    return (tokenised.mapInArrow(placed, TOKENISED + ", place double").withColumn("row", F.monotonically_increasing_id())
            .repartitionByRange(parts, "place", "row").sortWithinPartitions("place", "row").drop("place", "row"))


class Shard:
    """A BM25 inverted index over the rests of up to ``SHARD`` documents."""

    def __init__(self, terms: list[np.ndarray], counts: list[np.ndarray], doc_tokens: np.ndarray,
                 idf: np.ndarray, mean: float):
        size = np.array([len(t) for t in terms])
        term, count = np.concatenate(terms).astype(np.int64), np.concatenate(counts).astype(np.float32)
        weight = bm25(term, count, size, doc_tokens, idf, mean)
        self.n = len(size)
        doc = np.repeat(np.arange(self.n), size)
        # Few terms make up nearly all postings. Their weights form a matrix, which scores many seeds at once.
        common = np.flatnonzero(np.bincount(term, minlength=len(idf)) * COMMON > self.n)
        self.column = np.full(len(idf), -1)
        self.column[common] = np.arange(len(common))
        of = self.column[term]
        self.matrix = np.zeros((len(common), self.n), np.float32)
        self.matrix[of[of >= 0], doc[of >= 0]] = weight[of >= 0]
        term, doc, weight = term[of < 0], doc[of < 0], weight[of < 0]
        order = np.argsort(term, kind="stable")
        self.doc, self.weight = doc[order], weight[order]
        self.first = np.searchsorted(term[order], np.arange(len(idf) + 1))
        self.query = terms

    def scores(self, seeds: list[int]) -> np.ndarray:
        """BM25 of every document of the shard (columns) for the terms of each seed (rows)."""
        asked = np.zeros((len(seeds), len(self.matrix)), np.float32)
        rare = []
        for k, seed in enumerate(seeds):
            column = self.column[self.query[seed]]
            asked[k, column[column >= 0]] = 1
            rare.append(self.query[seed][column < 0])
        out = asked @ self.matrix
        for k, terms in enumerate(rare):
            ranges = [slice(a, b) for a, b in zip(self.first[terms].tolist(), self.first[terms.astype(np.int64) + 1].tolist())]
            if ranges:
                out[k] += np.bincount(np.concatenate([self.doc[r] for r in ranges]),
                                      np.concatenate([self.weight[r] for r in ranges]), minlength=self.n)
        return out


def fill_windows(shard: Shard, rest: np.ndarray, window: int) -> Iterator[list[int]]:
    """Group the rests (0: none) into windows, each a seed followed by its neighbours."""
    free = np.where(rest > 0, rest, window + 1)  # used ones never fit
    order, scored = np.argsort(-rest, kind="stable"), {}
    for place, seed in enumerate(order.tolist()):
        if free[seed] > window:
            continue
        if seed not in scored:
            ahead = order[place:]
            ahead = ahead[free[ahead] <= window][:SEEDS].tolist()
            scored = dict(zip(ahead, shard.scores(ahead)))
        chosen, room = [seed], window - int(rest[seed])
        free[seed] = window + 1
        fits = np.flatnonzero(free <= room)
        score = scored[seed][fits]
        while len(fits):
            best = int(np.argmax(score))
            if score[best] <= 0:
                best = int(np.argmax(free[fits]))
            taken = int(fits[best])
            chosen.append(taken)
            room -= int(rest[taken])
            free[taken] = window + 1
            keep = free[fits] <= room
            fits, score = fits[keep], score[keep]
        yield chosen


def pack(docs: DataFrame, tokenizer_path: str, window: int = WINDOW, end_id: int = END_ID, shard_rows: int = SHARD) -> DataFrame:
    """Where every piece of every document lies: one row per piece.

    ``start`` is the number of the document's ids before the piece and ``offset`` the
    piece's place in its sequence.
    """
    spark = docs.sparkSession
    saved = fresh_dir(spark, "tokenised")
    tokenise(docs, tokenizer_path, window, end_id).write.parquet(saved)
    tokenised = spark.read.parquet(saved)
    kind = "<u4" if word_tokenizer(tokenizer_path).size > 1 << 16 else "<u2"
    frequency, n, mean = document_frequencies(tokenised, kind)
    idf = np.log1p((n - frequency + 0.5) / (frequency + 0.5)).astype(np.float32)

    def packed(rows: pa.Table, sequence: int) -> tuple[pa.RecordBatch, int]:
        tokens = rows["doc_tokens"].to_numpy()
        own = [np.frombuffer(x, "<u4") for x in rows["checksums"].to_pylist()]
        full, rest = tokens // window, tokens % window
        shard = Shard([np.frombuffer(x, kind) for x in rows["terms"].to_pylist()],
                      [np.frombuffer(x, "<u4") for x in rows["counts"].to_pylist()], tokens, idf, mean)
        out = []  # document, start, length, sequence, offset
        doc = np.repeat(np.arange(len(tokens)), full)
        piece = np.arange(len(doc)) - np.repeat(np.cumsum(full) - full, full)
        ids = sequence + np.arange(len(doc))
        out.append(np.stack([doc, piece * window, np.full(len(doc), window), ids, np.zeros(len(doc), np.int64)], 1))
        sequence += len(doc)
        for chosen in fill_windows(shard, rest, window):
            length = rest[chosen]
            out.append(np.stack([chosen, full[chosen] * window, length, np.full(len(chosen), sequence),
                                 np.cumsum(length) - length], 1))
            sequence += 1
        doc, start, length, ids, offset = np.concatenate(out).astype(np.int64).T
        sums = np.concatenate(own)[(np.cumsum([len(x) for x in own]) - [len(x) for x in own])[doc] + start // window]
        return pa.RecordBatch.from_arrays(
            [rows["doc_id"].combine_chunks().take(pa.array(doc)),
             *map(pa.array, (start, length, sums.astype(np.int64), tokens[doc], ids, offset))],
            ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]), sequence

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence, held, count = TaskContext.get().partitionId() << 33, [], 0
        for batch in batches:
            while batch.num_rows:
                part = batch.slice(0, shard_rows - count)
                held.append(part)
                count, batch = count + part.num_rows, batch.slice(part.num_rows)
                if count == shard_rows:
                    out, sequence = packed(pa.Table.from_batches(held), sequence)
                    held, count = [], 0
                    yield out
        if held:
            yield packed(pa.Table.from_batches(held), sequence)[0]

    return gathered(tokenised, kind, idf, n, mean, shard_rows).mapInArrow(run, PIECES)
