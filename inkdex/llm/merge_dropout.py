"""SentencePiece encoding with seeded merge-dropout, and lossless decoding.

A byte-pair SentencePiece model builds a word's pieces by merging neighbours, best score
first. With merge-dropout, a candidate merge is left out with a given probability, so
one text gets different but equally valid segmentations, which makes models trained on
them sturdier. Whether a candidate is left out depends only on a hash of the seed, the
document's key, the place in the text and the piece that would be made: the same seed
always gives the same pieces, on any cluster and after any retry.

Defined cases: a null text has null ids and decodes to null; an empty text has no ids;
characters outside the vocabulary become their UTF-8 bytes, and so does U+2581, which the
vocabulary uses for spaces. With ``dropout=0`` the ids are otherwise those of the SentencePiece
library, except that runs of three or more spaces may be cut into other space pieces. Every input column is kept; ``ids`` is replaced if present.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from inkdex.llm.merging import Merges
from inkdex.llm.textarrays import chunks, mix

SPACE = "▁"
SLICE = 1 << 18  # ids decoded at a time


class PieceModel:
    """The pieces of a SentencePiece model file as tables for encoding and decoding."""

    def __init__(self, path: str):
        from sentencepiece import sentencepiece_model_pb2

        model = sentencepiece_model_pb2.ModelProto()
        with open(path, "rb") as file:
            model.ParseFromString(file.read())
        normal = {p.piece: i for i, p in enumerate(model.pieces) if p.type == p.NORMAL}
        order = sorted(normal.values(), key=lambda i: (-model.pieces[i].score, i))
        rank = {i: r for r, i in enumerate(order)}
        splits = [(normal[p[:k]], normal[p[k:]], rank[i]) for p, i in normal.items()
                  for k in range(1, len(p)) if p[:k] in normal and p[k:] in normal]
        left, right, ranks = map(list, zip(*splits))
        self.merges = Merges(left, right, ranks, order)
        self.single = np.full(0x110000, -2, np.int32)  # -2: not in the vocabulary
        for piece, i in normal.items():
            if len(piece) == 1:
                self.single[ord(piece)] = i
        # The vocabulary writes a space as SPACE; that character itself becomes bytes.
        self.single[ord(" ")], self.single[ord(SPACE)] = self.single[ord(SPACE)], -2
        self.first_byte = next(i for i, p in enumerate(model.pieces) if p.type == p.BYTE)
        self.spelled = [p.piece.replace(SPACE, " ").encode() if p.type == p.NORMAL else b"" for p in model.pieces]
        for b in range(256):
            self.spelled[self.first_byte + b] = bytes([b])

    def encode(self, texts: list[str], keys: np.ndarray, dropout: float, seed: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in one array, and where each text's ids begin (with the end)."""
        marked = [" " + t if t else "" for t in texts]
        letters = np.frombuffer("".join(marked).encode("utf-32-le"), np.uint32)
        begin = np.concatenate(([0], np.cumsum([len(t) for t in marked])))
        pieces, gap = self.single[letters], letters == ord(" ")
        starts = gap.copy()
        starts[1:] &= ~gap[:-1]
        starts[begin[:-1][np.diff(begin) > 0]] = True
        first = np.append(np.flatnonzero(starts), len(letters))
        own = np.repeat(mix(keys.astype(np.uint64) ^ np.uint64(seed)), np.diff(begin)) if dropout else None
        within = np.arange(len(letters)) - np.repeat(begin[:-1], np.diff(begin)) if dropout else None
        bar = np.uint64(min(dropout, 1) * (2**64 - 2**11))

        def skip(place: np.ndarray, rank: np.ndarray) -> np.ndarray:
            return mix(own[place] ^ ((within[place].astype(np.uint64) << np.uint64(20)) + rank.astype(np.uint64))) < bar

        out = self.merges.apply(pieces, first, skip if dropout else None)
        size = (out >= 0).astype(np.int64)
        unknown = np.flatnonzero(out == -2)
        raw = [chr(c).encode() for c in letters[unknown].tolist()]
        size[unknown] = [len(b) for b in raw]
        end = np.cumsum(size)
        ids = np.empty(int(end[-1]) if len(end) else 0, np.int32)
        kept = out >= 0
        ids[end[kept] - 1] = out[kept]
        for at, b in zip(unknown.tolist(), raw):
            ids[end[at] - len(b):end[at]] = [self.first_byte + x for x in b]
        return ids, np.concatenate(([0], end))[begin]

    def decode(self, lists: pa.ListArray) -> Iterator[pa.Array]:
        """The texts of lists of ids, for about ``SLICE`` ids at a time."""
        first = np.append(0, np.cumsum(pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)))
        row = 0
        while row < len(lists):
            stop = max(row + 1, int(np.searchsorted(first, first[row] + SLICE, "right")) - 1)
            part = lists[row:stop]
            words = list(map(self.spelled.__getitem__, part.flatten().to_numpy()))
            edge = (first[row:stop + 1] - first[row]).tolist()
            yield pa.array([b"".join(words[a:b])[1:] if ok else None for a, b, ok in zip(edge, edge[1:], part.is_valid().to_pylist())],
                           pa.binary()).cast(pa.string())
            row = stop


@lru_cache(maxsize=2)
def piece_model(path: str) -> PieceModel:
    return PieceModel(path)


def encode(docs: DataFrame, model_path: str, dropout: float = 0.1, seed: int = 1,
           key: str = "doc_id", text: str = "text") -> DataFrame:
    """Add ``ids``, the pieces of ``text``, left out merges being drawn by ``seed`` and ``key``.

    ``key`` is an integer column (null counts as 0). ``model_path`` must be readable by
    every executor.
    """
    rest = [c for c in docs.columns if c != "ids"]
    schema = T.StructType([docs.schema[c] for c in rest] + [T.StructField("ids", T.ArrayType(T.IntegerType()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = piece_model(model_path)
        for batch in batches:
            column, keys = batch.column(text), batch.column(key).cast(pa.int64()).fill_null(0).to_numpy()
            for part in chunks(column):
                rows = slice(part.row, part.row + len(part.bounds) - 1)
                values = column[rows].to_pylist()
                ids, begin = model.encode([v or "" for v in values], keys[rows], dropout, seed)
                null = pa.array([v is None for v in values])
                lists = pa.ListArray.from_arrays(pa.array(begin, pa.int32()), pa.array(ids), mask=null)
                yield pa.RecordBatch.from_arrays([*(batch.column(c)[rows] for c in rest), lists], [*rest, "ids"])

    return docs.select(*rest).mapInArrow(run, schema)


def decode(encoded: DataFrame, model_path: str, ids: str = "ids", out: str = "decoded") -> DataFrame:
    """Add ``out``, the text that ``ids`` stand for; null ids give null."""
    rest = [c for c in encoded.columns if c != out]
    schema = T.StructType([encoded.schema[c] for c in rest] + [T.StructField(out, T.StringType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = piece_model(model_path)
        for batch in batches:
            row = 0
            for texts in model.decode(batch.column(ids)):
                part = batch.slice(row, len(texts))
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in rest), texts], [*rest, out])
                row += len(texts)

    return encoded.select(*rest).mapInArrow(run, schema)


def round_trip(docs: DataFrame, model_path: str, dropout: float = 0.1, seed: int = 1) -> DataFrame:
    """Encode and decode every text: doc_id, ids, n_ids and whether decoding gives it back."""
    encoded = encode(docs.select("doc_id", "text"), model_path, dropout, seed)
    return decode(encoded, model_path).select(
        "doc_id", "ids", F.coalesce(F.size("ids"), F.lit(0)).cast("long").alias("n_ids"),
        F.col("decoded").eqNullSafe(F.col("text")).alias("lossless"))
