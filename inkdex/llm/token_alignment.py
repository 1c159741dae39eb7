"""Aligning the tokens of a byte-level BPE (A) with those of a SentencePiece model (B).

Both tokenise a space and the text. Wherever a token of each ends at the same byte, a *group*
closes, so groups are the finest common segmentation; the two tokens that close a group are
*linked*. Corpus-wide link counts tell which tokens of A usually stand for a token of B.

How it scales:

* Neither tokenizer lets a token run over a single space between words, so a word's tokens
  and groups are worked out once per worker and reused wherever it occurs.
* Of two linked tokens, one's bytes end with the other's. The vocabularies therefore bound
  the pairs that can ever link (some hundred thousand), and only their counts are sent to
  the driver and back.
* A text of more than ``part_bytes`` is cut into byte ranges, dealt over all tasks. A range
  gives a *fragment*: an open prefix (up to the first common end), closed groups, and an open
  suffix. Joining two fragments is associative, so a tree of joins puts a text together.

Defined cases: a null or empty text has no tokens, and neither has one whose tokens don't spell
it (such as one with U+2581, which the SentencePiece model takes for a space); counts are then 0
and ``groups`` is ''. Special tokens' strings are plain text. Repeated rows give a row each.
Columns other than doc_id and text are not read.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inkdex.llm.textarrays import Texts, WordRows, Words, chunks, hashes
from inkdex.llm.word_bpe import byte_letters
from inkdex.sources.storage import fresh_dir

PART_BYTES = 1 << 16
FAN_IN = 32  # fragments joined by one task at a time
LEVELS = 3  # FAN_IN ** LEVELS parts cover the longest string that Spark holds
PART = "row long, doc_id long, part long"
FRAGMENT = """n_a long, n_b long, spelled boolean, links array<int>,
    prefix_a string, prefix_b string, closed string, suffix_a string, suffix_b string"""
ALIGNED = "doc_id long, n_a long, n_b long, links array<int>, groups string"
# How byte-level BPE splits a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def word_starts(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Where words begin that both tokenizers treat on their own, and each text's first word.

    A word follows a single space between two other characters. One of them must be ASCII, as
    other characters may be white space too.
    """
    data = texts.data
    other = data > 32
    cut = np.zeros(len(data) + 1, bool)
    cut[2:-1] = (data[1:-1] == 32) & other[:-2] & other[2:] & ((data[:-2] < 128) | (data[2:] < 128))
    begin, end = texts.bounds[:-1], texts.bounds[1:]
    edge = np.concatenate((begin, begin + 1))
    cut[edge[edge < len(cut)]] = False  # the character before belongs to another text
    cut[begin[begin < end]] = True
    starts = np.flatnonzero(cut)
    return starts, np.searchsorted(starts, texts.bounds)


class Aligner:
    """Both tokenizers, and the pairs of their tokens that can link.

    The byte-level file's ids must rise with the order of its merges, as is usual.
    """

    def __init__(self, byte_bpe: str, pieces: str):
        from sentencepiece import SentencePieceProcessor
        from tiktoken import Encoding

        with open(byte_bpe, encoding="utf-8") as file:
            model = json.load(file)["model"]
        vocabulary = model["vocab"]
        made = [vocabulary["".join(m.split(" ") if isinstance(m, str) else m)] for m in model["merges"]]
        if made != sorted(made):
            raise ValueError(f"the ids of {byte_bpe} don't follow its merges")
        byte_of = {letter: b for b, letter in enumerate(byte_letters())}
        usual = {*made, *(vocabulary[x] for x in byte_of)}
        self.bytes_a = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            if i in usual:
                self.bytes_a[i] = bytes(map(byte_of.__getitem__, token))
        self.a = Encoding("byte level", pat_str=SPLIT, special_tokens={}, mergeable_ranks={self.bytes_a[i]: i for i in usual})
        self.b = SentencePieceProcessor(model_file=pieces)
        self.bytes_b = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode()
                        for i, p in enumerate(map(self.b.id_to_piece, range(self.b.get_piece_size())))]
        self.size_a, self.size_b = (np.array([len(t) for t in x]) for x in (self.bytes_a, self.bytes_b))
        ids_a, ids_b = defaultdict(list), defaultdict(list)
        for ids, spelled in ((ids_a, self.bytes_a), (ids_b, self.bytes_b)):
            for i, token in enumerate(spelled):
                ids[token].append(i)
        longer_a = (a << 32 | b for a, t in enumerate(self.bytes_a) for k in range(len(t)) for b in ids_b.get(t[k:], ()))
        longer_b = (a << 32 | b for b, t in enumerate(self.bytes_b) for k in range(len(t)) for a in ids_a.get(t[k:], ()))
        self.pairs = np.unique(np.fromiter(chain(longer_a, longer_b), np.int64))

    def tokens(self, texts: list[str]) -> tuple[list[list[int]], list[list[int]], list[bool]]:
        """The ids of A and of B for a space and each text, and whether they spell it.

        Texts that aren't spelled have no ids.
        """
        encode = self.a.encode_ordinary
        a, b = [encode(" " + t) for t in texts], self.b.encode(texts, num_threads=1)

        def same(texts: list[str], a: list[list[int]], b: list[list[int]]) -> bool:
            whole = "".join([" " + t for t in texts]).encode()
            return all(b"".join(map(names.__getitem__, chain.from_iterable(ids))) == whole
                       for names, ids in ((self.bytes_a, a), (self.bytes_b, b)))

        if same(texts, a, b):
            return a, b, [True] * len(texts)
        spelled = [same([t], [x], [y]) for t, x, y in zip(texts, a, b)]
        return [x if ok else [] for x, ok in zip(a, spelled)], [y if ok else [] for y, ok in zip(b, spelled)], spelled

    def links(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.pairs, a.astype(np.int64) << 32 | b)


@lru_cache(maxsize=1)
def aligner(byte_bpe: str, pieces: str) -> Aligner:
    return Aligner(byte_bpe, pieces)


def _ids(ids: np.ndarray) -> str:
    return ",".join(map(str, ids.tolist()))


def fragment(a: np.ndarray, end_a: np.ndarray, b: np.ndarray, end_b: np.ndarray) -> tuple[tuple, np.ndarray, np.ndarray]:
    """The fragment of two runs of tokens with their end bytes, and the numbers of the linked tokens.

    ``closed`` is None if no common end closes a group.
    """
    _, at_a, at_b = np.intersect1d(end_a, end_b, assume_unique=True, return_indices=True)
    if not len(at_a):
        return (_ids(a), _ids(b), None, "", ""), at_a, at_b
    groups = [f"{_ids(a[i + 1:j + 1])}|{_ids(b[k + 1:m + 1])}" for i, j, k, m in zip(at_a, at_a[1:], at_b, at_b[1:])]
    return (_ids(a[:at_a[0] + 1]), _ids(b[:at_b[0] + 1]), ";".join(groups),
            _ids(a[at_a[-1] + 1:]), _ids(b[at_b[-1] + 1:])), at_a, at_b


def joined(left: Column, right: Column) -> Column:
    """The fragment of two fragments that follow each other."""
    def listed(*parts: Column, by: str = ",") -> Column:
        return F.concat_ws(by, *[F.nullif(p, F.lit("")) for p in parts])

    prefix_a, prefix_b = listed(left.prefix_a, right.prefix_a), listed(left.prefix_b, right.prefix_b)
    middle_a, middle_b = listed(left.suffix_a, right.prefix_a), listed(left.suffix_b, right.prefix_b)
    first, second = left.closed.isNull(), right.closed.isNull()
    ends = [F.when(first, prefix_a).otherwise(left.prefix_a),
            F.when(first, prefix_b).otherwise(left.prefix_b),
            F.when(first, right.closed).when(second, left.closed)
            .otherwise(listed(left.closed, F.concat(middle_a, F.lit("|"), middle_b), right.closed, by=";")),
            F.when(first | ~second, right.suffix_a).otherwise(middle_a),
            F.when(first | ~second, right.suffix_b).otherwise(middle_b)]
    return F.struct((left.n_a + right.n_a).alias("n_a"), (left.n_b + right.n_b).alias("n_b"),
                    (left.spelled & right.spelled).alias("spelled"), F.concat(left.links, right.links).alias("links"),
                    *[e.alias(c) for e, c in zip(ends, ("prefix_a", "prefix_b", "closed", "suffix_a", "suffix_b"))])


class KnownWords:
    """What words' tokens add to a text, worked out once per word."""

    def __init__(self, align: Aligner):
        self.align = align
        self.names = [f"{i}{mark}" for i in range(max(len(align.size_a), len(align.size_b))) for mark in (",", "|", ";", "\n")]
        self._clear()
        self.rows = WordRows(self._add, self._clear, limit=250_000)

    def _clear(self) -> None:
        self.groups, self.held = [], 0
        self.tokens = np.zeros((1 << 14, 2), np.int64)
        self.spelled = np.zeros(1 << 14, bool)
        self.links, self.first = np.zeros(1 << 16, np.int32), np.zeros((1 << 14) + 1, np.int64)

    def _add(self, new: list[bytes]) -> None:
        """Work out all new words at once, as if they were one text."""
        align = self.align
        lists_a, lists_b, spelled = align.tokens([w.decode() for w in new])
        n_a, n_b = (np.array([len(x) for x in lists]) for lists in (lists_a, lists_b))
        a, b = (np.fromiter(chain.from_iterable(lists), np.int64, n.sum()) for lists, n in ((lists_a, n_a), (lists_b, n_b)))
        end_a, end_b = np.cumsum(align.size_a[a]), np.cumsum(align.size_b[b])
        close_a, close_b = np.isin(end_a, end_b), np.isin(end_b, end_a)
        links = align.links(a[close_a], b[close_b])
        self.groups += self._listed(a, close_a, n_a, b, close_b, n_b)

        n_links = np.diff(np.append(0, np.cumsum(close_a))[np.append(0, np.cumsum(n_a))])
        while len(self.tokens) < self.held + len(new):
            self.tokens, self.spelled = np.append(self.tokens, self.tokens, 0), np.append(self.spelled, self.spelled)
            self.first = np.append(self.first, self.first[1:])
        stop, start = self.held + len(new), int(self.first[self.held])
        while len(self.links) < start + len(links):
            self.links = np.append(self.links, self.links)
        self.links[start:start + len(links)] = links
        self.tokens[self.held:stop] = np.stack([n_a, n_b], 1)
        self.spelled[self.held:stop] = spelled
        self.first[self.held + 1:stop + 1] = start + np.cumsum(n_links)
        self.held = stop

    def _listed(self, a: np.ndarray, close_a: np.ndarray, n_a: np.ndarray,
                b: np.ndarray, close_b: np.ndarray, n_b: np.ndarray) -> list[str]:
        """Each word's groups in decimal."""
        after_a, after_b = np.append(0, np.flatnonzero(close_a) + 1), np.append(0, np.flatnonzero(close_b) + 1)
        # Tokens of A stand before those of B that belong to the same group.
        place_a = np.arange(len(a)) + after_b[np.cumsum(close_a) - close_a]
        place_b = np.arange(len(b)) + after_a[np.cumsum(close_b) - close_b + 1]
        last = np.zeros(len(b), bool)
        last[np.cumsum(n_b)[n_b > 0] - 1] = True
        number, mark = np.empty(len(a) + len(b), np.int64), np.zeros(len(a) + len(b), np.int64)
        number[place_a], number[place_b] = a, b
        mark[place_a], mark[place_b] = close_a, close_b * 2 + last
        found = iter("".join(map(self.names.__getitem__, (number * 4 + mark).tolist())).split("\n"))
        return [next(found) if n else "" for n in n_b.tolist()]

    def align_texts(self, texts: Texts) -> list[pa.Array]:
        """Numbers of tokens of A and B, links and groups of each text."""
        start, first = word_starts(texts)
        end = np.append(start, len(texts.data))[1:]
        end[:-1] -= texts.data[end[:-1] - 1] == 32  # the space before the next word
        end[first[1:][first[1:] > 0] - 1] = texts.bounds[1:][first[1:] > 0]
        rows = self.rows.rows(texts, Words(start, end, hashes(texts.data, start, end), first))
        wrong = np.append(0, np.cumsum(~self.spelled[rows]))[first]
        rows = rows[np.repeat(np.diff(wrong) == 0, np.diff(first))]
        first = np.append(0, np.cumsum(np.where(np.diff(wrong) == 0, np.diff(first), 0)))
        n_a, n_b = np.diff(np.append(np.zeros((1, 2), np.int64), np.cumsum(self.tokens[rows], 0), 0)[first], axis=0).T
        begin, size = self.first[rows], self.first[rows + 1] - self.first[rows]
        border = np.append(0, np.cumsum(size))
        links = self.links[np.repeat(begin - border[:-1], size) + np.arange(border[-1])]
        words = list(map(self.groups.__getitem__, rows.tolist()))
        groups = [";".join(words[x:y]) for x, y in zip(first.tolist(), first[1:].tolist())]
        return [pa.array(n_a), pa.array(n_b), pa.ListArray.from_arrays(pa.array(border[first], pa.int32()), pa.array(links)), pa.array(groups, pa.string())]


@lru_cache(maxsize=1)
def known_words(byte_bpe: str, pieces: str) -> KnownWords:
    """Kept by a Python worker from task to task."""
    return KnownWords(aligner(byte_bpe, pieces))


def byte_ranges(text: str, part_bytes: int) -> Iterator[tuple[int, str, int, int]]:
    """Cut a space and the text every ``part_bytes`` bytes: (part, text around it, low, high).

    The text around a range begins and ends between words; the range's own tokens are those
    that end after byte ``low`` and up to byte ``high`` of a space and that text.
    """
    data = np.frombuffer(text.encode(), np.uint8)
    starts, _ = word_starts(Texts(0, data, np.array([0, len(data)])))
    cuts = np.append(starts, len(data) + 1)
    for part, low in enumerate(range(0, len(data) + 1, part_bytes)):
        high = min(low + part_bytes, len(data) + 1)
        left = int(cuts[np.searchsorted(cuts, low, "right") - 1])
        right = int(cuts[np.searchsorted(cuts, high, "left")])
        yield part, data[left:right - 1].tobytes().decode(), low - left, high - left


def part_tokens(align: Aligner, texts: list[str], low: list[int], high: list[int]) -> Iterator[tuple]:
    """The tokens of A and B that end within each range, with their ends, and whether all are spelled."""
    for a, b, spelled, x, y in zip(*align.tokens(texts), low, high):
        a, b = np.array(a, np.int64), np.array(b, np.int64)
        end_a, end_b = np.cumsum(align.size_a[a]), np.cumsum(align.size_b[b])
        in_a, in_b = (end_a > x) & (end_a <= y), (end_b > x) & (end_b <= y)
        yield a[in_a], end_a[in_a], b[in_b], end_b[in_b], spelled


def long_parts(docs: DataFrame, part_bytes: int) -> DataFrame:
    """The byte ranges of all texts of more than ``part_bytes``, dealt over all tasks."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, doc, text in zip(*(c.to_pylist() for c in batch.columns)):
                for part in byte_ranges(text, part_bytes):
                    yield pa.RecordBatch.from_pylist([dict(zip(("row", "doc_id", "part", "text", "low", "high"), (row, doc, *part)))], schema)

    schema = pa.schema([("row", pa.int64()), ("doc_id", pa.int64()), ("part", pa.int64()), ("text", pa.string()),
                        ("low", pa.int64()), ("high", pa.int64())])
    long = (docs.filter(F.octet_length("text") > part_bytes)
            .select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), "text"))
    return long.mapInArrow(run, "row long, doc_id long, part long, text string, low long, high long").repartition("row", "part")


def aligned(docs: DataFrame, byte_bpe: str, pieces: str, part_bytes: int) -> DataFrame:
    """(doc_id, n_a, n_b, links, groups) per document; links are places in ``Aligner.pairs``."""
    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = known_words(byte_bpe, pieces)
        for batch in batches:
            for texts in chunks(batch.column("text")):
                ids = batch.column("doc_id")[texts.row:texts.row + len(texts.bounds) - 1].cast(pa.int64())
                yield pa.RecordBatch.from_arrays([ids, *known.align_texts(texts)], ["doc_id", "n_a", "n_b", "links", "groups"])

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        align = aligner(byte_bpe, pieces)
        names = ["n_a", "n_b", "spelled", "links", "prefix_a", "prefix_b", "closed", "suffix_a", "suffix_b"]
        types = [pa.int64(), pa.int64(), pa.bool_(), pa.list_(pa.int32()), *[pa.string()] * 5]
        for batch in batches:
            out = []
            for a, end_a, b, end_b, spelled in part_tokens(align, *(batch.column(c).to_pylist() for c in ("text", "low", "high"))):
                ends, at_a, at_b = fragment(a, end_a, b, end_b)
                out.append((len(a), len(b), spelled, align.links(a[at_a], b[at_b]), *ends))
            if out:
                yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("row", "doc_id", "part")), *map(pa.array, zip(*out), types)],
                                                 ["row", "doc_id", "part", *names])

    short = docs.filter(F.coalesce(F.octet_length("text"), F.lit(0)) <= part_bytes).select("doc_id", "text").mapInArrow(whole, ALIGNED)
    found = (long_parts(docs, part_bytes).mapInArrow(parts, f"{PART}, {FRAGMENT}")
             .select("row", "doc_id", "part", F.expr("struct(* except (row, doc_id, part))").alias("fragment")))
    for _ in range(LEVELS):
        ordered = F.sort_array(F.collect_list(F.struct("part", "fragment")))
        found = (found.groupBy("row", "doc_id", F.floor(F.col("part") / FAN_IN).alias("next")).agg(ordered.alias("run"))
                 .select("row", "doc_id", F.col("next").alias("part"),
                         F.aggregate(F.slice("run", 2, FAN_IN), F.col("run")[0].fragment,
                                     lambda left, right: joined(left, right.fragment)).alias("fragment")))
    groups = F.concat_ws(";", F.concat("prefix_a", F.lit("|"), "prefix_b"), F.nullif("closed", F.lit("")))
    ok = lambda value, other: F.when(F.col("spelled"), value).otherwise(other)
    return short.union(found.select("doc_id", "fragment.*").select(
        "doc_id", ok(F.col("n_a"), 0), ok(F.col("n_b"), 0), ok(F.col("links"), F.array().cast("array<int>")), ok(groups, "")))


def link_counts(table: DataFrame, pairs: int) -> np.ndarray:
    """How many links of the corpus hold each pair."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(pairs, np.int64)
        for batch in batches:
            total += np.bincount(batch.column(0).flatten().to_numpy(), minlength=pairs)
        pair = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(pair), pa.array(total[pair])], ["pair", "n"])

    found = table.select("links").mapInArrow(run, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(pairs, np.int64)
    out[found["pair"].to_numpy()] = found["n"].to_numpy()
    return out


def align_tokens(docs: DataFrame, byte_bpe: str, pieces: str, part_bytes: int = PART_BYTES) -> DataFrame:
    """Tokens, groups and links of every text.

    ``groups`` has the decimal ids of each group as ``a1,a2|b1;a3|b2,b3``. ``n_best`` counts
    the links whose corpus-wide count is the highest of their token of B, ``count_sum`` adds up
    the links' counts.
    """
    path = fresh_dir(docs.sparkSession, "aligned")
    aligned(docs, byte_bpe, pieces, part_bytes).write.option("compression", "zstd").parquet(path)
    table = docs.sparkSession.read.parquet(path)
    of_b = aligner(byte_bpe, pieces).pairs & 0xFFFFFFFF
    counts = link_counts(table, len(of_b))
    highest = np.zeros(int(of_b.max()) + 1, np.int64)
    np.maximum.at(highest, of_b, counts)
    best = counts == highest[of_b]

    def total(values: np.ndarray) -> Column:
        """Add up ``values`` over the links. Spark folds the list of them into one constant."""
        listed = F.split(F.lit(",".join(map(str, values.astype(np.int64).tolist()))), ",").cast("array<long>")
        return F.aggregate("links", F.lit(0).cast("long"), lambda sum, link: sum + F.get(listed, link))

    size = F.size("links").cast("long")
    return table.select("doc_id", "n_a", "n_b", size.alias("n_groups"), size.alias("n_links"),
                        total(best).alias("n_best"), total(counts).alias("count_sum"), "groups")
