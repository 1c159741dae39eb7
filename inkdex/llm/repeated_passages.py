"""Removing passages that repeat from document to document, byte by byte.

A byte goes if a string of ``length`` bytes that covers it also begins in a document with a
smaller doc_id. So the first document keeps a passage, and all later ones lose it.

1. Each text is cut into overlapping *strips*. The least hash of any ``GRAM`` bytes within a string
   of ``length`` bytes is its anchor, and neighbouring strings with the same anchor make a
   strip. Equal strings have equal anchors, wherever they stand, so strips are dealt to buckets
   by anchor and each bucket can be worked on alone.
2. In a bucket, strips whose anchor occurs in one document only are unique and go no further. The
   others are laid end to end in shards of up to ``SHARD`` bytes, and a suffix array of each
   shard is refined from five bytes on by doubling (Larsson and Sadakane). Kasai's common prefixes
   show which strings are equal, and so in which document each string occurs first.
3. An anchor with more strips than a shard holds goes on in the next ones; strings of earlier
   shards are then found by binary search in a sorted list.
4. The spans found are joined to the documents and cut out.

How it scales: each byte is sent about four times, compressed, before step 2, and once more in step
4. A task holds one bucket (``BUCKET`` bytes) at a time; buckets grow in number with the text.
Different strips of one anchor meet in one task, at about 70 bytes each.

Defined cases: a null or empty text has no bytes; rows without doc_id stay whole and take nothing
from others; rows that share a doc_id count as one document, so they take nothing from each other.
Columns other than doc_id and text are not read.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkdex.llm.components import saved
from inkdex.llm.textarrays import Texts, chunks, hashes, mix

LENGTH = 50
GRAM = 16
PLACE_BITS = 21  # of a place in a shard
SHARD = 1 << 19
CHUNK = 1 << 18  # bytes of text cut at a time, few enough for a processor's cache
BUCKET = 24 << 20
SECTION = 32 << 20  # bytes of strips that a task gathers before sending them
SPAN = "doc_id long, begin int, size int, check long"


class Strips(NamedTuple):
    """Neighbouring strings with one anchor: their text, first start, number and anchor."""

    text: np.ndarray
    start: np.ndarray
    count: np.ndarray
    anchor: np.ndarray


def gram_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the ``GRAM`` bytes from each place on."""
    low, high = (np.ndarray(len(data) - GRAM + 1, "<u8", data, k, (1,)) for k in (0, GRAM - 8))
    return mix(mix(low) + high)


def cut_strips(texts: Texts, length: int) -> Strips:
    """All strings of ``length`` bytes of the texts, gathered into strips."""
    data, n = texts.data, len(texts.data) - length + 1
    if n <= 0:
        return Strips(*[np.zeros(0, np.int64)] * 3, np.zeros(0, np.uint64))
    least, width, reach = gram_hashes(np.ascontiguousarray(data)), 1, length - GRAM + 1
    while 2 * width <= reach:
        least, width = np.minimum(least[:-width], least[width:]), 2 * width
    least = np.minimum(least[:n], least[reach - width:reach - width + n])
    size = np.diff(texts.bounds)
    text = np.repeat(np.arange(len(size), dtype=np.int32), size)[:n]
    change = np.ones(n + 1, bool)
    change[1:-1] = (least[1:] != least[:-1]) | (text[1:] != text[:-1])
    # Strings that reach into the next text end a strip, too.
    last = texts.bounds[1:] - length + 1
    change[last[(size >= length) & (last <= n)]] = True
    at = np.flatnonzero(change)
    start, count = at[:-1], np.diff(at)
    inside = start + length <= texts.bounds[1:][text[start]]
    start, count = start[inside], count[inside]
    return Strips(text[start], start, count, mix(least[start]))


def sliced(data: np.ndarray, start: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Byte ranges laid end to end, and where each begins (with the end)."""
    first = np.append(0, np.cumsum(size))
    return data[np.repeat(start - first[:-1], size) + np.arange(first[-1])], first


def packed(held: list[pa.RecordBatch], buckets: int) -> Iterator[pa.RecordBatch]:
    """(bucket, strips): the strips ``held``, one compressed table per bucket; empties ``held``."""
    options = pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", 3))
    table = pa.Table.from_batches(held).combine_chunks()
    held.clear()
    bucket = (table["anchor"].to_numpy() % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    short = pa.array((table["anchor"].to_numpy() >> np.uint64(32)).astype(np.uint32))
    table = table.set_column(table.schema.get_field_index("anchor"), "anchor", short)
    border = np.searchsorted(bucket[order], np.arange(buckets + 1)).tolist()
    for k, (a, b) in enumerate(zip(border, border[1:])):
        if a < b:
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, table.schema, options=options) as writer:
                # Only one bucket's strips are copied at a time.
                writer.write_table(table.take(pa.array(order[a:b])))
            yield pa.RecordBatch.from_arrays([pa.array([k], pa.int32()), pa.array([sink.getvalue().to_pybytes()])],
                                             ["bucket", "strips"])


def send_strips(docs: DataFrame, buckets: int, length: int) -> DataFrame:
    """(bucket, strips): the strips of each bucket, many in one compressed table."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            ids = batch.column("doc_id").cast(pa.int64()).to_numpy()
            for texts in chunks(batch.column("text"), CHUNK):
                found = cut_strips(texts, length)
                if not len(found.start):
                    continue
                data, first = sliced(texts.data, found.start, found.count + length - 1)
                strip = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(found.start),
                                                         [None, pa.py_buffer(first), pa.py_buffer(data)])
                held.append(pa.RecordBatch.from_arrays(
                    [pa.array(ids[texts.row + found.text]), pa.array((found.start - texts.bounds[found.text]).astype(np.int32)),
                     pa.array(found.anchor), strip], ["doc_id", "start", "anchor", "strip"]))
                size += len(data)
                if size > SECTION:
                    yield from packed(held, buckets)
                    size = 0
        if held:
            yield from packed(held, buckets)

    return (docs.filter("doc_id is not null").select("doc_id", "text")
            .mapInArrow(run, "bucket int, strips binary"))


def suffix_array(data: np.ndarray) -> np.ndarray:
    """The places of ``data``, whose last byte occurs once, in the order of their suffixes.

    Places are first sorted by five bytes. Each round then sorts the groups that are still equal
    by the groups of the places that follow, which doubles the bytes compared.
    """
    n, mask, shift = len(data), np.uint64((1 << PLACE_BITS) - 1), np.uint64(PLACE_BITS)
    key = np.ndarray(n, ">u8", np.append(data, np.zeros(8, np.uint8)), 0, (1,)).astype(np.uint64) >> np.uint64(24)
    packed = np.sort((key << shift) | np.arange(n, dtype=np.uint64))
    order = (packed & mask).astype(np.int64)
    head = np.ones(n + 1, bool)  # where a group of equal places begins
    head[1:-1] = (packed[1:] ^ packed[:-1]) > mask
    rank = np.zeros(n, np.uint64)
    rank[order] = np.maximum.accumulate(np.where(head[:-1], np.arange(n), 0))
    depth = 5
    while len(at := np.flatnonzero(~(head[:-1] & head[1:]))):
        place = order[at]
        # Equal places have at least ``depth`` bytes before the last one.
        packed = np.sort((((rank[place] << shift) | rank[place + depth]) << shift) | place.astype(np.uint64))
        order[at] = place = (packed & mask).astype(np.int64)
        head[at[1:]] |= (packed[1:] ^ packed[:-1]) > mask
        rank[place] = np.maximum.accumulate(np.where(head[at], at, 0))
        depth *= 2
    return order


def common_prefixes(data: np.ndarray, order: np.ndarray) -> np.ndarray:
    """How many bytes each suffix in ``order`` shares with the one before it.

    By Kasai's rule the number falls by at most one from a place to the next, and by exactly one where
    the same byte comes before both suffixes. So only the other places are compared.
    """
    n = len(data)
    before = np.empty(n, np.int64)
    before[order[1:]], before[order[0]] = order[:-1], -1
    fresh = data[np.arange(n) - 1] != data[np.maximum(before, 0) - 1]
    fresh[before <= 0] = True
    place = np.flatnonzero(fresh & (before >= 0))
    size, left = np.zeros(len(place), np.int64), np.arange(len(place))
    eight = np.ndarray(n, "<u8", np.append(data, np.zeros(8, np.uint8)), 0, (1,))
    while len(left):
        at = size[left]
        differ = eight[place[left] + at] ^ eight[before[place[left]] + at]
        lowest = np.frexp((differ & (~differ + np.uint64(1))).astype(float))[1] - 1
        size[left] += np.where(differ == 0, 8, lowest >> 3)
        left = left[differ == 0]
    reach = np.zeros(n, np.int64)
    reach[place] = place + size
    return np.maximum(np.maximum.accumulate(reach) - np.arange(n), 0)[order]


def first_documents(data: np.ndarray, strip: np.ndarray, size: np.ndarray, doc: np.ndarray, length: int) -> np.ndarray:
    """For each string of the strips, in order, the smallest document that has it.

    Strips begin at ``strip``, hold ``size`` strings and belong to ``doc``.
    """
    whole = np.append(data, np.uint8(255))  # never part of a text
    order = suffix_array(whole)
    group = np.cumsum(common_prefixes(whole, order) < length)
    owner = np.full(len(whole), -1, np.int64)
    string, _ = sliced(np.arange(len(whole)), strip, size)
    owner[string] = np.repeat(np.arange(len(strip)), size)
    real = owner[order] >= 0
    order, group = order[real], group[real]
    head = np.append(True, group[1:] != group[:-1])
    least = np.minimum.reduceat(doc[owner[order]], np.flatnonzero(head))
    out = np.empty(len(whole), np.int64)
    out[order] = least[np.cumsum(head) - 1]
    return out[string]


class Seen:
    """The strings of one anchor in earlier shards, sorted by hash, with their first documents."""

    def __init__(self) -> None:
        self.anchor, self.hash, self.doc = -1, np.zeros(0, np.uint64), np.zeros(0, np.int64)

    def find(self, string: np.ndarray, doc: np.ndarray) -> np.ndarray:
        if not len(self.hash):
            return doc
        at = np.minimum(np.searchsorted(self.hash, string), len(self.hash) - 1)
        return np.where(self.hash[at] == string, np.minimum(self.doc[at], doc), doc)

    def keep(self, anchor: int, string: np.ndarray, doc: np.ndarray) -> None:
        if anchor == self.anchor:
            string, doc = np.append(self.hash, string), np.append(self.doc, doc)
        order = np.lexsort((doc, string))
        string, doc = string[order], doc[order]
        new = np.append(True, string[1:] != string[:-1])
        self.anchor, self.hash, self.doc = anchor, string[new], doc[new]


def repeated_spans(strips: pa.Table, length: int, shard: int = SHARD) -> Iterator[pa.RecordBatch]:
    """The spans of documents in which strings of earlier documents repeat, from one bucket's strips."""
    anchor, doc = strips["anchor"].to_numpy(), strips["doc_id"].to_numpy()
    order = np.lexsort((doc, anchor))
    anchor, doc = anchor[order], doc[order]
    border = np.flatnonzero(np.append(True, anchor[1:] != anchor[:-1]))
    shared = np.repeat(doc[border] != doc[np.append(border[1:], len(doc)) - 1], np.diff(np.append(border, len(doc))))
    order, anchor, doc = order[shared], anchor[shared].astype(np.int64), doc[shared]
    size = pc.binary_length(strips["strip"]).to_numpy()[order]
    end, seen, a = np.cumsum(size), Seen(), 0
    while a < len(order):
        b = max(a + 1, int(np.searchsorted(end, end[a] - size[a] + shard, "right")))
        part = strips.take(pa.array(order[a:b])).combine_chunks()
        column = part["strip"].combine_chunks().cast(pa.large_binary())
        first = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
        data, first = np.frombuffer(column.buffers()[2], np.uint8)[first[0]:first[-1]], first - first[0]
        own, count = doc[a:b], np.diff(first) - length + 1
        # Equal strips are looked at once; the first one has the smallest document.
        _, once, back = np.unique(hashes(data, first[:-1], first[1:]), return_index=True, return_inverse=True)
        lone, at = sliced(data, first[once], np.diff(first)[once])
        least = first_documents(lone, at[:-1], count[once], own[once], length)
        string, begin = sliced(np.arange(len(lone)), at[:-1], count[once])
        went_on, goes_on = anchor[a] == seen.anchor, b < len(order) and anchor[b] == anchor[b - 1]
        if went_on or goes_on:
            of = np.repeat(anchor[a:b][once], count[once])
            value = hashes(lone, string, string + length)
            if went_on:
                same = of == seen.anchor
                least[same] = seen.find(value[same], least[same])
            if goes_on:
                same = of == anchor[b]
                seen.keep(int(anchor[b]), value[same], least[same])
        least, edge = sliced(least, begin[:-1][back], count)
        gone = np.zeros(len(least) + len(count) + 1, np.int8)  # with a gap before each strip
        gone[np.arange(len(least)) + np.repeat(np.arange(len(count)), count) + 1] = least < np.repeat(own, count)
        change = np.flatnonzero(np.diff(gone))
        start, stop = change[::2], change[1::2]
        row = np.searchsorted(edge[:-1] + np.arange(len(count)), start, "right") - 1
        start, stop = (x - edge[row] - row for x in (start, stop))
        check = hashes(data, first[row] + start, first[row] + stop + length - 1)
        yield pa.RecordBatch.from_arrays(
            [pa.array(own[row]), pa.array((part["start"].to_numpy()[row] + start).astype(np.int32)),
             pa.array((stop - start + length - 1).astype(np.int32)), pa.array(check.view(np.int64))],
            ["doc_id", "begin", "size", "check"])
        a = b


def find_repeats(strips: DataFrame, buckets: int, length: int) -> DataFrame:
    """(doc_id, begin, size, check) of repeated spans; ``check`` is a hash of the span's bytes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [pa.ipc.open_stream(packed.as_buffer()).read_all() for batch in batches for packed in batch.column("strips")]
        if held:
            yield from repeated_spans(pa.concat_tables(held), length)

    # Each bucket is a task of its own, so none is sent several of them at once.
    return strips.repartitionById(buckets, "bucket").mapInArrow(run, SPAN)


def cut_out(docs: DataFrame) -> DataFrame:
    """Remove ``spans`` from ``text``, where the text has the bytes that a span was found with."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in chunks(batch.column("text")):
                n = len(texts.bounds) - 1
                spans = batch.column("spans")[texts.row:texts.row + n]
                inner = spans.flatten()
                row = np.repeat(np.arange(n), pc.fill_null(pc.list_value_length(spans), 0).to_numpy(zero_copy_only=False))
                begin, size, check = (inner.field(k).to_numpy().astype(np.int64) for k in range(3))
                begin, end = texts.bounds[row] + begin, texts.bounds[row] + begin + size
                fits = np.flatnonzero(end <= texts.bounds[row + 1])
                fits = fits[hashes(texts.data, begin[fits], end[fits]).view(np.int64) == check[fits]]
                depth = (np.bincount(begin[fits], minlength=len(texts.data) + 1)
                         - np.bincount(end[fits], minlength=len(texts.data) + 1))
                gone = np.cumsum(depth)[:-1] > 0
                size = np.diff(texts.bounds)
                left = np.append(0, np.cumsum(~gone))[texts.bounds]
                first = gone.copy()
                edge = texts.bounds[:-1][size > 0]
                first[1:] &= ~gone[:-1]
                first[edge] = gone[edge]
                spans_before = np.append(0, np.cumsum(first))[texts.bounds]
                kept = pa.LargeBinaryArray.from_buffers(pa.large_binary(), n, [None, pa.py_buffer(left), pa.py_buffer(texts.data[~gone])])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id")[texts.row:texts.row + n].cast(pa.int64()), pa.array(size),
                     pa.array(size - np.diff(left)), pa.array(np.diff(spans_before)), kept.cast(pa.binary())],
                    ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return docs.select("doc_id", "text", "spans").mapInArrow(
        run, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def remove_repeats(docs: DataFrame, length: int = LENGTH, bucket_bytes: int = BUCKET) -> DataFrame:
    """What is left of each text: (doc_id, n_bytes, n_removed, n_spans, kept).

    ``n_spans`` counts the stretches removed; ``kept`` has the other bytes, which may part a
    character from its end.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    sent = size * (1 + (length - 1) * 2 / (length - GRAM + 2))  # the mean gap of anchors is half a window
    buckets = 1 + int(sent / bucket_bytes)
    spans = saved(find_repeats(send_strips(docs, buckets, length), buckets, length), "spans")
    of = spans.groupBy("doc_id").agg(F.collect_list(F.struct("begin", "size", "check")).alias("spans"))
    return cut_out(docs.select("doc_id", "text").join(of, "doc_id", "left"))
