"""WARC archives of web pages, written and read as streams.

``write_archives`` stores one record per page in gzip-compressed WARC files. Of pages with
equal payloads, the one with the smallest page_id is a ``response`` record; the others are
``revisit`` records, which have the HTTP headers only and refer to it.

``read_chunks`` turns archives into a *chunked record table*: one row per record and chunk
number, each with the digest and the size of the payload up to there. Neither side holds
a record as a whole beyond the page row it came from: payloads are compressed, inflated
and hashed piece by piece, so a reader's memory does not depend on a record's size.

How it scales: equal payloads are found on narrow rows of digests; every task writes
archives of its own and starts a new one past ``ARCHIVE_BYTES``; reading takes one task
per archive. Only archives named by finished tasks are read, so lost tasks leave no
half-written records behind.

Defined cases: a null html is an empty payload, a null url an empty target; an empty
payload gives one chunk without bytes; extra columns are not read.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkdex.llm.components import saved
from inkdex.sources.storage import arrow_uri

CHUNK_BYTES = 1 << 16
ARCHIVE_BYTES = 1 << 30
BREAK = b"\r\n\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

CHUNKS = ("record_id string, record_type string, target_uri string, refers_to string, payload_length long, "
          "declared_digest string, chunk_no long, chunk binary, bytes_so_far long, digest_so_far string, last boolean")


def _base32(sha1) -> str:
    return base64.b32encode(sha1.digest()).decode()


def _pieces(data: memoryview) -> Iterator[memoryview]:
    return (data[k:k + CHUNK_BYTES] for k in range(0, len(data), CHUNK_BYTES))


def write_record(file: BinaryIO, page_id: int, url: str, payload: memoryview, refers_to: int | None, date: str) -> None:
    """Append one record as a gzip member of its own."""
    sha1 = hashlib.sha1()
    for piece in _pieces(payload):
        sha1.update(piece)
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}").encode() + BREAK
    target = url.replace("\r", "%0D").replace("\n", "%0A")
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
             f"WARC-Record-ID: <urn:page:{page_id}>", f"WARC-Target-URI: {target}", f"WARC-Date: {date}",
             f"WARC-Payload-Digest: sha1:{_base32(sha1)}", "Content-Type: application/http;msgtype=response",
             f"Content-Length: {len(http) + (len(payload) if refers_to is None else 0)}"]
    if refers_to is not None:
        lines += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {PROFILE}"]
    packer = zlib.compressobj(1, zlib.DEFLATED, 31)
    file.write(packer.compress("\r\n".join(lines).encode() + BREAK + http))
    for piece in _pieces(payload) if refers_to is None else ():
        file.write(packer.compress(piece))
    file.write(packer.compress(BREAK) + packer.flush())


def write_archives(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write pages (page_id, url, html) below ``folder``; returns the archives' paths."""
    html = F.coalesce("html", F.lit(""))
    digests = pages.select("page_id", F.sha2(html, 256).alias("digest"))
    first = digests.groupBy("digest").agg(F.min("page_id").alias("refers_to"))
    revisits = digests.join(first, "digest").filter("page_id <> refers_to").select("page_id", "refers_to").distinct()
    rows = pages.select("page_id", F.coalesce("url", F.lit("")).alias("url"), html.alias("html")).join(revisits, "page_id", "left")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, base = pafs.FileSystem.from_uri(arrow_uri(folder))
        system.create_dir(base, recursive=True)
        names, file = [], None
        for batch in batches:
            columns = [batch.column(c) for c in ("page_id", "url", "html", "refers_to")]
            for page_id, url, body, refers_to in zip(*columns):
                if file is None or file.tell() > ARCHIVE_BYTES:
                    if file is not None:
                        file.close()
                    names.append(f"{uuid.uuid4().hex}.warc.gz")
                    file = system.open_output_stream(f"{base}/{names[-1]}", compression=None)
                write_record(file, page_id.as_py(), url.as_py(), memoryview(body.as_buffer()), refers_to.as_py(), date)
        if file is not None:
            file.close()
        yield pa.RecordBatch.from_arrays([pa.array([f"{folder}/{n}" for n in names], pa.string())], ["archive"])

    return saved(rows.mapInArrow(run, "archive string"), "archives")


class Inflated:
    """Reads the members of a gzip file one after the other, a bounded piece at a time."""

    def __init__(self, file: BinaryIO):
        self.file, self.member, self.packed, self.held = file, None, b"", b""

    def _more(self) -> bool:
        self.packed = self.packed or self.file.read(CHUNK_BYTES)
        if not self.packed:
            return False
        self.member = self.member or zlib.decompressobj(31)
        self.held += self.member.decompress(self.packed, CHUNK_BYTES)
        self.packed = self.member.unconsumed_tail or self.member.unused_data
        if self.member.eof:
            self.member = None
        return True

    def head(self) -> dict[str, str] | None:
        """Header lines up to the next empty line, by lower-case name; None at the end."""
        while BREAK not in self.held:
            if not self._more():
                return None
        head, self.held = self.held.split(BREAK, 1)
        lines = (line.partition(":") for line in head.decode().split("\r\n"))
        return {name.lower(): value.strip() for name, _, value in lines} | {"": str(len(head) + len(BREAK))}

    def take(self, size: int) -> bytes:
        """The next bytes, ``size`` at most."""
        while not self.held:
            if not self._more():
                raise EOFError("the archive ends inside a record")
        piece, self.held = self.held[:size], self.held[size:]
        return piece


def chunk_rows(file: BinaryIO) -> Iterator[tuple]:
    """The rows of ``CHUNKS`` of one archive, in order."""
    source = Inflated(file)
    while (head := source.head()) is not None:
        http = source.head()
        left = int(head["content-length"]) - int(http[""])
        named = lambda key: head[key].removeprefix("<").removesuffix(">") if key in head else None
        about = (named("warc-record-id"), head["warc-type"], head["warc-target-uri"], named("warc-refers-to"),
                 int(http["content-length"]), head["warc-payload-digest"].removeprefix("sha1:"))
        sha1, number, size = hashlib.sha1(), 0, 0
        while True:
            held = []
            room = min(left, CHUNK_BYTES)
            while room:
                held.append(source.take(room))
                room -= len(held[-1])
            chunk = b"".join(held)
            sha1.update(chunk)
            left, size = left - len(chunk), size + len(chunk)
            yield *about, number, chunk, size, _base32(sha1), not left
            if not left:
                break
            number += 1
        ending = len(BREAK)
        while ending:
            ending -= len(source.take(ending))


def read_chunks(archives: DataFrame) -> DataFrame:
    """The chunked record table of the archives whose paths are in ``archive``."""
    names = [c.split()[0] for c in CHUNKS.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column("archive").to_pylist():
                system, inner = pafs.FileSystem.from_uri(arrow_uri(path))
                with system.open_input_stream(inner, compression=None) as file:
                    held, size = [], 0
                    for row in chunk_rows(file):
                        held.append(row)
                        size += len(row[7]) + 500
                        if size > 16 * CHUNK_BYTES:
                            yield pa.RecordBatch.from_pylist([dict(zip(names, r)) for r in held], schema=schema)
                            held, size = [], 0
                    if held:
                        yield pa.RecordBatch.from_pylist([dict(zip(names, r)) for r in held], schema=schema)

    kinds = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary(), "boolean": pa.bool_()}
    schema = pa.schema([(c.split()[0], kinds[c.split()[1]]) for c in CHUNKS.split(", ")])
    return archives.repartition(max(1, archives.count())).mapInArrow(run, CHUNKS)


def archived_pages(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``pages`` to archives, read them back, and describe each page's record.

    A response's size and digest are those of the payload as read; a revisit has no
    payload, so they are those that its headers state.
    """
    page = lambda c: F.substring_index(c, ":", -1).cast("long")
    response = F.col("record_type") == "response"
    return read_chunks(write_archives(pages, folder)).filter("last").select(
        page("record_id").alias("page_id"), F.when(response, F.col("bytes_so_far")).otherwise(F.col("payload_length")).alias("payload_bytes"),
        F.when(response, F.col("digest_so_far")).otherwise(F.col("declared_digest")).alias("payload_digest"),
        "record_type", page("refers_to").alias("refers_to"))
