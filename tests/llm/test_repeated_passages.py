"""Removal of repeated passages against a plain search of all strings, on texts made up for the test."""

import random

import numpy as np
import pyarrow as pa

from inkdex.llm import repeated_passages


def plain(docs, length):
    """(bytes, removed, spans, rest) of each text, by a table of all strings."""
    first = {}
    for doc, text in docs:
        data = (text or "").encode()
        for i in range(len(data) - length + 1):
            key = data[i:i + length]
            first[key] = min(first.get(key, doc), doc)
    for doc, text in docs:
        data = (text or "").encode()
        gone = [False] * len(data)
        for i in range(len(data) - length + 1):
            if first[data[i:i + length]] < doc:
                gone[i:i + length] = [True] * length
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        yield doc, len(data), sum(gone), spans, bytes(b for b, g in zip(data, gone) if not g)


def texts_with_shared_passages(draw):
    words = ["".join(draw.choices("abcdeé", k=draw.randrange(1, 8))) for _ in range(60)]
    prose = lambda n: " ".join(draw.choices(words, k=n))
    shared = [prose(n) for n in (8, 9, 12, 30, 80)] + ["a" * 300, "ab" * 90]
    texts = [None, "", "short", "a" * 49, "a" * 50, "a" * 51, "\x00" * 60]
    for _ in range(150):
        text = "".join(draw.choice([prose(draw.randrange(1, 25)), draw.choice(shared)[draw.randrange(9):]]) for _ in range(draw.randrange(1, 6)))
        texts += [text] * draw.choice([1, 1, 1, 2])
    return texts


def test_equals_a_search_of_all_strings(spark):
    texts = texts_with_shared_passages(random.Random(5))
    docs = list(zip(random.Random(6).sample(range(5000), len(texts)), texts))
    frame = spark.createDataFrame([(d, t, 0) for d, t in docs], "doc_id long, text string, spans int").repartition(5)
    want = sorted(plain(docs, 50))
    for bucket_bytes in (repeated_passages.BUCKET, 20_000):
        got = sorted(map(tuple, repeated_passages.remove_repeats(frame, bucket_bytes=bucket_bytes).collect()))
        assert got == want


def test_small_shards_find_the_same():
    """An anchor whose strips fill several shards loses no match."""
    import pyarrow as pa
    from inkdex.llm.textarrays import chunks
    draw = random.Random(7)
    texts = texts_with_shared_passages(draw)[1:] + ["x" * draw.randrange(30, 50) + "the very same words" + "".join(draw.choices("yz", k=40)) for _ in range(80)]
    rows = []
    for part in chunks(pa.array(texts)):
        found = repeated_passages.cut_strips(part, 50)
        data, first = repeated_passages.sliced(part.data, found.start, found.count + 49)
        rows += [(int(t), int(s - part.bounds[t]), int(a >> np.uint64(32)), data[x:y].tobytes())
                 for t, s, a, x, y in zip(found.text, found.start, found.anchor, first, first[1:])]
    table = pa.table({"doc_id": [r[0] for r in rows], "start": pa.array([r[1] for r in rows], pa.int32()),
                      "anchor": pa.array([r[2] for r in rows], pa.uint32()), "strip": pa.array([r[3] for r in rows], pa.large_binary())})
    covered = []
    for shard in (1 << 20, 700, 1):
        gone = {i: set() for i in range(len(texts))}
        for batch in repeated_passages.repeated_spans(table, 50, shard):
            for r in batch.to_pylist():
                gone[r["doc_id"]].update(range(r["begin"], r["begin"] + r["size"]))
        covered.append({i: len(g) for i, g in gone.items()})
    assert covered[0] == {d: n for d, _, n, _, _ in plain(list(enumerate(texts)), 50)}
    assert covered[1] == covered[0] and covered[2] == covered[0]


def test_suffix_array_and_common_prefixes():
    draw = np.random.default_rng(2)
    for n in (0, 1, 2, 7, 300):
        for letters in (1, 2, 200):
            data = np.append(draw.integers(0, letters, n), 255).astype(np.uint8)
            text = data.tobytes()
            order = repeated_passages.suffix_array(data)
            assert order.tolist() == sorted(range(n + 1), key=lambda i: text[i:])
            same = lambda a, b: next(k for k in range(n + 1) if a[k:k + 1] != b[k:k + 1])
            assert repeated_passages.common_prefixes(data, order).tolist() == [0] + [
                same(text[i:], text[j:]) for i, j in zip(order, order[1:])]


def test_rows_without_or_with_repeated_doc_id(spark):
    passage = "a passage of more than fifty bytes that several made-up rows share, word for word"
    docs = spark.createDataFrame([(None, passage), (3, passage), (3, "x " + passage), (4, passage + " end")], "doc_id long, text string")
    got = sorted(repeated_passages.remove_repeats(docs).collect(), key=str)
    assert sorted((str(r.doc_id), bytes(r.kept).decode()) for r in got) == [
        ("3", passage), ("3", "x " + passage), ("4", " end"), ("None", passage)]
    assert repeated_passages.remove_repeats(docs.limit(0)).count() == 0


def test_packing_holds_the_strips_once():
    size, n = 4000, 5000
    before = pa.total_allocated_bytes()
    held = [pa.RecordBatch.from_arrays(
        [pa.array(np.full(n // 5, k)), pa.array(np.arange(n // 5, dtype=np.uint64)), pa.array([b"x" * size] * (n // 5), pa.large_binary())],
        ["doc_id", "anchor", "strip"]) for k in range(5)]
    most, strips = 0, 0
    for batch in repeated_passages.packed(held, 50):
        most = max(most, pa.total_allocated_bytes() - before)
        strips += pa.ipc.open_stream(batch["strips"][0].as_buffer()).read_all().num_rows
    assert strips == n and most < 1.5 * n * size
