"""Operators on documents, against plain Python on small rows made up for the tests."""

import hashlib
import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from inkdex.llm import (exact_dedup, jump_shards, language_id, license_join, line_quality, merge_dropout, ngram_join,
                        retrieval_packing, textarrays, word_bpe)

WORDS = "the of harbour wind lamp stone river and a market seven bread under copper night winter glass song".split()
ODD = [None, "", " \n\t ", "one", "aé 日本語 \U0001F389", "x" * 3000, "tab\there\r\n\nnew  line", "<|endoftext|> don't 12"]


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def documents(spark, texts, start=1):
    """Rows with an extra column whose name operators use themselves."""
    return spark.createDataFrame([(start + i, t, f"s{i}", i) for i, t in enumerate(texts)],
                                 "doc_id long, text string, digest string, node int")


def prose(n, seed):
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) + str(draw.randrange(30)) for _ in range(n))


def test_exact_duplicates(spark):
    texts = [*ODD, "", "one", "one", "One", None]
    docs = documents(spark, texts)
    got = {r.doc_id: r for r in exact_dedup.duplicate_groups(docs, salts=3).collect()}
    plain = [t or "" for t in texts]
    for i, t in enumerate(plain, 1):
        same = [j for j, u in enumerate(plain, 1) if u == t]
        assert (got[i].keep_id, got[i].group_size, got[i].kept) == (max(same), len(same), i == max(same))
        assert got[i].text_sha256 == hashlib.sha256(t.encode()).hexdigest()
    kept = exact_dedup.distinct_documents(docs)
    assert kept.schema == docs.schema
    assert {tuple(r) for r in kept.collect()} == {tuple(r) for r in docs.collect() if got[r.doc_id].kept}
    assert exact_dedup.duplicate_groups(docs.limit(0)).count() == 0


def test_exact_duplicates_without_doc_id(spark):
    docs = spark.createDataFrame([(None, "a", "x"), (None, "b", "y"), (4, "b", None), (4, "c", "z")],
                                 "doc_id long, text string, source string")
    got = sorted((r.text_sha256 == hashlib.sha256(b"b").hexdigest(), str(r.doc_id), r.kept)
                 for r in exact_dedup.duplicate_groups(docs).collect())
    assert got == [(False, "4", True), (False, "None", True), (True, "4", True), (True, "None", False)]
    kept = exact_dedup.distinct_documents(docs).collect()
    assert sorted(map(str, kept)) == sorted(map(str, [r for r in docs.collect() if tuple(r) != (None, "b", "y")]))


def shingle_set(text, size):
    found = (text or "").encode().lower().split()
    return {tuple(found[i:i + size]) for i in range(max(1, len(found) - size + 1))} if found else set()


@pytest.mark.parametrize("size, percent", [(4, 85), (5, 80), (2, 60)])
def test_near_duplicates_equal_brute_force(spark, size, percent):
    draw = random.Random(size)
    texts = [*ODD, "ONE", "one", ""]
    for family in range(12):
        base = prose(draw.choice([3, 8, 12, 40, 90, 300]), family).split()
        for _ in range(draw.choice([1, 2, 12])):
            copy = base.copy()
            for _ in range(draw.randrange(1 + len(base) // 12)):
                copy[draw.randrange(len(copy))] = draw.choice(WORDS)
            texts.append(" ".join(copy).upper() if draw.random() < 0.2 else " ".join(copy))
    sets = [shingle_set(t, size) for t in texts]
    component = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                x, y = component[i], component[j]
                component = [min(x, y) if c in (x, y) else c for c in component]
    got = sorted(tuple(r) for r in ngram_join.near_duplicates(documents(spark, texts), size, percent).collect())
    assert got == [(i + 1, len(s), component[i] + 1) for i, s in enumerate(sets)]


def test_near_duplicates_of_no_documents(spark):
    assert ngram_join.near_duplicates(documents(spark, ["x"]).limit(0)).count() == 0


def test_near_duplicates_with_repeated_and_missing_doc_ids(spark):
    one, two = prose(200, 11), prose(200, 12)
    docs = spark.createDataFrame([(5, one), (5, two), (3, one + " end"), (4, two + " end"), (None, prose(200, 13)), (9, None)],
                                 "doc_id long, text string")
    got = [(r.doc_id, r.component_id) for r in ngram_join.near_duplicates(docs).collect()]
    assert sorted(got, key=str) == sorted([(5, 3), (5, 4), (3, 3), (4, 4), (None, None), (9, 9)], key=str)


def test_similar_sets_share_a_block():
    """The guarantee behind the join, for sets right at the allowed difference."""
    draw = np.random.default_rng(3)
    for n in (7, 8, 13, 20, 60, 200, 900):
        for _ in range(30):
            common = textarrays.mix(draw.integers(1, 2**62, n))
            apart = max(0, int(n / 0.85) - n)
            left = int(draw.integers(0, apart + 1))
            own = textarrays.mix(draw.integers(1, 2**62, apart))
            a, b = np.unique(np.append(common, own[:left])), np.unique(np.append(common, own[left:]))
            if 100 * n >= 85 * (n + apart) and apart:
                assert np.intersect1d(np.concatenate(ngram_join.blocks(a, 85)), np.concatenate(ngram_join.blocks(b, 85))).size


def test_word_ids_equal_the_library():
    from tokenizers import Tokenizer
    library = Tokenizer.from_file(tokenizer("word_bpe_49k.json"))
    own = word_bpe.WordTokenizer(tokenizer("word_bpe_49k.json"))
    texts = [*ODD, "ΣΑΣ İx é it's 2024", prose(200, 1), "aaaa aaa aa", "a<|endoftext|>b<|startoftext|><|endoftext|>"]
    got = []
    for part in textarrays.chunks(pa.array(texts), size=50):
        ids, begin = own.encode(part)
        got += [ids[a:b].tolist() for a, b in zip(begin, begin[1:])]
    assert got == [library.encode(t or "", add_special_tokens=False).ids for t in texts]


def test_merge_dropout_round_trip(spark):
    from sentencepiece import SentencePieceProcessor
    model, texts = tokenizer("piece_bpe_32k.model"), [*ODD, prose(300, 2)]
    docs = documents(spark, texts)
    library = SentencePieceProcessor(model_file=model)
    plain = {r.doc_id: r.ids for r in merge_dropout.encode(docs, model, dropout=0).collect()}
    assert [plain[i + 1] for i in range(len(texts))] == [None if t is None else library.encode(t) for t in texts]
    first, again, other = ({r.doc_id: r.ids for r in merge_dropout.encode(docs.repartition(n), model, 0.3, seed).collect()}
                           for n, seed in ((1, 5), (4, 5), (1, 6)))
    assert first == again
    assert first[len(texts)] != plain[len(texts)] and first[len(texts)] != other[len(texts)]
    assert all(r.lossless for r in merge_dropout.round_trip(docs, model, 0.3).collect())


def test_merge_dropout_keeps_the_sign_for_spaces(spark):
    docs = documents(spark, ["▁", "a▁b ▁ c", " ▁▁ ", None, ""])
    for dropout in (0, 0.5):
        assert all(r.lossless for r in merge_dropout.round_trip(docs, tokenizer("piece_bpe_32k.model"), dropout).collect())


def test_dropout_leaves_out_single_merges():
    """Every candidate is drawn for itself: with a rule instead of a hash, the result is that of merging by hand."""
    from inkdex.llm.merging import Merges
    merges = Merges([1, 2, 4], [2, 3, 3], [0, 1, 2], [4, 5, 6])  # 1 2 -> 4, 2 3 -> 5, 4 3 -> 6
    text = np.array([1, 2, 3, 1, 2, 3])
    left_out = lambda *some: lambda place, rank: np.array([(p, r) in some for p, r in zip(place.tolist(), rank.tolist())], bool)
    first = np.array([0, 3, 6])
    assert merges.apply(text, first, left_out()).tolist() == [6, -1, -1, 6, -1, -1]
    assert merges.apply(text, first, left_out((0, 0), (3, 2))).tolist() == [1, 5, -1, 4, -1, 3]


def test_packing_places_every_id_once(spark):
    path, window = tokenizer("word_bpe_49k.json"), 64
    texts = [*ODD, *[prose(n % 90, n) for n in range(120)], "one", "one"]
    rows = retrieval_packing.pack(documents(spark, texts).repartition(2), path, window=window).collect()
    own = word_bpe.WordTokenizer(path)
    by_doc, by_sequence = {}, {}
    for r in rows:
        by_doc.setdefault(r.doc_id, []).append(r)
        by_sequence.setdefault(r.sequence_id, []).append(r)
    assert len(by_doc) == len(texts)
    for i, text in enumerate(texts, 1):
        ids, _ = own.encode(next(textarrays.chunks(pa.array([text], pa.string()))))
        ids, at = np.append(ids, 1).astype("<u4"), 0
        for r in sorted(by_doc[i], key=lambda r: r.start):
            assert r.start == at and r.doc_tokens == len(ids)
            assert r.ids_crc32 == zlib.crc32(ids[at:at + r.length].tobytes())
            at += r.length
        assert at == len(ids)
    for pieces in by_sequence.values():
        at = 0
        for r in sorted(pieces, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= window
    assert sum(r.length for r in rows) > 0.9 * window * len(by_sequence)
    assert retrieval_packing.pack(documents(spark, texts).limit(0), path).count() == 0


def test_shard_scores_equal_plain_bm25():
    draw = np.random.default_rng(8)
    n, idf = 200, draw.random(900).astype(np.float32)
    terms = [np.unique(np.append(draw.integers(0, 30, 12), draw.integers(30, 900, 20))) for _ in range(n)]
    counts = [draw.integers(1, 400, len(t)) for t in terms]
    tokens = np.array([int(c.sum()) for c in counts])
    shard = retrieval_packing.Shard(terms, counts, tokens, idf, 900.0)
    assert 10 < len(shard.matrix) < 200
    weight = lambda t, c, size: idf[t] * c * 2.2 / (c + 1.2 * (0.25 + 0.75 * size / 900))
    got = shard.scores([3, 50])
    for row, seed in zip(got, (3, 50)):
        want = [sum(weight(t, c, size) for t, c in zip(own, count) if t in terms[seed]) for own, count, size in zip(terms, counts, tokens)]
        assert np.allclose(row, want, rtol=1e-4)


def test_packing_prefers_neighbours():
    terms = [np.array(t) for t in ([1, 2, 3], [7, 8, 9], [1, 2, 4], [7, 8, 5])]
    shard = retrieval_packing.Shard(terms, [np.ones(3, int)] * 4, np.full(4, 3), np.ones(10, np.float32), 3.0)
    assert sorted(map(sorted, retrieval_packing.fill_windows(shard, np.array([32, 32, 32, 32]), 64))) == [[0, 2], [1, 3]]


def test_packing_finds_neighbours_far_apart_in_the_input(spark):
    draw = random.Random(6)
    topics = [["".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=7)) for _ in range(6)] for _ in range(200)]
    texts = [" ".join(draw.sample(topics[i % 200], k=6)) for i in range(1600)]
    for shard_rows in (retrieval_packing.SHARD, 400):
        rows = retrieval_packing.pack(documents(spark, texts, start=0).repartitionByRange(16, "doc_id"),
                                      tokenizer("word_bpe_49k.json"), window=128, shard_rows=shard_rows).collect()
        assert len({r.doc_id for r in rows}) == len(rows) == len(texts)
        held = {}
        for r in rows:
            held.setdefault(r.sequence_id, []).append(r.doc_id % 200)
        assert np.mean([len(set(topic)) <= len(topic) / 2 for topic in held.values()]) > 0.7


def test_shards_only_grow_into_the_new_one(spark):
    docs = documents(spark, [*ODD, *map(str, range(3000))])
    few, more = ({r.doc_id: r for r in jump_shards.shard_documents(docs, n).collect()} for n in (5, 6))
    assert {i: r.grown_shard for i, r in few.items()} == {i: r.shard for i, r in more.items()}
    assert all(r.grown_shard in (r.shard, 5) for r in few.values())
    for shard in range(5):
        slots = sorted(r.slot for r in few.values() if r.shard == shard)
        assert slots == list(range(len(slots))) and 500 < len(slots) < 720
    assert few[1].size == 8 and few[5].size == 8 + len(ODD[4].encode()) and few[5].text_crc32 == zlib.crc32(ODD[4].encode())


def test_licences(spark):
    texts = [*ODD, "Under the MIT\nLicense, or MIT-License.", "CC-BY", "mit licenses", license_join.NOTICES[0][1],
             "Licensed under CC BY-NC 4.0.", "Some words.\n\nLicensed under the Apache\nLicense, Version 2.0\n\nmore words"]
    got = {r.doc_id - len(ODD): r for r in license_join.license_labels(documents(spark, texts)).collect()}
    assert len(got) == len(texts) and got[1 - len(ODD)].n_words == 0 and got[1 - len(ODD)].score == 0
    view = lambda i: (got[i].n_words, got[i].n_base, got[i].first_word, got[i].last_word, got[i].base_labels, got[i].labels)
    assert view(1) == (7, 2, 2, 5, "mit", "mit")
    assert view(2) == (2, 1, 0, 0, "cc-by", "cc-by")
    assert view(3) == (2, 0, None, None, "", "")
    assert view(4)[1:] == (0, None, None, "", "mit") and got[4].score == 1
    assert view(5)[4:] == ("cc-by", "cc-by,cc-by-nc")
    assert view(6)[1:] == (1, 5, 5, "apache", "apache")


def test_notice_join_equals_brute_force(spark):
    notices = [("a", "red green blue pink grey"), ("b", "red one two three"), ("c", "lamp")]
    draw = random.Random(4)
    pool = "red green blue pink grey one two three lamp of the and".split()
    texts = [" ".join(draw.choices(pool, k=draw.randrange(1, 12))) for _ in range(200)]
    got = {(r.doc_id, r.label) for r in license_join.notice_matches(documents(spark, texts), notices, 0.6).collect()}
    assert got == {(i, label) for i, t in enumerate(texts, 1) for label, n in notices
                   if len(set(n.split()) & set(t.split())) >= 0.6 * len(set(n.split()))}


def test_language_of_held_out_texts(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    model = language_id.learn(docs.filter(~language_id.held_out()), tokenizer("piece_bpe_32k.model"))
    told = language_id.identify(docs.filter(language_id.held_out()), model, tokenizer("piece_bpe_32k.model")).collect()
    assert len(told) > 100 and np.mean([r.lang == r.lang_pred for r in told]) > 0.97
    odd = language_id.identify(documents(spark, [*ODD, "12 %%", "½ ² ① Ⅷ"]), model, tokenizer("piece_bpe_32k.model")).collect()
    assert [r.doc_id for r in odd if r.lang_pred == "und"] == [1, 2, 3, len(ODD) + 1, len(ODD) + 2]
    assert all(0 <= r.score <= 1 for r in odd)


def test_forward_pass_sums_all_segmentations():
    table = textarrays.HashTable(np.zeros(0, np.uint64))
    known = language_id.vocabulary(tokenizer("piece_bpe_32k.model"))
    draw = np.random.default_rng(1)
    chance = known.chance(draw.random((known.count, 2)))
    lattice = known.lattice(["▁the", "▁q一a"])
    assert table.find(np.array([5], np.uint64)).tolist() == [-1]
    for w, size in enumerate((4, 4)):
        def total(at):
            if at == size:
                return np.ones(2)
            out = np.zeros(2)
            for n, piece in enumerate(lattice.piece):
                row = piece[lattice.first[w] + at]
                if row != -1:
                    out += chance[row] * total(at + n + 1)
            return out
        border = lattice.first[w] + w
        assert np.allclose(lattice.sums(chance)[border + size], total(0))
        assert np.allclose(lattice.sums(chance, backward=True)[border], total(0))


def test_line_field_decodes_the_best_labelling():
    draw = np.random.default_rng(2)
    field = line_quality.LineField(draw.normal(size=(3, 2)), draw.normal(size=(2, 2)))
    x = draw.normal(size=(9, 3))
    first = np.array([0, 4, 4, 9])
    got = field.decode(x, first)
    for a, b in ((0, 4), (4, 9)):
        def value(labels):
            return (sum((x[a + k] @ field.weights)[c] for k, c in enumerate(labels))
                    + sum(field.steps[c, d] for c, d in zip(labels, labels[1:])))
        best = max((tuple(int(c) for c in f"{m:0{b - a}b}") for m in range(2 ** (b - a))), key=value)
        assert tuple(got[a:b]) == best


def test_quality_rules_and_learned_lines(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    field = line_quality.learn(docs, labels.filter("doc_id % 2 = 0"))
    told = line_quality.judge(docs, field).join(labels.filter("doc_id % 2 = 1"), "doc_id").filter("not base_failed").collect()
    assert np.mean([r.kept == bool(r.quality) for r in told]) > 0.97
    text = "a # b\na # b\n\n \nc c c c c\n" + prose(60, 3)
    rows = {r.doc_id: r for r in line_quality.judge(documents(spark, [*ODD, text]), field).collect()}
    last = rows[len(ODD) + 1]
    assert (last.n_words, last.n_symbols, last.n_dup_lines, last.n_repeat_words) == (71, 2, 1, 11)
    assert all(rows[i].base_failed and not rows[i].kept for i in range(1, len(ODD) + 1))
    assert line_quality.learn(docs.limit(0), labels.limit(0)) is None
