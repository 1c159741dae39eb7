"""Token alignment against a plain walk over both tokenizers' output, on rows made up for the test."""

import os
import random
from collections import Counter

from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from inkdex.llm import token_alignment

A, B = (os.path.join(os.environ["TOKENIZER_DIR"], n) for n in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
TEXTS = [None, "", " ", "one", "  two  spaces ", " lead", "trail ", "a▁b and more", "<|endoftext|> </s> <s>", "tab\tnew\r\n\nline  x",
         "é ü ñ ö 日本語 の テキスト", "don't we'll 1234567 12.5% {x: [1, 2]}", "   x  y 　z", "\x00 \x1f q \x7f", "🎉🎉 👩‍👩‍👧 ok", "one",
         "x" * 700, "ab " * 300, "日" * 200, "word  " * 100 + "▁"]


def plain(texts):
    """Groups and links by walking over both token lists."""
    a, b = Tokenizer.from_file(A), SentencePieceProcessor(model_file=B)
    a.encode_special_tokens = True
    spelled_b = lambda i: bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()
    found, counts = [], Counter()
    for text in texts:
        groups, left, right = [], [], []
        if text:
            whole, got = (" " + text).encode(), a.encode(" " + text, add_special_tokens=False)
            pieces = b.encode(text)
            if b"".join(map(spelled_b, pieces)) == whole:
                # Byte-level tokens have one letter per byte.
                size = [len(t) for t in got.tokens]
                i = j = end_a = end_b = 0
                while i < len(size) or j < len(pieces):
                    if end_a <= end_b:
                        end_a, i = end_a + size[i], i + 1
                        left.append(got.ids[i - 1])
                    else:
                        end_b, j = end_b + len(spelled_b(pieces[j])), j + 1
                        right.append(pieces[j - 1])
                    if end_a == end_b:
                        groups.append((left, right))
                        left, right = [], []
        counts.update((x[-1], y[-1]) for x, y in groups)
        found.append(groups)
    highest = Counter()
    for (_, y), n in counts.items():
        highest[y] = max(highest[y], n)
    out = []
    for groups in found:
        links = [(x[-1], y[-1]) for x, y in groups]
        out.append((sum(len(x) for x, _ in groups), sum(len(y) for _, y in groups), len(groups), len(links),
                    sum(counts[k] == highest[k[1]] for k in links), sum(counts[k] for k in links),
                    ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups)))
    return out


def test_alignment_equals_a_plain_walk(spark):
    draw = random.Random(1)
    letters = "ab cdé ñ\n\t  '1.▁日🎉" + " "
    texts = TEXTS + ["".join(draw.choices(letters, k=draw.randrange(60))) for _ in range(150)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, groups string")
    want = plain(texts)
    for part_bytes in (token_alignment.PART_BYTES, 16, 3):
        got = sorted(token_alignment.align_tokens(docs, A, B, part_bytes).collect())
        assert [r.doc_id for r in got] == list(range(len(texts)))
        for text, row, expected in zip(texts, got, want):
            assert tuple(row)[1:] == expected, text


def test_alignment_of_no_documents(spark):
    docs = spark.createDataFrame([(1, "x")], "doc_id long, text string").limit(0)
    assert token_alignment.align_tokens(docs, A, B).count() == 0
