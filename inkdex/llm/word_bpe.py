"""Token ids of whole texts by a word-level BPE tokenizer file, fast on large batches.

The file is one of the ``tokenizers`` library: it drops white space, lower-cases, splits
words into letters, digits and signs, and merges each part's bytes. White space never
joins tokens, so a word's ids are worked out once and reused wherever it occurs; new
words are merged many at once. The file's added tokens, such as ``<|endoftext|>``, are found
in the text as written and have ids of their own. The ids equal ``Tokenizer.encode(text,
add_special_tokens=False).ids`` of the library with its default settings.
"""

from __future__ import annotations

import json
import unicodedata
from functools import lru_cache

import numpy as np
import regex

from inkdex.llm.merging import Merges
from inkdex.llm.textarrays import Texts, WordRows, words

WORD_END = "</w>"


def byte_letters() -> list[str]:
    """The letter by which byte-level vocabularies write each byte: printable ones stand
    for themselves, the others for code points from 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in printable else next(others)) for b in range(256)]


class WordTokenizer:
    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        vocabulary = spec["model"]["vocab"]
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        self.added = {t["content"]: t["id"] for t in spec.get("added_tokens", ())}
        self.added_parts = regex.compile("|".join(map(regex.escape, self.added)) or r"(?!)")
        self.size = max([*vocabulary.values(), *self.added.values()]) + 1
        self.merges = Merges([vocabulary[a] for a, _ in merges], [vocabulary[b] for _, b in merges],
                             list(range(len(merges))), [vocabulary[a + b] for a, b in merges])
        letters = byte_letters()
        self.inner = np.array([vocabulary[x] for x in letters], np.int32)
        self.final = np.array([vocabulary[x + WORD_END] for x in letters], np.int32)
        pattern = next(p["pattern"]["Regex"] for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.parts = regex.compile(pattern + r"|[\n\t]")
        self._clear()
        self.rows = WordRows(self._add, self._clear)

    def _clear(self) -> None:
        self.ids, self.begin, self.count = np.zeros(1 << 16, np.int32), np.zeros(1 << 16, np.int64), 0

    def _add(self, new: list[bytes]) -> None:
        """Append the ids of new words."""
        text = b"\n".join(new).decode()
        added = [self.added[x] for x in self.added_parts.findall(text)]
        # Words have no white space, so a tab can stand for each added token.
        plain = unicodedata.normalize("NFC", self.added_parts.sub("\t", text) if added else text).replace("Σ", "σ").lower()
        data = np.frombuffer(" ".join(self.parts.findall(plain)).encode() + b" ", np.uint8)
        gap = np.flatnonzero(data == 32)
        keep = data != 32
        final = np.zeros(len(data), bool)
        final[gap - 1] = len(data) > 1
        data, final = data[keep], final[keep]
        symbols = np.where(final, self.final[data], self.inner[data])
        symbols[data == 10] = -2
        symbols[data == 9] = -3
        out = self.merges.apply(symbols, np.append(0, np.flatnonzero(final) + 1)) if len(data) else symbols
        out[out == -3] = added
        word = np.cumsum(out == -2)[out >= 0]
        ids = out[out >= 0]
        start = int(self.begin[self.count])
        while len(self.ids) < start + len(ids):
            self.ids = np.append(self.ids, np.zeros_like(self.ids))
        while len(self.begin) < self.count + len(new) + 1:
            self.begin = np.append(self.begin, np.zeros_like(self.begin))
        self.ids[start:start + len(ids)] = ids
        self.begin[self.count + 1:self.count + len(new) + 1] = start + np.cumsum(np.bincount(word, minlength=len(new)))
        self.count += len(new)

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in one array, and where each text's ids begin (with the end)."""
        found = words(texts)
        rows = self.rows.rows(texts, found)
        size = self.begin[rows + 1] - self.begin[rows]
        end = np.append(0, np.cumsum(size))
        ids = self.ids[np.repeat(self.begin[rows] - end[:-1], size) + np.arange(end[-1])]
        return ids, end[found.first]


@lru_cache(maxsize=2)
def word_tokenizer(path: str) -> WordTokenizer:
    return WordTokenizer(path)
