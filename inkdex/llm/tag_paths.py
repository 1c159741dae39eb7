"""The main text of web pages by tag-path ratios.

A page is read as blocks of text (paragraphs, headings, list items), each at the end of a
path of tags from the root. Blocks of one path usually play one role, so length, punctuation
and link text are added up per path. The two ratios, text per block and punctuation per
block, are fused into one score per path; a path inside an element that the page marks as
its article counts ``MARKED`` times. The smallest element around all paths that score well
against the page as a whole is the content, with its lists, captions and other short
blocks. If that element lies in a marked article, all of this article is. Outside, paths
are kept whose score, smoothed over neighbouring blocks, is fair. Lists of links are left
out, but for those of a marked article, such as its sources.

Before that, parts that say themselves what they are get left out: menus, page headers,
footers, sidebars, forms, adverts, notices and comments, by tag or by class, id and role.
Names also sit on wrappers of the whole layout, and some sites put every page in a form, so
an element left out for its names or as a form stays if it holds the page's marked article
or, where none is marked, most of its text.

Pages are read one by one in Arrow batches without a shuffle; time and memory grow in
proportion to a page, however deep its elements lie. Defined cases: a null or
empty html, or a page without text, gives an empty text; unclosed and misplaced tags are
closed as browsers do in the common cases; repeated rows are read alike; columns other
than page_id, url and html are not read.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

CONTENT_SCORE = 0.25  # of the page's mean, weighted by length
MARKED = 8  # times the score of a like path outside the marked article
MOST = 0.5  # of the page's text; an element with more is no mere side part
MOST_TALK = 0.9  # the same for comments, which often are longer than their article

_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+>|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>"""
                  r"""|<(/?)([a-zA-Z][^\s/>]*+)([^>]*+)>""", re.S)
_ATTRIBUTE = re.compile(r"""(?<![\w-])(class|id|role|hidden|aria-hidden|style)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+)))?""", re.I)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+|\d+")
_STOPS = re.compile(r"[.,;:!?…。，！？]")

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small "
                   "span strike strong sub sup time tt u var wbr".split())
UNREAD = frozenset("script style title noscript template iframe textarea svg math object canvas audio video select".split())
CLUTTER = frozenset("nav footer aside menu dialog button fieldset head".split())
# Words of a class, id or role that name a part of the page other than the article.
CLUTTER_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies disqus discussion footer gdpr login masthead menu modal nav navbar navigation newsletter "
    "notice notices pager pagination popup promo promotion related replies reply search share sharing sidebar signup social "
    "sponsor sponsored subscribe toolbar widget".split())
TALK_WORDS = frozenset("comment comments discussion disqus replies reply".split())
ARTICLE = frozenset(("article", "main"))
# Opening one of these closes an open one of the second list.
CLOSES = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr",), "td": ("td", "th"), "th": ("td", "th"),
          "option": ("option",)}


class Block(NamedTuple):
    path: int
    text: str
    link_chars: int
    in_article: bool
    element: int


class Element(NamedTuple):
    tag: str
    path: int  # number of the path of tags from the root, inline ones left out
    up: int  # the parent's number
    clutter: bool
    share: float  # clutter unless it holds more than this share of the page's text; 0: no clutter
    in_talk: bool
    in_article: bool
    linked: bool  # in a link


class Piece(NamedTuple):
    """Text between two tags, and the number of the element it lies in."""

    element: int
    text: str
    linked: bool


def _clutter(tag: str, attributes: str, parent: Element) -> tuple[bool, float]:
    """Whether an element is clutter whatever it holds, and else its ``share``."""
    if tag in CLUTTER or tag == "header" and not parent.in_article:
        return True, 0
    share = MOST if tag == "form" else 0
    if not attributes or tag in ("html", "body", "main"):
        return False, share
    for name, *values in _ATTRIBUTE.findall(attributes):
        name, value = name.lower(), "".join(values)
        if name == "hidden" or name == "aria-hidden" and value == "true":
            return True, 0
        if name == "style":
            if re.search(r"display\s*:\s*none", value):
                return True, 0
            continue
        for one in value.split():
            parts = [w.lower() for w in _WORD.findall(one)]
            if parts and parts[0] not in ("has", "with", "no") and CLUTTER_WORDS.intersection(parts):
                share = max(share, MOST_TALK if TALK_WORDS.intersection(parts) else MOST)
    return False, share


def _read(html: str) -> tuple[list[Element], list[list[Piece]]]:
    """All elements, parents first, and the pieces of each block in order."""
    elements = [Element("", 0, 0, False, 0, False, False, False)]
    stack, outer = [0], [0]  # open elements; for each the place in the stack of the innermost one that is not inline
    still_open: Counter[str] = Counter()
    paths: dict[tuple[int, str], int] = {}
    blocks: list[list[Piece]] = []
    held: list[Piece] = []
    at = 0

    def flush() -> None:
        nonlocal held
        if held:
            blocks.append(held)
            held = []

    def close(k: int) -> None:
        still_open.subtract(elements[e].tag for e in stack[k:])
        del stack[k:], outer[k:]

    while True:
        found = _TAG.search(html, at)
        if not elements[stack[-1]].clutter and (text := html[at:found.start() if found else len(html)]):
            held.append(Piece(stack[-1], text, elements[stack[-1]].linked))
        if not found:
            flush()
            return elements, blocks
        at = found.end()
        tag = (found[2] or found[5] or "").lower()
        if not tag:
            continue
        closing, attributes = found[1] or found[4], found[3] or found[6] or ""
        if tag not in INLINE:
            flush()
        elif tag == "br" and held:
            held.append(Piece(held[-1].element, " ", False))
        if closing:
            if still_open[tag] > 0:
                close(next(k for k in range(len(stack) - 1, 0, -1) if elements[stack[k]].tag == tag))
            continue
        if tag in VOID:
            continue
        if tag in UNREAD:
            end = re.compile(rf"</{re.escape(tag)}\b[^>]*>", re.I).search(html, at)
            at = end.end() if end else len(html)
            continue
        if tag not in INLINE and elements[stack[outer[-1]]].tag in ("p", *CLOSES.get(tag, ())):
            close(outer[-1])
        up = elements[stack[-1]]
        clutter, share = (True, 0) if up.clutter else _clutter(tag, attributes, up)
        path = up.path if tag in INLINE else paths.setdefault((up.path, tag), len(paths) + 1)
        elements.append(Element(tag, path, stack[-1], clutter, share, up.in_talk or share == MOST_TALK,
                                up.in_article or tag in ARTICLE, up.linked or tag == "a"))
        outer.append(outer[-1] if tag in INLINE else len(stack))
        stack.append(len(elements) - 1)
        still_open[tag] += 1


def _left_out(elements: list[Element], blocks: list[list[Piece]]) -> list[bool]:
    """For each element whether it is clutter or lies in clutter."""
    if not any(e.share for e in elements):
        return [e.clutter for e in elements]
    size = [0] * len(elements)
    for pieces in blocks:
        for p in pieces:
            if not p.linked:
                size[p.element] += len(p.text.strip())
    for k in range(len(elements) - 1, 0, -1):
        size[elements[k].up] += size[k]
    # Teasers and comments are often marked as articles too: the page's own are long and, if any is, outside comments.
    articles = [k for k, e in enumerate(elements) if e.tag == "article" and not e.clutter and e.share != MOST_TALK]
    articles = [k for k in articles if not elements[k].in_talk] or articles
    longest = max((size[k] for k in articles), default=0)
    holds = [False] * len(elements)
    for k in [k for k in articles if 2 * size[k] >= longest] + [k for k, e in enumerate(elements) if e.tag == "main" and not e.clutter]:
        holds[0] = True
        while not holds[k]:
            holds[k] = True
            k = elements[k].up
    out = [False] * len(elements)
    for k, e in enumerate(elements):
        out[k] = out[e.up] or e.clutter or e.share > 0 and not holds[k] and (holds[0] or size[k] <= e.share * size[0])
    return out


def read_blocks(html: str) -> tuple[list[Element], list[Block]]:
    """All elements, and the blocks in order without the parts that are clutter by their own account."""
    elements, read = _read(html)
    out, blocks = _left_out(elements, read), []
    for pieces in read:
        pieces = [p for p in pieces if not out[p.element]]
        text = " ".join(unescape("".join(p.text for p in pieces)).split())
        if text:
            first = elements[pieces[0].element]
            blocks.append(Block(first.path, text, sum(len(p.text) for p in pieces if p.linked), first.in_article,
                                pieces[0].element))
    return elements, blocks


def _around(elements: list[Element], blocks: list[Block], core: set[int]) -> list[bool]:
    """For each block whether it lies in the content.

    That is the smallest element with all blocks of ``core`` paths and more than one block,
    or the marked article that this element lies in.
    """
    count, cores = [0] * len(elements), [0] * len(elements)
    for b in blocks:
        count[b.element] += 1
        cores[b.element] += b.path in core
    for k in range(len(elements) - 1, 0, -1):
        count[elements[k].up] += count[k]
        cores[elements[k].up] += cores[k]
    if not cores[0]:
        return [False] * len(blocks)
    top = max((k for k in range(len(elements)) if cores[k] == cores[0] and count[k] > 1), default=0)
    while elements[elements[top].up].in_article:
        top = elements[top].up
    inside = [False] * len(elements)
    for k, e in enumerate(elements):
        inside[k] = k == top or inside[e.up]
    return [inside[b.element] for b in blocks]


def _not_links(blocks: list[Block]) -> set[int]:
    """Paths whose text is not mostly links."""
    linked: dict[int, list[int]] = {}
    for b in blocks:
        sums = linked.setdefault(b.path, [0, 0])
        sums[0] += max(0, len(b.text) - b.link_chars)
        sums[1] += len(b.text)
    return {path for path, (plain, chars) in linked.items() if 2 * plain >= chars}


def main_text(html: str) -> str:
    """The article's blocks in page order, one a line."""
    elements, blocks = read_blocks(html)
    marked = {b.path for b in blocks if b.in_article}
    paths: dict[int, list[float]] = {}
    for b in blocks:
        sums = paths.setdefault(b.path, [0, 0, 0, 0])
        sums[0] += max(0, len(b.text) - b.link_chars)
        sums[1] += len(_STOPS.findall(b.text)) if b.link_chars < len(b.text) else 0
        sums[2] += 1
        sums[3] += len(b.text)
    alone = {path: (MARKED if path in marked else 1) * (1 + stops / n) * plain / n for path, (plain, stops, n, _) in paths.items()}
    own = [alone[b.path] for b in blocks]
    near = [own[0], *own, own[-1]] if own else []
    smooth = [(a + 2 * b + c) / 4 for a, b, c in zip(near, near[1:], near[2:])]
    score: dict[int, float] = dict.fromkeys(paths, 0.0)
    for b, s in zip(blocks, smooth):
        score[b.path] += s / paths[b.path][2]
    length = sum(len(b.text) for b in blocks)
    bar = CONTENT_SCORE * sum(len(b.text) * score[b.path] for b in blocks) / max(1, length)
    fair = _not_links(blocks)
    # Half of the text outside links scores at least the median; one huge block does not raise it as it does a mean.
    plain, median, above = sum(paths[p][0] for p in fair), 0.0, 0.0
    for path in sorted(fair, key=alone.__getitem__, reverse=True):
        median, above = alone[path], above + paths[path][0]
        if 2 * above >= plain:
            break
    inside = _around(elements, blocks, {p for p in fair if alone[p] >= CONTENT_SCORE * median})
    keep = marked | _not_links([b for b, i in zip(blocks, inside) if i])
    return "\n".join(b.text for b, i in zip(blocks, inside)
                     if (b.path in keep if i else b.path in fair and score[b.path] >= bar))


def extract_text(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars (code points) of every page."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, batch.num_rows, 500):
                part = batch.slice(k, 500)
                texts = [main_text(h.as_py() or "") for h in part.column("html")]
                yield pa.RecordBatch.from_arrays(
                    [part.column("page_id"), part.column("url"), pa.array(texts, pa.string()),
                     pa.array(map(len, texts), pa.int64())], ["page_id", "url", "text", "n_chars"])

    kept = pages.select("page_id", "url", "html")
    return kept.mapInArrow(run, f"page_id {kept.schema['page_id'].dataType.simpleString()}, url string, text string, n_chars long")
