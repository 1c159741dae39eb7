"""Near-duplicate documents by an exact similarity join on word n-grams.

Two documents link when the Jaccard similarity of their sets of distinct n-word shingles
(A-Z taken as a-z) reaches a percentage; documents reachable over links form a component.
The join finds every link. It compares *parity sketches*:

* A sketch is a long row of bits in which each shingle flips the bit that its hash names.
  Sketches of two sets differ in at most as many bits as the sets differ in shingles.
* Sets of similar size fall in a common size band, where the similarity allows at most D
  differing shingles. The band cuts sketches into more than D blocks, so two similar sets
  agree in some block (pigeonhole). Only a 64-bit fingerprint of each block is joined.
* Blocks with hardly any shingle agree by chance, as where documents share a passage. They
  are weak and left out; bands have blocks to spare for that, and a set with more weak
  blocks than spare ones sends all of its blocks.
* Similar sets must agree in a number of blocks that follows from their sizes; pairs that
  agree in fewer are no candidates.
* Candidates are verified on the whole texts.

How it scales: equal shingle sets count as one node, and each task sends a node's blocks
once, so exact copies cost next to nothing. Families of near copies grow by comparing one
member of each family with the most central member of their block, again and again until
no new link appears. Only members that are still apart are then compared with others, on
their rarer blocks and behind a sketch filter. So neither pairs inside a family nor pairs that
merely share a passage are written out.

Defined cases: a null or empty text, or one without words, has no shingles and links with
nothing; a text of fewer words than a shingle is one shingle; repeated rows link with each
other; a doc_id may occur with several texts or be null. Columns other than doc_id and text are not read.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, reduce
from math import exp, factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from inkdex.llm.components import connected_components, saved
from inkdex.llm.textarrays import chunks, mix, shingles, words

SKETCH_WORDS = 16  # of 64 bits, in the sketch that filters candidates
BAND_RATIO = 1.6
SKETCH = [f"s{i}" for i in range(SKETCH_WORDS)]


def most_different(total: int, percent: int) -> int:
    """Largest symmetric difference of two similar sets whose sizes add up to ``total``."""
    return total * (100 - percent) // (100 + percent)


@lru_cache(maxsize=None)
def band(index: int, percent: int) -> tuple[int, int, int, int, np.ndarray]:
    """A size band: least and greatest size of a member, spare blocks, the most shingles of a
    weak block, and block borders.

    The band serves pairs whose larger set has ``low`` to ``high - 1`` shingles.
    """
    low, high = int(BAND_RATIO ** index), int(BAND_RATIO ** (index + 1))
    apart = most_different(2 * (high - 1), percent)
    spare = 1 + apart // 4
    blocks = apart + 1 + spare
    # As many shingles as leaves a typical set, with a Poisson number in each block, well
    # below its spare blocks.
    mean, weak, share = (low + high) / 2 / blocks, -1, 0.0
    while (share := share + exp(-mean) * mean ** (weak + 1) / factorial(weak + 1)) < 0.7 * spare / blocks:
        weak += 1
    weak = max(0, weak)
    edges = np.array([(k << 64) // blocks for k in range(1, blocks)], np.uint64)
    return -(-low * percent // 100), high, spare if apart else -1, weak, edges


def blocks(shingle_set: np.ndarray, percent: int) -> list[np.ndarray]:
    """Fingerprints of the sketch's blocks in every band that the sorted set belongs to."""
    out, parity = [], None
    index = max(0, int(np.log(len(shingle_set)) / np.log(BAND_RATIO)) - 1)
    while True:
        least, high, spare, weak, edges = band(index, percent)
        if len(shingle_set) < least:
            return out
        index += 1
        if len(shingle_set) >= high or spare < 0:  # spare < 0: only equal sets are similar
            continue
        if parity is None:
            parity = np.append(np.uint64(0), np.bitwise_xor.accumulate(mix(shingle_set)))
        at = np.concatenate(([0], np.searchsorted(shingle_set, edges), [len(shingle_set)]))
        name = np.arange(len(at) - 1, dtype=np.uint64) + np.uint64(index << 40)
        prints = mix((parity[at[1:]] ^ parity[at[:-1]]) + mix(name))
        strong = np.diff(at) > weak
        out.append(prints if (~strong).sum() > spare else prints[strong])


def shingle_sets(texts, size: int) -> Iterator[np.ndarray]:
    """The sorted set of shingle hashes of each text."""
    found = words(texts, fold=True)
    for a, b in zip(found.first.tolist(), found.first[1:].tolist()):
        yield np.unique(shingles(found.hash[a:b], size))


def node_of(shingle_set: np.ndarray) -> int:
    """A 63-bit name for the set, the same for equal sets."""
    total = mix(shingle_set).sum(dtype=np.uint64, keepdims=True)
    return int(mix(total + np.uint64(len(shingle_set)))[0] >> np.uint64(1))


def sketch(shingle_set: np.ndarray) -> np.ndarray:
    """The filtering sketch: each shingle flips one of ``64 * SKETCH_WORDS`` bits."""
    bits = np.bincount((shingle_set % np.uint64(64 * SKETCH_WORDS)).astype(np.int64), minlength=64 * SKETCH_WORDS) & 1
    return np.packbits(bits.astype(np.uint8)).view(np.int64)


def signatures(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """(doc_id, n_shingles, strong, node, s0, s1, ...) per document; node is null without shingles."""
    names = ["doc_id", "n_shingles", "strong", "node", *SKETCH]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            count, strong, node, sketches = [], [], [], []
            for texts in chunks(batch.column("text")):
                for own in shingle_sets(texts, size):
                    count.append(len(own))
                    strong.append(strong_blocks(own, percent))
                    node.append(node_of(own) if len(own) else None)
                    sketches.append(sketch(own))
            if count:
                columns = [*(pa.array(c, pa.int64()) for c in (count, strong, node)), *map(pa.array, np.stack(sketches, 1))]
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").cast(pa.int64()), *columns], names)

    return docs.select("doc_id", "text").mapInArrow(run, ", ".join(f"{c} long" for c in names))


def strong_blocks(shingle_set: np.ndarray, percent: int) -> int:
    """How many blocks the set sends in the band that serves pairs in which it is the larger one."""
    index = next(i for i in range(200) if int(BAND_RATIO ** (i + 1)) > len(shingle_set))
    _, _, spare, weak, edges = band(index, percent)
    if spare < 0:
        return 0
    at = np.concatenate(([0], np.searchsorted(shingle_set, edges), [len(shingle_set)]))
    return int((np.diff(at) > weak).sum())


def block_table(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """(block, node, own): the fingerprints of each node's blocks, once per node and task.

    ``own`` blocks are those of the band that serves pairs in which the node is the larger set.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for texts in chunks(batch.column("text")):
                prints, nodes, first = [], [], []
                for own in shingle_sets(texts, size):
                    if len(own) and (node := node_of(own)) not in seen:
                        seen.add(node)
                        for k, part in enumerate(blocks(own, percent)):
                            prints.append(part)
                            nodes.append(np.full(len(part), node))
                            first.append(np.full(len(part), k == 0))
                if prints:
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(prints).view(np.int64)),
                                                      pa.array(np.concatenate(nodes)), pa.array(np.concatenate(first))],
                                                     ["block", "node", "own"])

    return docs.select("text").mapInArrow(run, "block long, node long, own boolean")


def verified(pairs: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """Of ``pairs`` (a, b), those whose whole texts (node, text) are similar."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            left, right = (
                (own for texts in chunks(batch.column(c)) for own in shingle_sets(texts, size)) for c in ("x", "y"))
            for a, b, x, y in zip(batch.column("a").to_pylist(), batch.column("b").to_pylist(), left, right):
                common = len(np.intersect1d(x, y, assume_unique=True))
                # Where a doc_id occurs with several texts, only the node's own text counts.
                keep.append(100 * common >= percent * (len(x) + len(y) - common) and (node_of(x), node_of(y)) == (a, b))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    both = (pairs.join(texts.select(F.col("node").alias("a"), F.col("text").alias("x")), "a")
            .join(texts.select(F.col("node").alias("b"), F.col("text").alias("y")), "b"))
    return both.select("a", "b", "x", "y").mapInArrow(run, "a long, b long")


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id) per document; the component is its least doc_id."""
    documents = saved(signatures(docs, size, percent), "signatures")
    by_block = Window.partitionBy("block")
    shared = saved(block_table(docs, size, percent)
                   .select("*", F.min("node").over(by_block).alias("least"), F.max("node").over(by_block).alias("most"),
                           F.count("*").over(by_block).alias("n"))
                   .filter("least < most").select("block", "node", "own", "n"), "shared-blocks")
    nodes = documents.filter("node is not null").groupBy("node").agg(
        F.min("doc_id").alias("doc_id"), *[F.first(c).alias(c) for c in ("n_shingles", "strong", *SKETCH)])
    needed = shared.select("node").distinct().join(nodes, "node")
    texts = saved(needed.select("node", F.col("doc_id").alias("owner"))
                  .join(docs.select("doc_id", "text"), F.col("owner").eqNullSafe(F.col("doc_id"))).select("node", "text"), "texts")

    sketches = saved(needed.drop("doc_id"), "sketches")
    x, y = sketches.alias("x"), sketches.alias("y")
    differing = reduce(lambda p, q: p + q, [F.bit_count(F.col(f"x.{c}").bitwiseXOR(F.col(f"y.{c}"))) for c in SKETCH])
    apart_at_most = (F.col("x.n_shingles") + F.col("y.n_shingles")) * (100 - percent) / (100 + percent)

    # Families grow by comparing one member of each with the most central member of their block.
    centre = shared.groupBy("node").agg(F.sum("n").alias("score"))
    apart = saved(shared.join(centre, "node").withColumn("family", F.col("node")), "apart")
    links = None
    while True:
        member = apart.groupBy("block", "family").agg(F.max(F.struct("score", "node")).alias("top"))
        hubs = member.groupBy("block").agg(F.max(F.struct("top", "family")).alias("hub"))
        pairs = (member.join(hubs, "block").filter(F.col("family") != F.col("hub.family"))
                 .groupBy(F.least("top.node", "hub.top.node").alias("a"), F.greatest("top.node", "hub.top.node").alias("b"))
                 .count().filter("count > 1")
                 .join(x, F.col("a") == F.col("x.node")).join(y, F.col("b") == F.col("y.node"))
                 .filter(differing <= apart_at_most).select("a", "b"))
        found = saved(verified(pairs, texts, size, percent), "links")
        if found.isEmpty():
            break
        links = found if links is None else links.union(found)
        families = connected_components(links)
        named = apart.drop("family").join(families, "node", "left").withColumn("family", F.coalesce("component", "node"))
        open_blocks = named.groupBy("block").agg(F.min("family").alias("f"), F.max("family").alias("g")).filter("f < g")
        apart = saved(named.drop("component").join(open_blocks.select("block"), "block"), "apart")

    # Then all members of one block that are still apart. The larger set of a similar pair shares ``agree`` or more
    # of its own blocks, so it shares one besides the ``agree - 1`` that most sets have, such as those of a passage.
    members = saved(apart.join(sketches, "node"), "apart")
    agree = F.col("strong") - F.floor(2 * F.col("n_shingles") * (100 - percent) / (100 + percent))
    commonest = F.row_number().over(Window.partitionBy("node").orderBy(F.desc("n"), "block"))
    x, y = members.filter("own").withColumn("place", commonest).filter(F.col("place") >= agree).alias("x"), members.alias("y")
    second = (x.join(y, (F.col("x.block") == F.col("y.block")) & (F.col("x.family") != F.col("y.family"))
                     & (F.struct("x.n_shingles", "x.node") > F.struct("y.n_shingles", "y.node")) & (differing <= apart_at_most))
              .select(F.col("x.node").alias("a"), F.col("y.node").alias("b")).distinct())
    found = saved(verified(second, texts, size, percent), "links")
    families = connected_components(found if links is None else links.union(found))

    placed = (nodes.select("node", "doc_id").join(families, "node", "left")
              .select("node", "doc_id", F.coalesce("component", "node").alias("component")))
    # Saved, so that the join below has shuffles of its own, which Spark splits for a large family.
    least = saved(placed.groupBy("component").agg(F.min("doc_id").alias("component_id")), "components")
    named = placed.join(least, "component").select("node", "component_id")
    return (documents.select("doc_id", "n_shingles", "node").join(named, "node", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))
