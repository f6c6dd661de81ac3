"""How the sources of a language differ in the words they use.

Term counts of each source form a binary tree over the terms.  Nodes with equal
children are stored once, so sources share every part in which their counts
agree, such as long runs of terms that neither has.  Two trees are compared from
their roots down, and each pair of nodes is priced once, wherever it occurs.
Blocks of terms are compared in tasks of their own and their prices added up.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.llm.lineage import cut
from footfall.llm.pieces import pieces

# Frequencies are whole parts of this number.
UNIT = 10**9
# Terms that one task compares at a time.
BLOCK_TERMS = 1 << 14
# A task passes its counts on when it has this many.
HELD_COUNTS = 1 << 18

_SEPARATOR = re.compile(rb"[\x00-\x40\x5B-\x60\x7B-\x7F]")
# Lower-case letters for A to Z, white space for everything that separates terms.
_SPELLING = _SEPARATOR.sub(b" ", bytes(range(256))).lower()


def terms(text: bytes) -> Iterator[list[bytes]]:
    """The terms of a UTF-8 text, in lists of bounded size: runs of ASCII letters and of all other scripts."""
    for piece in pieces(text, _SEPARATOR):
        yield piece.translate(_SPELLING).split()


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each term per group, and a row without a term for every group."""
    counts: dict[tuple, Counter] = defaultdict(Counter)
    documents: dict[tuple, Counter] = defaultdict(Counter)

    def held() -> pa.RecordBatch:
        words, n, docs, place = [], [], [], []
        for i, (group, found) in enumerate(counts.items()):
            words += [*found, None]
            n += [*found.values(), 0]
            docs += [*map(documents[group].__getitem__, found), 0]
            place.append(np.full(len(found) + 1, i))
        at = pa.array(np.concatenate(place) if place else [], pa.int64())
        groups = [pa.array([g[side] for g in counts], pa.string()).take(at) for side in (0, 1)]
        counts.clear()
        documents.clear()
        columns = [*groups, pa.array(words, pa.binary()), pa.array(n, pa.int64()), pa.array(docs, pa.int64())]
        return pa.RecordBatch.from_arrays(columns, names=["lang", "source", "term", "n", "docs"])

    size = 0
    for batch in batches:
        for text, *group in zip(*(batch.column(c) for c in ("text", "lang", "source"))):
            group = tuple(g.as_py() for g in group)
            found, seen = counts[group], set()
            size -= len(found)
            for words in terms(text.as_py()):
                found.update(words)
                seen.update(words)
            documents[group].update(seen)
            size += len(found)
            if size > HELD_COUNTS:
                yield held()
                size = 0
    yield held()


class Trees(NamedTuple):
    """Trees of equal height over one row of leaves: for each height the node of every place, and the children of every node."""

    nodes: list[np.ndarray]
    children: list[np.ndarray]
    leaves: np.ndarray


def plant(counts: np.ndarray) -> Trees:
    """A tree for each row of ``counts``; equal subtrees of any rows are one node.  Missing leaves count -1."""
    groups, width = counts.shape
    whole = 1 << max(width - 1, 0).bit_length()
    padded = np.full((groups, whole), -1, np.int64)
    padded[:, :width] = counts
    leaves, ids = np.unique(padded, return_inverse=True)
    nodes, children = [ids.reshape(groups, whole)], [np.zeros((len(leaves), 2), np.int64)]
    while nodes[-1].shape[1] > 1:
        below, known = nodes[-1], len(children[-1])
        pairs, ids = np.unique(below[:, ::2] * known + below[:, 1::2], return_inverse=True)
        nodes.append(ids.reshape(groups, -1))
        children.append(np.stack((pairs // known, pairs % known), 1))
    return Trees(nodes, children, leaves)


def compare(trees: Trees, a: int, b: int, price) -> np.ndarray:
    """The sum of ``price`` over the leaves of trees ``a`` and ``b``.

    ``price`` takes arrays of leaf numbers; for several prices at once it returns a row of each.
    """
    x, y, steps = trees.nodes[-1][a], trees.nodes[-1][b], []
    for height in range(len(trees.nodes) - 1, 0, -1):
        below = len(trees.children[height - 1])
        pairs, at = np.unique(trees.children[height][x] * below + trees.children[height][y], return_inverse=True)
        steps.append(at.reshape(-1, 2))
        x, y = pairs // below, pairs % below
    prices = price(x, y)
    for at in reversed(steps):
        prices = prices[..., at].sum(axis=-1)
    return prices[..., 0]


def occurring(trees: Trees, a: int) -> np.ndarray:
    """The places of tree ``a`` with a count above 0, found without entering parts that have none."""
    some = [trees.leaves > 0]
    for children in trees.children[1:]:
        some.append(some[-1][children].any(axis=1))
    at = np.zeros(1, np.int64)
    for height in range(len(trees.nodes) - 1, -1, -1):
        at = at[some[height][trees.nodes[height][a, at]]]
        if height:
            at = (2 * at[:, None] + np.arange(2)).reshape(-1)
    return at


def _priced(top_terms: int):
    """Compare the sources of a language over one block of terms."""

    def run(key: tuple, table: pa.Table) -> pa.Table:
        head = table.filter(pc.is_null(table["term"]))
        table = table.filter(pc.is_valid(table["term"]))
        lang, block, vocabulary = key[0].as_py(), key[1].as_py(), head["vocabulary"][0].as_py()
        totals = {s["source"]: s["n"] for s in head["counts"][0].as_py()}
        place = {source: i for i, source in enumerate(totals)}
        counts = np.zeros((len(totals) + 1, len(table)), np.int64)
        for at, found in enumerate(table["counts"].to_pylist()):
            for s in found:
                counts[place[s["source"]], at] = s["n"]
        counts[-1] = counts[:-1].sum(axis=0)
        # Common terms first, so that terms which few sources have lie side by side.
        order = np.argsort(-counts[-1], kind="stable")
        words, trees = table["term"].take(order), plant(counts[:, order])
        spelled = np.empty(len(words), np.int64)
        spelled[pc.sort_indices(words).to_numpy()] = np.arange(len(words))
        sizes = [n + vocabulary for n in (*totals.values(), sum(totals.values()))]
        shares = [np.array([1 + UNIT * (c + 1) // max(size, 1) for c in trees.leaves.tolist()], np.int64) for size in sizes]

        def both_ways(a: int, b: int):
            def price(x: np.ndarray, y: np.ndarray) -> np.ndarray:
                p, q = shares[a][x], shares[b][y]
                return (p - q) ** 2 // np.stack((q, p))

            return compare(trees, a, b, price)

        rows = []
        for source, a in place.items():
            if block == 0 or len(words):
                for other, b in place.items():
                    if a < b:
                        there, back = both_ways(a, b).tolist()
                        rows.append((lang, source, "pair", other.encode(), there))
                        rows.append((lang, other, "pair", source.encode(), back))
            at = occurring(trees, a)
            p, q = shares[a][trees.nodes[0][a, at]], shares[-1][trees.nodes[0][-1, at]]
            more = p > q
            at, values = at[more], (p[more] - q[more]) ** 2 // q[more]
            for i in np.lexsort((spelled[at], -values))[:top_terms]:
                rows.append((lang, source, "term", words[int(at[i])].as_py(), int(values[i])))
        kinds = [pa.string(), pa.string(), pa.string(), pa.binary(), pa.int64()]
        return pa.table([pa.array(c, k) for c, k in zip(list(zip(*rows)) or [()] * 5, kinds)], names=["lang", "source", "part", "item", "value"])

    return run


def source_divergence(docs: DataFrame, *, least_docs: int = 3, top_terms: int = 200) -> DataFrame:
    """Compare the term frequencies of the sources of each language of ``docs`` (``text``, ``lang``, ``source``).

    Terms are runs of letters (every character beyond ASCII counts as one), with A to Z
    in lower case.  A language keeps the terms that at least ``least_docs`` of its
    documents have.  A term's frequency in a source is its count there plus one,
    over all counts plus the number of terms, in whole billionths plus one.  Two
    frequencies p and q are (p - q)^2 / q apart, rounded down.

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``.  Part
    ``pair`` has, for every other source of the language, the sum of that distance over all
    terms.  Part ``term`` has the ``top_terms`` terms which set the source apart most:
    those it uses more than its language does.  Ranks start at 1, highest value first, ties by item.

    NULL in any column reads as ''.  A source without terms still has its pairs; a
    language with one source has none.  Rows that repeat count each time.
    """
    texts = [F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source")]
    rows = docs.select(F.coalesce("text", F.lit("")).cast("binary").alias("text"), *texts)
    found = rows.mapInArrow(_counted, "lang string, source string, term binary, n long, docs long")
    found = found.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    entries = F.collect_list(F.struct("source", "n")).alias("counts")
    known = cut(found.groupBy("lang", "term").agg(F.sum("docs").alias("docs"), entries).where(F.col("term").isNull() | (F.col("docs") >= least_docs)))

    # A source is known from its row without a term, which adds nothing to its count.
    kept = F.count("term")
    totals = known.select("lang", "term", F.explode("counts").alias("s")).groupBy("lang", "s.source").agg(F.sum("s.n").alias("n"))
    heads = totals.groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("source", "n"))).alias("counts"))
    heads = heads.join(known.groupBy("lang").agg(kept.alias("vocabulary")), "lang")
    blocks = known.agg(kept).first()[0] // BLOCK_TERMS + 1
    heads = heads.select("lang", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), F.lit(None).cast("binary").alias("term"), "counts", "vocabulary")
    block = F.pmod(F.xxhash64("term"), F.lit(blocks)).cast("int").alias("block")
    dealt = known.where("term IS NOT NULL").select("lang", block, "term", "counts", F.lit(None).cast("long").alias("vocabulary"))

    priced = dealt.unionByName(heads).groupBy("lang", "block").applyInArrow(
        _priced(top_terms), "lang string, source string, part string, item binary, value long"
    )
    priced = cut(priced.withColumn("item", F.col("item").cast("string")))
    rank = F.row_number().over(Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item"))
    pairs = priced.where("part = 'pair'").groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    words = priced.where("part = 'term'").withColumn("rank", rank).where(F.col("rank") <= top_terms)
    return pairs.withColumn("rank", rank).unionByName(words)
