"""Removing repeated passages, located with Aho-Corasick automata.

Every window of ``size`` words holds an anchor, its short phrase of smallest
hash, so documents that share a window share that anchor.  The stretches around
anchors that several documents have are confirmed as recurring passages: the
first document that has each of their windows owns it.  The passages that occur
in a shard of documents are compiled into that shard's automaton, and all
documents are streamed through the automata to find every occurrence.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm import words as w
from footfall.llm.lineage import cut
from footfall.llm.stretches import anchored, stretches

# Words in an anchor.
ANCHOR = 8
# Neighbouring words are looked up among the hashes of those in passages, of this many bits.
PAIR_BITS = 22
PAIRS = 1 << PAIR_BITS
MARKED = 1 << 18


def _symbols(hashes: np.ndarray) -> np.ndarray:
    """Each word as one of 2^20 characters above the 16-bit range."""
    return ((hashes >> np.uint64(44)) + np.uint64(0x10000)).astype("<u4")


def _spelled(size: int):
    """For wanted stretches of each text: the words as symbols and, if asked for, the hashes of their windows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, bounds = w.texts(batch.column("text"))
            wanted, varied = batch.column("stretches"), batch.column("varied")
            for lo, hi in w.slices(bounds):
                found = w.words(data, bounds[lo : hi + 1])
                totals = w.running_hash(found.hashes)
                text, starts, ends, _, named = stretches(found, totals, size, ANCHOR)
                cuts = np.searchsorted(text, np.arange(hi - lo + 1))
                rows: dict[str, list] = {"stretch": [], "owner": [], "symbols": [], "windows": []}
                for i in range(hi - lo):
                    names = named[cuts[i] : cuts[i + 1]].view(np.int64)
                    ask = wanted[lo + i].values.to_numpy()
                    several = dict(zip(ask.tolist(), varied[lo + i].values.to_pylist()))
                    known, first = np.unique(names, return_index=True)
                    for j in first[np.isin(known, ask)] + cuts[i]:
                        a, b, name = starts[j], ends[j], int(named[j : j + 1].view(np.int64)[0])
                        at = np.arange(a, b - size + 1)
                        rows["stretch"].append(name)
                        rows["owner"].append(batch.column("doc_id")[lo + i].as_py())
                        rows["symbols"].append(_symbols(found.hashes[a:b]).tobytes())
                        rows["windows"].append(w.stretch_hash(totals, at, at + size).view(np.int64) if several[name] else None)
                kinds = [pa.int64(), pa.int64(), pa.binary(), pa.list_(pa.int64())]
                yield pa.RecordBatch.from_arrays([pa.array(v, k) for v, k in zip(rows.values(), kinds)], names=list(rows))

    return run


def _passages(size: int):
    """Cut stretches where the owner of their windows changes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: dict[str, list] = {"stretch": [], "passage": [], "owner": []}
            for name, symbols, owned in zip(*(batch.column(c) for c in ("stretch", "symbols", "owned"))):
                pairs = sorted((x["at"], x["owner"]) for x in owned.as_py())
                begin = 0
                for i, (at, owner) in enumerate(pairs):
                    if i + 1 == len(pairs) or pairs[i + 1][1] != owner:
                        out["stretch"].append(name.as_py())
                        out["passage"].append(symbols.as_py()[4 * pairs[begin][0] : 4 * (at + size)])
                        out["owner"].append(owner)
                        begin = i + 1
            kinds = [pa.int64(), pa.binary(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(v, k) for v, k in zip(out.values(), kinds)], names=list(out))

    return run


def _shared(found: DataFrame) -> DataFrame:
    """The rows of ``found`` whose anchor several documents have; ``varied`` says if they differ around it.

    ``found`` is shuffled once, for both sides of the join.
    """
    dealt = found.repartition("anchor")
    anchors = dealt.groupBy("anchor").agg(
        F.min("doc_id").alias("first"), F.max("doc_id").alias("last"), (F.min("stretch") != F.max("stretch")).alias("varied")
    )
    return dealt.join(anchors.where("first < last").select("anchor", "varied"), "anchor").select("stretch", "doc_id", "varied")


def _possibly_among(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Drop most of ``docs`` whose ``doc_id`` isn't among ``ids`` (each once), before their texts are shuffled.

    A table of fixed size marks the hashes of ``ids``: at most ``MARKED`` rows of 64
    bits.  The fuller it is, the more documents pass needlessly.
    """
    slot, bit = F.pmod(F.xxhash64("doc_id"), F.lit(MARKED)), F.expr("shiftleft(1L, CAST(pmod(hash(doc_id), 64) AS INT))")
    marks = ids.groupBy(slot.alias("slot")).agg(F.bit_or(bit).alias("marks"))
    found = docs.withColumn("slot", slot).join(F.broadcast(marks), "slot").where(F.col("marks").bitwiseAND(bit) != 0)
    return found.select(*docs.columns)


def _recurring(docs: DataFrame, shared: DataFrame, size: int) -> DataFrame:
    """Passages whose windows several documents have: ``stretch``, ``passage`` and ``owner``.

    Each stretch is spelled out by the first document that has it.
    """
    named = shared.groupBy("stretch").agg(F.min("doc_id").alias("doc_id"), F.any_value("varied").alias("varied"))
    asked = named.groupBy("doc_id").agg(F.collect_list(F.struct("stretch", "varied")).alias("s"))
    asked = cut(asked.select("doc_id", F.col("s.stretch").alias("stretches"), F.col("s.varied").alias("varied")))
    spelled = cut(
        _possibly_among(docs, asked).join(asked, "doc_id").mapInArrow(_spelled(size), "stretch long, owner long, symbols binary, windows array<long>")
    )
    # Stretches that differ between documents share some windows at most: find the owner of each window.
    windows = spelled.where("windows IS NOT NULL").select("stretch", "owner", F.posexplode("windows").alias("at", "window"))
    owners = windows.groupBy("window").agg(F.min("owner").alias("owner"))
    owned = windows.select("stretch", "at", "window").join(owners, "window").groupBy("stretch").agg(
        F.collect_list(F.struct("at", "owner")).alias("owned")
    )
    several = spelled.where("windows IS NOT NULL").select("stretch", "symbols").join(owned, "stretch")
    several = several.mapInArrow(_passages(size), "stretch long, passage binary, owner long")
    single = spelled.where("windows IS NULL").select("stretch", F.col("symbols").alias("passage"), "owner")
    return single.unionByName(several)


class Finder:
    """Finds the passages of a shard: each carries its length in words and its owner.

    Most text shares no passage, and the automaton is slow at turning down one word after
    another.  So it reads only where ``size`` words in a row are made of
    neighbours that some passage has too; any passage lies in such a run.
    """

    def __init__(self, passages: dict[bytes, int], size: int) -> None:
        self._size, self._pairs = size, np.zeros(PAIRS if passages else 1, bool)
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY)
        for passage, owner in passages.items():
            self._pairs[self._places(np.frombuffer(passage, "<u4"))] = True
            word = passage.decode("utf-32-le")
            self._automaton.add_word(word, (len(word), owner))
        if passages:
            self._automaton.make_automaton()

    def _places(self, symbols: np.ndarray) -> np.ndarray:
        return (symbols[:-1] * np.uint32(0x9E3779B1) + symbols[1:] * np.uint32(0x85EBCA6B)) >> np.uint32(32 - PAIR_BITS)

    def runs(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First words and ends of the runs that may hold a passage."""
        if len(self._pairs) == 1 or len(symbols) < self._size:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        known = np.concatenate(([False], self._pairs[self._places(symbols)], [False]))
        edges = np.flatnonzero(known[1:] != known[:-1])
        starts, ends = edges[::2], edges[1::2] + 1
        long = ends - starts >= self._size
        return starts[long], ends[long]

    def repeated(self, symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray, doc: int) -> np.ndarray:
        """Which words of a document lie in a passage owned by an earlier one."""
        edges = np.zeros(len(symbols) + 1, np.int32)
        for start, end in zip(starts.tolist(), ends.tolist()):
            text = symbols[start:end].tobytes().decode("utf-32-le")
            found = [(at, length) for at, (length, owner) in self._automaton.iter(text) if owner < doc]
            if found:
                last, lengths = np.array(found).T
                np.add.at(edges, start + last + 1 - lengths, 1)
                np.add.at(edges, start + last + 1, -1)
        return np.cumsum(edges[:-1]) > 0


def _without(text: memoryview, starts: np.ndarray, gone: np.ndarray) -> bytes:
    """The text without the words that are gone, each with the white space after it."""
    edges = np.flatnonzero(np.diff(np.concatenate(([False], gone, [False])).astype(np.int8)))
    bounds = np.concatenate((starts, [len(text)]))
    bounds[0] = bounds[0] if len(starts) else 0
    pieces, at = [], 0
    for a, b in zip(edges[::2], edges[1::2]):
        pieces.append(text[at : bounds[a]])
        at = bounds[b]
    return b"".join([*pieces, text[at:]])


def _streamed(size: int):
    """Compile the passages at the head of each shard, then find them in the shard's documents."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, passages, finder = None, {}, Finder({}, size)
        for batch in batches:
            shards = batch.column("shard").to_numpy()
            is_text = batch.column("is_text").to_numpy(zero_copy_only=False)
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            edges = np.flatnonzero(np.concatenate(([True], (np.diff(shards) != 0) | (np.diff(is_text.astype(np.int8)) != 0), [True])))
            for x, y in zip(edges[:-1], edges[1:]):
                if shards[x] != shard:
                    shard, passages, finder = shards[x], {}, Finder({}, size)
                if not is_text[x]:
                    for passage, owner in zip(batch.column("passage")[x:y].to_pylist(), ids[x:y].tolist()):
                        passages[passage] = min(owner, passages.get(passage, owner))
                    continue
                if passages:
                    finder, passages = Finder(passages, size), {}
                data, bounds = w.texts(batch.column("text").slice(x, y - x))
                for lo, hi in w.slices(bounds):
                    found = w.words(data, bounds[lo : hi + 1])
                    spelled = _symbols(found.hashes)
                    texts, removed = [], []
                    for i in range(hi - lo):
                        a, b = found.first[i], found.first[i + 1]
                        whole = memoryview(data)[bounds[lo + i] : bounds[lo + i + 1]]
                        starts, ends = finder.runs(spelled[a:b])
                        if len(starts):
                            gone = finder.repeated(spelled[a:b], starts, ends, int(ids[x + lo + i]))
                            removed.append(int(gone.sum()))
                            texts.append(_without(whole, found.starts[a:b] - bounds[lo + i], gone))
                        else:
                            removed.append(0)
                            texts.append(bytes(whole))
                    columns = [ids[x + lo : x + hi].astype(np.int64), np.diff(found.first), np.array(removed, np.int64)]
                    yield pa.RecordBatch.from_arrays(
                        [*map(pa.array, columns), pa.array(texts, pa.binary()).cast(pa.string())], names=["doc_id", "n_words", "n_removed", "kept"]
                    )

    return run


def without_repeated_passages(docs: DataFrame, *, size: int = 50) -> DataFrame:
    """Cut from ``docs`` (``doc_id``, ``text``) every passage that an earlier document has.

    Words are runs of anything but ASCII white space.  A word goes if it lies in
    ``size`` consecutive words that also stand in a document with a smaller
    ``doc_id``; what counts is the text as given, not what is left of it.  Returns
    ``doc_id``, ``n_words``, ``n_removed`` and ``kept``, the text without those
    words and the white space after each.

    NULL counts as empty; ``doc_id`` must not repeat, and rows without one are
    left out.  Words are compared by 64-bit hashes.  The work is dealt into as
    many shards as ``spark.sql.shuffle.partitions`` says; a passage that many
    documents have goes to each shard once.
    """
    docs = docs.where("doc_id IS NOT NULL").select("doc_id", "text")
    shared = cut(_shared(docs.mapInArrow(anchored(w.words, size, ANCHOR), "anchor long, stretch long, doc_id long")))
    recurring = cut(_recurring(docs, shared, size))
    shards = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shard = F.pmod(F.xxhash64("doc_id"), F.lit(shards)).cast("int").alias("shard")
    # A shard needs a passage if a later document than its owner has it there.
    places = shared.groupBy("stretch", shard).agg(F.max("doc_id").alias("last"))
    passages = recurring.join(places, "stretch").where("owner < last")
    passages = passages.select("shard", F.lit(False).alias("is_text"), F.col("owner").alias("doc_id"), F.lit(None).cast("string").alias("text"), "passage")
    rows = docs.select(shard, F.lit(True).alias("is_text"), "doc_id", "text", F.lit(None).cast("binary").alias("passage"))
    rows = passages.unionByName(rows).repartition(shards, "shard").sortWithinPartitions("shard", "is_text")
    return rows.mapInArrow(_streamed(size), "doc_id long, n_words long, n_removed long, kept string")
