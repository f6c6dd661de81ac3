"""Removing byte strings that earlier documents have, with sorted suffixes.

Texts are taken together in compressed blocks.  Each block tells the shards which
anchors it has, in packed arrays, and learns which of them other texts have too.
Only the stretches around those are sent, by anchor, so equal strings meet in one
shard.  A shard sorts the suffixes of stretches that differ around an anchor by
induction: suffixes that start a rise are sorted first, and every other suffix
takes its place from the one that follows it in the text.  The queues of suffixes
that wait for their first byte's turn spill to disk.  Neighbours in that order
that agree in ``size`` bytes are one string, owned by the first document with it.

A phrase that many texts have in different surroundings would bring all of them to
one shard.  Strings around such an anchor go to shards by their own hashes instead.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm import words as w
from footfall.llm.lineage import cut
from footfall.llm.stretches import stretches

# Bytes in an anchor.
ANCHOR = 24
# Waiting suffixes that a queue holds in memory; beyond them it writes to disk.
IN_MEMORY = 1 << 20
# Bits of an anchor's hash that are compared within a shard.  Two anchors that agree
# by chance only send stretches in vain.
KEY_BITS = 40
# Symbols whose suffixes are sorted together; all stretches around one anchor stay together.
SORTED_SYMBOLS = 1 << 21
# A string of a stretch, from its first to behind its last byte, and the first document with it.
RUN = np.dtype([("stretch", "<i4"), ("begin", "<i4"), ("end", "<i4"), ("owner", "<i8")])
# Where a block first has a string that was sent alone, and the first document with it.
STRING = np.dtype([("at", "<i4"), ("owner", "<i8")])


class Queue:
    """Suffixes that wait for the turn of their first byte, first in, first out, spilled to an unnamed file."""

    def __init__(self) -> None:
        self.parts: list[np.ndarray] = []
        self.held = 0
        self.file = None

    def put(self, suffixes: np.ndarray) -> None:
        self.parts.append(suffixes)
        self.held += len(suffixes)
        if self.held > IN_MEMORY:
            self.file = self.file or tempfile.TemporaryFile()
            np.concatenate(self.parts).tofile(self.file)
            self.parts, self.held = [], 0

    def take(self) -> Iterator[np.ndarray]:
        """All that waits, in order; what is put meanwhile waits for the next call."""
        file, parts, self.file, self.parts, self.held = self.file, self.parts, None, [], 0
        if file:
            file.seek(0)
            while len(part := np.fromfile(file, np.int64, IN_MEMORY)):
                yield part
            file.close()
        if parts:
            yield np.concatenate(parts)


def _spread(queues: list[Queue], text: np.ndarray, suffixes: np.ndarray, wanted: np.ndarray) -> None:
    """Queue the suffix before each of ``suffixes``, if it is ``wanted``, by its first symbol, keeping their order."""
    before = suffixes[suffixes > 0] - 1
    before = before[wanted[before]]
    first = text[before]
    order = np.argsort(first, kind="stable")
    cuts = np.flatnonzero(np.diff(first[order])) + 1
    for group in np.split(before[order], cuts) if len(before) else ():
        queues[text[group[0]]].put(group)


def _rounds(queue: Queue) -> Iterator[np.ndarray]:
    """All that waits in a queue, and what is put there meanwhile."""
    while queue.file or queue.parts:
        yield from queue.take()


SYMBOLS = 257
# A separator and 256 bytes take 9 bits each, so a 64-bit key holds seven.
_PER_KEY = 7


def _rise_starts(text: np.ndarray, rising: np.ndarray, depth: int) -> np.ndarray:
    """The suffixes that start a rise after a fall, sorted by at least ``depth`` symbols."""
    starts = np.flatnonzero(rising[1:] & ~rising[:-1]) + 1
    padded = np.concatenate((text, np.zeros(depth + _PER_KEY, text.dtype)))
    keys = []
    for begin in range(0, depth, _PER_KEY):
        key = np.zeros(len(starts), np.int64)
        for i in range(begin, begin + _PER_KEY):
            key = key << 9 | padded[starts + i]
        keys.append(key)
    return starts[np.lexsort(keys[::-1])]


def sorted_suffixes(text: np.ndarray, depth: int) -> np.ndarray:
    """The starts of all suffixes of ``text`` (symbols 0 to 256), sorted by at least ``depth`` symbols.

    A suffix rises if it is smaller than the one after it.  Going up through the
    symbols, falling suffixes are placed behind smaller ones; going down, rising
    ones before larger ones.
    """
    if not len(text):
        return np.zeros(0, np.int64)
    text = text.astype(np.int64)
    change = np.flatnonzero(np.diff(text))
    after = np.searchsorted(change, np.arange(len(text)))
    rising = np.append(np.diff(text)[change] > 0, False)[after]
    starts, falling, placed, risen = ([Queue() for _ in range(SYMBOLS)] for _ in range(4))
    _spread(starts, text, _rise_starts(text, rising, depth) + 1, rising)
    falling[text[-1]].put(np.array([len(text) - 1]))
    for symbol in range(SYMBOLS):
        for part in _rounds(falling[symbol]):
            placed[symbol].put(part)
            _spread(falling, text, part, ~rising)
        for part in starts[symbol].take():
            _spread(falling, text, part, ~rising)
    descending = Queue()
    for symbol in range(SYMBOLS - 1, -1, -1):
        for part in _rounds(risen[symbol]):
            descending.put(part)
            _spread(risen, text, part, rising)
        if fallen := list(placed[symbol].take()):
            descending.put(np.concatenate(fallen)[::-1])
            _spread(risen, text, np.concatenate(fallen)[::-1], rising)
    return np.concatenate(list(descending.take()))[::-1]


def _bytes(data: np.ndarray, bounds: np.ndarray) -> w.Words:
    """Every byte as a unit of its own."""
    at = np.arange(bounds[0], bounds[-1])
    return w.Words(w.BYTES[data[bounds[0] : bounds[-1]]], at, at + 1, bounds - bounds[0])


def _spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All positions of several spans, one span after the other."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - (ends - lengths), lengths) + np.arange(ends[-1] if len(ends) else 0)


def _joined(column: pa.ChunkedArray, kind: np.dtype | type | str) -> tuple[np.ndarray, np.ndarray]:
    """The arrays that the rows of a binary column hold, as one, and the number of items of each."""
    parts = [np.frombuffer(x.as_buffer(), kind) for x in column]
    return np.concatenate(parts), np.array([len(p) for p in parts])


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Take texts together in compressed blocks."""
    for batch in batches:
        data, bounds = w.texts(batch.column("text"))
        ids = batch.column("doc_id").to_numpy()
        for lo, hi in w.slices(bounds):
            row = [
                ids[lo:hi].astype(np.int64).tobytes(),
                (bounds[lo : hi + 1] - bounds[lo]).tobytes(),
                zstandard.compress(data[bounds[lo] : bounds[hi]].tobytes()),
            ]
            yield pa.RecordBatch.from_arrays([pa.array([x], pa.binary()) for x in row], names=["ids", "bounds", "data"])


class Block:
    """The texts of a block, and their stretches with the shard and key of each anchor."""

    def __init__(self, row: dict, size: int, shards: int) -> None:
        self.ids, self.bounds = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["bounds"], np.int64)
        self.data = np.frombuffer(zstandard.decompress(row["data"]), np.uint8)
        found = _bytes(self.data, self.bounds)
        self.size, self.totals = size, w.running_hash(found.hashes)
        self.text, self.starts, self.ends, anchors, self.names = stretches(found, self.totals, size, ANCHOR)
        spread, bits = w.mixed(anchors.view(np.uint64)), np.uint64(KEY_BITS)
        self.places = (spread >> bits) % np.uint64(shards) << bits | spread & np.uint64((1 << KEY_BITS) - 1)

    def hashes(self, starts: np.ndarray) -> np.ndarray:
        """The hash of the string that begins at each of ``starts``."""
        return w.stretch_hash(self.totals, starts, starts + self.size)

    def strings(self, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where each string of the stretches ``at`` begins, and the document that it is in."""
        counts = self.ends[at] - self.starts[at] - self.size + 1
        return _spans(self.starts[at], counts), np.repeat(self.ids[self.text[at]], counts)

    def repeats(self, told: np.ndarray) -> np.ndarray:
        """Where strings begin that an earlier document owns, given the owners of some (``STRING``)."""
        # Equal strings have equal anchors, so only stretches around the same ones are searched.
        places = self.places[np.searchsorted(self.starts, told["at"], "right") - 1]
        starts, ids = self.strings(np.flatnonzero(np.isin(self.places, places)))
        names = self.hashes(told["at"].astype(np.int64))
        order = np.argsort(names)
        hashes = self.hashes(starts)
        spot = order[np.minimum(np.searchsorted(names[order], hashes), len(order) - 1)]
        return starts[(names[spot] == hashes) & (told["owner"][spot] < ids)]


def _first_documents(names: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each different name: where it stands first, the smallest of its ``ids``, and whether it has others."""
    _, first, of = np.unique(names, return_index=True, return_inverse=True)
    owner = np.full(len(first), np.iinfo(np.int64).max)
    np.minimum.at(owner, of, ids)
    several = np.zeros(len(first), bool)
    several[of[ids != owner[of]]] = True
    return first, owner, several


def _by_shard(places: np.ndarray) -> Iterator[tuple[int, slice]]:
    """The shards of sorted places, and where the places of each lie."""
    shards = (places >> np.uint64(KEY_BITS)).astype(np.int64)
    edges = np.flatnonzero(np.diff(shards, prepend=-1, append=-1))
    for a, b in zip(edges[:-1], edges[1:]):
        yield int(shards[a]), slice(a, b)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for i in range(len(batch)):
            yield batch.slice(i, 1).to_pylist()[0]


def _asked(size: int, shards: int):
    """For each block and shard: the keys of the anchors, whether several texts have them, and in how many stretches."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            block = Block(row, size, shards)
            places, first, of = np.unique(block.places, return_index=True, return_inverse=True)
            several = np.zeros(len(places), bool)
            several[of[block.text != block.text[first][of]]] = True
            keys = places.astype("<u8").view(np.uint8).reshape(-1, 8)[:, : KEY_BITS // 8]
            different = np.bincount(of[np.unique(block.names, return_index=True)[1]], minlength=len(places)).astype("<u4")
            out = [
                (shard, row["block"], keys[at].tobytes(), np.packbits(several[at]).tobytes(), zstandard.compress(different[at].tobytes()))
                for shard, at in _by_shard(places)
            ]
            if out:
                kinds = [pa.int32(), pa.int64(), *[pa.binary()] * 3]
                names = ["shard", "block", "keys", "several", "different"]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), kinds)], names=names)

    return run


def _shared(most: int):
    """Which anchors of a shard several texts have, and which of these in more than ``most`` stretches.

    For each block in the order it asked.
    """

    def run(asked: pa.Table) -> pa.Table:
        packed, sizes = _joined(asked.column("keys"), np.uint8)
        sizes //= KEY_BITS // 8
        keys = np.zeros((sizes.sum(), 8), np.uint8)
        keys[:, : KEY_BITS // 8] = packed.reshape(-1, KEY_BITS // 8)
        _, of, count = np.unique(keys.view("<u8").ravel(), return_inverse=True, return_counts=True)
        shared = count > 1
        flags = [np.unpackbits(np.frombuffer(x.as_buffer(), np.uint8), count=n) for x, n in zip(asked.column("several"), sizes)]
        shared[of[np.concatenate(flags).astype(bool)]] = True
        different = np.concatenate([np.frombuffer(zstandard.decompress(x.as_py()), "<u4") for x in asked.column("different")])
        crowded = shared & (np.bincount(of, different) > most)
        answers = [[np.packbits(part).tobytes() for part in np.split(x[of], np.cumsum(sizes)[:-1])] for x in (shared, crowded)]
        columns = [asked.column("shard"), asked.column("block"), *(pa.array(x, pa.binary()) for x in answers)]
        return pa.table(columns, names=["shard", "block", "shared", "crowded"])

    return run


def _told(size: int, shards: int):
    """For each block and shard: the different stretches around shared anchors, each with its first document.

    Of stretches around crowded anchors, each different string is told alone, by
    its hash, to a second set of shards, numbered from ``shards``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            block = Block(row, size, shards)
            places, of = np.unique(block.places, return_inverse=True)
            sizes = [at.stop - at.start for _, at in _by_shard(places)]
            shared, crowded = (
                np.concatenate([np.unpackbits(np.frombuffer(x[c], np.uint8), count=n) for x, n in zip(row["answers"], sizes)])[of].astype(bool)
                for c in ("shared", "crowded")
            )
            out = []
            if len(at := np.flatnonzero(shared & ~crowded)):
                first, owner, several = _first_documents(block.names[at], block.ids[block.text[at]])
                order = np.argsort(block.places[at[first]], kind="stable")
                at, owner, several = at[first][order], owner[order], several[order]
                lengths = block.ends[at] - block.starts[at]
                for shard, part in _by_shard(block.places[at]):
                    content = block.data[_spans(block.starts[at[part]], lengths[part])]
                    arrays = at[part].astype("<i4"), block.places[at[part]], owner[part], several[part], lengths[part].astype("<i4")
                    out.append((shard, row["block"], *(a.tobytes() for a in arrays), zstandard.compress(content.tobytes())))
            if crowded.any():
                starts, ids = block.strings(np.flatnonzero(crowded))
                names = block.hashes(starts)
                first, owner, several = _first_documents(names, ids)
                starts, names = starts[first].astype("<i4"), names[first]
                shard = (w.mixed(names) % np.uint64(shards)).astype(np.int64)
                order = np.argsort(shard, kind="stable")
                for part in np.split(order, np.flatnonzero(np.diff(shard[order])) + 1):
                    arrays = (a[part].tobytes() for a in (starts, names, owner, several))
                    out.append((shards + int(shard[part[0]]), row["block"], *arrays, None, None))
            if out:
                kinds = [pa.int32(), pa.int64(), *[pa.binary()] * 6]
                names = ["shard", "block", "stretch", "place", "owner", "several", "length", "content"]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), kinds)], names=names)

    return run


def _owners(content: np.ndarray, lengths: np.ndarray, owners: np.ndarray, size: int) -> np.ndarray:
    """The owner of each string of ``size`` bytes in some stretches, as runs of strings with one owner."""
    begins = np.cumsum(lengths + 1) - lengths - 1
    text = np.zeros(len(content) + len(lengths), np.int16)
    text[_spans(begins, lengths)] = content.astype(np.int16) + 1
    stretch = np.repeat(np.arange(len(lengths)), lengths + 1)
    order = sorted_suffixes(text, size)
    order = order[order + size <= (begins + lengths)[stretch[order]]]
    hashes = w.stretch_hash(w.running_hash(text.astype(np.uint64) + np.uint64(1)), order, order + size)
    first = np.flatnonzero(np.concatenate(([True], hashes[1:] != hashes[:-1])))
    least = np.minimum.reduceat(owners[stretch[order]], first)
    owner = np.zeros(len(text), np.int64)
    owner[order] = np.repeat(least, np.diff(np.append(first, len(order))))
    window = np.sort(order)
    new = np.flatnonzero(np.concatenate(([True], (np.diff(window) > 1) | (np.diff(owner[window]) != 0))))
    starts, ends = window[new], window[np.append(new[1:], len(window)) - 1] + size
    runs = np.empty(len(starts), RUN)
    runs["stretch"], runs["owner"] = stretch[starts], owner[starts]
    runs["begin"], runs["end"] = starts - begins[runs["stretch"]], ends - begins[runs["stretch"]]
    return runs


def _alone_owned(told: pa.Table) -> pa.Table:
    """For strings that were told alone: which document owns each."""
    (at, counts), (name, _), (owner, _), (several, _) = (
        _joined(told.column(c), k) for c, k in (("stretch", "<i4"), ("place", "<u8"), ("owner", "<i8"), ("several", bool))
    )
    _, of = np.unique(name, return_inverse=True)
    least = np.full(len(name), np.iinfo(np.int64).max)
    np.minimum.at(least, of, owner)
    strings = np.empty(len(at), STRING)
    strings["at"], strings["owner"] = at, least[of]
    useful = (strings["owner"] < owner) | several
    parts = [p[u].tobytes() for p, u in zip(*(np.split(x, np.cumsum(counts)[:-1]) for x in (strings, useful)))]
    return pa.table({"block": told.column("block"), "runs": pa.nulls(len(parts), pa.binary()), "strings": pa.array(parts, pa.binary())})


def _owned(size: int, shards: int):
    """For what a shard was told: which document owns each string of ``size`` bytes."""

    def run(key: tuple[pa.Scalar, ...], told: pa.Table) -> pa.Table:
        if key[0].as_py() >= shards:
            return _alone_owned(told)
        (stretch, counts), (place, _), (owner, _), (several, _), (length, _) = (
            _joined(told.column(c), k) for c, k in (("stretch", "<i4"), ("place", "<u8"), ("owner", "<i8"), ("several", bool), ("length", "<i4"))
        )
        length = length.astype(np.int64)
        contents = [np.frombuffer(zstandard.decompress(x.as_py()), np.uint8) for x in told.column("content")]
        names = []
        for content, part in zip(contents, np.split(length, np.cumsum(counts)[:-1])):
            ends = np.cumsum(part)
            names.append(w.stretch_hash(w.running_hash(w.BYTES[content]), ends - part, ends))
        content, starts = np.concatenate(contents), np.cumsum(length) - length
        # Equal stretches are sorted once, and those that are the same wherever their anchor occurs not at all.
        _, first, of = np.unique(np.concatenate(names), return_index=True, return_inverse=True)
        least = np.full(len(first), np.iinfo(np.int64).max)
        np.minimum.at(least, of, owner)
        order = np.argsort(place[first], kind="stable")
        _, anchor, members = np.unique(place[first][order], return_index=True, return_counts=True)
        alone = order[np.repeat(members == 1, members)]
        whole = np.zeros(len(alone), RUN)
        whole["stretch"], whole["end"], whole["owner"] = alone, length[first[alone]], least[alone]
        runs = [whole]
        anchor, members = anchor[members > 1], members[members > 1]
        varied = order[_spans(anchor, members)]
        before = np.cumsum(length[first[varied]]) - length[first[varied]]
        portion = np.repeat(before[np.cumsum(members) - members] // SORTED_SYMBOLS, members)
        for part in np.split(varied, np.flatnonzero(np.diff(portion)) + 1) if len(varied) else ():
            at = first[part]
            found = _owners(content[_spans(starts[at], length[at])], length[at], least[part], size)
            found["stretch"] = part[found["stretch"]]
            runs.append(found)
        runs = np.concatenate(runs)
        runs = runs[np.argsort(runs["stretch"], kind="stable")]
        begin, end = (np.searchsorted(runs["stretch"], of, side) for side in ("left", "right"))
        member = np.repeat(np.arange(len(of)), end - begin)
        runs = runs[_spans(begin, end - begin)]
        runs["stretch"] = stretch[member]
        useful = (runs["owner"] < owner[member]) | several[member]
        block = np.repeat(np.arange(len(counts)), counts)[member[useful]]
        parts = np.split(runs[useful], np.searchsorted(block, np.arange(1, len(counts))))
        found = pa.array([p.tobytes() for p in parts], pa.binary())
        return pa.table({"block": told.column("block"), "runs": found, "strings": pa.nulls(len(parts), pa.binary())})

    return run


def _applied(size: int, shards: int):
    """Cut the strings that earlier documents own out of the texts of each block."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            block = Block(row, size, shards)
            runs = np.frombuffer(b"".join(row["runs"] or ()), RUN)
            names = block.names[runs["stretch"]]
            order = np.argsort(names, kind="stable")
            begin, end = (np.searchsorted(names[order], block.names, side) for side in ("left", "right"))
            at = np.repeat(np.arange(len(begin)), end - begin)
            runs = runs[order[_spans(begin, end - begin)]]
            earlier = runs["owner"] < block.ids[block.text[at]]
            at, runs = at[earlier], runs[earlier]
            change = np.zeros(len(block.data) + 1, np.int64)
            np.add.at(change, block.starts[at] + runs["begin"], 1)
            np.add.at(change, block.starts[at] + runs["end"], -1)
            if len(strings := np.frombuffer(b"".join(row["strings"] or ()), STRING)):
                repeats = block.repeats(strings)
                np.add.at(change, repeats, 1)
                np.add.at(change, repeats + size, -1)
            gone = np.cumsum(change[:-1]) > 0
            opens = gone.copy()
            opens[1:] &= ~gone[:-1]
            heads = block.bounds[:-1][np.diff(block.bounds) > 0]
            opens[heads] = gone[heads]
            removed, spans = (np.concatenate(([0], np.cumsum(x)))[block.bounds] for x in (gone, opens))
            kept = pa.LargeBinaryArray.from_buffers(
                pa.large_binary(), len(block.ids), [None, pa.py_buffer(block.bounds - removed), pa.py_buffer(block.data[~gone])]
            )
            columns = [block.ids, np.diff(block.bounds), np.diff(removed), np.diff(spans)]
            yield pa.RecordBatch.from_arrays(
                [*(pa.array(c, pa.int64()) for c in columns), kept.cast(pa.binary())], names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"]
            )

    return run


def _sent(blocks: DataFrame, size: int, shards: int) -> DataFrame:
    """What the blocks tell each shard, once they know which anchors other texts have."""
    asked = blocks.mapInArrow(_asked(size, shards), "shard int, block long, keys binary, several binary, different binary")
    # The stretches around one anchor are sorted together, so no more than fit a portion.
    most = SORTED_SYMBOLS // (2 * size - ANCHOR)
    answers = asked.groupBy("shard").applyInArrow(_shared(most), "shard int, block long, shared binary, crowded binary")
    answers = answers.groupBy("block").agg(F.sort_array(F.collect_list(F.struct("shard", "shared", "crowded"))).alias("answers"))
    return blocks.join(answers, "block").mapInArrow(
        _told(size, shards),
        "shard int, block long, stretch binary, place binary, owner binary, several binary, length binary, content binary",
    )


def without_repeated_strings(docs: DataFrame, *, size: int = 50) -> DataFrame:
    """Cut from ``docs`` (``doc_id``, ``text``) every string of ``size`` bytes that an earlier document has.

    A byte goes if it lies in ``size`` consecutive bytes of UTF-8 that also stand in
    a document with a smaller ``doc_id``; what counts is the text as given.
    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (removed runs) and
    ``kept``, the other bytes, which needn't be whole characters.

    NULL counts as empty; rows without a ``doc_id`` are left out.  Rows that share
    one are told apart, but neither comes before the other.  A block sends each
    anchor and each stretch once, however many of its texts have it.  There are as
    many shards as ``spark.sql.shuffle.partitions`` says.
    """
    shards = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    docs = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    blocks = docs.mapInArrow(_blocks, "ids binary, bounds binary, data binary")
    blocks = cut(blocks.withColumn("block", F.monotonically_increasing_id()))
    runs = _sent(blocks, size, shards).groupBy("shard").applyInArrow(_owned(size, shards), "block long, runs binary, strings binary")
    runs = runs.groupBy("block").agg(F.collect_list("runs").alias("runs"), F.collect_list("strings").alias("strings"))
    return blocks.join(runs, "block", "left").mapInArrow(
        _applied(size, shards), "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"
    )
