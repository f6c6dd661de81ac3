"""Near-duplicates by fast similarity sketching, banding and exact verification.

A text is the set of its word shingles.  Its sketch has ``COORDINATES`` bins.
In each round every shingle is hashed into a bin and each bin that is still
empty keeps the smallest value it gets.  Most texts need few rounds.  Bins that
stay empty after as many rounds as there are bins then take the smallest value
of all shingles, so every bin is filled and a pair agrees in a share of bins
close to the similarity of their sets.  Texts that agree in a whole band of bins
are compared on their full sets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm import words as w
from footfall.llm.lineage import cut
from footfall.operators.components import components

COORDINATES = 128
# A pair of similarity 0.8 shares no band of 4 coordinates with a chance of (1 - 0.8^4)^32 = 5e-8.
BAND = 4
_VALUE_BITS = np.uint64(34)
# Bits that tell whether an even or odd number of a set's shingles falls on them.
PARITIES = 1024


def shingle_sets(found: w.Words, size: int) -> list[np.ndarray]:
    """The sorted distinct shingles of each text; a text with fewer words is one shingle."""
    totals = w.running_hash(found.hashes)
    sets = []
    for a, b in zip(found.first[:-1], found.first[1:]):
        starts = np.arange(a, max(b - size + 1, a + 1) if b > a else a)
        made = w.stretch_hash(totals, starts, np.minimum(starts + size, b))
        made.sort()
        sets.append(made[np.concatenate(([True], made[1:] != made[:-1]))] if len(made) else made)
    return sets


def sketches(sets: list[np.ndarray]) -> np.ndarray:
    """One row of ``COORDINATES`` values per set; the sets must not be empty."""
    out = np.zeros((len(sets), COORDINATES), np.uint64)
    filled = np.zeros((len(sets), COORDINATES), bool)
    sizes = np.array([len(s) for s in sets], np.int64)
    items, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
    for step in range(2 * COORDINATES):
        if not len(items):
            break
        hashed = w.mixed(items + np.uint64((step + 1) * 0x632BE59BD9B4E019 % (1 << 64)))
        value = (np.uint64(step) << _VALUE_BITS) | (hashed >> np.uint64(30))
        if step < COORDINATES:
            spot = owner.astype(np.uint64) * np.uint64(COORDINATES) + (hashed & np.uint64(COORDINATES - 1))
            ordered = np.sort((spot << np.uint64(43)) | value)
            spots = ordered >> np.uint64(43)
            least = np.concatenate(([True], spots[1:] != spots[:-1]))
            spots, value = spots[least].astype(np.int64), ordered[least] & np.uint64((1 << 43) - 1)
            new = ~filled.reshape(-1)[spots]
            out.reshape(-1)[spots[new]] = value[new]
            filled.reshape(-1)[spots[new]] = True
        else:
            firsts = np.flatnonzero(np.concatenate(([True], owner[1:] != owner[:-1])))
            rows, bin_ = owner[firsts], step - COORDINATES
            new = ~filled[rows, bin_]
            out[rows[new], bin_] = np.minimum.reduceat(value, firsts)[new]
            filled[rows[new], bin_] = True
        open_ = ~filled.all(axis=1)
        if not open_[owner].all():
            keep = open_[owner]
            items, owner = items[keep], owner[keep]
    return out


def parities(sets: list[np.ndarray]) -> np.ndarray:
    """``PARITIES`` bits per set, as rows of 64-bit numbers; two sets differ in at least as many shingles as bits."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    spot = (w.mixed(np.concatenate(sets)) & np.uint64(PARITIES - 1)).astype(np.int64)
    odd = np.bincount(owner * PARITIES + spot, minlength=len(sets) * PARITIES) & 1
    return np.packbits(odd.astype(bool)).view(np.int64).reshape(len(sets), -1)


def _sketched(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, bounds = w.texts(batch.column("text"))
            for lo, hi in w.slices(bounds):
                sets = shingle_sets(w.words(data, bounds[lo : hi + 1], fold_case=True), size)
                bands = [None] * len(sets)
                if full := [i for i, s in enumerate(sets) if len(s)]:
                    rows = sketches([sets[i] for i in full]).reshape(len(full), -1, BAND)
                    totals = w.running_hash(np.arange(1, BAND + 1, dtype=np.uint64))[1:]
                    keys = w.mixed((w.mixed(rows) * totals).sum(axis=2) + np.arange(rows.shape[1], dtype=np.uint64))
                    for i, k in zip(full, keys.view(np.int64)):
                        bands[i] = k
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(lo, hi - lo),
                        pa.array([len(s) for s in sets], pa.int64()),
                        pa.array([hashlib.blake2b(s, digest_size=16).digest() for s in sets], pa.binary()),
                        pa.array(bands, pa.list_(pa.int64())),
                        pa.array(list(parities(sets)), pa.list_(pa.int64())),
                    ],
                    names=["doc_id", "n_shingles", "set_key", "bands", "odd"],
                )

    return run


def _full_sets(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, bounds = w.texts(batch.column("text"))
            for lo, hi in w.slices(bounds):
                sets = shingle_sets(w.words(data, bounds[lo : hi + 1], fold_case=True), size)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(lo, hi - lo), pa.array([s.tobytes() for s in sets], pa.binary())],
                    names=["doc_id", "shingles"],
                )

    return run


def _linked(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("set_a"), batch.column("set_b")):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                at = np.searchsorted(x, y)
                common = int((x[np.minimum(at, len(x) - 1)] == y).sum())
                keep.append(100 * common >= percent * (len(x) + len(y) - common))
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b")], names=["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return run


def _confirmed(docs: DataFrame, pairs: DataFrame, size: int, percent: int) -> DataFrame:
    """The ``pairs`` whose full shingle sets are similar enough."""
    named = pairs.select(F.col("a").alias("doc_id")).unionByName(pairs.select(F.col("b").alias("doc_id"))).distinct()
    sets = cut(docs.join(named, "doc_id").mapInArrow(_full_sets(size), "doc_id long, shingles binary"))
    first = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("set_a"))
    second = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("set_b"))
    return cut(pairs.join(second, "b").join(first, "a").select("a", "b", "set_a", "set_b").mapInArrow(_linked(percent), "a long, b long"))


def near_duplicates(docs: DataFrame, *, size: int = 5, percent: int = 80) -> DataFrame:
    """Group ``docs`` (``doc_id``, ``text``) that are linked by chains of near-duplicates.

    Two texts are linked if their sets of ``size``-word shingles, A to Z
    lower-cased, have a similarity (common / all) of ``percent`` / 100 or more.
    A text with fewer words is one shingle.  Returns ``doc_id``, ``n_shingles``,
    ``component_id``, the smallest ``doc_id`` that its links lead to, and
    ``kept``, which is true for that document alone.

    Texts without words, and NULL, link with nothing.  Equal sets are one node.
    In each bucket of a band every member is first compared with the smallest
    one.  Members that are still in different groups are then compared with each
    other, so no bucket emits all its pairs, and none is capped.  Before that,
    pairs go whose parity bits prove that too many shingles differ.  ``doc_id``
    must not repeat; rows without one are left out.
    """
    docs = docs.where("doc_id IS NOT NULL").select("doc_id", "text")
    made = cut(docs.mapInArrow(_sketched(size), "doc_id long, n_shingles long, set_key binary, bands array<long>, odd array<long>"))
    # Only one document of each set brings its sketch along.
    sketch = F.min_by(F.struct("n_shingles", "bands", "odd"), "doc_id").alias("sketch")
    classes = cut(made.where("n_shingles > 0").groupBy("set_key").agg(F.min("doc_id").alias("node"), sketch))
    nodes = classes.select("node", "sketch.*")
    known = made.select("doc_id", "n_shingles", "set_key").join(classes.select("set_key", "node"), "set_key", "left")
    known = known.select("doc_id", "n_shingles", F.coalesce("node", "doc_id").alias("node"))
    spots = nodes.select("node", F.col("n_shingles").alias("n"), F.explode("bands").alias("band"))
    shared = spots.groupBy("band").agg(F.min(F.struct("node", "n")).alias("hub"), F.count(F.lit(1)).alias("members")).where("members > 1")
    spots = cut(spots.join(shared, "band").select("band", "node", "n", "hub", "members"))

    def close(n: str, m: str):
        return F.least(n, m) * 100 >= F.greatest(n, m) * percent

    def alike(n: str, m: str, odd: str, other: str):
        apart = sum(F.bit_count(F.col(odd)[i].bitwiseXOR(F.col(other)[i])) for i in range(PARITIES // 64))
        return apart * (100 + percent) <= (F.col(n) + F.col(m)) * (100 - percent)

    stars = spots.where((F.col("node") != F.col("hub.node")) & close("n", "hub.n"))
    tried = stars.select(F.col("hub.node").alias("a"), F.col("node").alias("b"), F.col("hub.n").alias("n"), F.col("n").alias("m")).distinct()
    odd = nodes.select("node", "odd")
    tried = tried.join(odd.toDF("a", "odd_a"), "a").join(odd.toDF("b", "odd_b"), "b").where(alike("n", "m", "odd_a", "odd_b"))
    tried = cut(tried.select("a", "b"))
    links = _confirmed(docs, tried, size, percent)
    groups = components(links, cut=cut)

    grouped = spots.where("members > 2").join(groups.withColumnRenamed("id", "node"), "node", "left")
    grouped = grouped.select("band", "node", "n", F.coalesce("component", "node").alias("component"))
    apart = grouped.groupBy("band").agg(F.min("component").alias("lo"), F.max("component").alias("hi")).where("lo < hi").select("band")
    grouped = cut(grouped.join(apart, "band").join(odd, "node"))
    other = grouped.select("band", F.col("node").alias("b"), F.col("n").alias("m"), F.col("component").alias("other"), F.col("odd").alias("odd_b"))
    new = (F.col("node") < F.col("b")) & (F.col("component") != F.col("other"))
    crossed = grouped.join(other, "band").where(new & close("n", "m") & alike("n", "m", "odd", "odd_b"))
    untried = cut(crossed.select(F.col("node").alias("a"), "b").distinct().join(tried, ["a", "b"], "left_anti"))
    if not untried.isEmpty():
        groups = components(links.unionByName(_confirmed(docs, untried, size, percent)), cut=cut)

    found = known.join(groups.withColumnRenamed("id", "node"), "node", "left")
    component = F.coalesce("component", "node")
    return found.select("doc_id", "n_shingles", component.alias("component_id"), (F.col("doc_id") == component).alias("kept"))
