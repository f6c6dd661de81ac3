"""Approximate nearest neighbours by counting collisions on single projections.

Vectors are dealt into blocks.  In a block every vector is projected on
``PROJECTIONS`` random lines, and each line is kept as a sorted array.  Around a
query's own projections, windows widen step by step.  A vector that lies in
enough windows at once is verified with its exact cosine.  A query is done in a
block when as many verified vectors as it asks for lie within the window's reach,
as nearer ones would have collided too.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK_ROWS = 8192
PROJECTIONS = 64
# A vector as far away as half a window is wide collides on 68 % of lines; at this share it is verified.
COLLISIONS = int(0.55 * PROJECTIONS)
REACHES = [0.2 * 1.25**i for i in range(12)]


class Block:
    """The sorted projections of the vectors of one block, all of one length."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[order], vectors[order]
        self.norms = np.sqrt((self.vectors * self.vectors).sum(axis=1))
        self.lines = np.random.default_rng(7).standard_normal((vectors.shape[1], PROJECTIONS))
        placed = (self.vectors / self.norms[:, None]) @ self.lines
        self.order = np.ascontiguousarray(np.argsort(placed, axis=0, kind="stable").T.astype(np.int32))
        self.sorted = np.ascontiguousarray(np.sort(placed, axis=0).T)

    def nearest(self, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids and cosines of the ``k`` nearest vectors found, nearest first."""
        norm = np.sqrt((query * query).sum())
        centre = (query / norm) @ self.lines
        hits = np.zeros(len(self.ids), np.int64)
        scores = np.full(len(self.ids), -np.inf)
        own = self.ids == query_id
        left = right = [int(np.searchsorted(line, c)) for line, c in zip(self.sorted, centre)]
        for reach in REACHES:
            lo = [int(np.searchsorted(line, c - reach)) for line, c in zip(self.sorted, centre)]
            hi = [int(np.searchsorted(line, c + reach, "right")) for line, c in zip(self.sorted, centre)]
            new = [x for line, a, b, c, d in zip(self.order, lo, left, right, hi) for x in (line[a:b], line[c:d])]
            hits += np.bincount(np.concatenate(new), minlength=len(hits))
            left, right = lo, hi
            found = np.flatnonzero((hits >= COLLISIONS) & (scores == -np.inf) & ~own)
            scores[found] = (self.vectors[found] * query).sum(axis=1) / (self.norms[found] * norm)
            if (2 - 2 * scores <= reach * reach).sum() >= k:
                break
        else:
            found = np.flatnonzero((scores == -np.inf) & ~own)
            scores[found] = (self.vectors[found] * query).sum(axis=1) / (self.norms[found] * norm)
        best = np.lexsort((self.ids, -scores))[:k]
        best = best[scores[best] > -np.inf]
        return self.ids[best], scores[best]


def _matrix(column: pa.Array) -> list[np.ndarray]:
    return [x.values.to_numpy(zero_copy_only=False) for x in column]


def _searched(k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, ids, vectors, indexes = None, [], [], None
        for batch in batches:
            out: dict[str, list] = {"query_id": [], "vec_id": [], "score": []}
            for number, is_query, id_, vector in zip(
                batch.column("block").to_pylist(), batch.column("is_query").to_pylist(), batch.column("id").to_pylist(), _matrix(batch.column("vector"))
            ):
                if number != block:
                    block, ids, vectors, indexes = number, [], [], None
                if not is_query:
                    ids.append(id_)
                    vectors.append(vector)
                    continue
                if indexes is None:
                    sizes = np.array([len(v) for v in vectors])
                    indexes = {
                        n: Block(np.array(ids)[sizes == n], np.array([v for v in vectors if len(v) == n])) for n in np.unique(sizes).tolist()
                    }
                if len(vector) in indexes:
                    found, scores = indexes[len(vector)].nearest(id_, vector, k)
                    out["query_id"] += [id_] * len(found)
                    out["vec_id"] += found.tolist()
                    out["score"] += scores.tolist()
            kinds = [pa.int64(), pa.int64(), pa.float64()]
            yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(out.values(), kinds)], names=list(out))

    return run


def nearest_neighbours(vectors: DataFrame, is_query: Column, *, k: int = 5) -> DataFrame:
    """The ``k`` nearest others found for each of ``vectors`` (``id``, ``vector``) that ``is_query``.

    Nearness is the cosine in double precision; ties go to the smaller id.
    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``.  Every vector
    is indexed, and each query meets each block once.

    Vectors that are NULL, empty or zero, or hold a NULL, NaN or infinite entry,
    take no part, and neither do rows without an id.  Vectors of different lengths
    aren't compared.  A query with fewer than ``k`` others gets them all.
    """
    entries = F.transform("vector", lambda x: x.cast("double"))
    sound = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    rows = vectors.select("id", entries.alias("vector"), F.coalesce(is_query, F.lit(False)).alias("asks")).where("id IS NOT NULL").where(sound)
    blocks = -(-rows.count() // BLOCK_ROWS) or 1
    block = F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("block")
    every = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block")
    asked = rows.where("asks").select(every, F.lit(True).alias("is_query"), "id", "vector")
    met = rows.select(block, F.lit(False).alias("is_query"), "id", "vector").unionByName(asked)
    met = met.repartition(blocks, "block").sortWithinPartitions("block", "is_query")
    found = met.mapInArrow(_searched(k), "query_id long, vec_id long, score double")
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id"))
    return found.withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
