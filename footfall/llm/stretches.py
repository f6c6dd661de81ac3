"""Stretches of text that documents may share, found by their anchors.

Every window of ``size`` units (words or bytes) holds an anchor: of its short
phrases, the one of smallest hash.  Equal windows have equal anchors.  Neighbouring
windows with one anchor make up a stretch, so documents that share a window have
stretches around the same anchor.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm import words as w


def _running_minimum(x: np.ndarray, span: int) -> np.ndarray:
    """The smallest of each ``span`` neighbours."""
    done = 1
    while done < span:
        step = min(done, span - done)
        x = np.minimum(x[:-step], x[step:])
        done += step
    return x


def stretches(found: w.Words, totals: np.ndarray, size: int, anchor: int) -> tuple[np.ndarray, ...]:
    """Runs of windows with one anchor: text number, first word, end, anchor and hash of all their words."""
    n, none = len(found.hashes), np.zeros(0, np.int64)
    if n < size:
        return none, none, none, none, none
    at = np.arange(n - anchor + 1)
    least = _running_minimum(w.stretch_hash(totals, at, at + anchor), size - anchor + 1)
    text = np.searchsorted(found.first, np.arange(len(least)), "right") - 1
    window = np.flatnonzero(np.arange(len(least)) + size <= found.first[text + 1])
    if not len(window):
        return none, none, none, none, none
    new = np.concatenate(([True], (np.diff(window) > 1) | (np.diff(text[window]) > 0) | (least[window][1:] != least[window][:-1])))
    starts = window[new]
    ends = np.concatenate((window[np.flatnonzero(new)[1:] - 1], window[-1:])) + size
    anchors = least[starts]
    return text[starts], starts, ends, anchors, w.mixed(w.stretch_hash(totals, starts, ends) ^ anchors)


def anchored(units: Callable[[np.ndarray, np.ndarray], w.Words], size: int, anchor: int):
    """Batches of texts to rows of ``anchor``, ``stretch`` and ``doc_id``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, bounds = w.texts(batch.column("text"))
            ids = batch.column("doc_id").to_numpy()
            for lo, hi in w.slices(bounds):
                found = units(data, bounds[lo : hi + 1])
                text, _, _, anchors, names = stretches(found, w.running_hash(found.hashes), size, anchor)
                columns = [anchors.view(np.int64), names.view(np.int64), ids[lo + text]]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["anchor", "stretch", "doc_id"])

    return run


def asked_of(stretches: DataFrame) -> DataFrame:
    """What to ask of each document so that each stretch with a shared anchor is told once, by the first that has it.

    ``doc_id``, the names of its ``stretches``, and for each whether documents
    differ around its anchor (``varied``).
    """
    anchors = stretches.groupBy("anchor").agg(
        F.min("doc_id").alias("first"), F.max("doc_id").alias("last"), (F.min("stretch") != F.max("stretch")).alias("varied")
    )
    shared = anchors.where("first < last").select("anchor", "varied")
    named = stretches.groupBy("anchor", "stretch").agg(F.min("doc_id").alias("doc_id")).join(shared, "anchor")
    asked = named.groupBy("doc_id").agg(F.collect_list(F.struct("stretch", "varied")).alias("s"))
    return asked.select("doc_id", F.col("s.stretch").alias("stretches"), F.col("s.varied").alias("varied"))
