"""Reordering texts so that a model learns to fill in their middle.

Texts are first stored as compressed frames (``footfall.llm.frames``).  A text is
cut at two of its units; only the frames with the cuts are decompressed, the
others move to their new place as they are.  The result is made of frames too,
and is checked by rebuilding the text from it frame by frame.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm.frames import FRAME_BYTES, Packer, Place, Reader, characters, framed, unit_starts

# Marks before the prefix, the suffix and the middle.
PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
PLAIN, PSM, SPM = "plain", "psm", "spm"
# Rows are passed on when their frames have this many bytes.
BATCH_BYTES = 1 << 24

_FRAMES = pa.list_(pa.struct([("data", pa.binary()), ("units", pa.int64()), ("chars", pa.int64()), ("joined", pa.bool_())]))


def _batches(rows: Iterator[tuple[int, tuple]], kinds: dict[str, pa.DataType]) -> Iterator[pa.RecordBatch]:
    """Rows, each with its size in bytes, as batches of bounded size."""
    held, size = [], 0

    def batch() -> pa.RecordBatch:
        columns = list(zip(*held)) or [()] * len(kinds)
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds.values())], names=list(kinds))

    for n, row in rows:
        held.append(row)
        size += n
        if size >= BATCH_BYTES:
            yield batch()
            held.clear()
            size = 0
    yield batch()


def _framed(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = Packer(size)

        def rows() -> Iterator[tuple[int, tuple]]:
            for batch in batches:
                for doc_id, text in zip(batch.column("doc_id"), batch.column("text")):
                    text = text.as_py()
                    frames = [f._asdict() for f in framed(text, packer, size)]
                    yield len(text), (doc_id.as_py(), any(m in text for m in (PREFIX, SUFFIX, MIDDLE)), frames)

        yield from _batches(rows(), {"doc_id": pa.int64(), "marked": pa.bool_(), "frames": _FRAMES})

    return run


def compressed(docs: DataFrame, *, frame_bytes: int = FRAME_BYTES) -> DataFrame:
    """Store each of ``docs`` (``doc_id``, ``text``) as ``frames`` of about ``frame_bytes``.

    ``marked`` says that the text holds one of the marks, so it can't be
    reordered.  NULL counts as empty, which has no frames.
    """
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    frame = "struct<data: binary, units: bigint, chars: bigint, joined: boolean>"
    return texts.mapInArrow(_framed(frame_bytes), f"doc_id long, marked boolean, frames array<{frame}>")


class Plan(NamedTuple):
    """The form of a text, and how many units come before its middle and before its suffix."""

    form: str
    begin: int
    end: int


def planned(doc_id: int | None, units: int, marked: bool, *, seed: int, plain_percent: int, spm_percent: int) -> Plan:
    """Draw the form and the cuts of a text from a hash of the seed and its id."""
    digest = hashlib.sha256(f"{seed}:{doc_id}".encode()).digest()
    a, b, reordered, order = (int.from_bytes(digest[i : i + 4]) for i in range(0, 16, 4))
    begin, end = sorted((a % (units + 1), b % (units + 1)))
    if not units or marked or reordered % 100 >= 100 - plain_percent:
        return Plan(PLAIN, 0, units)
    return Plan(SPM if order % 100 < spm_percent else PSM, begin, end)


class Text:
    """A stored text that finds its units through the counts of its frames."""

    def __init__(self, frames: list[dict]) -> None:
        self.frames, self.reader = frames, Reader([f["data"] for f in frames])
        self._units = [0, *accumulate(f["units"] for f in frames)]
        self._chars = [0, *accumulate(f["chars"] for f in frames)]
        self.units, self.end = self._units[-1], Place(len(frames), 0)

    def before(self, unit: int) -> tuple[Place, int]:
        """Where ``unit`` starts (or the text ends), and the characters before it."""
        if unit == self.units:
            return self.end, self._chars[-1]
        frame = bisect_right(self._units, unit) - 1
        text = self.reader.read(frame)
        at = int(unit_starts(text, self.frames[frame]["joined"])[unit - self._units[frame]])
        return Place(frame, at), self._chars[frame] + characters(text[:at])


def restored(output: list[bytes], form: str) -> Iterator[bytes]:
    """The text behind ``output`` in its first order, frame by frame."""
    reader, end = Reader(output), Place(len(output), 0)
    if form == PLAIN:
        yield from reader.stream(Place(0, 0), end)
        return
    marks = (PREFIX, SUFFIX, MIDDLE) if form == PSM else (SUFFIX, PREFIX, MIDDLE)
    first, second, middle = reader.find(marks)
    parts = {marks[0]: (first, second), marks[1]: (second, middle), MIDDLE: (middle, end)}
    for mark in (PREFIX, MIDDLE, SUFFIX):
        start, stop = parts[mark]
        yield from reader.stream(reader.after(start, len(mark)), stop)


def _sha256(pieces: Iterator[bytes]) -> str:
    digest = hashlib.sha256()
    for piece in pieces:
        digest.update(piece)
    return digest.hexdigest()


def _reordered(options: dict[str, int]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = Packer()

        def rows() -> Iterator[tuple[int, tuple]]:
            for batch in batches:
                for doc_id, marked, frames in zip(*(batch.column(c) for c in ("doc_id", "marked", "frames"))):
                    doc_id, text = doc_id.as_py(), Text(frames.as_py())
                    plan = planned(doc_id, text.units, marked.as_py(), **options)
                    chars = (None, None)
                    if plan.form == PLAIN:
                        output = text.reader.frames
                    else:
                        (begin, before), (end, until) = text.before(plan.begin), text.before(plan.end)
                        chars = (before, until - before)
                        parts = [(PREFIX, Place(0, 0), begin), (SUFFIX, end, text.end)]
                        for mark, start, stop in [*(parts if plan.form == PSM else reversed(parts)), (MIDDLE, begin, end)]:
                            packer.text(mark)
                            text.reader.copy(start, stop, packer)
                        output = packer.take()
                    whole = Reader(output).stream(Place(0, 0), Place(len(output), 0))
                    digests = _sha256(whole), _sha256(restored(output, plan.form))
                    yield sum(map(len, output)), (doc_id, text.units, plan.form, *chars, output, *digests)

        kinds = {"doc_id": pa.int64(), "n": pa.int64(), "form": pa.string(), "prefix_chars": pa.int64(), "middle_chars": pa.int64(),
                 "output": pa.list_(pa.binary()), "output_sha256": pa.string(), "restored_sha256": pa.string()}
        yield from _batches(rows(), kinds)

    return run


def fill_in_middle(stored: DataFrame, *, seed: int = 1, plain_percent: int = 10, spm_percent: int = 20) -> DataFrame:
    """Reorder texts stored by ``compressed`` for training a model to fill in the middle.

    A text is cut at two random units into prefix, middle and suffix.  ``psm`` puts the middle last,
    ``spm`` (``spm_percent`` of the reordered ones) the suffix first.  ``plain_percent`` of all texts stay as
    they are, and so do empty ones and those that hold a mark.

    Returns ``doc_id``, ``n`` (units), ``form``, the characters of prefix and middle (NULL
    if plain), ``output`` as zstandard frames that make up one file when joined, its ``output_sha256``, and
    ``restored_sha256`` of the text rebuilt from it.  The draw depends on the seed and ``doc_id`` alone, so
    rows that repeat come out alike.
    """
    options = {"seed": seed, "plain_percent": plain_percent, "spm_percent": spm_percent}
    return stored.mapInArrow(
        _reordered(options),
        "doc_id long, n long, form string, prefix_chars long, middle_chars long, output array<binary>, output_sha256 string, restored_sha256 string",
    )
