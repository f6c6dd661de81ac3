"""Mixture-controlled packing of tokens into sequences, by deficit round-robin.

Each source is a queue of documents, cut into packets.  In every round a source
earns tokens in proportion to its share of the corpus and sends a packet when it
has earned it, carrying the rest over.  A packet thus leaves when the tokens up to
its end, over all tokens of its source, reach the round's share.  This gives the
order of all packets without going through rounds, so deficits carry across
sequences and partitions alike.  The packets in that order are one stream of
tokens, cut into full sequences.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm.lineage import cut
from footfall.llm.ranks import hash_lot, running_total
from footfall.llm.words import slices, texts, words

# Lots of the common order of packets, equal in tokens.
TIME_LOTS = 4096
# Words whose ids a worker remembers before it starts anew.
KNOWN_WORDS = 2_000_000
ENCODED_AT_ONCE = 1000
# New words are merged into the known ones once for this many bytes of text.
MERGED_BYTES = 1 << 21


class WordTokenizer:
    """A tokenizer whose pieces never cross white space, run once per different word.

    ``name`` is a file of the tokenizers library in ``folder``, by default the one
    that the environment variable TOKENIZER_DIR names on the worker.  The ids of
    words are kept under the words' 64-bit hashes.
    """

    def __init__(self, name: str, folder: str | None) -> None:
        from tokenizers import Tokenizer

        # Spark already runs a task on each core; threads of its own would only cost a task memory.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(os.path.join(folder or os.environ["TOKENIZER_DIR"], name))
        self._forget()

    def _forget(self) -> None:
        self.hashes, self.places = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.ids, self.ends = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def _learn(self, hashes: np.ndarray, words: list[str]) -> None:
        """Keep the ids of new words; ``hashes`` are sorted."""
        made = []
        for i in range(0, len(words), ENCODED_AT_ONCE):
            made += [x.ids for x in self.tokenizer.encode_batch_fast(words[i : i + ENCODED_AT_ONCE], add_special_tokens=False)]
        ends = self.ends[-1] + np.cumsum(np.fromiter(map(len, made), np.int64, len(made)))
        at = np.searchsorted(self.hashes, hashes)
        self.places = np.insert(self.places, at, np.arange(len(hashes)) + len(self.ends) - 1)
        self.hashes = np.insert(self.hashes, at, hashes)
        self.ends = np.concatenate((self.ends, ends))
        self.ids = np.concatenate((self.ids, np.fromiter(chain.from_iterable(made), np.uint32)))

    def encode(self, data: np.ndarray, bounds: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, each text followed by ``end_id``, and the number of ids of each."""
        found = words(data, bounds)
        hashes, first, of = np.unique(found.hashes, return_index=True, return_inverse=True)
        if len(self.hashes) + len(hashes) > KNOWN_WORDS:
            self._forget()
        new = np.flatnonzero(~np.isin(hashes, self.hashes, assume_unique=True, kind="sort")) if len(self.hashes) else np.arange(len(hashes))
        spans = zip(found.starts[first[new]].tolist(), found.ends[first[new]].tolist())
        self._learn(hashes[new], [data[a:b].tobytes().decode() for a, b in spans])
        word = self.places[np.searchsorted(self.hashes, hashes)][of]
        lengths = self.ends[word + 1] - self.ends[word]
        after = np.concatenate(([0], np.cumsum(lengths)))
        ids = self.ids[np.repeat(self.ends[word] - after[:-1], lengths) + np.arange(after[-1])]
        closing = after[found.first[1:]]
        return np.insert(ids, closing, end_id), np.diff(closing, prepend=0) + 1


@lru_cache(maxsize=1)
def _tokenizer(name: str, folder: str | None) -> WordTokenizer:
    """The tokenizer of this worker: later tasks know the words of earlier ones."""
    return WordTokenizer(name, folder)


def _tokenized(name: str, folder: str | None, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(name, folder)
        kind = np.dtype("<u2" if tokenizer.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        for batch in batches:
            data, bounds = texts(batch.column("text"))
            for lo, hi in slices(bounds, MERGED_BYTES):
                ids, counts = tokenizer.encode(data, bounds[lo : hi + 1], end_id)
                ends = np.concatenate(([0], np.cumsum(counts))) * kind.itemsize
                stored = pa.LargeBinaryArray.from_buffers(
                    pa.large_binary(), hi - lo, [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(ids.astype(kind))]
                )
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(lo, hi - lo), batch.column("source").slice(lo, hi - lo), pa.array(counts, pa.int64()), stored.cast(pa.binary())],
                    names=["doc_id", "source", "tokens", "ids"],
                )

    return run


def _cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per piece, with its ids as little-endian 32-bit numbers."""
    for batch in (whole.slice(i, 500) for whole in batches for i in range(0, len(whole), 500)):
        pieces = batch.column("pieces")
        document = np.repeat(np.arange(len(batch)), pc.list_value_length(pieces).to_numpy())
        flat = pieces.flatten()
        start, length = flat.field("start").to_numpy(), flat.field("length").to_numpy()
        sizes, stored = batch.column("tokens").to_numpy(), batch.column("ids")
        out, at = [], 0
        for i, n in enumerate(pc.list_value_length(pieces).to_pylist()):
            raw = stored[i].as_buffer()
            ids = np.frombuffer(raw, "<u2" if len(raw) == 2 * sizes[i] else "<u4").astype("<u4")
            out += [ids[start[j] : start[j] + length[j]].tobytes() for j in range(at, at + n)]
            at += n
        fields = [flat.field(c) for c in ("start", "length", "sequence_id", "offset")]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id").take(pa.array(document)), *fields, batch.column("tokens").take(pa.array(document)), pa.array(out, pa.binary())],
            names=["doc_id", "start", "length", "sequence_id", "offset", "doc_tokens", "ids"],
        )


def pack(
    docs: DataFrame,
    *,
    tokenizer: str = "word_bpe_49k.json",
    folder: str | None = None,
    end_id: int = 2,
    sequence: int = 4096,
    packet: int = 512,
) -> DataFrame:
    """Pack all of ``docs`` (``doc_id``, ``text``, ``source``) into sequences of ``sequence`` tokens.

    Every sequence is full but the last, and has tokens of each source in
    proportion to the source's size, to within a packet.  Each document's ids end
    with ``end_id``.  Returns a row per piece of a document: ``doc_id``, ``start``
    and ``length`` in the document's ids, ``sequence_id`` and ``offset`` there,
    ``doc_tokens``, and the ``ids`` as little-endian 32-bit numbers.

    A NULL or empty text is ``end_id`` alone.  Documents without a source are a
    source of their own.  ``doc_id`` must not repeat; rows without one are left
    out.  The tokenizer must not make pieces across white space.
    """
    docs = docs.where("doc_id IS NOT NULL").select("doc_id", "text", F.to_json(F.struct("source")).alias("source"))
    made = cut(docs.mapInArrow(_tokenized(tokenizer, folder, end_id), "doc_id long, source string, tokens long, ids binary"))
    queued = cut(made.select("doc_id", "source", "tokens", F.xxhash64("doc_id").alias("turn")).withColumn("lot", hash_lot(F.col("turn"))))
    totals = queued.groupBy("source").agg(F.sum("tokens").alias("of_source"))
    queued = running_total(queued, ["source"], "lot", [F.col("turn"), F.col("doc_id")], F.col("tokens"), "ahead").join(totals, "source")

    packets = queued.select("*", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("tokens") - 1, F.lit(packet).cast("bigint"))).alias("start"))
    length = F.least(F.lit(packet), F.col("tokens") - F.col("start")).alias("length")
    packets = packets.select("doc_id", "source", "ahead", "of_source", "start", length)
    leaves = (F.col("ahead") + F.col("start") + F.col("length")) / F.col("of_source")
    packets = packets.select("doc_id", "source", "start", "length", leaves.alias("leaves"))
    packets = cut(packets.withColumn("lot", F.floor(F.col("leaves") * TIME_LOTS)))
    order = [F.col("leaves"), F.col("source"), F.col("doc_id"), F.col("start")]
    placed = running_total(packets, [], "lot", order, F.col("length"), "position")

    size, end = F.lit(sequence), F.col("position") + F.col("length")
    spans = F.sequence(F.floor(F.col("position") / size), F.floor((end - 1) / size))
    placed = placed.select("*", F.explode(spans).alias("sequence_id"))
    begin = F.greatest("position", F.col("sequence_id") * size)
    piece = F.struct(
        (F.col("start") + begin - F.col("position")).alias("start"),
        (F.least(end, (F.col("sequence_id") + 1) * size) - begin).alias("length"),
        "sequence_id",
        (begin - F.col("sequence_id") * size).alias("offset"),
    )
    pieces = placed.groupBy("doc_id").agg(F.collect_list(piece).alias("pieces"))
    return made.select("doc_id", "tokens", "ids").join(pieces, "doc_id").mapInArrow(
        _cut_out, "doc_id long, start long, length long, sequence_id long, offset long, doc_tokens long, ids binary"
    )
