"""Language identification by cross-parsing.

For each language, labelled text is compiled into a suffix automaton.  Another
text is parsed against it from left to right into the longest phrases that occur
in the labelled text.  The fewer phrases a language needs, the closer the text is
to it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.llm.words import slices, texts

UNDETERMINED = "und"
# Texts are parsed in stretches of this many bytes, many stretches at a time.
STRETCH = 512
# Symbols are bytes; all that a language's sample lacks are one.
_OTHER, _PAD = 0, 1
_NEW_PHRASE = 1 << 30


def spelling(column: pa.Array) -> pa.Array:
    """Texts as lower-case letters, with one space for whatever lies between words."""
    return pc.replace_substring_regex(pc.utf8_lower(pc.fill_null(column, "")), r"[^\p{L}\p{M}]+", " ")


def suffix_automaton(symbols: list[int]) -> list[dict[int, int]]:
    """The transitions of the smallest automaton that reads every stretch of ``symbols`` from state 0."""
    moves, links, lengths, last = [{}], [-1], [0], 0
    for symbol in symbols:
        state = len(moves)
        moves.append({})
        lengths.append(lengths[last] + 1)
        links.append(0)
        at = last
        while at >= 0 and symbol not in moves[at]:
            moves[at][symbol] = state
            at = links[at]
        if at >= 0:
            reached = moves[at][symbol]
            if lengths[reached] == lengths[at] + 1:
                links[state] = reached
            else:
                copy = len(moves)
                moves.append(dict(moves[reached]))
                lengths.append(lengths[at] + 1)
                links.append(links[reached])
                links[reached] = links[state] = copy
                while at >= 0 and moves[at].get(symbol) == reached:
                    moves[at][symbol] = copy
                    at = links[at]
        last = state
    return moves


class Parser:
    """The automaton of one language as a table; a missing transition starts a new phrase."""

    def __init__(self, samples: list[str]) -> None:
        data = np.frombuffer(" ".join(spelling(pa.array(samples)).to_pylist()).encode(), np.uint8)
        known = np.unique(data)
        width = len(known) + 2
        self.symbols = np.full(256, _OTHER, np.int32)
        self.symbols[known] = np.arange(2, width)
        moves = suffix_automaton(self.symbols[data].tolist())
        start = np.full(width, _NEW_PHRASE, np.int32)
        for symbol, state in moves[0].items():
            start[symbol] |= state * width
        table = np.tile(start, (len(moves), 1))
        for state, reached in enumerate(moves):
            table[state, list(reached)] = np.fromiter(reached.values(), np.int32, len(reached)) * width
        table[:, _OTHER] = _NEW_PHRASE
        table[:, _PAD] = np.arange(len(moves)) * width
        self.table = table.reshape(-1)
        self.size = len(data)

    def phrases(self, stretches: np.ndarray) -> np.ndarray:
        """The number of phrases in each column of bytes; 256 stands for no byte."""
        symbols = np.append(self.symbols, np.int32(_PAD))[stretches]
        state, count = np.zeros(stretches.shape[1], np.int32), np.ones(stretches.shape[1], np.int64)
        for row in symbols:
            state = self.table[state + row]
            count += state >> 30
            state &= _NEW_PHRASE - 1
        return count


def _predicted(parsers):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, Parser] = parsers.value
        for batch in batches:
            column = spelling(batch.column("text"))
            lettered = pc.match_substring_regex(column, r"\p{L}").to_numpy(zero_copy_only=False)
            data, bounds = texts(column)
            for lo, hi in slices(bounds):
                sizes = np.diff(bounds[lo : hi + 1])
                pieces = -(-sizes // STRETCH)
                text = np.repeat(np.arange(hi - lo), pieces)
                first = bounds[lo + text] + STRETCH * (np.arange(len(text)) - np.repeat(np.cumsum(pieces) - pieces, pieces))
                at = first + np.arange(STRETCH)[:, None]
                stretches = np.where(at < bounds[lo + text + 1], data[np.minimum(at, max(len(data) - 1, 0))], 256) if len(text) else None
                names, best, score = list(known), np.zeros(hi - lo, int), np.zeros(hi - lo)
                if names and len(text):
                    # Pointing at a phrase costs the same in every language, or one with little text would look cheap.
                    price = math.log(max(p.size for p in known.values()) + 1)
                    costs = np.array([np.bincount(text, p.phrases(stretches), hi - lo) * price for p in known.values()])
                    best = costs.argmin(axis=0)
                    score = 1 / np.exp(np.maximum(costs.min(axis=0) - costs, -700)).sum(axis=0)
                sure = lettered[lo:hi] & bool(names)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(lo, hi - lo),
                        batch.column("held_out").slice(lo, hi - lo),
                        pa.array([names[i] if s else UNDETERMINED for i, s in zip(best, sure)], pa.string()),
                        pa.array(np.where(sure, score, 0.0)),
                    ],
                    names=["doc_id", "held_out", "lang_pred", "score"],
                )

    return run


def learn(labelled: DataFrame, *, sample_texts: int = 40, sample_chars: int = 1000) -> dict[str, Parser]:
    """A parser for each ``lang`` of ``labelled`` (``doc_id``, ``text``, ``lang``).

    A language is learned from the start of at most ``sample_texts`` texts, of
    ``sample_chars`` characters each, picked by hash from all of its texts.
    """
    picked = labelled.where("lang IS NOT NULL AND length(text) > 0").groupBy(
        "lang", F.pmod(F.xxhash64("doc_id"), F.lit(sample_texts)).alias("place")
    ).agg(F.min_by(F.substring("text", 1, sample_chars), F.xxhash64("doc_id", F.lit(1))).alias("sample"))
    samples: dict[str, list[str]] = {}
    for row in picked.orderBy("lang", "place").collect():
        samples.setdefault(row["lang"], []).append(row["sample"])
    return {lang: Parser(texts) for lang, texts in samples.items()}


def identify(docs: DataFrame, *, held_out: Column | None = None, sample_texts: int = 40, sample_chars: int = 1000) -> DataFrame:
    """Predict the language of each of ``docs`` (``doc_id``, ``text``, ``lang``).

    Languages are learned from a bounded sample (see ``learn``) of the documents
    that have a ``lang`` and aren't ``held_out``; predictions read the text alone.
    Returns ``doc_id``, ``held_out``, ``lang_pred`` and ``score``, the share of
    the best language when each is weighed by how likely its number of phrases is.

    Text that is NULL or has no letter is ``und`` with score 0, and so is every
    text if there is nothing to learn from.  Rows that repeat are each predicted.
    """
    held_out = F.coalesce(held_out if held_out is not None else F.lit(False), F.lit(False))
    docs = docs.select("doc_id", "text", "lang", held_out.alias("held_out"))
    parsers = learn(docs.where("NOT held_out"), sample_texts=sample_texts, sample_chars=sample_chars)
    sent = docs.sparkSession.sparkContext.broadcast(parsers)
    return docs.select("doc_id", "text", "held_out").mapInArrow(
        _predicted(sent), "doc_id long, held_out boolean, lang_pred string, score double"
    )
