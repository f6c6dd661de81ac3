"""Quality rules, applied to each document until one rejects it.

Rules differ in what they cost and in how much they reject.  Both are measured on a
few documents of every partition; then the rules that reject most for their
cost come first, so most bad documents never reach the dear ones.  The order
changes the work, never the verdict.
"""

from __future__ import annotations

import time
import zlib
from collections.abc import Callable, Iterator, Sequence
from operator import eq
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm.pieces import pieces

WINDOW = 5
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20

_SPACES = b" \t\n\v\f\r"
_SYMBOLS = b"#*$%&|<>"
_INNER = bytes(range(0x80, 0xC0))
_LETTERS = bytes(b for b in range(256) if chr(b).isascii() and chr(b).isalpha() or b >= 0x80)
_factors = np.random.default_rng(5_011).integers(1, 1 << 62, WINDOW, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


class Measures(NamedTuple):
    """What every document is measured for."""

    n_words: int
    word_chars: int
    n_symbols: int
    n_dup_lines: int
    n_repeat_words: int

    @property
    def base_failed(self) -> bool:
        return self.n_words < MIN_WORDS or 100 * self.n_repeat_words > MAX_REPEATED_PERCENT * self.n_words


class Rule(NamedTuple):
    """A reason to reject a document, from its text and measures."""

    name: str
    rejects: Callable[[bytes, Measures], bool]


def _without(text: bytes, those: bytes) -> int:
    """How many bytes of ``text`` aren't among ``those``."""
    return len(text.translate(None, those))


def _lines(text: bytes) -> list[bytes]:
    """The lines with a word."""
    return [line for line in text.split(b"\n") if line and not line.isspace()]


def repeated_words(text: bytes) -> tuple[int, int]:
    """The number of words, and of those in a window of five words that the text has more than once."""
    hashes = [np.fromiter(map(hash, words := piece.split()), np.int64, len(words)) for piece in pieces(text)]
    words = np.concatenate(hashes).view(np.uint64) if hashes else np.zeros(0, np.uint64)
    n = len(words) - WINDOW + 1
    if n < 2:
        return len(words), 0
    windows = words[:n] * _factors[0]
    for i in range(1, WINDOW):
        windows += words[i : i + n] * _factors[i]
    order = np.argsort(windows)
    same = windows[order[1:]] == windows[order[:-1]]
    if not same.any():
        return len(words), 0
    edges = np.zeros(len(words) + 1, np.int64)
    again = np.zeros(n, bool)
    again[order[1:][same]] = again[order[:-1][same]] = True
    edges[:n] += again
    edges[WINDOW:] -= again
    return len(words), int((np.cumsum(edges) > 0).sum())


def measure(text: bytes) -> Measures:
    n_words, repeated = repeated_words(text)
    lines = _lines(text)
    return Measures(n_words, _without(text, _SPACES + _INNER), len(text) - _without(text, _SYMBOLS), len(lines) - len(set(lines)), repeated)


def _odd_word_length(text: bytes, m: Measures) -> bool:
    return not 2 * m.n_words <= m.word_chars <= 15 * m.n_words


def _many_symbols(text: bytes, m: Measures) -> bool:
    return 10 * m.n_symbols > m.n_words


def _few_letters(text: bytes, m: Measures) -> bool:
    marks = _without(text, _LETTERS + _SPACES)
    return 2 * marks > _without(text, _SPACES)


def _same_lines(text: bytes, m: Measures) -> bool:
    return m.n_dup_lines > 0 and 2 * m.n_dup_lines > len(_lines(text))


def _stutter(text: bytes, m: Measures) -> bool:
    again, last = 0, None
    for piece in pieces(text):
        words = piece.split()
        again += sum(map(eq, words, [last, *words[:-1]]))
        last = words[-1] if words else last
    return 10 * again > 3 * m.n_words


def _broken_off_lines(text: bytes, m: Measures) -> bool:
    lines = _lines(text)
    return 10 * sum(line.rstrip().endswith((b"...", "…".encode())) for line in lines) > 3 * len(lines)


def _list_of_points(text: bytes, m: Measures) -> bool:
    lines = _lines(text)
    return 10 * sum(line.lstrip().startswith((b"- ", b"* ", "•".encode())) for line in lines) > 9 * len(lines)


def _says_little(text: bytes, m: Measures) -> bool:
    return 10 * len(zlib.compress(text, 1)) < len(text)


# Cheap and dear ones, in no particular order.
RULES = (
    Rule("text that packs to a tenth of its size", _says_little),
    Rule("words of odd length", _odd_word_length),
    Rule("more than a symbol in ten words", _many_symbols),
    Rule("more marks and digits than letters", _few_letters),
    Rule("most lines repeated", _same_lines),
    Rule("three words in ten said twice in a row", _stutter),
    Rule("three lines in ten broken off", _broken_off_lines),
    Rule("nothing but a list", _list_of_points),
)


def _tried(rules: Sequence[Rule], per_partition: int):
    """Time every rule on the first documents of a partition; the rest isn't read."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seconds, rejected, left = np.zeros(len(rules)), np.zeros(len(rules), np.int64), per_partition
        for batch in batches:
            for text in batch.column("text").slice(0, left).to_pylist():
                m = measure(text)
                for i, rule in enumerate(rules if not m.base_failed else ()):
                    start = time.perf_counter()
                    rejected[i] += rule.rejects(text, m)
                    seconds[i] += time.perf_counter() - start
            left -= min(left, len(batch))
            if not left:
                break
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(rules))), pa.array(seconds), pa.array(rejected)], names=["rule", "seconds", "rejected"])

    return run


def by_rejection_per_cost(docs: DataFrame, rules: Sequence[Rule] = RULES, *, per_partition: int = 64) -> list[Rule]:
    """``rules`` with those first that reject most documents of a sample in a second of work.

    The sample is the first ``per_partition`` documents of each partition of ``docs`` (``text``).
    """
    texts = docs.select(F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    tried = texts.mapInArrow(_tried(rules, per_partition), "rule long, seconds double, rejected long")
    found = {r["rule"]: r for r in tried.groupBy("rule").agg(F.sum("seconds").alias("s"), F.sum("rejected").alias("n")).collect()}

    def gain(i: int) -> tuple[float, float]:
        seconds, rejected = (found[i]["s"], found[i]["n"]) if i in found else (0.0, 0)
        return -rejected / max(seconds, 1e-9), seconds

    return [rules[i] for i in sorted(range(len(rules)), key=gain)]


def _judged(rules: Sequence[Rule]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column("text"):
                text = text.as_py()
                m = measure(text)
                rows.append((*m, m.base_failed, not m.base_failed and not any(rule.rejects(text, m) for rule in rules)))
            columns = [pa.array(c) for c in zip(*rows)] if rows else [pa.array([], pa.int64())] * 5 + [pa.array([], pa.bool_())] * 2
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], names=["doc_id", *Measures._fields, "base_failed", "kept"])

    return run


def judge(docs: DataFrame, *, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Measure each of ``docs`` (``doc_id``, ``text``) and say whether it is ``kept``.

    Words are runs of anything but ASCII white space.  ``n_dup_lines`` counts lines with a
    word that equal an earlier line, ``n_repeat_words`` the words in stretches of five words that
    the text has more than once.  ``base_failed`` is true for fewer than ten words
    or more than 20 % repeated ones; the other documents are kept unless one of
    ``rules`` rejects them.

    NULL counts as empty, and an empty text fails.  Rows that repeat are each judged.
    """
    ordered = by_rejection_per_cost(docs, rules)
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    counts = ", ".join(f"{name} long" for name in Measures._fields)
    return texts.mapInArrow(_judged(ordered), f"doc_id long, {counts}, base_failed boolean, kept boolean")
