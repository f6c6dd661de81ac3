"""Source comparison, quality rules and middle filling against plain versions on small texts.

The texts are made up for the tests, odd ones included.
"""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest
import zstandard
from pyspark.sql import functions as F

from footfall.llm import divergence, fill_in_middle, frames, pieces, quality

SCHEMA = "doc_id long, text string, lang string, source string, n_words string"


def _texts(seed: int, n: int) -> list[str | None]:
    draw = random.Random(seed)
    words = ["the", "The", "über", "naïve", "a1b2", "x", "Zeile", "<P>", "C#", "日本語", "...", "İ", "100%", "word", "other", "ſ"]
    spaces = [" ", " ", " ", "\n", "\t", "\n\n", " ", "\x0b", ", "]
    out = ["".join(draw.choice(words) + draw.choice(spaces) for _ in range(draw.choice([0, 1, 4, 9, 12, 60]))) for _ in range(n)]
    return [*out, None, "", " \n ", "a" * 300, "🙂é🙂" * 20, "one two three four five six seven eight nine ten\n" * 3]


@pytest.fixture(scope="module")
def docs(spark):
    draw = random.Random(3)
    rows = [(i, t, draw.choice(["en", "en", "de", None]), draw.choice(["a", "b", "ü", "", None]), "x") for i, t in enumerate(_texts(1, 120))]
    rows += [rows[5], rows[5], (900, "alone in its tongue", "xx", "a", "x"), (901, None, "en", "silent", "x")]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def _divergence(rows, least_docs, top):
    """Every term of every pair of sources priced by itself."""
    pattern, lower = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+"), {i: i + 32 for i in range(65, 91)}
    groups, documents, out = defaultdict(Counter), defaultdict(Counter), set()
    for text, lang, source in rows:
        found = pattern.findall((text or "").translate(lower))
        groups[lang or "", source or ""].update(found)
        documents[lang or ""].update(set(found))
    for lang in documents:
        kept = [t for t, n in documents[lang].items() if n >= least_docs]
        sources = [s for la, s in groups if la == lang]
        counts = {s: [groups[lang, s][t] for t in kept] for s in sources}
        counts[None] = [sum(c) for c in zip(*counts.values())]
        share = {s: [1 + 10**9 * (n + 1) // (sum(c) + len(kept)) for n in c] for s, c in counts.items()}
        for s in sources:
            pairs = [(-sum((p - q) ** 2 // q for p, q in zip(share[s], share[o])), o.encode()) for o in sources if o != s]
            terms = [(-((p - q) ** 2 // q), t.encode()) for t, n, p, q in zip(kept, counts[s], share[s], share[None]) if n and p > q]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out |= {(lang, s, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(found, 1)}
    return out


@pytest.mark.parametrize("least_docs, top", [(3, 200), (1, 4), (10_000, 5)])
def test_sources_compared_term_by_term(docs, monkeypatch, least_docs, top):
    monkeypatch.setattr(divergence, "BLOCK_TERMS", 8)
    got = [tuple(r) for r in divergence.source_divergence(docs, least_docs=least_docs, top_terms=top).collect()]
    want = _divergence([(r["text"], r["lang"], r["source"]) for r in docs.collect()], least_docs, top)
    assert len(got) == len(want) and set(got) == want


def test_equal_parts_of_trees_are_stored_and_priced_once():
    import numpy as np

    counts = np.tile([[3, 1, 0, 0]], (2, 256))
    counts[1, 0] = 4
    trees, priced = divergence.plant(counts), []

    def price(x, y):
        priced.extend(zip(trees.leaves[x].tolist(), trees.leaves[y].tolist()))
        return (trees.leaves[x] - trees.leaves[y]) ** 2 + 1

    assert divergence.compare(trees, 0, 1, price) == 1024 + 1
    assert sorted(priced) == [(0, 0), (1, 1), (3, 3), (3, 4)]
    assert sum(map(len, trees.children)) < 30


def _measures(text: str) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
    again = {i + j for i in range(len(words) - 4) if windows[tuple(words[i : i + 5])] > 1 for j in range(5)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    failed = len(words) < 10 or 100 * len(again) > 20 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(again), failed


def test_a_text_of_several_pieces_is_measured_as_one():
    draw = random.Random(8)
    text = "".join(draw.choice(["Straße", "a", "#x", "three", "é", "zwölf"]) + draw.choice("  \n") for _ in range(400_000))
    assert len(text.encode()) > 1.5 * pieces.PIECE_BYTES
    found = quality.measure(text.encode())
    assert (*found, found.base_failed) == _measures(text)
    words = [word for part in divergence.terms(text.encode()) for word in part]
    assert Counter(words) == Counter(w.encode() for w in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text.replace("Straße", "straße")))


def test_measures_and_verdicts_of_whole_texts(docs):
    judged = [tuple(r) for r in quality.judge(docs).collect()]
    want = []
    for r in docs.collect():
        text = r["text"] or ""
        found = _measures(text)
        kept = not found[-1] and not any(rule.rejects(text.encode(), quality.Measures(*found[:5])) for rule in quality.RULES)
        want.append((r["doc_id"], *found, kept))
    assert sorted(judged) == sorted(want)
    assert {j[-1] for j in judged} == {True, False}


def test_rules_that_reject_more_for_their_cost_come_first(spark):
    import time

    def slow(text, m):
        time.sleep(0.002)
        return True

    rules = [quality.Rule("slow", slow), quality.Rule("never", lambda t, m: False), quality.Rule("quick", lambda t, m: t.startswith(b"bad"))]
    texts = spark.createDataFrame([(f"{'bad' if i % 2 else 'good'} " + " ".join(map(str, range(i, i + 20))),) for i in range(60)], "text string")
    assert [r.name for r in quality.by_rejection_per_cost(texts, rules)] == ["quick", "slow", "never"]
    assert [r.name for r in quality.by_rejection_per_cost(texts.limit(0), rules)] == ["slow", "never", "quick"]


def _filled(doc_id: int, text: str) -> tuple:
    """The same draw and cuts on a list of all tokens."""
    tokens = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    h = hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(h[i : i + 8], 16) for i in range(0, 32, 8))
    n = len(tokens)
    a, b = sorted((h1 % (n + 1), h2 % (n + 1)))
    prefix, middle, suffix = "".join(tokens[:a]), "".join(tokens[a:b]), "".join(tokens[b:])
    if not text or re.search("<[PSM]>", text) or h3 % 100 >= 90:
        return doc_id, n, "plain", None, None, text
    if h4 % 100 < 20:
        return doc_id, n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return doc_id, n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("frame_bytes", [1, 7, 1 << 16])
def test_filled_texts_equal_a_plain_version_and_restore(docs, frame_bytes):
    stored = fill_in_middle.compressed(docs, frame_bytes=frame_bytes)
    got, texts = fill_in_middle.fill_in_middle(stored).collect(), {r["doc_id"]: r["text"] or "" for r in docs.collect()}
    assert len(got) == docs.count()
    for r in got:
        want = _filled(r["doc_id"], texts[r["doc_id"]])
        output = b"".join(zstandard.ZstdDecompressor().decompress(bytes(f)) for f in r["output"]).decode()
        assert (*r[:5], output) == want
        assert r["output_sha256"] == hashlib.sha256(output.encode()).hexdigest()
        assert r["restored_sha256"] == hashlib.sha256(texts[r["doc_id"]].encode()).hexdigest()
    assert {r["form"] for r in got} == {"plain", "psm", "spm"}


def test_only_frames_with_a_cut_are_decompressed():
    text = " ".join(f"word{i}" for i in range(100_000)).encode()
    packer = frames.Packer()
    stored = fill_in_middle.Text([f._asdict() for f in frames.framed(text, packer, 1 << 12)])
    read, decompress = set(), stored.reader.read
    stored.reader.read = lambda frame: (read.add(frame), decompress(frame))[1]
    (begin, _), (end, _) = stored.before(100_000), stored.before(250_000)
    stored.reader.copy(begin, end, packer)
    kept = packer.take()
    assert read == {begin.frame, end.frame} and len(kept) == end.frame - begin.frame + 1 > 5


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert divergence.source_divergence(none).isEmpty()
    assert quality.judge(none).isEmpty()
    assert fill_in_middle.fill_in_middle(fill_in_middle.compressed(none)).isEmpty()
    assert quality.judge(none.withColumn("kept", F.lit(1)).withColumn("rule", F.lit(1))).isEmpty()
