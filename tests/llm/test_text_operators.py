"""Operators on whole texts against brute-force versions, over small rows with odd cases.  All texts are made up."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from footfall.llm import extraction, fingerprints, language, near_duplicates, packing, phrases, suffixes

SCHEMA = "doc_id long, text string, lang string, source string, shard int"
WORDS = [f"{a}{b}" for a in ("ka", "lo", "mi", "ne", "ru", "É", "ß") for b in ("ta", "s.", "x", "", "no ")]


def _texts() -> list[str | None]:
    draw = random.Random(4)
    long = " ".join(draw.choices(WORDS, k=700))
    shared = " ".join(draw.choices(WORDS, k=70))
    texts = [" ".join(draw.choices(WORDS, k=draw.randint(1, 120))) for _ in range(25)]
    texts += [long, long, long.replace("ka", "ko", 3), f"{texts[0]} {shared}\n{texts[1]}", f"\t{shared}  {texts[2]}", shared, shared[:-1]]
    return [*texts, None, "", " \n ", "ka", "KA", "ka", "*** %%% 123", "a" * 130, "b" + "a" * 130]


@pytest.fixture(scope="module")
def texts():
    return dict(enumerate(_texts()))


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "en" if i % 3 else None, f"s{i % 4}" if i % 5 else None, 1) for i, t in texts.items()]
    return spark.createDataFrame([*rows, (None, "ka lo", None, None, None)], SCHEMA).repartition(3)


def _words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def _gone(units: dict[int, list], size: int) -> dict[int, list[bool]]:
    first, out = {}, {}
    for i in sorted(units):
        gone = [False] * len(units[i])
        for j in range(len(units[i]) - size + 1):
            if first.setdefault(tuple(units[i][j : j + size]), i) < i:
                gone[j : j + size] = [True] * size
        out[i] = gone
    return out


@pytest.mark.parametrize("size", [10, 50])
def test_repeated_passages_match_brute_force(docs, texts, size):
    units = {i: _words(t) for i, t in texts.items()}
    want = {i: [x for x, g in zip(units[i], gone) if not g] for i, gone in _gone(units, size).items()}
    got = {r["doc_id"]: r for r in phrases.without_repeated_passages(docs, size=size).collect()}
    assert {i: _words(r["kept"]) for i, r in got.items()} == want
    assert all(r["n_words"] - r["n_removed"] == len(want[i]) for i, r in got.items())
    assert all(r["kept"] == (texts[i] or "") for i, r in got.items() if not r["n_removed"])


@pytest.mark.parametrize("size", [30, 50])
def test_repeated_strings_match_brute_force(docs, texts, size):
    units = {i: list((t or "").encode()) for i, t in texts.items()}
    gone = _gone(units, size)
    for r in suffixes.without_repeated_strings(docs, size=size).collect():
        mine = gone[r["doc_id"]]
        assert bytes(r["kept"]) == bytes(x for x, g in zip(units[r["doc_id"]], mine) if not g)
        assert r["n_removed"] == sum(mine)
        assert r["n_spans"] == sum(g and not before for g, before in zip(mine, [False, *mine]))


def test_a_phrase_in_many_surroundings_is_spread_over_shards(spark, monkeypatch):
    monkeypatch.setattr(suffixes, "SORTED_SYMBOLS", 1 << 13)
    draw = random.Random(9)
    phrase, ends = "a short phrase that many texts have ", ["".join(draw.choices("abcdefgh ", k=40)) for _ in range(40)]
    texts = {i: "".join(draw.choices("abcdefgh ", k=60)) + phrase + draw.choice(ends) for i in range(1500)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(3)
    blocks = docs.mapInArrow(suffixes._blocks, "ids binary, bounds binary, data binary").withColumn("block", F.monotonically_increasing_id()).cache()
    told = suffixes._sent(blocks, 50, 8).groupBy("shard").agg(F.sum(F.octet_length("owner")).alias("n")).collect()
    assert max(r["n"] for r in told) < 0.3 * sum(r["n"] for r in told)
    gone = _gone({i: list(t.encode()) for i, t in texts.items()}, 50)
    got = {r["doc_id"]: bytes(r["kept"]).decode() for r in suffixes.without_repeated_strings(docs).collect()}
    assert got == {i: "".join(x for x, g in zip(t, gone[i]) if not g) for i, t in texts.items()}
    assert sum(map(sum, gone.values())) > 10_000


def test_rows_with_one_id_keep_strings_that_they_share(spark):
    text = "".join(random.Random(7).choices("abcdefgh ", k=200))
    rows = [(1, text), (1, text), (2, text)]
    got = suffixes.without_repeated_strings(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"], r["n_removed"]) for r in got) == [(1, 0), (1, 0), (2, 200)]


@pytest.mark.parametrize("symbols", [2, 30, 257])
def test_suffixes_are_sorted_when_queues_spill(monkeypatch, symbols):
    monkeypatch.setattr(suffixes, "IN_MEMORY", 16)
    text = np.random.default_rng(1).integers(0, symbols, 600).astype(np.int16)
    assert suffixes.sorted_suffixes(text, 601).tolist() == sorted(range(600), key=lambda i: text[i:].tolist())


@pytest.mark.parametrize("size", [1, 2, 5])
def test_near_duplicates_match_brute_force(docs, texts, size):
    sets = {}
    for i, t in texts.items():
        found = _words(re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets[i] = {tuple(found[j : j + size]) for j in range(max(len(found) - size + 1, 1))} if found else set()
    component = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    component[b] = min(component[a], component[b])
    got = {r["doc_id"]: r for r in near_duplicates.near_duplicates(docs, size=size).collect()}
    assert {i: (r["n_shingles"], r["component_id"], r["kept"]) for i, r in got.items()} == {
        i: (len(sets[i]), c, i == c) for i, c in component.items()
    }


def test_parity_bits_never_overstate_how_many_shingles_differ():
    draw = np.random.default_rng(5)
    pool = draw.integers(0, 1 << 63, 5000, dtype=np.uint64)
    sets = [np.unique(draw.choice(pool, n)) for n in (1, 3, 200, 210, 4000, 9000)] + [np.zeros(0, np.uint64)]
    bits = near_duplicates.parities(sets)
    for i, a in enumerate(sets):
        for j, b in enumerate(sets):
            apart = int(np.bitwise_count((bits[i] ^ bits[j]).view(np.uint64)).sum())
            assert apart <= len(np.setxor1d(a, b))
            assert i != j or apart == 0


def test_packing_is_an_exact_round_trip(docs, texts):
    from tokenizers import Tokenizer
    import os

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    rows = packing.pack(docs, sequence=256, packet=40).collect()
    for i, t in texts.items():
        pieces = sorted((r["start"], bytes(r["ids"])) for r in rows if r["doc_id"] == i)
        want = np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 2], "<u4").tobytes()
        assert b"".join(p for _, p in pieces) == want
    for s in range(1 + max(r["sequence_id"] for r in rows)):
        spans = sorted((r["offset"], r["offset"] + r["length"]) for r in rows if r["sequence_id"] == s)
        assert spans[0][0] == 0 and all(a[1] == b[0] for a, b in zip(spans, spans[1:]))
        assert spans[-1][1] == 256 or s == max(r["sequence_id"] for r in rows)


def test_fingerprints_ignore_order_and_follow_edits(spark):
    rows = [(1, "One a.\nTwo b.\n"), (2, "Two b.\nOne a.\n"), (3, "One a.\nTwo b.\nTen c.\n"), (4, "Ten c.\n"), (5, None), (6, "")]
    made = fingerprints.fingerprints(spark.createDataFrame(rows, "id long, text string"), ["id"], "text")
    lanes = {r["id"]: r["lanes"] for r in made.collect()}
    assert lanes[1] == lanes[2] != lanes[3] and lanes[5] == lanes[6]
    a, b, c = (made.where(f"id = {i}").select(fingerprints.F.col("lanes").alias(n)) for i, n in ((3, "a"), (4, "b"), (5, "c")))
    less = a.join(b).join(c).select(fingerprints.combined(fingerprints.combined("a", "b", -1), "c")).first()[0]
    assert less == lanes[1]


def test_edited_texts_are_those_of_the_next_document(docs, texts):
    got = {r["doc_id"]: r for r in fingerprints.fingerprint_edits(docs).collect()}
    order = sorted(texts, reverse=True)
    assert set(got) == set(order)
    for i, after in zip(order, order[1:] + order[:1]):
        t, third = texts[i] or "", len(texts[i] or "") // 3
        edited = t[: len(t) - third] + (texts[after] or "")[:third]
        assert got[i]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        assert 0 <= got[i]["near_edited"] <= 1 and 0 <= got[i]["near_next"] <= 1


def test_languages_are_told_apart(spark):
    draw = random.Random(1)
    syllables = {"xa": ["ba", "do", "lim", "ser"], "xb": ["kri", "zu", "vo", "net"]}
    rows = [
        (i, " ".join("".join(draw.choices(syllables[x], k=draw.randint(1, 4))) for _ in range(30)), x) for i, x in enumerate(["xa", "xb"] * 40)
    ]
    odd = [(900, None, "xa"), (901, "", None), (902, "12 %%", None), (903, "Ж", None)]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string")
    got = {r["doc_id"]: r for r in language.identify(docs, held_out=language.F.col("doc_id") % 4 > 1).collect()}
    assert all(got[i]["lang_pred"] == lang for i, _, lang in rows)
    assert [got[i]["lang_pred"] for i in (900, 901, 902)] == ["und"] * 3 and got[903]["lang_pred"] != "und"
    nothing = language.identify(docs.withColumn("lang", language.F.lit(None).cast("string"))).collect()
    assert {r["lang_pred"] for r in nothing} == {"und"}


def _parsed(text: bytes, sample: bytes) -> int:
    """Phrases of ``text`` when each is the longest that ``sample`` holds, or one byte that it lacks."""
    count, at = 1, 0
    for end in range(1, len(text) + 1):
        if text[at:end] not in sample:
            count, at = count + 1, end if text[end - 1 : end] not in sample else end - 1
    return count


def test_phrases_are_the_longest_matches():
    draw = np.random.default_rng(4)
    sample = "".join(draw.choice(list("aabbcdeéж語 "), 400))
    parser = language.Parser([sample])
    spelled = language.spelling(language.pa.array([sample]))[0].as_py().encode()
    for n in (1, 30, 200):
        text = "".join(draw.choice(list("abcdeéжz "), n)).encode()
        got = parser.phrases(np.frombuffer(text, np.uint8).astype(np.int64)[:, None])
        assert got.tolist() == [_parsed(text, spelled)]


@pytest.mark.parametrize("odd", ["12 34", "ok", "hello there", "a"])
def test_one_short_text_takes_over_no_predictions(spark, sf001, odd):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text", "lang")
    held_out = language.F.col("doc_id") % 2 == 0
    before = {r["doc_id"]: r["lang_pred"] for r in language.identify(docs, held_out=held_out).collect()}
    more = docs.unionByName(spark.createDataFrame([(10**6 + 1, odd, "zz")], docs.schema))
    after = {r["doc_id"]: r["lang_pred"] for r in language.identify(more, held_out=held_out).collect()}
    assert {i: lang for i, lang in after.items() if i < 10**6} == before


def test_documents_stay_when_no_language_is_known(spark):
    rows = [(1, "some words", None), (2, "12 %%", None), (3, None, "en"), (4, "Ж", None), (5, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert sorted(tuple(r) for r in corpus_pipeline.keep_known_languages(spark, docs, "").collect()) == [rows[0], rows[3]]


PAGE = """<html><head><title>T</title><script>var a="<p>no</p>";</script></head><body><nav><ul><li><a href=x>Home</a></li></ul></nav>
<div class="content"><h1>The   day</h1><p>It rained &amp; rained on the town, and people stayed at home.<p>Then it
stopped &lt;at last&gt; and everybody went out again.</div><div class="comments"><div class="comment"><p>Thanks for this!</p></div></div>
<footer>&copy; nobody</footer></body></html>"""


def test_main_text_of_pages(spark):
    pages = [(i, "u", PAGE.replace("town", f"town of {w}")) for i, w in enumerate(WORDS)] + [(90, None, None), (91, "u", ""), (92, "u", "<p"), (93, "u", "<!-- x")]
    got = {r["page_id"]: r["text"] for r in extraction.extract(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert got[2] == (
        "The day\n\nIt rained & rained on the town of kax, and people stayed at home.\n\nThen it stopped <at last> and everybody went out again."
    )
    assert got[90] == got[91] == got[93] == ""


def test_options_without_end_tag_and_empty_icons_hide_nothing_else():
    search = '<form><input list="towns"><datalist id="towns"><option value="a">Aa<option>Bb</datalist><svg class="icon" /></form>'
    more = "<svg><path d='M0 0'/></svg><select><option>Cc<optgroup><option>Dd</select>"
    assert extraction.blocks(PAGE.replace("<div class=\"content\">", f"{search}{more}<div class=\"content\">")) == extraction.blocks(PAGE)


@pytest.mark.parametrize("control", ["button", "select", "template", "svg"])
def test_controls_without_end_tag_hide_nothing_else(control):
    texts = [b.text for b in extraction.blocks(PAGE.replace("<div class=\"content\">", f"<{control} class='x'><div class=\"content\">"))]
    assert texts == [b.text for b in extraction.blocks(PAGE)]
    assert extraction.blocks(f"<p>a</p><{control}>b</{control}><p>c</p>") == extraction.blocks("<p>a</p><p>c</p>")


MENU = "".join(f"<li><a href='/'>{name}</a></li>" for name in ("Home", "News", "Sport", "About us"))
# Reader comments made up for the test.
COMMENTS = ["Great read, thanks!", "I don't agree with the second part at all.", "First!"]
LAYOUTS = {
    "generated names": f"<div class='css-9k2j1x'><ul class='css-77ab'>{MENU}</ul></div><div class='css-1q2w3e'>%s</div><div class='css-zz81k'><a href='/'>Imprint</a></div>",
    "comment service": f"<nav><ul>{MENU}</ul></nav><article>%s</article><div id='disqus_thread'>"
    + "".join(f"<div class='post-message'><p>{c}</p></div>" for c in COMMENTS) + "</div>",
    "German names": f"<div id='navigation'><ul>{MENU}</ul></div><div id='inhalt'>%s</div><div id='kommentare'>"
    + "".join(f"<div class='kommentar'><p>{c}</p></div>" for c in COMMENTS) + "</div>",
    "table": "<table><tr><td><a href='/'>Home</a><br><a href='/'>News</a></td><td>%s</td></tr></table>",
    "wiki": f"<div id='content' class='mw-body'><div id='mw-content-text'>%s</div></div><div id='mw-panel'><div class='portal'><ul>{MENU}</ul></div></div>",
    "blog": "<header class='site-header'><a href='/'>My blog</a></header><div class='entry-content'>%s</div>"
    "<footer class='site-footer'><div class='site-info'>Proudly powered by software</div></footer>",
    "no containers": "%s",
}


@pytest.fixture(scope="module")
def labeller():
    return extraction.learned_labeller([" ".join(WORDS * 5)])


@pytest.mark.parametrize("layout", LAYOUTS)
def test_article_alone_is_taken_from(labeller, layout):
    draw = random.Random(8)
    articles = [[" ".join(draw.choices(WORDS, k=draw.randint(12, 120))).strip() for _ in range(draw.randint(3, 9))] for _ in range(20)]
    articles = [[" ".join(part.split()) for part in article] for article in articles]
    pages = [f"<body>{LAYOUTS[layout] % ''.join(f'<p>{part}</p>' for part in article)}</body>" for article in articles]
    got = extraction.main_texts(pages, labeller, {})
    assert sum(text == "\n\n".join(article) for text, article in zip(got, articles)) >= 19


def test_labeller_on_layouts_it_has_not_seen(labeller):
    for unnamed, right in ((0.0, 0.97), (1.0, 0.9)):
        pages, labels = extraction.laid_out_pages([" ".join(WORDS[::-1] * 4)], 100, seed=77, unnamed=unnamed)
        scores = labeller.scores([extraction.vectors(p, {}) for p in pages])
        assert np.mean((np.concatenate(scores) > 0) == (np.concatenate(labels) > 0)) > right


def test_empty_tables_give_no_rows(docs):
    none = docs.where("false")
    for found in (
        phrases.without_repeated_passages(none), suffixes.without_repeated_strings(none), near_duplicates.near_duplicates(none),
        packing.pack(none), fingerprints.fingerprint_edits(none), language.identify(none),
    ):
        assert found.count() == 0
