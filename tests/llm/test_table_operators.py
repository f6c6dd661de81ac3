"""Sharding, mixing, neighbour search, components and running totals against direct computations."""

from __future__ import annotations

import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from footfall.operators.components import components
from footfall.llm.mixing import attainable_share, mix
from footfall.llm.neighbours import nearest_neighbours
from footfall.llm.ranks import ranked
from footfall.llm.sharding import balanced_shards, document_links, separated_share, shard_documents


def test_ranks_have_no_gaps(spark):
    rows = spark.range(500).select((F.col("id") % 7).alias("k"), "id")
    got = [(r["k"], r["id"]) for r in ranked(rows, [F.col("k").desc(), F.col("id")], "rank").orderBy("rank").collect()]
    assert got == sorted(((i % 7, i) for i in range(500)), key=lambda x: (-x[0], x[1]))


def test_components_of_a_long_chain_and_a_star(spark):
    chain = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 140)] + [(200, 200)]
    got = {r["id"]: r["component"] for r in components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(1, 61)} | {i: 100 for i in range(101, 140)}


@pytest.mark.parametrize("copies", [1, 2, 400])
def test_shards_are_even_and_keep_groups(spark, copies):
    rows = [(i, f"text {i // copies}" if i % 10 else None) for i in range(803)] + [(5, "text again"), (5, "text again")]
    got = shard_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(got) == len(rows)
    counts = Counter(r["shard"] for r in got)
    assert set(counts) == set(range(16)) and max(counts.values()) - min(counts.values()) <= 1
    for s, n in counts.items():
        assert sorted(r["slot"] for r in got if r["shard"] == s) == list(range(n))


def test_small_groups_stay_whole_beside_one_larger_than_a_shard(spark):
    rows = [(i, "everywhere" if i < 1600 else f"text {i // 4}" if i < 4000 else f"single {i}") for i in range(4800)]
    got = shard_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    homes = {}
    for r in got:
        homes.setdefault(rows[r["doc_id"]][1], set()).add(r["shard"])
    assert len(homes.pop("everywhere")) == 6
    assert all(len(shards) == 1 for shards in homes.values())
    assert set(Counter(r["shard"] for r in got).values()) == {300}


def test_linked_documents_move_together(spark):
    items = spark.range(1600).select("id", F.lit(1).alias("weight"))
    links = spark.range(480).select("id", F.floor(F.col("id") / 4).alias("link"))
    got = {r["id"]: r["shard"] for r in balanced_shards(items, links).collect()}
    split = sum(len({got[4 * g + i] for i in range(4)}) > 1 for g in range(120))
    assert split <= 6


def test_documents_move_to_those_they_share_paragraphs_with(spark):
    """Made-up texts: families of 8 share two paragraphs, a third of all documents one notice, and some are copied."""
    notice = "All rights to this text are held by those who wrote it, and nobody else may print it. " * 2

    def text(i):
        family = [f"Paragraph {p} of family {i // 8} is long enough to tell that two documents belong together, as it has a number." for p in (1, 2)]
        return "\n".join([*family, notice if i % 3 == 0 else "", f"line {i}"])

    rows = [(i, text(i), "x") for i in range(1600)] + [(2000 + i, text(8 * i), "x") for i in range(150)] + [(3000, None, None), (3001, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, link string")
    got = {r["doc_id"]: r for r in shard_documents(docs).collect()}
    sizes = Counter(r["shard"] for r in got.values())
    assert len(got) == len(rows) and max(sizes.values()) - min(sizes.values()) <= 1
    assert all(got[d]["size"] == len((t or "").encode()) + 1 and got[d]["text_crc32"] == zlib.crc32((t or "").encode()) for d, t, _ in rows)
    assert sum(got[2000 + i]["shard"] != got[8 * i]["shard"] for i in range(150)) <= 8

    links = document_links(docs)
    placed = spark.createDataFrame([(d, r["shard"]) for d, r in got.items()], "id long, shard int")
    hashed = docs.select(F.col("doc_id").alias("id"), F.pmod(F.xxhash64("text"), F.lit(16)).alias("shard"))
    ours, plain = (separated_share(p, links).first() for p in (placed, hashed))
    assert ours["links"] == plain["links"] and ours["separated"] < 0.5 * plain["separated"]


def test_no_documents_and_no_links(spark):
    docs = spark.createDataFrame([(1, "a"), (2, "b")], "doc_id long, text string")
    assert shard_documents(docs.where("false")).count() == 0
    assert {r["slot"] for r in shard_documents(docs).collect()} == {0}


def test_budget_goes_to_siblings_first(spark):
    sizes = {("a", "x", "1"): 10, ("a", "x", "2"): 1000, ("a", "y", "1"): 1000, ("b", None, "1"): 2000}
    rows = [(i, *leaf, 1) for leaf, n in sizes.items() for i in range(n)]
    items = spark.createDataFrame(rows, "id long, domain string, lang string, source string, tokens long")
    got = mix(items, ["domain", "lang", "source"], {"domain": {"a": 1.0, "b": 1.0}}, budget_share=1600 / 4010)
    taken = {(r["domain"], r["lang"], r["source"]): r["n"] for r in got.groupBy("domain", "lang", "source").agg(F.sum("copies").alias("n")).collect()}
    assert taken == {("a", "x", "1"): 10, ("a", "x", "2"): 390, ("a", "y", "1"): 400, ("b", None, "1"): 800}


def test_only_what_exceeds_its_target_is_given_up(spark):
    def items(**sizes):
        return spark.createDataFrame([(i, *leaf, 2) for leaf, n in sizes.items() for i in range(n)], "id long, domain string, lang string, tokens long")

    weights = {"domain": {"a": 3.0}, "lang": {"x": 2.0}}
    # Targets of 120 rows: 60 and 30 in a, 30 in b.
    assert attainable_share(items(ax=60, ay=30, by=30), ["domain", "lang"], weights) == pytest.approx(1)
    assert attainable_share(items(ax=20, ay=30, by=70), ["domain", "lang"], weights) == pytest.approx(80 / 120)
    assert attainable_share(items(ax=1).where("false"), ["domain", "lang"], weights) == 1
    taken = mix(items(ax=60, ay=30, by=30), ["domain", "lang"], weights, budget_share=1.0)
    assert taken.where("copies = 1").count() == 120


def test_shortage_is_made_up_for_with_epochs(spark):
    rows = [(i, "s" if i < 10 else "t", 5) for i in range(110)]
    items = spark.createDataFrame(rows, "id long, source string, tokens long")
    got = mix(items, ["source"], {"source": {"s": 1.0, "t": 4.0}}, budget_share=1.0, max_epochs=3).collect()
    assert {r["copies"] for r in got if r["source"] == "s"} == {2, 3} or sum(r["copies"] for r in got if r["source"] == "s") == 22
    assert sum(r["tokens"] * r["copies"] for r in got) == 550


def test_neighbours_have_high_recall_and_exact_scores(spark):
    random = np.random.default_rng(2)
    vectors = random.normal(size=(40, 16))[random.integers(0, 40, 1500)] + 0.4 * random.normal(size=(1500, 16))
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(2000, None), (2050, [0.0] * 16), (2100, [float("nan")] + [1.0] * 15), (2150, [None] + [1.0] * 15), (2200, [1.0, 2.0]), (2001, rows[0][1])]
    df = spark.createDataFrame(rows + odd, "id long, vector array<double>")
    got = nearest_neighbours(df, F.col("id") % 50 == 0).collect()
    assert {r["query_id"] for r in got} == set(range(0, 1500, 50))
    norms, right = np.sqrt((vectors**2).sum(axis=1)), 0
    for q in range(0, 1500, 50):
        scores = vectors @ vectors[q] / norms / norms[q]
        scores[q] = -9
        want = set(np.argsort(-scores)[:5])
        mine = sorted((r["rank"], r["vec_id"], r["score"]) for r in got if r["query_id"] == q)
        assert [x[0] for x in mine] == [1, 2, 3, 4, 5] and [x[2] for x in mine] == sorted((x[2] for x in mine), reverse=True)
        assert all(v > 1500 or abs(s - scores[v]) < 1e-12 for _, v, s in mine)
        right += len(want & {x[1] for x in mine})
    assert right / 150 >= 0.9
    assert next(r for r in got if r["query_id"] == 0 and r["rank"] == 1)["vec_id"] == 2001
