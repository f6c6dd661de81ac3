"""Sharding by balanced label propagation.

Documents are linked if they share a paragraph or the whole text.  Equal texts
start in one hashed shard.  In each round every document wishes to go where most of
its neighbours are; shards exchange documents, and take in more as far as their quota
leaves room.  Then whole groups of equal texts move out of shards that are too full,
large ones choosing first, and documents without links fill every shard to exactly
its share, so row counts differ by one at most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from footfall.llm.lineage import cut
from footfall.llm.ranks import hash_lot, running_total

# Groups of more than this part of a shard are placed one by one: at most shards x this many.
LARGE_PART = 64
# A link with more than one part in so many of all link ends is joined by broadcast: there are fewer of them than this.
BUSY_LINKS = 4096


def _by_shard(df: DataFrame, shards: int) -> list[int]:
    """Rows in each shard; one number per shard comes to the driver."""
    counts = {r["shard"]: r["count"] for r in df.where("shard IS NOT NULL").groupBy("shard").count().collect()}
    return [counts.get(s, 0) for s in range(shards)]


def _at(values: list, index: Column) -> Column:
    return F.element_at(F.array(*map(F.lit, values)), index + 1)


def _allotted(groups: list[Row], room: list[int]) -> list[tuple]:
    """Where groups go, large ones first: rows of ``shard``, ``__link``, first and end rank, and new shard.

    A group stays if its shard has room, or else goes where it fits most tightly.
    Only one that fits nowhere is split, filling the emptiest shards.  Takes from ``room``.
    """
    out = []
    for group in sorted(groups, key=lambda g: (-g["n"], g["__link"], g["shard"])):
        done, n = 0, group["n"]
        while done < n:
            fits = [s for s, free in enumerate(room) if free >= n - done]
            to = group["shard"] if group["shard"] in fits else min(fits, key=room.__getitem__) if fits else room.index(max(room))
            taken = min(n - done, room[to])
            out.append((group["shard"], group["__link"], done, done + taken, to))
            room[to] -= taken
            done += taken
    return out


def _filling(rank: Column, room: list[int]) -> Column:
    """The shard that takes the row of this rank, if rows in a row fill up the room of each."""
    return sum((rank >= F.lit(sum(room[: s + 1]))).cast("int") for s in range(len(room)))


def _in_shares(rows: DataFrame, room: list[int]) -> DataFrame:
    """Move groups (rows with one ``__link`` and ``shard``) so that no shard has more than its ``room``; takes from it."""
    key, shards = ["shard", "__link"], len(room)
    groups = cut(rows.groupBy(*key).agg(F.count(F.lit(1)).alias("n")))
    large = F.col("n") > sum(room) // (shards * LARGE_PART)
    pieces = _allotted(groups.where(large).collect(), room)

    order = [F.col("__order"), F.col("__link")]
    small = groups.where(~large).withColumn("__order", F.xxhash64("__link"))
    small = cut(small.withColumn("__lot", hash_lot(F.col("__order"))))
    ranked = running_total(small, ["shard"], "__lot", order, F.col("n"), "__before")
    stays = F.col("__before") + F.col("n") <= _at(room, F.col("shard"))
    small = cut(ranked.withColumn("to", F.when(stays, F.col("shard"))).drop("__before"))
    stay = small.where("to IS NOT NULL")
    held = {r["to"]: r["n"] for r in stay.groupBy("to").agg(F.sum("n").alias("n")).collect()}
    room[:] = [free - held.get(s, 0) for s, free in enumerate(room)]

    leaving = small.where("to IS NULL").withColumn("__lot", hash_lot(F.col("__order")))
    leaving = running_total(leaving, [], "__lot", order, F.col("n"), "__before")
    to = _filling(F.col("__before"), room)
    whole = to == _filling(F.col("__before") + F.col("n") - 1, room)
    leaving = cut(leaving.withColumn("to", F.when(whole, to)))
    held = {r["to"]: r["n"] for r in leaving.where("to IS NOT NULL").groupBy("to").agg(F.sum("n").alias("n")).collect()}
    room[:] = [free - held.get(s, 0) for s, free in enumerate(room)]
    # What is left lies across the border of two shards, so these are fewer than the shards.
    pieces += _allotted(leaving.where("to IS NULL").collect(), room)

    link = groups.schema["__link"].dataType
    kind = StructType([StructField("shard", IntegerType()), StructField("__link", link), *(StructField(c, LongType()) for c in ("begin", "end", "to"))])
    placed = F.broadcast(rows.sparkSession.createDataFrame(pieces, kind))
    single = cut(rows.join(F.broadcast(placed.select(*key).distinct()), key, "left_semi").withColumn("__lot", hash_lot(F.xxhash64("id", F.lit(2)))))
    single = running_total(single, key, "__lot", [F.col("id")], F.lit(1), "__rank")
    single = single.join(placed, key).where("__rank >= begin AND __rank < end").drop("__rank", "begin", "end")
    moved = stay.select(*key, "to").unionByName(leaving.where("to IS NOT NULL").select(*key, "to"))
    every = rows.join(F.broadcast(placed.select(*key).distinct()), key, "left_anti").join(moved, key).unionByName(single)
    return every.withColumn("shard", F.col("to").cast("int")).drop("to")


def _per_link(links: DataFrame, values: DataFrame, busy: DataFrame) -> DataFrame:
    """Join ``values`` (one row per link) to ``links``; those of the ``busy`` links, few by definition, are broadcast."""
    often = links.join(F.broadcast(values.join(busy, "link", "left_semi")), "link")
    return often.unionByName(links.join(busy, "link", "left_anti").join(values, "link"))


def _wishes(links: DataFrame, busy: DataFrame, placed: DataFrame, room: list[float], step: int) -> DataFrame:
    """For each document the shard where most of its neighbours are, each link counting the same.

    A link speaks for the shard that holds most of its documents.  Of several,
    one with room is preferred, and another one in each round.  Weights are
    integers, so documents with the same links wish for the same shard.
    """
    votes = links.join(placed, "id").groupBy("link", "shard").agg(F.count(F.lit(1)).alias("n"))
    strength = F.struct("n", _at(room, F.col("shard")) >= 1, F.xxhash64("link", "shard", F.lit(step)))
    weight = F.floor(F.max("n") * 1_000_000 / F.sum("n")).alias("weight")
    favourite = votes.groupBy("link").agg(F.max_by("shard", strength).alias("target"), weight)
    heard = _per_link(links.select("id", "link"), favourite, busy).groupBy("id", "target").agg(F.sum("weight").alias("weight"))
    return heard.groupBy("id").agg(F.max_by("target", F.struct("weight", F.xxhash64("target", F.lit(step)))).alias("wish"))


def _admitted(wished: DataFrame, room: list[float]) -> DataFrame:
    """The part of the documents wishing from one shard to another that may go: shards squared rows at most.

    As many as want to come the other way change places.  The rest share the room that the target has left.
    """
    flows = wished.where("target IS NOT NULL").groupBy("shard", "target").agg(F.count(F.lit(1)).alias("n"))
    back = flows.select(F.col("shard").alias("target"), F.col("target").alias("shard"), F.col("n").alias("back"))
    met = cut(flows.join(back, ["shard", "target"], "left").withColumn("swapped", F.least("n", F.coalesce("back", F.lit(0)))))
    more = F.sum(F.col("n") - F.col("swapped")).over(Window.partitionBy("target"))
    let_in = F.least(F.lit(1.0), F.coalesce(F.try_divide(_at(room, F.col("target")), more), F.lit(0.0)))
    return met.select("shard", "target", ((F.col("swapped") + (F.col("n") - F.col("swapped")) * let_in) / F.col("n")).alias("part"))


def _propagate(placed: DataFrame, links: DataFrame, busy: DataFrame, quota: float, shards: int, step: int) -> DataFrame | None:
    """One round: move documents to the shards they wish for, as far as the quota of each allows.

    Documents with one ``home`` draw the same number, so they move together or not
    at all.  None if every document is where it wishes to be.
    """
    room = [max(0.0, quota - n) for n in _by_shard(placed, shards)]
    target = F.when(F.col("wish") != F.col("shard"), F.col("wish")).alias("target")
    wished = cut(placed.join(_wishes(links, busy, placed, room, step), "id", "left").select("id", "home", "shard", target))
    if wished.where("target IS NOT NULL").isEmpty():
        return None
    draw = F.pmod(F.xxhash64("home", F.lit(step)), F.lit(1 << 20)) / F.lit(float(1 << 20))
    moved = wished.join(F.broadcast(_admitted(wished, room)), ["shard", "target"], "left")
    return cut(moved.select("id", "home", F.when(draw < F.col("part"), F.col("target")).otherwise(F.col("shard")).alias("shard")))


def separated_share(placed: DataFrame, links: DataFrame) -> DataFrame:
    """How far shards cut links: one row with ``links`` and ``separated``.

    ``placed`` has ``id`` and ``shard``, ``links`` has ``id`` and ``link``.
    ``separated`` is the share of a link's pairs of documents that lie in
    different shards, averaged over the links with two documents or more; 0
    without such links.  Pairs are counted from the sizes, not built.
    """
    held = links.where("link IS NOT NULL").join(placed, "id").groupBy("link", "shard").agg(F.count(F.lit(1)).cast("double").alias("n"))
    sizes = held.groupBy("link").agg(F.sum("n").alias("n"), F.sum(F.col("n") * (F.col("n") - 1)).alias("joined")).where("n > 1")
    apart = 1 - F.col("joined") / (F.col("n") * (F.col("n") - 1))
    return sizes.agg(F.count(F.lit(1)).alias("links"), F.coalesce(F.avg(apart), F.lit(0.0)).alias("separated"))


def balanced_shards(
    items: DataFrame, links: DataFrame, *, shards: int = 16, rounds: int = 4, slack: float = 0.02
) -> DataFrame:
    """Put every row of ``items`` into one of ``shards`` shards, keeping linked documents together.

    ``items`` has a column ``id`` and any others but ``shard`` and ``slot``.
    ``links`` has ``id`` and ``link``: documents that share a ``link`` are
    neighbours, and a document may have many links.  It may also have ``home``:
    documents with one home, which must have the same links, start and move
    together.  Without it, the smallest link of a document is its home.
    Returns ``items`` with ``shard`` and ``slot``, its place in the shard from 0
    without gaps.

    Row counts of shards differ by one at most, whatever the links.  During
    propagation a shard may hold ``slack`` more than its share; what is over goes
    out at the end, home by home.  A home larger than a shard fills whole ones,
    and others are split only where no shard has room for them.  Rows that repeat an ``id`` or have none are placed like
    any other.  Links with a NULL in either column, or with one document, count
    for nothing.  ``items`` and ``links`` are read several times, so cut their lineage first.
    """
    whole = items.count()
    share = [whole // shards + (s < whole % shards) for s in range(shards)]
    if "home" not in links.columns:
        links = links.withColumn("home", F.lit(None).cast(links.schema["link"].dataType))
    links = links.where("id IS NOT NULL AND link IS NOT NULL")
    shared = cut(links.groupBy("link").agg(F.count(F.lit(1)).alias("n")).where("n > 1"))
    ends = shared.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    busy = F.broadcast(shared.where(F.col("n") > ends // BUSY_LINKS).select("link")) if ends > BUSY_LINKS else shared.select("link").limit(0)
    links = cut(_per_link(links.select("id", "link", "home"), shared.select("link"), busy))
    homes = links.groupBy("id").agg(F.coalesce(F.min("home"), F.min("link")).alias("home"))
    placed = cut(homes.withColumn("shard", F.pmod(F.xxhash64("home"), F.lit(shards)).cast("int")))
    for step in range(rounds):
        moved = _propagate(placed, links, busy, whole / shards * (1 + slack), shards, step)
        if moved is None:
            break
        placed = moved

    rows = cut(items.join(placed.withColumnRenamed("home", "__link"), "id", "left"))
    room = list(share)
    linked = _in_shares(rows.where("shard IS NOT NULL"), room).select(*items.columns, "shard")
    # Rows without links, in a row, fill up what each shard lacks.
    spare = rows.where("shard IS NULL").withColumn("__order", F.xxhash64("id", F.lit(1)))
    spare = cut(spare.withColumn("__lot", hash_lot(F.col("__order"))))
    spare = running_total(spare, [], "__lot", [F.col("__order"), F.col("id")], F.lit(1), "__rank")
    every = linked.unionByName(spare.withColumn("shard", _filling(F.col("__rank"), room)).select(*items.columns, "shard"))
    every = cut(every.withColumn("__order", F.xxhash64("id")).withColumn("__lot", hash_lot(F.col("__order"))))
    return running_total(every, ["shard"], "__lot", [F.col("__order"), F.col("id")], F.lit(1), "slot").drop("__order")


def document_links(docs: DataFrame, min_chars: int = 80) -> DataFrame:
    """``id``, ``link`` and ``home``: a link for the text of each of ``docs`` and for each of its long paragraphs.

    Paragraphs are lines of ``min_chars`` or more characters without the white
    space around them; one that a text repeats counts once.  The home is the text.
    """
    whole = F.xxhash64("text")
    lines = F.filter(F.transform(F.split("text", "\n"), lambda line: F.trim(line)), lambda line: F.length(line) >= min_chars)
    shared = F.array_distinct(F.transform(lines, lambda line: F.xxhash64(line, F.lit(1))))
    texts = docs.select(F.col("doc_id").alias("id"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.select("id", F.explode(F.array_union(F.array(whole), shared)).alias("link"), whole.alias("home"))


def shard_documents(docs: DataFrame, *, shards: int = 16) -> DataFrame:
    """Shard ``docs`` (``doc_id``, ``text``): equal texts stay together, and texts that share paragraphs do if there is room.

    Returns ``doc_id``, ``size`` (UTF-8 bytes of the text plus 1), ``text_crc32``,
    ``law`` (``rows``: shards are equal in rows), ``shard``, ``slot`` and
    ``grown_shard``, which is NULL as this law doesn't foresee adding a shard.
    A NULL text counts as empty.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    items = cut(
        docs.select(
            F.col("doc_id").alias("id"), (F.octet_length(text) + 1).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32")
        )
    )
    placed = balanced_shards(items, cut(document_links(docs)), shards=shards)
    return placed.select(
        F.col("id").alias("doc_id"),
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        F.col("shard").cast("int").alias("shard"),
        F.col("slot").cast("bigint").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )
