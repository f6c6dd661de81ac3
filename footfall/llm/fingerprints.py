"""Document fingerprints: a homomorphic hash of the multiset of a text's paragraphs.

Every paragraph hashes to a vector of ``LANES`` entries of +1 or -1.  A
fingerprint is the sum of the vectors, each lane modulo 2^16.  It doesn't depend
on the order of paragraphs, and adding or removing a paragraph adds or subtracts
its vector.  As lanes are sums of random signs, the product of two fingerprints
estimates how many paragraphs they share.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.llm.lineage import cut
from footfall.llm.ranks import ranked

LANES = 128
# Two lanes are summed in one 64-bit number, 32 bits each.
_SUMS = LANES // 2
_LOW_BITS = (1 << 32) + 1
# Paragraphs end at a line break.  Long ones are compared in parts, cut after each sentence.
PARAGRAPH_ENDS = r"(?<=\n)|(?<=[.!?] )"


def fingerprints(bodies: DataFrame, key: list[str], text: str) -> DataFrame:
    """The fingerprint of each text: ``key``, ``lanes`` (signed sums) and ``parts`` (paragraphs).

    Equal texts have equal fingerprints; NULL counts as empty.  Rows that repeat
    ``key`` are summed into one fingerprint, that of their paragraphs together.
    """
    parts = F.explode(F.split(F.coalesce(F.col(text), F.lit("")), PARAGRAPH_ENDS))
    hashed = bodies.select(*key, parts.alias("part")).select(*key, F.xxhash64("part").alias("h"))
    sums = [F.sum(F.xxhash64("h", F.lit(i)).bitwiseAND(F.lit(_LOW_BITS))).alias(f"s{i}") for i in range(_SUMS)]
    summed = hashed.groupBy(*key).agg(F.count(F.lit(1)).alias("parts"), *sums)
    ones = [x for i in range(_SUMS) for x in (F.shiftright(f"s{i}", 32), F.col(f"s{i}").bitwiseAND(F.lit((1 << 32) - 1)))]
    lanes = F.array(*[_wrapped(2 * x - F.col("parts")) for x in ones])
    return summed.select(*key, lanes.alias("lanes"), "parts")


def _wrapped(x: Column) -> Column:
    """``x`` modulo 2^16, as a signed number."""
    return (F.pmod(x + 32768, F.lit(65536)) - 32768).cast("smallint")


def combined(a: Column, b: Column, sign: int = 1) -> Column:
    """The lanes of ``a`` with the paragraphs of ``b`` inserted, or deleted if ``sign`` is -1."""
    return F.zip_with(a, b, lambda x, y: _wrapped(x.cast("int") + sign * y.cast("int")))


def as_text(lanes: Column) -> Column:
    """A fingerprint as text: four hexadecimal digits per lane."""
    digits = F.transform(lanes, lambda x: F.lpad(F.hex(F.pmod(x.cast("int"), F.lit(65536))), 4, "0"))
    return F.lower(F.array_join(digits, ""))


def likeness(a: Column, b: Column) -> Column:
    """How much two fingerprints have in common: the cosine of their lanes, 0 to 1.

    1 for equal ones; about the share of common paragraphs otherwise, with a
    standard error of 1 / sqrt(LANES).  Texts whose lanes are all 0 are like only
    themselves.
    """
    def dot(x: Column, y: Column) -> Column:
        products = F.zip_with(x, y, lambda p, q: p.cast("double") * q.cast("double"))
        return F.aggregate(products, F.lit(0.0), lambda total, p: total + p)

    cosine = F.try_divide(dot(a, b), F.sqrt(dot(a, a)) * F.sqrt(dot(b, b)))
    return F.when(a == b, F.lit(1.0)).otherwise(F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.coalesce(cosine, F.lit(0.0)))))


def fingerprint_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint each of ``docs`` (``doc_id``, ``text``) and an edited text, to see how fingerprints tell edits apart.

    The edited text has its last third (of code points) replaced by as many from
    the start of the next document, in descending order of ``doc_id``; after the
    last comes the first.  Returns ``doc_id``, ``n_chars``, ``edited_sha256``, ``fingerprint``,
    ``edited_fingerprint``, and ``near_edited`` and ``near_next``: the likeness to
    the edited text and to the next document.  NULL texts count as empty; rows
    without a ``doc_id`` are left out; ``doc_id`` must not repeat.
    """
    docs = docs.where("doc_id IS NOT NULL").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    sized = docs.select("doc_id", F.length("text").cast("bigint").alias("n_chars"))
    order = cut(ranked(sized, [F.col("doc_id").desc()], "rank"))
    after = order.select(F.col("doc_id").alias("next_id"), F.col("rank").alias("next_rank"))
    turn = F.pmod(F.col("rank") + 1, F.lit(max(order.count(), 1)))
    follows = cut(order.withColumn("next_rank", turn).join(after, "next_rank").select("doc_id", "n_chars", "next_id"))

    third = F.floor(F.col("n_chars") / 3).cast("int")
    # Both joins read the texts shuffled by doc_id, so Spark shuffles them once.
    wanted = follows.select(F.col("next_id").alias("doc_id"), F.col("doc_id").alias("for_id"), "n_chars")
    heads = docs.join(wanted, "doc_id").select(
        F.col("for_id").alias("doc_id"), "n_chars", F.substring(F.col("text"), F.lit(1), third).alias("head")
    )
    kept = F.substring(F.col("text"), F.lit(1), F.col("n_chars").cast("int") - third)
    edited = docs.join(heads, "doc_id").select("doc_id", "text", F.concat(kept, "head").alias("edited"))
    both = F.explode(
        F.array(
            F.struct(F.lit(False).alias("is_edited"), F.col("text").alias("body"), F.lit(None).cast("string").alias("sha256")),
            F.struct(F.lit(True).alias("is_edited"), F.col("edited").alias("body"), F.sha2("edited", 256).alias("sha256")),
        )
    )
    bodies = edited.select("doc_id", both.alias("one")).select("doc_id", "one.*")
    made = fingerprints(bodies, ["doc_id", "is_edited", "sha256"], "body")
    made = cut(
        made.groupBy("doc_id").agg(
            F.max("sha256").alias("edited_sha256"),
            F.any_value(F.when(~F.col("is_edited"), F.col("lanes")), True).alias("lanes"),
            F.any_value(F.when(F.col("is_edited"), F.col("lanes")), True).alias("edited_lanes"),
        )
    )
    following = made.select(F.col("doc_id").alias("next_id"), F.col("lanes").alias("next_lanes"))
    return made.join(follows, "doc_id").join(following, "next_id").select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        as_text(F.col("lanes")).alias("fingerprint"),
        as_text(F.col("edited_lanes")).alias("edited_fingerprint"),
        likeness(F.col("lanes"), F.col("edited_lanes")).alias("near_edited"),
        likeness(F.col("lanes"), F.col("next_lanes")).alias("near_next"),
    )
