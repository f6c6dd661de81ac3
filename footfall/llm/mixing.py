"""Mixing sources to target weights through a tree of budgets.

The token budget runs down a tree such as domain, language, source.  Each node
shares its budget among its children by weight.  A child that has too few tokens
gives what it can't use to its siblings, and only what the whole family can't use
goes back to the level above.  Each leaf then takes documents in a seeded order
until its budget is used, in whole epochs and a prefix of the last one.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.llm.lineage import cut
from footfall.llm.ranks import hash_lot, running_total


def _weight(level: str, weights: Mapping[str, float]) -> Column:
    """The weight of a node, 1 where none is given."""
    weight = F.lit(1.0)
    for value, given in weights.items():
        weight = F.when(F.col(level) == value, F.lit(float(given))).otherwise(weight)
    return weight


def _share_out(nodes: DataFrame, parent: Sequence[str]) -> DataFrame:
    """Add ``budget``: the part of ``parent_budget`` that each node gets, at most its ``capacity``.

    All nodes that aren't used up get the same tokens per weight.  Going through
    the nodes from the one that is used up first, that rate is the highest of
    (budget left) / (weight left).
    """
    order = Window.partitionBy(*parent).orderBy(F.try_divide("capacity", "weight").asc_nulls_last())
    used = F.coalesce(F.sum("capacity").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    waiting = F.sum("weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    rated = nodes.withColumn("__rate", F.try_divide(F.col("parent_budget") - used, waiting))
    rate = F.greatest(F.max("__rate").over(Window.partitionBy(*parent)), F.lit(0.0))
    return rated.withColumn("budget", F.coalesce(F.least("capacity", F.col("weight") * rate), F.lit(0.0))).drop("__rate")


def _joined(nodes: DataFrame, above: DataFrame, path: Sequence[str]) -> DataFrame:
    """``nodes`` with the columns of the row of ``above`` on the same path, where NULL equals NULL."""
    above = above.withColumnsRenamed({c: f"__{c}" for c in path})
    return nodes.join(above, [F.col(c).eqNullSafe(F.col(f"__{c}")) for c in path]).drop(*[f"__{c}" for c in path])


def leaf_budgets(
    leaves: DataFrame, levels: Sequence[str], weights: Mapping[str, Mapping[str, float]], total: Column, max_epochs: int
) -> DataFrame:
    """``leaves`` (the ``levels`` and ``tokens``) with ``budget``, the tokens to take from each."""
    capacity = F.sum(F.col("tokens") * F.lit(float(max_epochs))).alias("capacity")
    above: DataFrame | None = None
    for depth, level in enumerate(levels):
        path = list(levels[: depth + 1])
        nodes = leaves.groupBy(*path).agg(capacity).withColumn("weight", _weight(level, weights.get(level, {})))
        if above is None:
            nodes = nodes.withColumn("parent_budget", total.cast("double"))
        else:
            nodes = _joined(nodes, above.withColumnRenamed("budget", "parent_budget"), path[:-1])
        above = _share_out(nodes, path[:-1]).select(*path, "budget")
    return _joined(leaves, above, levels)


def attainable_share(items: DataFrame, levels: Sequence[str], weights: Mapping[str, Mapping[str, float]]) -> float:
    """The share of all tokens that is left if every node of ``levels`` gives up only what it has above its target.

    1 if ``items`` (``tokens`` and the ``levels``) already has the target weights, or has no tokens.
    """
    nodes = items.groupBy(*levels).agg(F.sum("tokens").alias("tokens"))
    target = F.lit(1.0)
    for depth, level in enumerate(levels):
        weight = _weight(level, weights.get(level, {}))
        siblings = F.collect_set(F.struct(F.col(level), weight.alias("weight"))).over(Window.partitionBy(*levels[:depth]))
        target *= weight / F.aggregate(siblings, F.lit(0.0), lambda total, node: total + node["weight"])
    nodes = nodes.withColumn("target", target * F.sum("tokens").over(Window.partitionBy()))
    return nodes.agg(F.try_divide(F.sum(F.least("tokens", "target")), F.sum("tokens"))).first()[0] or 1.0


def mix(
    items: DataFrame,
    levels: Sequence[str],
    weights: Mapping[str, Mapping[str, float]],
    *,
    budget_share: float,
    max_epochs: int = 1,
    seed: int = 0,
) -> DataFrame:
    """Say how many times each row of ``items`` enters the mixture.

    ``items`` has ``id``, ``tokens`` and the ``levels`` of the tree, outermost
    first.  ``weights`` gives the weight of values per level (1 if absent), in
    proportion to which siblings share tokens.  The mixture has ``budget_share``
    of all tokens, or all that the tree can give if every leaf is read
    ``max_epochs`` times.  Returns ``items`` with ``leaf_budget`` and ``copies``.

    A leaf passes its budget by less than one document.  NULL is a value of a
    level like any other, with weight 1.  Rows without tokens are taken along for
    free as long as their leaf's budget lasts.  ``items`` is read several times,
    so cut its lineage first.
    """
    leaves = items.groupBy(*levels).agg(F.sum("tokens").cast("bigint").alias("tokens"))
    whole = items.agg(F.sum("tokens")).first()[0] or 0
    budgets = leaf_budgets(leaves, levels, weights, F.lit(float(whole) * budget_share), max_epochs)
    leaf = F.to_json(F.struct(*levels)).alias("__leaf")
    budgets = budgets.select(
        leaf, F.round("budget").cast("bigint").alias("leaf_budget"), F.col("tokens").alias("__leaf_tokens")
    ).select(
        "*", F.coalesce(F.floor(F.try_divide("leaf_budget", "__leaf_tokens")), F.lit(0)).alias("__epochs")
    )
    drawn = items.select("*", leaf).join(budgets, "__leaf")
    drawn = drawn.withColumn("__draw", F.xxhash64(F.lit(seed), "__epochs", "id")).withColumn("__lot", hash_lot(F.col("__draw")))
    drawn = running_total(cut(drawn), ["__leaf"], "__lot", [F.col("__draw"), F.col("id")], F.col("tokens"), "__before")
    rest = F.col("leaf_budget") - F.col("__epochs") * F.col("__leaf_tokens")
    copies = (F.col("__epochs") + (F.col("__before") < rest).cast("bigint")).cast("int")
    return drawn.select(*items.columns, "leaf_budget", copies.alias("copies"))


# Documents of at least this many characters count as long-form.
LONG_FORM_CHARS = 2000
# Long-form text is wanted twice as much as short; English as much as the other languages together.
MIXTURE = {"domain": {"long": 2.0, "short": 1.0}, "lang": {"en": 3.0, "de": 1.0, "fr": 1.0, "es": 1.0}}


def document_items(docs: DataFrame) -> DataFrame:
    """``docs`` as ``id``, ``domain`` (long- or short-form), ``lang``, ``source`` and ``tokens`` (words)."""
    text = F.coalesce(F.col("text"), F.lit(""))
    domain = F.when(F.length(text) >= LONG_FORM_CHARS, F.lit("long")).otherwise(F.lit("short"))
    words = F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("bigint")
    return docs.select(F.col("doc_id").alias("id"), domain.alias("domain"), "lang", "source", words.alias("tokens"))


def mix_documents(docs: DataFrame, *, budget_share: float = 0.6, max_epochs: int = 2, seed: int = 0) -> DataFrame:
    """How often each of ``docs`` enters a mixture with the weights of ``MIXTURE``, over domain, language and source.

    Returns ``doc_id``, ``domain``, ``lang``, ``source``, ``tokens``, ``leaf_budget`` and ``copies``.
    """
    mixed = mix(
        cut(document_items(docs)), ["domain", "lang", "source"], MIXTURE,
        budget_share=budget_share, max_epochs=max_epochs, seed=seed,
    )
    return mixed.withColumnRenamed("id", "doc_id")
