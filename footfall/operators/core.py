"""DataFrame -> DataFrame operators shared by the feature plans.

Each takes column names and codes as arguments, so it works on any entity's
event log; the loyalty app's values are only the defaults used by the plans.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from footfall.functions.columns import cutoff_predicate
from footfall.settings import BROADCAST_ROW_LIMIT


# -- filters -----------------------------------------------------------------

def filter_cutoff(df: DataFrame, ts_col: str, end_date: dt.date) -> DataFrame:
    """Rows whose ``ts_col`` falls on or before ``end_date`` (the whole day).

    Written as a date comparison; Catalyst turns it into a range predicate on
    the raw timestamp that reaches the Parquet scan.
    """
    return df.where(cutoff_predicate(F.col(ts_col), end_date))


# -- aggregate expressions ----------------------------------------------------

def code_counts(col: str, names: Mapping[int, str]) -> list[Column]:
    """One zero-filled count per code, as aggregate expressions (a fixed-width crosstab).

    Always yields every column, whichever codes occur; rows with codes not in
    ``names`` are counted in none of them.
    """
    return [F.count_if(F.col(col) == F.lit(code)).alias(name) for code, name in names.items()]


def count_or_null(predicate: Column) -> Column:
    """Rows satisfying ``predicate``; NULL rather than 0 when none does."""
    return F.nullif(F.count_if(predicate), F.lit(0))


def bounded_distinct_count(col: str | Column, window: WindowSpec | None = None) -> Column:
    """Exact distinct count for columns with few values per group, or per frame of ``window``.

    Collects the set of values instead of planning a separate distinct
    aggregation (which would replicate the input once per distinct column).
    Only use it where the values come from a small dimension (malls,
    retailers, categories, devices), which bounds every group's set.
    """
    c = F.col(col) if isinstance(col, str) else col
    values = F.collect_set(c)
    return F.size(values.over(window) if window else values).cast("bigint")


# -- joins ---------------------------------------------------------------------

def has_at_most(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has at most ``max_rows`` rows.

    Counts at most ``max_rows + 1`` rows, so the check stays cheap on a large
    table; on an unfiltered Parquet table the count comes from file footers.
    """
    return df.limit(max_rows + 1).count() <= max_rows


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast when it has at most ``max_rows`` rows.

    The row count is taken first, so a dimension that grows past the limit
    falls back to a shuffled join (re-planned at run time by adaptive
    execution) instead of flooding executors.  Check a dimension once where it
    is built: the hint then follows it through later selections and filters.
    """
    return F.broadcast(df) if has_at_most(df, max_rows) else df


def keep_together(df: DataFrame, key: str, partitions: int | None = None) -> DataFrame:
    """``df`` with all rows of a ``key`` in one partition.

    Aggregations, windows and joins on ``key`` and more columns then need no
    further shuffle.  Unlike Spark's own choice, a given number of ``partitions``
    isn't lowered at run time, which would make tasks too large where each row
    read turns into many.
    """
    return df.repartition(partitions, key) if partitions else df.repartition(key)


def attach_blocks(
    base: DataFrame, blocks: Sequence[DataFrame], key: str, *, require_any: bool = True
) -> DataFrame:
    """Left-join keyed feature blocks onto ``base``, one after another.

    Every block must be unique on ``key`` and have its own column names.  When
    ``require_any``, rows of ``base`` that appear in no block are dropped.
    All blocks come out of an aggregation on ``key``, and left joins keep the
    base's hash partitioning, so the chain adds no shuffle beyond each block's
    own.
    """
    out = base
    markers = []
    for i, block in enumerate(blocks):
        marker = f"__in_block_{i}"
        markers.append(marker)
        out = out.join(block.withColumn(marker, F.lit(True)), on=key, how="left")
    if require_any and markers:
        out = out.where(F.coalesce(*[F.col(m) for m in markers], F.lit(False)))
    return out.drop(*markers)


def align_blocks(blocks: Sequence[DataFrame], key: str) -> DataFrame:
    """Outer alignment of keyed blocks: one row per key found in any block.

    Implemented as a union of the blocks followed by one aggregation, which
    shuffles once instead of once per pairwise full outer join.  Blocks must be
    unique on ``key`` and have disjoint column names.
    """
    columns: list[tuple[str, str]] = []
    for b in blocks:
        columns += [(c, b.schema[c].dataType.simpleString()) for c in b.columns if c != key]
    widened = []
    for b in blocks:
        own = set(b.columns)
        widened.append(
            b.select(
                key,
                *[F.col(c) if c in own else F.lit(None).cast(t).alias(c) for c, t in columns],
            )
        )
    union = widened[0]
    for w in widened[1:]:
        union = union.unionByName(w)
    return union.groupBy(key).agg(*[F.max(c).alias(c) for c, _ in columns])


# -- ranking and windows -----------------------------------------------------------

def top_k_labels(
    counts: DataFrame,
    key: str,
    label: str,
    count_col: str,
    names: Sequence[str],
) -> DataFrame:
    """The ``len(names)`` most frequent labels per key, spread into columns.

    ``counts`` has one row per (key, label) with ``count_col``.  Labels rank by
    count, highest first, ties by label ascending (code-point order for text,
    numeric order for numbers).  NULL labels are dropped.  Keys with fewer
    labels get NULL in the trailing columns.

    Each key's (count, label) pairs are gathered with partial aggregation and
    sorted in place, so there is one shuffle and no global sort.  Use it where
    labels come from a bounded dimension (categories, retailers, malls), which
    bounds every key's list.
    """
    pairs = F.collect_list(F.struct((-F.col(count_col)).alias("c"), F.col(label).alias("l")))
    ranked = F.slice(F.sort_array(pairs), 1, len(names))
    return (
        counts.where(F.col(label).isNotNull())
        .groupBy(key)
        .agg(ranked.alias("__top"))
        .select(key, *[F.get("__top", i)["l"].alias(n) for i, n in enumerate(names)])
    )


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage, for plans read more than once.

    Written to the session's reliable checkpoint folder when one is set, so a
    lost executor costs no recomputation of the upstream shuffles; otherwise
    kept in executor memory with spill to disk.
    """
    if df.sparkSession.sparkContext.getCheckpointDir():
        return df.checkpoint(eager=True)
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def exact_median_by(df: DataFrame, key: str, value: str, *, accuracy: int = 100_000) -> DataFrame:
    """Exact median of ``value`` per ``key`` (NULLs ignored; mean of the two middle values).

    No task ever holds a whole group.  A mergeable quantile sketch first
    brackets the middle ranks of each group between two values whose ranks are
    off by at most ``3 n / accuracy``; one aggregation then counts the values
    below the bracket and collects only those inside it (about ``6 n /
    accuracy`` per group), and the middle values are picked from that sorted
    band.  Equal values travel as one value and its count.  Should a bracket ever miss, the job fails rather than
    return a wrong value.  Columns: ``key``, ``median``.
    """
    v = F.col(value)
    rows = df.where(v.isNotNull()).select(key, v.cast("double").alias("__v"))
    eps = 3.0 / accuracy
    probes = [max(0.0, 0.5 - eps), min(1.0, 0.5 + eps)]
    bounds = rows.groupBy(key).agg(F.percentile_approx("__v", probes, accuracy).alias("__q")).select(
        key, F.col("__q")[0].alias("__lo"), F.col("__q")[1].alias("__hi")
    )
    x, lo, hi = F.col("__v"), F.col("__lo"), F.col("__hi")
    counted = rows.groupBy(key, "__v").agg(F.count(F.lit(1)).alias("__times"))
    times, inside = F.col("__times"), (x >= lo) & (x <= hi)
    banded = counted.join(broadcast_if_small(bounds), key, "inner").groupBy(key).agg(
        F.sum(times).alias("__n"),
        F.sum(F.when(x < lo, times).otherwise(F.lit(0))).alias("__below"),
        F.sum(F.when(inside, times).otherwise(F.lit(0))).alias("__inside"),
        F.sort_array(F.collect_list(F.when(inside, F.struct(x.alias("v"), times.alias("n"))))).alias("__band"),
    )
    n, below, band = F.col("__n"), F.col("__below"), F.col("__band")
    first = F.floor((n + 1) / 2) - below - 1
    second = F.floor(n / 2) - below

    def at(rank):
        """The value at ``rank`` of the band, walking over the counts of its sorted values."""
        start = F.struct(F.lit(0).cast("bigint").alias("seen"), F.lit(None).cast("double").alias("v"))
        return F.aggregate(band, start, lambda s, p: F.struct(
            (s["seen"] + p["n"]).alias("seen"), F.when((s["seen"] <= rank) & (rank < s["seen"] + p["n"]), p["v"]).otherwise(s["v"]).alias("v")
        ))["v"]

    a, b = at(first), at(second)
    missed = (first < 0) | (second >= F.col("__inside"))
    median = F.when(
        missed, F.raise_error(F.concat(F.lit("median bracket missed for key "), F.col(key).cast("string")))
    ).otherwise(a + (b - a) * F.lit(0.5))
    return banded.select(key, median.cast("double").alias("median"))
