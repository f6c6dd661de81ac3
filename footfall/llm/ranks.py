"""Running totals and ranks over whole tables, without one window over all rows.

Rows are dealt into lots.  One aggregation sums each lot, a window over the
few lot sums gives where each lot starts, and a window inside each lot does the
rest.  A group that holds most of the table is spread over its lots.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.llm.lineage import cut

# Lots of a hashed order: bounds the table of lot sums at this many rows per group.
HASH_LOT_BITS = 12


def hash_lot(hashed: Column) -> Column:
    """The lot of a 64-bit hash: its leading bits, so lots follow the order of the hashes."""
    return F.shiftright(hashed, 64 - HASH_LOT_BITS)


def running_total(
    rows: DataFrame, group: Sequence[str], lot: str, order: Sequence[Column], value: Column, out: str
) -> DataFrame:
    """Add ``out``: the sum of ``value`` over the rows of the group that come before this one.

    The order is by ``lot``, then by ``order``; rows that tie in both are put in
    any order.  ``group`` and ``lot`` columns must hold no NULL.  ``rows`` is read
    twice, so cut its lineage first; the column ``lot`` is dropped.
    """
    lots = rows.groupBy(*group, lot).agg(F.sum(value).alias("__in_lot"))
    by_lot = Window.partitionBy(*group).orderBy(lot)
    starts = lots.select(*group, lot, (F.sum("__in_lot").over(by_lot) - F.col("__in_lot")).alias("__start"))
    before = Window.partitionBy(*group, lot).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    total = F.col("__start") + F.coalesce(F.sum(value).over(before), F.lit(0))
    return rows.join(starts, [*group, lot]).withColumn(out, total).drop("__start", lot)


def ranked(rows: DataFrame, order: Sequence[Column], out: str) -> DataFrame:
    """Add ``out``: the gapless rank of each row, from 0, in ``order`` over the whole table.

    Rows are range partitioned, and each range is a lot.
    """
    dealt = cut(rows.repartitionByRange(*order).withColumn("__range", F.spark_partition_id()))
    return running_total(dealt, [], "__range", order, F.lit(1), out)
