"""Totals of a dated log as of several dates, from one pass over it.

A log is read as changes: each row adds to some totals of its key from its day
on.  Changes are first summed between two neighbouring dates, so at most one
row per key and date crosses a shuffle, whatever the log holds.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.operators.core import keep_together


def first_on_or_after(day: Column, dates: Sequence[dt.date]) -> Column:
    """The earliest of ``dates`` that isn't before ``day``; NULL if all are."""
    ordered = sorted(set(dates))
    found = F.when(day <= F.lit(ordered[0]), F.lit(ordered[0]))
    for date in ordered[1:]:
        found = found.when(day <= F.lit(date), F.lit(date))
    return found


def while_valid(since: Column, until: Column, dates: Sequence[dt.date]) -> Column:
    """One row for each of ``dates`` from ``since`` on and before ``until``; NULL means that there is no end."""
    end = F.coalesce(until, F.lit(dt.date(9999, 12, 31)))
    return F.explode(F.filter(F.array(*[F.lit(d) for d in sorted(set(dates))]), lambda d: (d >= since) & (d < end)))


def totals_history(
    changes: DataFrame, key: str, dates: Sequence[dt.date], *, day: str = "Date", partitions: int | None = None
) -> DataFrame:
    """Running totals per ``key`` wherever they change between ``dates``, valid from ``since`` until before ``until``.

    Every column of ``changes`` but ``key`` and ``day`` is summed over the rows
    whose day is on or before the date.  A total is NULL until a row has a value
    for it.  Rows without a key or a day, or after the last date, count nowhere.
    The result has all rows of a key in one of ``partitions``.
    """
    metrics = [c for c in changes.columns if c not in (key, day)]
    start = first_on_or_after(F.col(day), dates).alias("since")
    between = changes.where(F.col(key).isNotNull()).select(key, start, *metrics).where("since IS NOT NULL")
    between = between.groupBy(key, "since").agg(*[F.sum(m).alias(m) for m in metrics])
    in_order = Window.partitionBy(key).orderBy("since")
    return keep_together(between, key, partitions).select(
        key, "since", F.lead("since").over(in_order).alias("until"), *[F.sum(m).over(in_order).alias(m) for m in metrics]
    )


def totals_as_of(
    changes: DataFrame, key: str, dates: Sequence[dt.date], *, day: str = "Date", date_column: str = "snapshotDate"
) -> DataFrame:
    """The totals of ``totals_history`` per ``key`` and date, from the date of the key's first change on."""
    history = totals_history(changes, key, dates, day=day)
    metrics = [c for c in changes.columns if c not in (key, day)]
    return history.select(while_valid(F.col("since"), F.col("until"), dates).alias(date_column), key, *metrics)
