"""Per-customer time series: visit days, gaps, regularity, first scans and monthly snapshots.

Every per-customer window here runs over at most one row per calendar day (or
per snapshot date), never over a customer's raw scans, so a very active
account holds a calendar-bounded window however many scans it has.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.columns import round_half_even
from footfall.operators.core import bounded_distinct_count, keep_together
from footfall.plans.scan_features import OUTCOME_COLUMNS, scan_days
from footfall.plans.scans import is_accepted
from footfall.settings import CUSTOMER_KEY, DAYS_PER_MONTH

K = CUSTOMER_KEY


def visit_gaps(clean: DataFrame) -> DataFrame:
    """Each customer's visit days with the previous visit day and the gap in days."""
    days = clean.select(K, "Date").distinct()
    w = Window.partitionBy(K).orderBy("Date")
    prev = F.lag("Date").over(w)
    return days.select(K, "Date", prev.alias("previousDate"),
                       F.datediff(F.col("Date"), prev).alias("gapDays"))


def customer_daily_scans(clean: DataFrame) -> DataFrame:
    """Kept and accepted scans per customer and visit day."""
    return clean.where(F.col(K).isNotNull()).groupBy(K, "Date").agg(
        F.count(F.lit(1)).alias("scans"), F.count_if(is_accepted()).alias("acceptedScans")
    )


def activation_latency(clean: DataFrame, users: DataFrame) -> DataFrame:
    """For registered customers who scanned: days from signup date to the first kept scan's date."""
    first = clean.groupBy(K).agg(F.min("Date").alias("firstScanDate"))
    profiles = users.select(F.col("id").alias(K), F.to_date("createdAt").alias("signupDate"))
    return profiles.join(first, K, "inner").select(
        K, "signupDate", "firstScanDate", F.datediff("firstScanDate", "signupDate").alias("daysToFirstScan")
    )


def _accepted_days(clean: DataFrame) -> DataFrame:
    return clean.where(is_accepted()).groupBy(K, "Date").agg(F.count(F.lit(1)).alias("__rows"))


def mean_revisit_interval(clean: DataFrame, more_than: int = 2) -> DataFrame:
    """For repeat customers with an accepted scan: rounded mean gap between accepted visit days.

    Repeat status uses all kept scans; the gaps only accepted ones.  NULL with
    fewer than two accepted days.
    """
    accepted = F.when(F.col("acceptedScans") > 0, F.col("Date"))
    earlier = Window.partitionBy(K).orderBy("Date").rowsBetween(Window.unboundedPreceding, -1)
    gaps = customer_daily_scans(clean).select(
        K, accepted.alias("__accepted"), F.datediff(accepted, F.max(accepted).over(earlier)).alias("__gap")
    )
    per_customer = gaps.groupBy(K).agg(
        round_half_even(F.avg("__gap")).alias("revisitInterval"),
        F.count(F.lit(1)).alias("__days"),
        F.count("__accepted").alias("__accepted_days"),
    )
    return per_customer.where((F.col("__days") > more_than) & (F.col("__accepted_days") > 0)).select(K, "revisitInterval")


# Zero-gap rows generated per task-sized chunk by scan_gap_series.
GAP_ROWS_PER_CHUNK = 10_000


def scan_gap_series(clean: DataFrame) -> DataFrame:
    """For every accepted scan row: days since the customer's previous accepted row.

    Of the rows of one customer and day, one takes the gap to the customer's
    previous accepted day (0 on the first day) and the others 0, so the result
    only depends on how many rows each (customer, day) has.  Those counts are
    combined map-side, the previous day comes from a window over at most one
    row per calendar day, and the zero rows are generated in chunks of at most
    ``GAP_ROWS_PER_CHUNK`` that a shuffle spreads over tasks: no task holds or
    emits a whole hot group, however many rows one customer-day has.
    """
    days = _accepted_days(clean)
    prev = F.lag("Date").over(Window.partitionBy(K).orderBy("Date"))
    dated = days.withColumn("__gap", F.coalesce(F.datediff(F.col("Date"), prev), F.lit(0)).cast("int"))
    first_rows = dated.select(K, "Date", F.col("__gap").alias("daysSincePrevious"))

    zeros = F.col("__rows") - F.lit(1)
    chunk = F.lit(GAP_ROWS_PER_CHUNK)
    chunks = (
        dated.where(zeros > 0)
        .select(K, "Date", zeros.alias("__zeros"),
                F.explode(F.sequence(F.lit(0).cast("bigint"), F.ceil(zeros / chunk) - 1)).alias("__chunk"))
        .repartition(K, "Date", "__chunk")
    )
    in_chunk = F.least(chunk, F.col("__zeros") - F.col("__chunk") * chunk).cast("int")
    other_rows = chunks.select(
        K, "Date", F.explode(F.array_repeat(F.lit(0), in_chunk)).alias("daysSincePrevious")
    )
    return first_rows.unionByName(other_rows)


def scan_regularity(clean: DataFrame) -> DataFrame:
    """100 x months with a kept scan / rounded months between first and last scan day.

    The month span is the day span divided by the mean Gregorian month and
    rounded half-even; the score is NULL when the span rounds to 0.
    """
    days = clean.select(K, "Date").distinct()
    per_customer = days.groupBy(K).agg(
        bounded_distinct_count(F.trunc("Date", "month")).alias("monthsScanned"),
        F.min("Date").alias("__first"),
        F.max("Date").alias("__last"),
    )
    span = round_half_even(F.datediff("__last", "__first") / F.lit(DAYS_PER_MONTH))
    return per_customer.select(
        K, "monthsScanned", span.alias("monthSpan"),
        F.try_divide(F.lit(100.0) * F.col("monthsScanned"), span).alias("Regularity"),
    )


def month_ends(first: dt.date, last: dt.date) -> list[dt.date]:
    """Last days of every month from the month of ``first`` to the month of ``last``."""
    out = []
    y, m = first.year, first.month
    while (y, m) <= (last.year, last.month):
        ny, nm = (y + 1, 1) if m == 12 else (y, m + 1)
        out.append(dt.date(ny, nm, 1) - dt.timedelta(days=1))
        y, m = ny, nm
    return out


def scan_outcome_snapshots(
    clean_to_last: DataFrame, snapshot_dates: Sequence[dt.date], *, partitions: int | None = None
) -> DataFrame:
    """Scan outcome counts of every customer as of each snapshot date.

    ``clean_to_last`` holds the kept scans up to the last snapshot date.  Each
    visit day is assigned to the first snapshot on or after it; partial counts
    per (customer, snapshot) are gathered per customer (at most one entry per
    snapshot date) and turned into running totals, so the scans are read and
    shuffled once however many snapshots there are.  ``partitions`` says over how
    many tasks the customers are dealt.
    """
    snaps = sorted(set(snapshot_dates))
    bucket = F.when(F.col("Date") <= F.lit(snaps[0]), F.lit(snaps[0]))
    for s in snaps[1:]:
        bucket = bucket.when(F.col("Date") <= F.lit(s), F.lit(s))

    days = scan_days(clean_to_last).withColumn("__snap", bucket).where(F.col("__snap").isNotNull())
    parts = days.groupBy(K, "__snap").agg(
        *[F.sum(c).alias(c) for c in OUTCOME_COLUMNS],
        F.count(F.lit(1)).alias("userVisitCount"),
        F.sum("distinctScans").alias("scanCount"),
    )
    metrics = (*OUTCOME_COLUMNS, "userVisitCount", "scanCount")
    gathered = keep_together(parts, K, partitions).groupBy(K).agg(
        F.collect_list(F.struct("__snap", *metrics)).alias("__parts"),
        F.min("__snap").alias("__first"),
    )
    all_snaps = F.array(*[F.lit(s) for s in snaps])

    def adder(m):
        return lambda acc, p: acc + p[m]

    def totals_at(s):
        seen = F.filter("__parts", lambda p: p["__snap"] <= s)
        return F.struct(
            s.alias("snapshotDate"),
            *[F.aggregate(seen, F.lit(0).cast("bigint"), adder(m)).alias(m) for m in metrics],
        )

    rows = gathered.select(
        K,
        F.explode(F.transform(F.filter(all_snaps, lambda s: s >= F.col("__first")), totals_at)).alias("__row"),
    )
    return rows.select(F.col("__row.snapshotDate").alias("snapshotDate"), K,
                       *[F.col(f"__row.{m}").alias(m) for m in metrics])


def churn_snapshot_dates(first: dt.date, label_end: dt.date, horizon_days: int) -> list[dt.date]:
    """Month ends from ``first`` whose return horizon ends on or before ``label_end``."""
    return [m for m in month_ends(first, label_end) if m + dt.timedelta(days=horizon_days) <= label_end]


def customer_churn_labels(
    clean_to_end: DataFrame,
    snapshot_dates: Sequence[dt.date],
    *,
    horizon_days: int = 60,
    recent_days: int = 90,
) -> DataFrame:
    """Per customer and snapshot date on or after their first visit: recency, recent visits and a return label.

    ``daysSinceLastScan``: days from the last visit day on or before the
    snapshot; ``visitDaysLast90``: visit days in the ``recent_days`` up to and
    including the snapshot; ``returnsWithin60``: 1 when the customer has a
    visit day in the ``horizon_days`` after it, else 0.  ``clean_to_end`` must
    reach at least ``horizon_days`` past the last snapshot.

    Visit days are reduced map-side per (customer, day) and gathered per
    customer -- at most one entry per calendar day -- and each snapshot row is
    computed from that short sorted list, so there is no join of customers with
    dates and no task holds a customer's scans.
    """
    snaps = F.array(*[F.lit(s) for s in sorted(set(snapshot_dates))])
    calendars = (
        clean_to_end.where(F.col(K).isNotNull())
        .select(K, "Date")
        .distinct()
        .groupBy(K)
        .agg(F.sort_array(F.collect_list("Date")).alias("__days"))
    )
    rows = calendars.select(
        K, "__days",
        F.explode(F.filter(snaps, lambda m: m >= F.get(F.col("__days"), 0))).alias("snapshotDate"),
    )
    m, days = F.col("snapshotDate"), F.col("__days")
    last = F.array_max(F.filter(days, lambda d: d <= m))
    recent = F.filter(days, lambda d: (d > F.date_sub(m, recent_days)) & (d <= m))
    returns = F.exists(days, lambda d: (d > m) & (d <= F.date_add(m, horizon_days)))
    return rows.select(
        K, "snapshotDate",
        F.datediff(m, last).alias("daysSinceLastScan"),
        F.size(recent).cast("bigint").alias("visitDaysLast90"),
        returns.cast("int").alias("returnsWithin60"),
    )
