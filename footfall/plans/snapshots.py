"""Point-in-time scan features: the 25 scan features of every customer as of each snapshot date.

Every row of a snapshot uses only kept scans on or before its date, so the
rows are fit for training models without leaking later behaviour.

Plan shape: nothing is read or shuffled again for another snapshot.  The scans are
reduced to a customer's visit days, to outcomes per (customer, period) and, if
accepted, to counts per (customer, retailer, scan mall, period), where a period
ends with the first snapshot on or after the scan's day.  All are then brought
together by customer, and everything else happens where they are: windows over a
customer's periods turn them into the features as of the end of each period in
which something changed.  Only these finished rows are repeated, for the snapshots
until the next change, so nothing that is shuffled grows with the number of snapshots.

The favourite shops and categories need no list of all counts for each period.
Counts only grow, so a label that is among the first three was among the first
three of those that changed when it last did itself.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from footfall.functions.columns import money
from footfall.operators.as_of import first_on_or_after, while_valid
from footfall.operators.core import bounded_distinct_count, keep_together
from footfall.plans.scan_features import (
    CATEGORY_PREFERENCE_COLUMNS,
    OUTCOME_COLUMNS,
    RETAILER_PREFERENCE_COLUMNS,
    SCAN_FEATURE_COLUMNS,
    SPEND_COLUMNS,
    complete_features,
    outcomes_of,
)
from footfall.plans.scans import is_accepted
from footfall.settings import CUSTOMER_KEY

K = CUSTOMER_KEY
PERIOD = "__period"
# The retailer attributes that are ranked, and the columns for their first three values.
RANKED = {"retailerCategory": CATEGORY_PREFERENCE_COLUMNS, "retailerName": RETAILER_PREFERENCE_COLUMNS}


def _so_far(*keys: str) -> WindowSpec:
    """From a customer's first period to the end of the row's own, per ``keys``."""
    return Window.partitionBy(K, *keys).orderBy(PERIOD)


def _ends_period(following: str) -> Column:
    """Whether a row is the last of its period, where ``following`` is the next row's."""
    return F.col(following).isNull() | (F.col(following) != F.col(PERIOD))


def _visits_so_far(days: DataFrame) -> DataFrame:
    """Visits and their median gap as of the end of each period, and in ``__next`` the next period with a visit."""
    in_order = Window.partitionBy(K).orderBy(PERIOD, "Date")
    gaps = days.withColumns(
        {"__gap": F.datediff(F.col("Date"), F.lag("Date").over(in_order)), "__next": F.lead(PERIOD).over(in_order)}
    )
    return gaps.select(
        K, PERIOD, "__next",
        F.count(F.lit(1)).over(_so_far()).alias("userVisitCount"),
        F.coalesce(F.rint(F.percentile("__gap", F.lit(0.5)).over(_so_far())), F.lit(0.0)).alias("shoppingInterval"),
    ).where(_ends_period("__next"))


def _outcomes_so_far(outcomes: DataFrame) -> DataFrame:
    """Outcomes, distinct scans, first and last scan as of the end of each period with a visit."""
    return outcomes.select(
        K, PERIOD,
        *[F.sum(c).over(_so_far()).alias(c) for c in OUTCOME_COLUMNS],
        F.sum("distinctScans").over(_so_far()).alias("scanCount"),
        F.min("firstScan").over(_so_far()).alias("firstScan"),
        F.max("lastScan").over(_so_far()).alias("lastScan"),
    )


def _spend_so_far(pairs: DataFrame) -> DataFrame:
    """Spend and breadth as of the end of each period with an accepted scan."""
    total = F.sum("amount").over(_so_far()).cast("double")
    return pairs.select(
        K, PERIOD, F.lead(PERIOD).over(_so_far()).alias("__following"),
        bounded_distinct_count("mallId", _so_far()).alias("numberMalls"),
        bounded_distinct_count("retailerCategoryId", _so_far()).alias("totalCategories"),
        bounded_distinct_count("retailerId", _so_far()).alias("totalRetailers"),
        total.alias("totalScanAmount"),
        (total / F.sum("scans").over(_so_far())).alias("averageScanAmount"),
    ).where(_ends_period("__following")).drop("__following")


def _risen(pairs: DataFrame) -> DataFrame:
    """Per period and ranked attribute, the three most frequent labels so far of those with an accepted scan in it."""
    labels = F.array(*[F.struct(F.lit(a).alias("of"), F.col(a).alias("label")) for a in RANKED])
    counts = (
        pairs.select(K, PERIOD, "scans", F.explode(labels).alias("__l")).select(K, PERIOD, "scans", "__l.*")
        .where("label IS NOT NULL").groupBy(K, "of", "label", PERIOD).agg(F.sum("scans").alias("scans"))
    )
    so_far = F.sum("scans").over(_so_far("of", "label"))
    ranked = counts.select(K, PERIOD, "of", F.struct((-so_far).alias("c"), F.col("label").alias("l")).alias("__r"))
    return ranked.groupBy(K, PERIOD).agg(
        *[F.slice(F.sort_array(F.collect_list(F.when(F.col("of") == a, F.col("__r")))), 1, 3).alias(f"__{a}") for a in RANKED]
    )


def _with_period_of(rows: DataFrame, other: DataFrame) -> DataFrame:
    """``rows`` with what ``other`` has for the same customer and period, if anything.

    Only the customer is a key of the join.  With the period as another, Spark
    would shuffle both sides anew, although a customer's rows are together.
    """
    theirs = other.withColumnsRenamed({K: "__of", PERIOD: "__in"})
    same = (F.col(K) == F.col("__of")) & F.col(PERIOD).between(F.col("__in"), F.col("__in"))
    return rows.join(theirs, same, "left").drop("__of", "__in")


def scan_feature_history(
    clean_to_last: DataFrame, retailer_dim: DataFrame, snapshot_dates: Sequence[dt.date], *, partitions: int | None = None
) -> DataFrame:
    """The scan feature columns wherever they change between snapshots, valid from date ``since`` until before ``until``.

    The result has all rows of a customer in one of ``partitions``.
    """
    snaps = sorted(set(snapshot_dates))
    in_range = clean_to_last.where(F.col(K).isNotNull() & (F.col("Date") <= F.lit(snaps[-1])))
    day = F.to_date("createdAt").alias("Date")

    delivered = in_range.groupBy(K, "id", "createdAt", "response").agg(F.count(F.lit(1)).alias("scans"))
    outcomes = keep_together(outcomes_of(delivered, first_on_or_after(day, snaps).alias(PERIOD)), K, partitions)
    # The condition holds for every scan; without a use of ``scans``, the days would need a shuffle of the log of their own.
    days = keep_together(delivered.where("scans > 0").select(K, day).distinct(), K, partitions)
    days = days.select("*", first_on_or_after(F.col("Date"), snaps).alias(PERIOD))
    pairs = (
        in_range.where(is_accepted())
        .groupBy(K, "retailerId", "mallId", first_on_or_after(F.col("Date"), snaps).alias(PERIOD))
        .agg(F.count(F.lit(1)).alias("scans"), F.sum(money(F.col("billTotal"))).alias("amount"))
    )
    attributes = retailer_dim.select("retailerId", "retailerCategoryId", *RANKED)
    pairs = keep_together(pairs, K, partitions).join(attributes, "retailerId")

    changed = _visits_so_far(days)
    for part in (_outcomes_so_far(outcomes), _spend_so_far(pairs), _risen(pairs)):
        changed = _with_period_of(changed, part)

    def favourites(attribute: str) -> Column:
        """Labels from the highest count down; where one comes again, its count is an older one."""
        candidates = F.sort_array(F.flatten(F.collect_list(f"__{attribute}").over(_so_far())))
        return F.array_distinct(F.transform(candidates, lambda r: r["l"]))

    held = changed.withColumns(
        {c: F.last(c, ignorenulls=True).over(_so_far()) for c in SPEND_COLUMNS} | {f"__{a}": favourites(a) for a in RANKED}
    ).withColumns({name: F.get(f"__{a}", F.lit(i)) for a, names in RANKED.items() for i, name in enumerate(names)})
    return complete_features(held, [PERIOD, "__next"]).withColumnsRenamed({PERIOD: "since", "__next": "until"})


def scan_feature_snapshots(
    clean_to_last: DataFrame, retailer_dim: DataFrame, snapshot_dates: Sequence[dt.date], *, partitions: int | None = None
) -> DataFrame:
    """``snapshotDate`` and the scan feature columns, per customer and snapshot on or after their first visit."""
    history = scan_feature_history(clean_to_last, retailer_dim, snapshot_dates, partitions=partitions)
    return history.select(while_valid(F.col("since"), F.col("until"), snapshot_dates).alias("snapshotDate"), *SCAN_FEATURE_COLUMNS)
