"""The receipt-scan feature block: outcomes, cadence, spend, breadth, risk and preferences.

Plan shape.  Everything is derived from two aggregates of the kept scans:

* ``scan_days``: one row per customer and visit day with outcome counts,
  distinct scans, first and last scan.  Kept scans are first reduced per
  (customer, day, scan id) and then per (customer, day), both combined
  map-side, so neither a hot account, a hot day of one account nor a scan
  delivered many times puts a whole group in one task.  A copy of a scan
  shares its id, customer and day, so per-day distinct counts add up to the
  customer's distinct scans.  The per-customer window for visit gaps and the
  per-customer totals then run over at most one row per calendar day and
  share one small shuffle.
* ``accepted_pairs``: accepted scans per customer, retailer and mall, reduced
  map-side.  Spend, breadth and both preference rankings read this one small
  table; retailer names and categories are attached afterwards from the
  broadcast dimension, so the wide text never crosses a shuffle.

The whole block takes both from ``delivered_scans``, so it reads the log once and
shuffles one narrow row per scan.  The block assembly left-joins these customer-keyed results, all hash
partitioned on the customer, so it adds no further shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.columns import money, rounded_ratio, threshold_flag
from footfall.operators.core import (
    bounded_distinct_count,
    code_counts,
    top_k_labels,
)
from footfall.plans.scans import is_accepted
from footfall.settings import (
    CUSTOMER_KEY,
    RESPONSE_COLUMNS,
    RISKY_MAX_VISIT_DAYS,
    RISKY_REJECT_SHARE,
)

K = CUSTOMER_KEY
OUTCOME_COLUMNS = tuple(RESPONSE_COLUMNS[c] for c in sorted(RESPONSE_COLUMNS))
CATEGORY_PREFERENCE_COLUMNS = ("preferredCategory1", "preferredCategory2", "preferredCategory3")
RETAILER_PREFERENCE_COLUMNS = ("preferredretailer1", "preferredretailer2", "preferredretailer3")
SPEND_COLUMNS = ("numberMalls", "totalCategories", "totalRetailers", "totalScanAmount", "averageScanAmount")
SCAN_FEATURE_COLUMNS = (
    K, *OUTCOME_COLUMNS, "userVisitCount", "scanCount", "shoppingInterval", "firstScan", "lastScan",
    "numberMalls", "totalCategories", "totalRetailers", "totalScanAmount", "averageScanAmount",
    "isRisky", "refuteSuccessRate", "refuteRejectPercent",
    *CATEGORY_PREFERENCE_COLUMNS, *RETAILER_PREFERENCE_COLUMNS,
)


# -- shared aggregates ------------------------------------------------------------

def scan_days(clean: DataFrame) -> DataFrame:
    """One row per customer and visit day of kept scans, with that day's counts.

    Two aggregations, each combined map-side before its shuffle: first per
    (customer, day, scan id), which collapses delivery copies and spreads even
    a single very hot customer-day over partitions by id; then per (customer,
    day), where every row is one distinct scan, so ``distinctScans`` is a
    plain count and no task ever holds a whole hot group.
    """
    per_scan = (
        clean.where(F.col(K).isNotNull())
        .groupBy(K, "Date", "id")
        .agg(
            *code_counts("response", RESPONSE_COLUMNS),
            F.count(F.lit(1)).alias("scans"),
            F.count_if(is_accepted()).alias("acceptedScans"),
            F.min("createdAt").alias("firstScan"),
            F.max("createdAt").alias("lastScan"),
        )
    )
    return per_scan.groupBy(K, "Date").agg(
        *[F.sum(c).alias(c) for c in OUTCOME_COLUMNS],
        F.sum("scans").alias("scans"),
        F.count("id").alias("distinctScans"),
        F.sum("acceptedScans").alias("acceptedScans"),
        F.min("firstScan").alias("firstScan"),
        F.max("lastScan").alias("lastScan"),
    )


def visit_summary(days: DataFrame, keys: Sequence[str] = (K,)) -> DataFrame:
    """Per customer (or per ``keys``): outcome totals, visit days, median visit gap, first and last scan.

    The gap window and the totals share one shuffle on the keys; the window
    holds at most one row per calendar day of a customer.
    """
    w = Window.partitionBy(*keys).orderBy("Date")
    gaps = days.withColumn("__gap", F.datediff(F.col("Date"), F.lag("Date").over(w)))
    return gaps.groupBy(*keys).agg(
        *[F.sum(c).alias(c) for c in OUTCOME_COLUMNS],
        F.count(F.lit(1)).alias("userVisitCount"),
        F.sum("distinctScans").alias("scanCount"),
        F.coalesce(F.rint(F.median("__gap")), F.lit(0.0)).alias("shoppingInterval"),
        F.min("firstScan").alias("firstScan"),
        F.max("lastScan").alias("lastScan"),
    )


def accepted_pairs(clean: DataFrame) -> DataFrame:
    """Accepted scans and their exact amount per customer, retailer key and scan mall."""
    return (
        clean.where(F.col(K).isNotNull() & is_accepted())
        .groupBy(K, "retailerId", "mallId")
        .agg(F.count(F.lit(1)).alias("scans"), F.sum(money(F.col("billTotal"))).alias("amount"))
    )


def _retailer_attributes(retailer_dim: DataFrame) -> DataFrame:
    return retailer_dim.select("retailerId", "retailerName", "retailerCategoryId", "retailerCategory")


# -- stages -------------------------------------------------------------------------

def scan_outcomes(clean: DataFrame) -> DataFrame:
    """Kept scans per customer by review outcome, with visit days and distinct scans."""
    return visit_summary(scan_days(clean)).select(K, *OUTCOME_COLUMNS, "userVisitCount", "scanCount")


def shopping_interval(clean: DataFrame) -> DataFrame:
    """Median days between consecutive visit days, rounded half-even; 0.0 with one visit day."""
    return visit_summary(scan_days(clean)).select(K, "shoppingInterval")


def _zero_filled_spend(rows: DataFrame) -> DataFrame:
    return rows.withColumns(
        {
            "numberMalls": F.coalesce("numberMalls", F.lit(0).cast("bigint")),
            "totalCategories": F.coalesce("totalCategories", F.lit(0).cast("bigint")),
            "totalRetailers": F.coalesce("totalRetailers", F.lit(0).cast("bigint")),
            "totalScanAmount": F.coalesce("totalScanAmount", F.lit(0.0)),
            "averageScanAmount": F.coalesce("averageScanAmount", F.lit(0.0)),
        }
    )


def scan_spend(clean: DataFrame, retailer_dim: DataFrame) -> DataFrame:
    """Accepted spend and breadth per customer with any kept scan; 0 without accepted scans.

    Breadth counts distinct scan malls, raw category texts (sentinels add none)
    and retailer keys (sentinels included).  Amounts are summed as exact
    decimals, so the totals do not depend on partitioning.
    """
    accepted = is_accepted()
    pairs = clean.where(F.col(K).isNotNull()).groupBy(K, "retailerId", "mallId").agg(
        F.count_if(accepted).alias("scans"), F.sum(F.when(accepted, money(F.col("billTotal")))).alias("amount")
    )
    attrs = _retailer_attributes(retailer_dim).select("retailerId", "retailerCategoryId")
    joined = pairs.join(attrs, "retailerId", "left")
    total = F.coalesce(F.sum("amount").cast("double"), F.lit(0.0))

    def breadth(key: str):
        return bounded_distinct_count(F.when(F.col("scans") > 0, F.col(key)))

    return joined.groupBy(K).agg(
        breadth("mallId").alias("numberMalls"),
        breadth("retailerCategoryId").alias("totalCategories"),
        breadth("retailerId").alias("totalRetailers"),
        total.alias("totalScanAmount"),
        F.coalesce(F.try_divide(total, F.sum("scans")), F.lit(0.0)).alias("averageScanAmount"),
    )


def scan_risk(outcomes: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Rounded refute ratios over distinct scans, and the risk flag built on the rounded value.

    ``keep`` names columns of ``outcomes`` to take along.
    """
    reject = rounded_ratio(F.col("refuteReject"), F.col("scanCount"))
    return outcomes.select(
        K,
        *keep,
        rounded_ratio(F.col("refuteSuccess"), F.col("scanCount")).alias("refuteSuccessRate"),
        reject.alias("refuteRejectPercent"),
        threshold_flag(
            (reject >= F.lit(RISKY_REJECT_SHARE)) & (F.col("userVisitCount") <= RISKY_MAX_VISIT_DAYS)
        ).alias("isRisky"),
    )


def _preferences(pairs: DataFrame, retailer_dim: DataFrame, label: str, names) -> DataFrame:
    attrs = _retailer_attributes(retailer_dim).select("retailerId", label)
    counts = (
        pairs.join(attrs, "retailerId", "inner")
        .groupBy(K, label)
        .agg(F.sum("scans").alias("__n"))
    )
    return top_k_labels(counts, K, label, "__n", names)


def preferred_categories(clean: DataFrame, retailer_dim: DataFrame) -> DataFrame:
    """Each customer's three most frequent primary categories among accepted scans."""
    return _preferences(accepted_pairs(clean), retailer_dim, "retailerCategory", CATEGORY_PREFERENCE_COLUMNS)


def preferred_retailers(clean: DataFrame, retailer_dim: DataFrame) -> DataFrame:
    """Each customer's three most frequent retailer names among accepted scans (chains merge)."""
    return _preferences(accepted_pairs(clean), retailer_dim, "retailerName", RETAILER_PREFERENCE_COLUMNS)


def delivered_scans(clean: DataFrame) -> DataFrame:
    """Each kept scan with a customer once, and in ``scans`` how often it was delivered.

    Only columns that tell one scan from another are grouped by, and none of
    them can be pruned from the shuffle.  So everything computed from this
    table shares one read of the log and one shuffle of it.
    """
    return (
        clean.where(F.col(K).isNotNull())
        .groupBy(K, "id", "createdAt", "response", "retailerId", "mallId", "billTotal")
        .agg(F.count(F.lit(1)).alias("scans"))
    )


def outcomes_of(delivered: DataFrame, period: Column) -> DataFrame:
    """Outcomes, distinct scans, first and last scan per customer and ``period``, from scans with their copies counted."""
    scans, none = F.col("scans"), F.lit(0).cast("bigint")
    return delivered.groupBy(K, period).agg(
        *[F.sum(F.when(F.col("response") == code, scans).otherwise(none)).alias(c) for code, c in RESPONSE_COLUMNS.items()],
        F.count("id").alias("distinctScans"),
        F.min("createdAt").alias("firstScan"),
        F.max("createdAt").alias("lastScan"),
    )


def _pairs_of(delivered: DataFrame) -> DataFrame:
    """The ``accepted_pairs`` aggregate from scans with their copies counted.

    Scans that weren't accepted are left out after the aggregation: a filter
    before it would move below the shuffle, which could then not be shared.
    """
    scans, accepted = F.col("scans"), is_accepted()
    return (
        delivered.groupBy(K, "retailerId", "mallId")
        .agg(
            F.sum(F.when(accepted, scans)).alias("scans"),
            F.sum(F.when(accepted, money(F.col("billTotal")) * scans)).alias("amount"),
        )
        .where("scans > 0")
    )


def scan_features(clean: DataFrame, retailer_dim: DataFrame) -> DataFrame:
    """The 25 scan features per customer with a kept scan, profile or not.

    Counts, amounts and ratios are never NULL; preferences are NULL for a
    customer without accepted scans.  The column set is fixed.  Scans that are
    equal in ``id`` must be copies of each other.
    """
    delivered = delivered_scans(clean)
    days = outcomes_of(delivered, F.to_date("createdAt").alias("Date"))
    return features_from_aggregates(days, _pairs_of(delivered), retailer_dim)


# Row kinds of the accepted block: one per pair, one per category label, one per retailer label.
_PAIR, _CATEGORY, _RETAILER = 0, 1, 2


def accepted_block(pairs: DataFrame, retailer_dim: DataFrame, keys: Sequence[str] = (K,)) -> DataFrame:
    """Spend, breadth and both preference rankings per customer, from ``pairs`` in one pass.

    Each pair is tagged three times -- as itself, under its category name and
    under its retailer name -- and one aggregation sums the tags, so label
    counts and pair rows come out together; one more aggregation on the
    customer builds every column.  The pairs are read by this single consumer,
    so the scans behind them are read once, not once per feature.
    """
    attrs = _retailer_attributes(retailer_dim)
    kind, label = F.col("__kind"), F.col("__label")
    tags = F.array(
        F.struct(F.lit(_PAIR).alias("k"), F.lit(None).cast("string").alias("l")),
        F.struct(F.lit(_CATEGORY).alias("k"), F.col("retailerCategory").alias("l")),
        F.struct(F.lit(_RETAILER).alias("k"), F.col("retailerName").alias("l")),
    )
    tagged = (
        pairs.join(attrs, "retailerId", "inner")
        .withColumn("__tag", F.explode(tags))
        .select(
            *keys, F.col("__tag.k").alias("__kind"), F.col("__tag.l").alias("__label"),
            *[F.when(F.col("__tag.k") == F.lit(_PAIR), F.col(c)).alias(c)
              for c in ("retailerId", "mallId", "retailerCategoryId")],
            "scans", "amount",
        )
    )
    summed = tagged.groupBy(*keys, "__kind", "__label", "retailerId", "mallId", "retailerCategoryId").agg(
        F.sum("scans").alias("scans"), F.sum("amount").alias("amount")
    )
    is_pair = kind == F.lit(_PAIR)

    def top(k: int):
        ranked = F.collect_list(
            F.when((kind == F.lit(k)) & label.isNotNull(), F.struct((-F.col("scans")).alias("c"), label.alias("l")))
        )
        return F.slice(F.sort_array(ranked), 1, 3)

    total = F.sum(F.when(is_pair, F.col("amount")))
    block = summed.groupBy(*keys).agg(
        F.size(F.collect_set(F.when(is_pair, F.col("mallId")))).cast("bigint").alias("numberMalls"),
        F.size(F.collect_set(F.when(is_pair, F.col("retailerCategoryId")))).cast("bigint").alias("totalCategories"),
        F.size(F.collect_set(F.when(is_pair, F.col("retailerId")))).cast("bigint").alias("totalRetailers"),
        total.cast("double").alias("totalScanAmount"),
        (total.cast("double") / F.sum(F.when(is_pair, F.col("scans")))).alias("averageScanAmount"),
        top(_CATEGORY).alias("__cats"),
        top(_RETAILER).alias("__rets"),
    )
    return block.select(
        *keys, *SPEND_COLUMNS,
        *[F.get("__cats", i)["l"].alias(n) for i, n in enumerate(CATEGORY_PREFERENCE_COLUMNS)],
        *[F.get("__rets", i)["l"].alias(n) for i, n in enumerate(RETAILER_PREFERENCE_COLUMNS)],
    )


def features_from_aggregates(
    days: DataFrame, pairs: DataFrame, retailer_dim: DataFrame, keys: Sequence[str] = (K,)
) -> DataFrame:
    """The scan features of every customer in ``days``, from the two shared aggregates.

    ``days`` has the outcomes, distinct scans, first and last scan of ``scan_days``
    and ``pairs`` the columns of ``accepted_pairs``; an incremental job that maintains the aggregates
    itself rebuilds the features of changed customers with this.  With extra
    ``keys`` (the customer first) every feature is computed per key
    combination, such as per customer and snapshot date.
    """
    outcomes = visit_summary(days, keys)
    accepted = accepted_block(pairs, retailer_dim, keys)
    return complete_features(outcomes.join(accepted, list(keys), "left"), [k for k in keys if k != K])


def complete_features(rows: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """The columns ``keep`` and the scan features, from rows that lack only zeros for no spend, ratios and the risk flag."""
    risk_inputs = _zero_filled_spend(rows).withColumns(
        {
            "refuteSuccessRate": rounded_ratio(F.col("refuteSuccess"), F.col("scanCount")),
            "refuteRejectPercent": rounded_ratio(F.col("refuteReject"), F.col("scanCount")),
        }
    )
    with_risk = risk_inputs.withColumn(
        "isRisky",
        threshold_flag(
            (F.col("refuteRejectPercent") >= F.lit(RISKY_REJECT_SHARE))
            & (F.col("userVisitCount") <= RISKY_MAX_VISIT_DAYS)
        ),
    )
    return with_risk.select(*keep, *SCAN_FEATURE_COLUMNS)


def risky_customers(clean: DataFrame) -> DataFrame:
    """Customers flagged risky, with the counts behind the flag."""
    counts = (K, "scanCount", "userVisitCount", "refuteReject")
    return scan_risk(scan_outcomes(clean), keep=counts[1:]).where(F.col("isRisky") == 1).select(*counts, "refuteRejectPercent")


def repeat_customers(clean: DataFrame, more_than: int = 2) -> DataFrame:
    """Customers with kept scans on more than ``more_than`` distinct days."""
    return (
        scan_days(clean)
        .groupBy(K)
        .agg(F.count(F.lit(1)).alias("userVisitCount"))
        .where(F.col("userVisitCount") > more_than)
    )
