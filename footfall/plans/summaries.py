"""Reports over kept scans and offer logs: per retailer, mall, category, day, month and cohort.

Hot keys (the anchor store, the promoter account) are absorbed by map-side
partial aggregation: each task sends one partial row per group.  Distinct
customer counts are planned as (group, customer) deduplication followed by
partial counts, which spreads even a very hot group across reducers.  Where a
report needs two distinct counts, it first aggregates to (group, customer)
and counts rows of that, instead of replicating the input per distinct column.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.columns import MONTH_NAMES, money, rounded_ratio
from footfall.operators.core import code_counts, exact_median_by, top_k_labels
from footfall.plans.engagement import eligible_unlocks
from footfall.plans.scans import is_accepted
from footfall.settings import CUSTOMER_KEY, REJECTED_RESPONSES, RESPONSE_COLUMNS, UNINSTALL_REASON
from footfall.operators.core import filter_cutoff

K = CUSTOMER_KEY


def _accepted_amount() -> F.Column:
    return F.coalesce(F.sum(F.when(is_accepted(), money(F.col("billTotal")))), F.lit(0)).cast("double")


def retailer_scan_summary(clean: DataFrame, retailer_dim: DataFrame) -> DataFrame:
    """Kept scans per retailer key (sentinels included): volume, acceptance, rejection, spend, customers."""
    per_retailer = clean.groupBy("retailerId").agg(
        F.count(F.lit(1)).alias("keptScans"),
        F.count_if(is_accepted()).alias("acceptedScans"),
        F.count_if(F.col("response").isin(*REJECTED_RESPONSES)).alias("rejectedScans"),
        _accepted_amount().alias("acceptedAmount"),
        F.count_distinct(K).alias("customers"),
    )
    names = retailer_dim.select("retailerId", "retailerName")
    return per_retailer.join(names, "retailerId", "left").select(
        "retailerId", "retailerName", "keptScans", "acceptedScans", "rejectedScans",
        "acceptedAmount", "customers",
    )


def retailer_rejection_rates(clean: DataFrame) -> DataFrame:
    """Per retailer key and calendar month: decided scans, rejected scans and the rejected share.

    Decided scans have a final review outcome (accepted or rejected); scans
    still on refute are left out of both counts.  Every delivered row counts.
    The share is rounded half-even to 2 places and NULL for a month with no
    decided scan.  Partial counts are combined map-side, so a hot retailer
    shuffles one row per task and month.
    """
    rejected = F.col("response").isin(*REJECTED_RESPONSES)
    counts = clean.groupBy("retailerId", F.trunc("Date", "month").alias("month")).agg(
        F.count_if(is_accepted() | rejected).alias("decidedScans"),
        F.count_if(rejected).alias("rejectedScans"),
    )
    return counts.select(
        "retailerId", "month", "decidedScans", "rejectedScans",
        rounded_ratio(F.col("rejectedScans"), F.col("decidedScans")).alias("rejectShare"),
    )


def mall_scan_summary(clean: DataFrame) -> DataFrame:
    """Kept scans per scan mall (one row for NULL): volume, acceptance, spend, customers, visit days."""
    visits = clean.groupBy("mallId", K, "Date").agg(
        F.count(F.lit(1)).alias("kept"),
        F.count_if(is_accepted()).alias("accepted"),
        F.sum(F.when(is_accepted(), money(F.col("billTotal")))).alias("amount"),
    )
    return visits.groupBy("mallId").agg(
        F.sum("kept").alias("keptScans"),
        F.sum("accepted").alias("acceptedScans"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast("double").alias("acceptedAmount"),
        F.count_distinct(K).alias("customers"),
        F.count(F.lit(1)).alias("visitDays"),
    )


def category_scan_summary(clean: DataFrame) -> DataFrame:
    """Accepted scans per primary category label: volume, spend and distinct customers."""
    return (
        clean.where(is_accepted())
        .groupBy("retailerCategory")
        .agg(
            F.count(F.lit(1)).alias("acceptedScans"),
            F.sum(money(F.col("billTotal"))).cast("double").alias("acceptedAmount"),
            F.count_distinct(K).alias("customers"),
        )
    )


def daily_scan_outcomes(clean: DataFrame) -> DataFrame:
    """Kept scans per calendar day by review outcome, with distinct scanning customers."""
    return clean.groupBy("Date").agg(
        *code_counts("response", RESPONSE_COLUMNS),
        F.count(F.lit(1)).alias("keptScans"),
        F.count_distinct(K).alias("customers"),
    )


def _month_label(month: F.Column) -> F.Column:
    name = F.element_at(F.array(*[F.lit(m) for m in MONTH_NAMES]), F.month(month))
    return F.concat(name, F.lit("-"), F.year(month).cast("string"))


def monthly_active_scanners(clean: DataFrame) -> DataFrame:
    """Customers scanning, and customers with an accepted scan, in each calendar month."""
    per_customer = clean.groupBy(F.trunc("Date", "month").alias("month"), K).agg(
        F.count(F.lit(1)).alias("kept"),
        F.max(is_accepted()).alias("accepting"),
    )
    return per_customer.groupBy("month").agg(
        F.count(F.lit(1)).alias("activeCustomers"),
        F.count_if("accepting").alias("acceptingCustomers"),
        F.sum("kept").alias("keptScans"),
    ).select("month", _month_label(F.col("month")).alias("Month_Year"),
             "activeCustomers", "acceptingCustomers", "keptScans")


def weekday_hour_profile(clean: DataFrame) -> DataFrame:
    """Kept and accepted scans per weekday name and hour of day."""
    return clean.groupBy("Day_of_Week", F.hour("createdAt").alias("hour")).agg(
        F.count(F.lit(1)).alias("keptScans"),
        F.count_if(is_accepted()).alias("acceptedScans"),
    )


def signup_cohort_activity(clean: DataFrame, users: DataFrame) -> DataFrame:
    """Per signup month and months since signup: cohort size and customers scanning that month.

    Scans are first reduced to distinct (customer, month) pairs, so the join
    with profiles moves one row per active customer-month.
    """
    active = clean.select(K, F.trunc("Date", "month").alias("__scan_month")).distinct()
    cohorts = users.select(F.col("id").alias(K), F.trunc(F.to_date("createdAt"), "month").alias("cohortMonth"))
    joined = active.join(cohorts, K, "inner")
    months = (F.year("__scan_month") * 12 + F.month("__scan_month")) - (
        F.year("cohortMonth") * 12 + F.month("cohortMonth")
    )
    activity = joined.groupBy("cohortMonth", months.alias("monthsSinceSignup")).agg(
        F.count(F.lit(1)).alias("activeCustomers")
    )
    sizes = cohorts.groupBy("cohortMonth").agg(F.count(F.lit(1)).alias("cohortSize"))
    return activity.join(sizes, "cohortMonth", "inner").select(
        "cohortMonth", F.col("monthsSinceSignup").cast("int"), "cohortSize", "activeCustomers"
    )


def coupon_transaction_status(
    coupon_transactions: DataFrame, coupon: DataFrame, *, end_date: dt.date, as_of: dt.date
) -> DataFrame:
    """Every eligible unlock up to the cutoff, labelled used, expired or open."""
    rows = eligible_unlocks(coupon_transactions, coupon, offer_key="couponId", end_date=end_date)
    status = (
        F.when(F.col("couponRedeemDateTime").isNotNull(), F.lit("used"))
        .when(F.col("endDate") <= F.lit(as_of), F.lit("expired"))
        .otherwise(F.lit("open"))
    )
    return rows.select("id", K, "couponId", "endDate", status.alias("status"))


def coupon_offer_funnel(
    coupon_transactions: DataFrame, coupon: DataFrame, *, end_date: dt.date, as_of: dt.date
) -> DataFrame:
    """Per eligible coupon: unlocks, uses, expiries and distinct customers."""
    status = coupon_transaction_status(coupon_transactions, coupon, end_date=end_date, as_of=as_of)
    return status.groupBy("couponId", "endDate").agg(
        F.count(F.lit(1)).alias("unlocks"),
        F.count_if(F.col("status") == "used").alias("used"),
        F.count_if(F.col("status") == "expired").alias("expired"),
        F.count_distinct(K).alias("customers"),
    )


def coupon_redemption_lag(coupon_transactions: DataFrame, coupon: DataFrame, *, end_date: dt.date) -> DataFrame:
    """Per eligible coupon: redemptions and the exact median days from unlock to redemption."""
    rows = eligible_unlocks(coupon_transactions, coupon, offer_key="couponId", end_date=end_date).where(
        F.col("couponRedeemDateTime").isNotNull()
    )
    lag = F.timestamp_diff("MICROSECOND", F.col("createdAt"), F.col("couponRedeemDateTime")) / F.lit(86_400e6)
    lags = rows.select("couponId", lag.alias("lagDays"))
    counts = lags.groupBy("couponId").agg(F.count(F.lit(1)).alias("redemptions"))
    medians = exact_median_by(lags, "couponId", "lagDays").withColumnRenamed("median", "medianLagDays")
    return counts.join(medians, "couponId", "left").select("couponId", "redemptions", "medianLagDays")


def device_mix(fcm: DataFrame, *, end_date: dt.date) -> DataFrame:
    """Push-token registrations per exact device text (one row for NULL) up to the cutoff."""
    return filter_cutoff(fcm, "createdAt", end_date).groupBy("device").agg(
        F.count(F.lit(1)).alias("registrations"),
        F.count_distinct(K).alias("customers"),
        F.count_if(F.col("reason") == F.lit(UNINSTALL_REASON)).alias("uninstalls"),
    )


def top_referrers(referrals: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` customers with most referral credits, ties to the smaller id, ranked 1..n.

    Spark keeps the top ``n`` of every partition and merges them, so only
    ``n`` rows per task reach the final sort.
    """
    top = referrals.orderBy(F.col("usersReferred").desc(), F.col(K).asc()).limit(n)
    w = Window.orderBy(F.col("usersReferred").desc(), F.col(K).asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), K, "usersReferred")


def top_retailers_per_mall(clean: DataFrame, k: int = 5) -> DataFrame:
    """In each scan mall, the ``k`` retailer names with most accepted scans (chains merge by name)."""
    counts = (
        clean.where(is_accepted() & F.col("mallId").isNotNull())
        .groupBy("mallId", "retailerName")
        .agg(F.count(F.lit(1)).alias("acceptedScans"))
    )
    w = Window.partitionBy("mallId").orderBy(F.col("acceptedScans").desc(), F.col("retailerName").asc())
    return (
        counts.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= k)
        .select("mallId", "rank", "retailerName", "acceptedScans")
    )


def preferred_malls(clean: DataFrame) -> DataFrame:
    """Each customer's three most frequent scan malls among accepted scans, ties to the smaller id."""
    counts = (
        clean.where(is_accepted() & F.col("mallId").isNotNull())
        .groupBy(K, "mallId")
        .agg(F.count(F.lit(1)).alias("__n"))
    )
    return top_k_labels(counts, K, "mallId", "__n", ("preferredMall1", "preferredMall2", "preferredMall3"))
