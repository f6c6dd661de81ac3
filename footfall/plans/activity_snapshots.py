"""The activity table as of several dates, and what changed between two of them.

Each row uses nothing later than its date, so the snapshots serve as history
and as training data.  Counts and sums come from one table of dated changes
(``footfall.operators.as_of``): an unlock, a redemption, an expiry or a play adds
to a total from its day on.  The logs are read once, however many dates there
are.  Scan features come from ``footfall.plans.snapshots``.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from footfall.functions.columns import nullify_non_finite
from footfall.operators.as_of import totals_history, while_valid
from footfall.operators.core import attach_blocks, keep_together
from footfall.plans.activity import PROFILE_COLUMNS
from footfall.plans.engagement import eligible_unlocks
from footfall.plans.retailers import retailer_dimension
from footfall.plans.scan_features import SCAN_FEATURE_COLUMNS
from footfall.plans.scans import clean_scans
from footfall.plans.snapshots import scan_feature_history
from footfall.settings import CUSTOMER_KEY, GEM_DEBIT, GEM_EXCLUDED_DEBIT_TYPE, REFERRAL_CREDIT_TYPE, UNINSTALL_REASON

K = CUSTOMER_KEY

COUPON_COLUMNS = ("couponUnlockCount", "couponUsedCount", "couponExpired")
REWARD_COLUMNS = ("rewardUnlockCount", "rewardUsedCount", "rewardExpired")
ENGAGEMENT_COLUMNS = (
    "Number_devices", "uninstallCount", "isMultiSource", *COUPON_COLUMNS, *REWARD_COLUMNS, "scardUsed", "swheelUsed",
    "scanwinParticipation", "scanwinCompletion", "notificationClicked", "delightTransfer", "newsFeedInteraction",
    "gemsUsed", "usersReferred",
)
# Columns that change daily for every customer and so say nothing about activity.
AGEING_COLUMNS = ("customerLifetime",)


def device_changes(fcm: DataFrame) -> DataFrame:
    """A device counts from the day of its first push token; every uninstall on its own day."""
    per_day = fcm.where(F.col(K).isNotNull()).groupBy(K, "device", F.to_date("createdAt").alias("Date")).agg(
        F.count_if(F.col("reason") == F.lit(UNINSTALL_REASON)).alias("uninstallCount")
    )
    is_first = F.row_number().over(Window.partitionBy(K, "device").orderBy("Date")) == 1
    new_device = (is_first & F.col("device").isNotNull()).cast("bigint")
    return per_day.select(K, "Date", new_device.alias("Number_devices"), "uninstallCount")


def offer_changes(
    transactions: DataFrame, offers: DataFrame, *, offer_key: str, redeemed_col: str, names: tuple[str, str, str], last: dt.date
) -> DataFrame:
    """Unlocks, uses and expiries of eligible offers as dated changes.

    An unlocked offer counts as expired from its end date until it is redeemed
    after all.
    """
    unlocked, redeemed = F.to_date("createdAt"), F.to_date(redeemed_col)
    used = F.when(redeemed.isNotNull(), F.greatest(unlocked, redeemed))
    ended = F.when(F.col("endDate").isNotNull(), F.greatest(unlocked, F.col("endDate")))
    expired = F.when(used.isNull() | (used > ended), ended)

    def change(day: Column, *amounts: Column | int | None) -> Column:
        values = [a if isinstance(a, Column) else F.lit(a) for a in amounts]
        return F.struct(day.alias("Date"), *[v.cast("bigint").alias(n) for v, n in zip(values, names)])

    changes = F.array(change(unlocked, 1, None, None), change(used, None, 1, F.when(expired.isNotNull(), -1)), change(expired, None, None, 1))
    rows = eligible_unlocks(transactions, offers, offer_key=offer_key, end_date=last)
    return rows.select(K, F.explode(changes).alias("__change")).select(K, "__change.*")


def play_changes(log: DataFrame, name: str) -> DataFrame:
    """Every play of a game, on its day."""
    return log.select(K, F.to_date("createdAt").alias("Date"), F.lit(1).cast("bigint").alias(name))


def engagement_changes(engagement_log: DataFrame) -> DataFrame:
    """Entries, clicks, transfers, interactions, spent gems and referral credits from the combined log."""

    def of(source: str, rule: Column | None = None) -> Column:
        here = F.col("source") == F.lit(source)
        return here if rule is None else here & rule

    entry = of("scan_win_transactions")
    spent = of("customer_gem_transactions", (F.col("type") == GEM_DEBIT) & (F.col("debitType") != GEM_EXCLUDED_DEBIT_TYPE))
    once = {
        "scanwinParticipation": entry,
        "notificationClicked": of("notification_click"),
        "delightTransfer": of("transfer_delights"),
        "newsFeedInteraction": of("news_feed_activity"),
        "usersReferred": of("customer_points_transactions", F.col("creditType") == REFERRAL_CREDIT_TYPE),
    }
    counted = spent
    for rule in once.values():
        counted = counted | rule
    return engagement_log.where(counted).select(
        K, F.to_date("createdAt").alias("Date"),
        *[F.when(rule, F.lit(1)).cast("bigint").alias(name) for name, rule in once.items()],
        F.when(entry, F.col("isAwarded")).cast("bigint").alias("scanwinCompletion"),
        F.when(spent, F.col("value")).alias("gemsUsed"),
    )


def engagement_history(tables: Mapping[str, DataFrame], dates: Sequence[dt.date], *, partitions: int | None = None) -> DataFrame:
    """Device, offer, game and engagement columns of customers with such activity, wherever they change between ``dates``."""
    last = max(dates)
    changes = [
        device_changes(tables["customer_fcm"]),
        offer_changes(tables["coupon_transactions"], tables["coupon"], offer_key="couponId",
                      redeemed_col="couponRedeemDateTime", names=COUPON_COLUMNS, last=last),
        offer_changes(tables["reward_transactions"], tables["rewards"], offer_key="rewardId",
                      redeemed_col="rewardRedeemDateTime", names=REWARD_COLUMNS, last=last),
        play_changes(tables["scratch_card_transactions"], "scardUsed"),
        play_changes(tables["spin_wheel_transactions"], "swheelUsed"),
        engagement_changes(tables["engagement_log"]),
    ]
    together = changes[0]
    for part in changes[1:]:
        together = together.unionByName(part, allowMissingColumns=True)
    totals = totals_history(together, K, dates, partitions=partitions)
    devices = F.col("Number_devices")
    return totals.withColumns(
        {
            "isMultiSource": F.when(devices.isNotNull(), (devices >= 2).cast("int")),
            "couponExpired": F.nullif("couponExpired", F.lit(0)),
            "rewardExpired": F.nullif("rewardExpired", F.lit(0)),
        }
    ).select("since", "until", K, *ENGAGEMENT_COLUMNS)


def _per_customer(history: DataFrame, name: str) -> DataFrame:
    """One row per customer, with the customer's rows of ``history`` in the array ``name``."""
    return history.groupBy(K).agg(F.collect_list(F.struct(*[c for c in history.columns if c != K])).alias(name))


def _at(name: str, day: Column) -> Column:
    """The entry of the array ``name`` that is valid on ``day``; NULL before the first."""
    return F.get(F.filter(name, lambda h: (h["since"] <= day) & (h["until"].isNull() | (h["until"] > day))), F.lit(0))


def activity_snapshots(
    tables: Mapping[str, DataFrame], dates: Sequence[dt.date], *, strict: bool = True, partitions: int | None = None
) -> DataFrame:
    """The activity table as of each of ``dates``: ``snapshotDate``, the profile and all feature columns.

    A customer appears from the signup date on, once any log has activity.
    Profiles keep no history: apart from ``lastLogin``, which is NULL where it
    is later than the snapshot, their columns are as they are today, and so are
    review outcomes and the reasons of push tokens.

    Profiles and both blocks of features are brought together by customer before
    they are repeated for the dates, so no shuffle grows with their number.
    """
    dim = retailer_dimension(tables["retailers"], tables["categories"], strict=strict)
    clean = clean_scans(tables["customer_scans"], dim, end_date=max(dates), strict=strict)
    day = F.col("snapshotDate")
    rows = keep_together(tables["customer_user"].withColumnRenamed("id", K).where(F.col(K).isNotNull()), K, partitions)
    histories = {
        "__scans": scan_feature_history(clean, dim, dates, partitions=partitions),
        "__engagement": engagement_history(tables, dates, partitions=partitions),
    }
    rows = attach_blocks(rows, [_per_customer(history, name) for name, history in histories.items()], K)
    rows = rows.select("*", while_valid(F.to_date("createdAt"), F.lit(None), dates).alias("snapshotDate"))
    rows = rows.withColumns({name: _at(name, day) for name in histories}).where("__scans IS NOT NULL OR __engagement IS NOT NULL")
    features = [c for c in SCAN_FEATURE_COLUMNS if c != K]
    rows = rows.withColumns(
        {c: F.col(f"__scans.{c}") for c in features} | {c: F.col(f"__engagement.{c}") for c in ENGAGEMENT_COLUMNS}
    )
    rows = rows.withColumns(
        {
            "customerLifetime": F.datediff(day, F.to_date("createdAt")),
            "lastLogin": F.when(F.to_date("lastLogin") <= day, F.col("lastLogin")),
        }
    )
    doubles = {f.name for f in rows.schema.fields if isinstance(f.dataType, T.DoubleType)}
    return rows.select(
        "snapshotDate", K, "customerLifetime", *PROFILE_COLUMNS,
        *[nullify_non_finite(F.col(c)).alias(c) if c in doubles else F.col(c) for c in (*features, *ENGAGEMENT_COLUMNS)],
    )


def _differs(field: T.StructField, old: Column, tolerance: float) -> Column:
    before, now = old[field.name], F.col(field.name)
    if isinstance(field.dataType, T.DoubleType):
        near = F.abs(before - now) <= F.lit(tolerance) * F.greatest(F.abs(before), F.abs(now))
        return ~(before.eqNullSafe(now) | F.coalesce(near, F.lit(False)))
    return ~before.eqNullSafe(now)


def activity_update(snapshots: DataFrame, old_date: dt.date, new_date: dt.date, *, tolerance: float = 1e-9) -> DataFrame:
    """The activity table as of ``new_date``, each row with how it differs from ``old_date``.

    ``snapshots`` are those of ``activity_snapshots`` for both dates.  ``change`` is
    ``new`` for customers who weren't in the table on ``old_date``, ``changed`` if
    a column differs, and otherwise NULL; ``changedColumns`` names the differing
    columns in the table's order.  NULL equals NULL only; doubles are equal within
    a relative ``tolerance``.

    A customer's snapshots are compared where they are made, so this adds no shuffle.
    """
    compared = [f for f in snapshots.schema.fields if f.name not in ("snapshotDate", K, *AGEING_COLUMNS)]
    state = F.when(F.col("snapshotDate") == F.lit(old_date), F.struct(*[f.name for f in compared]))
    old = F.first(state, ignorenulls=True).over(Window.partitionBy(K))
    rows = snapshots.withColumn("__old", old).where(F.col("snapshotDate") == F.lit(new_date))
    differing = F.array_compact(F.array(*[F.when(_differs(f, F.col("__old"), tolerance), F.lit(f.name)) for f in compared]))
    rows = rows.withColumn("changedColumns", F.when(F.col("__old").isNotNull(), differing))
    change = F.when(F.col("__old").isNull(), F.lit("new")).when(F.size("changedColumns") > 0, F.lit("changed"))
    return rows.withColumn("change", change).drop("snapshotDate", "__old")
