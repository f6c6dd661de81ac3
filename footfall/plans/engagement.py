"""Per-customer blocks from the app's other logs: devices, offer funnels, games and counters.

Each block is one aggregation keyed on the customer, with map-side partial
aggregation, so a hot account contributes one partial row per task to the
shuffle.  Small offer dimensions are broadcast after a size check.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.columns import threshold_flag
from footfall.operators.core import align_blocks, count_or_null, filter_cutoff, has_at_most
from footfall.settings import (
    BROADCAST_ROW_LIMIT,
    CUSTOMER_KEY,
    ELIGIBLE_OFFER_CLASS,
    GEM_DEBIT,
    GEM_EXCLUDED_DEBIT_TYPE,
    REFERRAL_CREDIT_TYPE,
    UNINSTALL_REASON,
)

K = CUSTOMER_KEY


def _text(col: str, collation: str | None) -> Column:
    c = F.col(col)
    return F.collate(c, collation) if collation else c


def device_features(fcm: DataFrame, *, end_date: dt.date, collation: str | None = None) -> DataFrame:
    """Devices, uninstalls and the multi-device flag from push-token rows up to ``end_date``.

    Device and reason texts compare exactly (binary) unless a ``collation``
    such as ``UTF8_LCASE`` is given.  A customer whose rows all lack a device
    gets 0 devices.
    """
    rows = filter_cutoff(fcm, "createdAt", end_date).where(F.col(K).isNotNull())
    devices = F.count_distinct(_text("device", collation))
    return (
        rows.groupBy(K)
        .agg(
            devices.alias("Number_devices"),
            F.count_if(_text("reason", collation) == F.lit(UNINSTALL_REASON)).alias("uninstallCount"),
        )
        .withColumn("isMultiSource", threshold_flag(F.col("Number_devices") >= 2))
    )


def eligible_unlocks(
    transactions: DataFrame,
    offers: DataFrame,
    *,
    offer_key: str,
    end_date: dt.date,
) -> DataFrame:
    """Unlocks up to ``end_date`` of offers in the eligible class, with the offer's end date.

    Unknown offers are not eligible.  The offer table is broadcast when its
    row count (taken once, from the source) fits the broadcast limit.
    """
    eligible = offers.where(F.col("categorization") == F.lit(ELIGIBLE_OFFER_CLASS)).select(
        F.col("id").alias(offer_key), "endDate"
    )
    rows = filter_cutoff(transactions, "createdAt", end_date)
    if has_at_most(offers, BROADCAST_ROW_LIMIT):
        eligible = F.broadcast(eligible)
    return rows.join(eligible, offer_key, "inner")


def offer_funnel(
    transactions: DataFrame,
    offers: DataFrame,
    *,
    offer_key: str,
    redeemed_col: str,
    names: tuple[str, str, str],
    end_date: dt.date,
    as_of: dt.date,
) -> DataFrame:
    """Eligible unlocks, uses and expiries per customer.

    Used: redeemed at any time, even after the cutoff.  Expired: not redeemed
    and the offer ended on or before ``as_of``; a NULL end never expires.  Uses
    and expiries are NULL, not 0, when none qualifies.
    """
    unlock, used, expired = names
    redeemed = F.col(redeemed_col).isNotNull()
    return (
        eligible_unlocks(transactions, offers, offer_key=offer_key, end_date=end_date)
        .where(F.col(K).isNotNull())
        .groupBy(K)
        .agg(
            F.count("id").alias(unlock),
            count_or_null(redeemed).alias(used),
            count_or_null(~redeemed & (F.col("endDate") <= F.lit(as_of))).alias(expired),
        )
    )


def coupon_features(
    coupon_transactions: DataFrame, coupon: DataFrame, *, end_date: dt.date, as_of: dt.date
) -> DataFrame:
    return offer_funnel(
        coupon_transactions, coupon, offer_key="couponId", redeemed_col="couponRedeemDateTime",
        names=("couponUnlockCount", "couponUsedCount", "couponExpired"),
        end_date=end_date, as_of=as_of,
    )


def reward_features(
    reward_transactions: DataFrame, rewards: DataFrame, *, end_date: dt.date, as_of: dt.date
) -> DataFrame:
    return offer_funnel(
        reward_transactions, rewards, offer_key="rewardId", redeemed_col="rewardRedeemDateTime",
        names=("rewardUnlockCount", "rewardUsedCount", "rewardExpired"),
        end_date=end_date, as_of=as_of,
    )


def play_counts(log: DataFrame, name: str, *, end_date: dt.date) -> DataFrame:
    """Plays per customer up to ``end_date``; customers without plays are absent."""
    return (
        filter_cutoff(log, "createdAt", end_date)
        .where(F.col(K).isNotNull())
        .groupBy(K)
        .agg(F.count("id").alias(name))
    )


def scratch_card_features(scratch_cards: DataFrame, *, end_date: dt.date) -> DataFrame:
    return play_counts(scratch_cards, "scardUsed", end_date=end_date)


def game_features(
    scratch_cards: DataFrame, spin_wheel: DataFrame | None = None, *, end_date: dt.date
) -> DataFrame:
    """Scratch-card and spin-wheel plays aligned on the customer (NULL where a game was not played).

    Without a spin-wheel log the block holds only the scratch-card count.
    """
    blocks = [scratch_card_features(scratch_cards, end_date=end_date)]
    if spin_wheel is not None:
        blocks.append(play_counts(spin_wheel, "swheelUsed", end_date=end_date))
    return blocks[0] if len(blocks) == 1 else align_blocks(blocks, K)


def scan_win_features(scan_win: DataFrame) -> DataFrame:
    """Scan-and-win entries and awards over the whole log; awards NULL when all are unknown."""
    return (
        scan_win.where(F.col(K).isNotNull())
        .groupBy(K)
        .agg(
            F.count(F.lit(1)).alias("scanwinParticipation"),
            F.sum("isAwarded").cast("bigint").alias("scanwinCompletion"),
        )
    )


def _count_by_user(log: DataFrame, user_col: str, name: str, counted: str | None) -> DataFrame:
    counter = F.count(counted) if counted else F.count(F.lit(1))
    return (
        log.where(F.col(user_col).isNotNull())
        .groupBy(F.col(user_col).alias(K))
        .agg(counter.alias(name))
    )


def notification_features(clicks: DataFrame) -> DataFrame:
    """Push-notification clicks per customer; repeated rows are separate clicks."""
    return _count_by_user(clicks, "userId", "notificationClicked", None)


def logged_as(engagement_log: DataFrame, source: str) -> DataFrame:
    """The rows that the combined engagement log has from the log ``source``."""
    return engagement_log.where(F.col("source") == F.lit(source))


def transfer_features(transfers: DataFrame) -> DataFrame:
    """Delight transfers per customer over the whole log."""
    return _count_by_user(transfers, K, "delightTransfer", "id")


def news_feed_features(feed: DataFrame) -> DataFrame:
    """News-feed interactions per customer over the whole log."""
    return _count_by_user(feed, "userId", "newsFeedInteraction", "id")


def gem_features(gems: DataFrame) -> DataFrame:
    """Gems spent per customer: debits whose debit type is set and not the excluded one."""
    spent = gems.where(
        (F.col("type") == F.lit(GEM_DEBIT)) & (F.col("debitType") != F.lit(GEM_EXCLUDED_DEBIT_TYPE))
    )
    return (
        spent.where(F.col(K).isNotNull())
        .groupBy(K)
        .agg(F.sum("value").cast("bigint").alias("gemsUsed"))
    )


def referral_features(points: DataFrame) -> DataFrame:
    """Referral credits per customer (credits, not distinct referred people)."""
    credits = points.where(F.col("creditType") == F.lit(REFERRAL_CREDIT_TYPE))
    return _count_by_user(credits, K, "usersReferred", "id")
