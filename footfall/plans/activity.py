"""The customer activity table: profile plus every feature block, one row per customer."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from footfall.functions.columns import days_since, nullify_non_finite
from footfall.operators.core import attach_blocks
from footfall.plans import engagement as E
from footfall.plans.retailers import retailer_dimension
from footfall.plans.scan_features import scan_features
from footfall.plans.scans import clean_scans
from footfall.settings import CUSTOMER_KEY

K = CUSTOMER_KEY

PROFILE_COLUMNS = (
    "preferredMallId", "userName", "firstName", "lastName", "lastLogin", "email",
    "gender", "dob", "source", "tierId", "isActive",
)


def customer_profile(users: DataFrame, *, as_of: dt.date) -> DataFrame:
    """Every registered customer's profile columns, passed through, and account age in days."""
    return users.select(
        F.col("id").alias(K),
        days_since(F.col("createdAt"), as_of).alias("customerLifetime"),
        *PROFILE_COLUMNS,
    )


def feature_blocks(
    tables: Mapping[str, DataFrame | None],
    *,
    end_date: dt.date,
    as_of: dt.date,
    strict: bool = True,
) -> list[DataFrame]:
    """The feature blocks in output order; blocks whose logs are absent are left out.

    Scan features, devices, coupons, rewards, games, scan-and-win, clicks,
    transfers, news feed, gems and referrals.
    """
    t = tables
    dim = retailer_dimension(t["retailers"], t["categories"], strict=strict)
    clean = clean_scans(t["customer_scans"], dim, end_date=end_date, strict=strict)
    blocks = [
        scan_features(clean, dim),
        E.device_features(t["customer_fcm"], end_date=end_date),
        E.coupon_features(t["coupon_transactions"], t["coupon"], end_date=end_date, as_of=as_of),
    ]
    if t.get("reward_transactions") is not None and t.get("rewards") is not None:
        blocks.append(E.reward_features(t["reward_transactions"], t["rewards"], end_date=end_date, as_of=as_of))
    blocks.append(E.game_features(t["scratch_card_transactions"], t.get("spin_wheel_transactions"),
                                  end_date=end_date))
    blocks.append(E.scan_win_features(t["scan_win_transactions"]))
    blocks.append(E.notification_features(t["notification_click"]))
    if t.get("transfer_delights") is not None:
        blocks.append(E.transfer_features(t["transfer_delights"]))
    if t.get("news_feed_activity") is not None:
        blocks.append(E.news_feed_features(t["news_feed_activity"]))
    blocks.append(E.gem_features(t["customer_gem_transactions"]))
    blocks.append(E.referral_features(t["customer_points_transactions"]))
    return blocks


def customer_activity(
    tables: Mapping[str, DataFrame | None],
    *,
    end_date: dt.date,
    as_of: dt.date,
    strict: bool = True,
) -> DataFrame:
    """One row per registered customer with activity in at least one block.

    Columns: the profile, then each block's columns in block order.  A customer
    absent from a block has NULL in all that block's columns; activity of ids
    without a profile, and profiles without activity, are left out.  Infinite
    or NaN doubles become NULL.

    The profile is shuffled once on the customer; every block arrives already
    hash partitioned on the customer from its own aggregation, and the chain
    of left joins keeps that partitioning.
    """
    profile = customer_profile(tables["customer_user"], as_of=as_of)
    blocks = feature_blocks(tables, end_date=end_date, as_of=as_of, strict=strict)
    wide = attach_blocks(profile, blocks, K, require_any=True)
    return wide.select(
        *[
            nullify_non_finite(F.col(f.name)).alias(f.name)
            if isinstance(f.dataType, (T.DoubleType, T.FloatType))
            else F.col(f.name)
            for f in wide.schema.fields
        ]
    )
