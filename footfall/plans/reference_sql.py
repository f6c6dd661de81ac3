"""Reference SQL: each exact query restated in plain SQL, for checking the Spark plans.

The ``sql/`` folder beside this module holds one file per query, named after
it.  Files that build on the kept scans (retailer dimension, kept rules,
outcome, spend and preference blocks) get the shared definitions of
``kept_scans.sql`` prepended.  Parameters are written ``$end_date`` and
``$as_of``.  The text is DuckDB SQL over the landed tables registered as
views under their own names; estimate queries have no reference SQL.
"""

from __future__ import annotations

import datetime as dt
from pathlib import Path

from footfall.settings import DEFAULT_AS_OF, DEFAULT_END_DATE

SQL_DIR = Path(__file__).with_name("sql")
SHARED = "kept_scans"

# Queries whose SQL reads only the raw tables.
STANDALONE = frozenset(
    {
        "coupon_features", "coupon_offer_funnel", "coupon_redemption_lag", "coupon_transaction_status",
        "customer_profile", "device_features", "device_mix", "duplicate_scans", "game_features",
        "gem_features", "notification_features", "orphan_activity", "referral_features",
        "retailer_category_ids", "scan_win_features", "scratch_card_features", "source_snapshot",
        "news_feed_features", "reward_features", "top_referrers", "transfer_features",
    }
)

# Streams whose final table, once every row is processed, is a batch query's result.
SAME_RESULT = {
    "streaming_scan_outcomes": "scan_outcomes",
    "streaming_scan_features": "scan_features",
    "streaming_shopping_interval": "shopping_interval",
    "streaming_click_counts": "notification_features",
}

# Queries that read kept scans up to a date other than the cutoff.
END_DATE_OVERRIDES = {
    "scan_outcome_snapshots": dt.date(2022, 12, 31),
    "customer_churn_labels": dt.date(2022, 12, 31),
}


def reference_sql(name: str, *, end_date: dt.date = DEFAULT_END_DATE, as_of: dt.date = DEFAULT_AS_OF) -> str:
    name = SAME_RESULT.get(name, name)
    body = (SQL_DIR / f"{name}.sql").read_text()
    text = body if name in STANDALONE else (SQL_DIR / f"{SHARED}.sql").read_text() + body
    end = END_DATE_OVERRIDES.get(name, end_date)
    return text.replace("$end_date", end.isoformat()).replace("$as_of", as_of.isoformat())


def reference_names() -> list[str]:
    return sorted([*(p.stem for p in SQL_DIR.glob("*.sql") if p.stem != SHARED), *SAME_RESULT])


def reference_queries() -> dict[str, str]:
    """Every query with reference SQL, at the regular-run parameters."""
    return {name: reference_sql(name) for name in reference_names()}
