"""Audits of the app's logs: activity the activity table drops, and checked landings of every source."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.schemas import SOURCE_SCHEMAS
from footfall.settings import CUSTOMER_KEY
from footfall.sources.sinks import TableTarget, replace_table

K = CUSTOMER_KEY

# The customer id column of each activity log.
LOG_CUSTOMER_COLUMNS: dict[str, str] = {
    "customer_scans": "customerId",
    "customer_fcm": "customerId",
    "coupon_transactions": "customerId",
    "scratch_card_transactions": "customerId",
    "scan_win_transactions": "customerId",
    "notification_click": "userId",
    "customer_gem_transactions": "customerId",
    "customer_points_transactions": "customerId",
}


def orphan_activity(users: DataFrame, logs: Mapping[str, DataFrame],
                    customer_columns: Mapping[str, str] = LOG_CUSTOMER_COLUMNS) -> DataFrame:
    """Rows per log and customer id that has no profile.

    The logs are unioned as (source, id) pairs and counted in one aggregation
    (partial counts map-side, so a hot account is one row per task); only the
    counted pairs are then anti-joined with the profile ids.
    """
    pairs = None
    for name, log in logs.items():
        col = customer_columns[name]
        part = log.where(F.col(col).isNotNull()).select(F.lit(name).alias("source"), F.col(col).alias(K))
        pairs = part if pairs is None else pairs.unionByName(part)
    counted = pairs.groupBy("source", K).agg(F.count(F.lit(1)).alias("rows"))
    known = users.select(F.col("id").alias(K))
    return counted.join(known, K, "left_anti").select("source", K, "rows")


def source_snapshot(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    targets: Mapping[str, TableTarget],
    names: Sequence[str],
) -> DataFrame:
    """Land each source table (already schema-checked) in its own folder, replacing the last copy.

    Returns one row per table with its row and column counts, read back from
    the written copy; Parquet answers those counts from file footers.
    """
    for name in names:
        replace_table(tables[name], targets[name])
    parts = []
    for name in names:
        written = targets[name].read(spark)
        parts.append(
            written.groupBy().agg(F.count(F.lit(1)).alias("rows")).select(
                F.lit(name).alias("tableName"), "rows",
                F.lit(len(SOURCE_SCHEMAS[name].fields)).cast("int").alias("columns"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
