"""Receipt scans: the kept-scan rules, the rows they set aside, and delivery copies."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.columns import (
    amount_is_unreadable,
    calendar_columns,
    clean_amount,
    cutoff_predicate,
    default_key,
    key_is_unreadable,
)
from footfall.settings import ACCEPTED_RESPONSES, NO_RETAILER_ID, VOID_RESPONSE

CLEAN_SCAN_COLUMNS = (
    "id", "customerId", "retailerId", "mallId", "billTotal", "response", "createdAt",
    "scan_amount_proc", "retailerName", "retailerMallId", "retailerCategoryId", "retailerCategory",
    "Date", "Time", "Year", "Month_Number", "Month_Year", "Week_Number", "Day_of_Week",
)


def kept_rule(end_date: dt.date) -> Column:
    """The row-level rules of a kept scan: a review outcome other than void, up to the cutoff.

    A NULL response fails the rule (it is neither equal nor unequal to void).
    """
    response = F.col("response")
    return response.isNotNull() & (response != F.lit(VOID_RESPONSE)) & cutoff_predicate(
        F.col("createdAt"), end_date
    )


def is_accepted(col: str = "response") -> Column:
    return F.col(col).isin(*ACCEPTED_RESPONSES)


def _validated(rows: DataFrame) -> DataFrame:
    """Fail the job on a non-integer retailer id or a non-numeric bill.

    Written as a filter that is always true or raises, so the check stays in
    the plan even when a later step does not use the bill amount.
    """
    rid, bill = F.col("retailerId"), F.col("billTotal")
    check = (
        F.when(key_is_unreadable(rid), F.raise_error(F.concat(F.lit("non-integer retailerId: "), rid)))
        .when(amount_is_unreadable(bill), F.raise_error(F.concat(F.lit("non-numeric billTotal: "), bill)))
        .otherwise(F.lit(True))
    )
    return rows.where(check)


def clean_scans(
    scans: DataFrame,
    retailer_dim: DataFrame,
    *,
    end_date: dt.date,
    strict: bool = True,
) -> DataFrame:
    """The kept receipt scans up to ``end_date`` with amount, retailer and calendar columns.

    A scan is kept when its response is set and not void, its date is on or
    before ``end_date``, and its retailer key is in ``retailer_dim`` (a blank
    retailer maps to the 99999999 sentinel; unknown retailers are dropped).
    Repeated input rows stay repeated.  Pass the dimension built by
    ``retailer_dimension``: it carries the broadcast decision made from its
    size, so the join is map-side and the hot anchor store causes no skew.
    """
    rows = scans.where(kept_rule(end_date))
    if strict:
        rows = _validated(rows)
    keyed = rows.withColumns(
        {
            "retailerId": default_key(F.col("retailerId"), NO_RETAILER_ID, strict=strict),
            "scan_amount_proc": clean_amount(F.col("billTotal"), strict=strict),
        }
    )
    joined = keyed.join(retailer_dim, on="retailerId", how="inner")
    return joined.withColumns(calendar_columns(F.col("createdAt"))).select(*CLEAN_SCAN_COLUMNS)


def scan_quarantine(scans: DataFrame, retailer_dim: DataFrame, *, end_date: dt.date) -> DataFrame:
    """Every scan row the kept-scan rules drop or cannot read, with the first reason that applies.

    Together with the kept scans of the rows without ``bad_value`` these rows
    account for the whole log, repeats included.
    """
    keys = retailer_dim.select(F.col("retailerId").alias("__known_key"))
    rid, bill, response = F.col("retailerId"), F.col("billTotal"), F.col("response")
    keyed = scans.withColumn("__key", default_key(rid, NO_RETAILER_ID, strict=False))
    joined = keyed.join(keys, F.col("__key") == F.col("__known_key"), "left")
    reason = (
        F.when(response.isNull(), F.lit("missing_response"))
        .when(response == F.lit(VOID_RESPONSE), F.lit("void_response"))
        .when(~cutoff_predicate(F.col("createdAt"), end_date), F.lit("after_cutoff"))
        .when(key_is_unreadable(rid) | amount_is_unreadable(bill), F.lit("bad_value"))
        .when(F.col("__known_key").isNull(), F.lit("unknown_retailer"))
    )
    return (
        joined.withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .select(*scans.columns, "reason")
    )


def duplicate_scans(scans: DataFrame) -> DataFrame:
    """Scan ids delivered more than once: how many copies and distinct versions each has.

    Two aggregations: exact copies collapse map-side in the first (so even a
    very hot group of copies shuffles one row per task), and the second counts
    versions per id.  NULLs compare equal when grouping.
    """
    per_version = scans.groupBy(*scans.columns).agg(F.count(F.lit(1)).alias("__copies"))
    return (
        per_version.groupBy("id")
        .agg(F.sum("__copies").alias("copies"), F.count(F.lit(1)).alias("versions"))
        .where(F.col("copies") >= 2)
    )
