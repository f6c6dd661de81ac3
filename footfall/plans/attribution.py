"""What brings customers to the malls: each visit's last contact with the app."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.plans.scans import is_accepted
from footfall.settings import CUSTOMER_KEY

K = CUSTOMER_KEY

NO_CONTACT = "none"


def visits(clean: DataFrame) -> DataFrame:
    """Each customer's visit days: ``start``, the time of the first scan, and ``amount``, the accepted spend.

    Scans are first reduced by id, so copies count once and a busy customer-day is spread out.
    """
    amount = F.when(is_accepted(), F.col("scan_amount_proc"))
    scans = clean.where(F.col(K).isNotNull()).groupBy(K, "Date", "id").agg(F.min("createdAt").alias("start"), F.max(amount).alias("amount"))
    return scans.groupBy(K, "Date").agg(F.min("start").alias("start"), F.coalesce(F.sum("amount"), F.lit(0.0)).alias("amount"))


def visit_attribution(clean: DataFrame, contacts: Mapping[str, DataFrame], *, within_days: int = 7) -> DataFrame:
    """Visits, customers and accepted spend per month and kind of contact that came last before the visit.

    ``contacts`` names logs with ``customerId`` and ``createdAt``.  A contact
    counts if it lies before the visit's first scan by at most ``within_days``
    times 24 hours; of several at one time, the alphabetically first does.

    Contacts are reduced to the last one of each customer's hour.  Only the hour
    in which a visit starts needs their exact times, so a very active customer
    is spread over hours, and the window that looks back sees hours, not contacts.
    """
    names = sorted(contacts)
    logs = [log.select(K, "createdAt", F.lit(-n).alias("kind")) for n, log in enumerate((contacts[name] for name in names), 1)]
    log = logs[0]
    for other in logs[1:]:
        log = log.unionByName(other)
    log = log.where(F.col(K).isNotNull() & F.col("createdAt").isNotNull())
    log = log.select(K, F.date_trunc("hour", "createdAt").alias("hour"), F.struct("createdAt", "kind").alias("contact"))

    days = visits(clean).withColumn("hour", F.date_trunc("hour", "start"))
    in_time = F.when(F.col("contact.createdAt") < F.col("start"), F.col("contact"))
    hours = log.join(days.select(K, "hour", "start"), [K, "hour"], "left").groupBy(K, "hour").agg(
        F.max("contact").alias("last"), F.max(in_time).alias("same")
    )
    before = Window.partitionBy(K).orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    seen = days.join(hours, [K, "hour"], "full").withColumn("found", F.coalesce("same", F.last("last", ignorenulls=True).over(before)))
    recent = F.col("found.createdAt") >= F.col("start") - F.expr(f"INTERVAL {within_days * 24} HOURS")
    kind = F.when(recent, F.element_at(F.array(*map(F.lit, names)), -F.col("found.kind")))
    return seen.where("start IS NOT NULL").groupBy(
        F.trunc("Date", "month").alias("month"), F.coalesce(kind, F.lit(NO_CONTACT)).alias("contact")
    ).agg(F.count(F.lit(1)).alias("visits"), F.count_distinct(K).alias("customers"), F.sum("amount").alias("amount"))
