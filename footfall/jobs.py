"""Runnable jobs: each reads the landed source tables of one folder and returns its result.

Every job takes ``(spark, tables_dir)`` plus keyword parameters with the
activity table's regular-run defaults (cutoff 2022-08-17, as-of 2022-09-01).
Sources are read lazily and schema-checked; jobs that publish a table write it
with Spark's writers under the session's output folder and return the table
as written.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.plans import activity as A
from footfall.plans import activity_snapshots as AS
from footfall.plans import affinity as AF
from footfall.plans import approx as AP
from footfall.plans import attribution as AT
from footfall.plans import audit as AU
from footfall.plans import engagement as E
from footfall.plans import history as H
from footfall.plans import models as MD
from footfall.plans import receipt_rings as RR
from footfall.plans import receipts as RC
from footfall.plans import recommendations as RE
from footfall.plans import retailers as R
from footfall.plans import scan_features as SF
from footfall.plans import scans as S
from footfall.plans import snapshots as SN
from footfall.plans import summaries as SM
from footfall.plans import visit_lift as VL
from footfall.operators.core import materialize
from footfall.schemas import CORE_TABLES
from footfall.settings import CUSTOMER_KEY, DEFAULT_AS_OF, DEFAULT_END_DATE
from footfall.sources import SourceTables, TableTarget, default_target, replace_partitions, replace_table
from footfall.streaming import scans as ST
from footfall.streaming.changelog import StreamPaths, stream_paths
from footfall.streaming.intervals import shopping_interval_stream
from footfall.streaming.landings import landing_generation


def _src(spark: SparkSession, tables_dir: str) -> SourceTables:
    return SourceTables(spark, tables_dir)


def _dim(src: SourceTables, strict: bool = True) -> DataFrame:
    return R.retailer_dimension(src["retailers"], src["categories"], strict=strict)


def _clean(src: SourceTables, end_date: dt.date, strict: bool = True) -> tuple[DataFrame, DataFrame]:
    dim = _dim(src, strict)
    return S.clean_scans(src["customer_scans"], dim, end_date=end_date, strict=strict), dim


def _publish(spark: SparkSession, df: DataFrame, target: TableTarget | None, name: str) -> DataFrame:
    target = target or default_target(spark, name)
    replace_table(df, target)
    return target.read(spark)


def _publish_snapshots(spark: SparkSession, df: DataFrame, target: TableTarget | None, name: str,
                       dates: list[dt.date]) -> DataFrame:
    """Write ``df`` partitioned by ``snapshotDate`` and return the written rows of ``dates``."""
    target = target or default_target(spark, name)
    replace_partitions(df, target, "snapshotDate", dates)
    written = target.read(spark)
    return written.where(F.col("snapshotDate").isin(*dates)).select(
        F.col("snapshotDate").cast("date").alias("snapshotDate"),
        *[c for c in written.columns if c != "snapshotDate"],
    )


# -- the activity table -------------------------------------------------------------

def customer_activity(
    spark: SparkSession,
    tables_dir: str,
    *,
    end_date: dt.date = DEFAULT_END_DATE,
    as_of: dt.date = DEFAULT_AS_OF,
    strict: bool = True,
    target: TableTarget | None = None,
) -> DataFrame:
    """Build the activity table and replace ``customerActivity`` with it.

    The features of rewards, the spin wheel, transfers and the news feed are left
    out only if the landing lacks their logs.
    """
    src = _src(spark, tables_dir)
    tables = {n: src[n] for n in CORE_TABLES} | {n: src.get(n) for n in ("reward_transactions", "rewards", "spin_wheel_transactions")}
    engagement = src.get("engagement_log")
    if engagement is not None:
        tables["transfer_delights"] = E.logged_as(engagement, "transfer_delights")
        feed = E.logged_as(engagement, "news_feed_activity")
        tables["news_feed_activity"] = feed.withColumnRenamed("customerId", "userId")
    result = A.customer_activity(tables, end_date=end_date, as_of=as_of, strict=strict)
    return _publish(spark, result, target, "customerActivity")


def scan_activity_export(
    spark: SparkSession,
    tables_dir: str,
    *,
    end_date: dt.date = DEFAULT_END_DATE,
    strict: bool = True,
    target: TableTarget | None = None,
) -> DataFrame:
    """Compute the scan features at the cutoff and replace ``customerActivity`` with them."""
    clean, dim = _clean(_src(spark, tables_dir), end_date, strict)
    return _publish(spark, SF.scan_features(clean, dim), target, "customerActivity")


def customer_profile(spark: SparkSession, tables_dir: str, *, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return A.customer_profile(_src(spark, tables_dir)["customer_user"], as_of=as_of)


# -- retailers and kept scans -------------------------------------------------------------

def primary_category(spark: SparkSession, tables_dir: str, *, strict: bool = True) -> DataFrame:
    src = _src(spark, tables_dir)
    return R.primary_category(src["retailers"], src["categories"], strict=strict)


def retailer_dimension(spark: SparkSession, tables_dir: str, *, strict: bool = True) -> DataFrame:
    return _dim(_src(spark, tables_dir), strict)


def retailer_category_ids(spark: SparkSession, tables_dir: str, *, strict: bool = True) -> DataFrame:
    return R.retailer_category_ids(_src(spark, tables_dir)["retailers"], strict=strict)


def clean_scans(
    spark: SparkSession, tables_dir: str, *, end_date: dt.date = DEFAULT_END_DATE, strict: bool = True
) -> DataFrame:
    return _clean(_src(spark, tables_dir), end_date, strict)[0]


def scan_quarantine(
    spark: SparkSession,
    tables_dir: str,
    *,
    end_date: dt.date = DEFAULT_END_DATE,
    target: TableTarget | None = None,
) -> DataFrame:
    """Set aside the scan rows the kept-scan rules drop, and write them to ``scanQuarantine``."""
    src = _src(spark, tables_dir)
    rows = S.scan_quarantine(src["customer_scans"], _dim(src, strict=False), end_date=end_date)
    return _publish(spark, rows, target, "scanQuarantine")


def duplicate_scans(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.duplicate_scans(_src(spark, tables_dir)["customer_scans"])


# -- scan feature stages ----------------------------------------------------------------

def scan_features(spark: SparkSession, tables_dir: str, *, end_date: dt.date = DEFAULT_END_DATE,
                  strict: bool = True) -> DataFrame:
    clean, dim = _clean(_src(spark, tables_dir), end_date, strict)
    return SF.scan_features(clean, dim)


def scan_outcomes(spark: SparkSession, tables_dir: str, *, end_date: dt.date = DEFAULT_END_DATE) -> DataFrame:
    return SF.scan_outcomes(_clean(_src(spark, tables_dir), end_date)[0])


def shopping_interval(spark: SparkSession, tables_dir: str, *, end_date: dt.date = DEFAULT_END_DATE) -> DataFrame:
    return SF.shopping_interval(_clean(_src(spark, tables_dir), end_date)[0])


def scan_spend(spark: SparkSession, tables_dir: str, *, end_date: dt.date = DEFAULT_END_DATE) -> DataFrame:
    clean, dim = _clean(_src(spark, tables_dir), end_date)
    return SF.scan_spend(clean, dim)


def scan_risk(spark: SparkSession, tables_dir: str, *, end_date: dt.date = DEFAULT_END_DATE) -> DataFrame:
    return SF.scan_risk(SF.scan_outcomes(_clean(_src(spark, tables_dir), end_date)[0]))


def preferred_categories(spark: SparkSession, tables_dir: str, *,
                         end_date: dt.date = DEFAULT_END_DATE) -> DataFrame:
    clean, dim = _clean(_src(spark, tables_dir), end_date)
    return SF.preferred_categories(clean, dim)


def preferred_retailers(spark: SparkSession, tables_dir: str, *,
                        end_date: dt.date = DEFAULT_END_DATE) -> DataFrame:
    clean, dim = _clean(_src(spark, tables_dir), end_date)
    return SF.preferred_retailers(clean, dim)


def risky_customers(spark: SparkSession, tables_dir: str, *, end_date: dt.date = DEFAULT_END_DATE) -> DataFrame:
    return SF.risky_customers(_clean(_src(spark, tables_dir), end_date)[0])


def repeat_customers(spark: SparkSession, tables_dir: str, *, end_date: dt.date = DEFAULT_END_DATE) -> DataFrame:
    return SF.repeat_customers(_clean(_src(spark, tables_dir), end_date)[0])


# -- other feature blocks ---------------------------------------------------------------

def device_features(spark: SparkSession, tables_dir: str, *, end_date: dt.date = DEFAULT_END_DATE,
                    collation: str | None = None) -> DataFrame:
    return E.device_features(_src(spark, tables_dir)["customer_fcm"], end_date=end_date, collation=collation)


def coupon_features(spark: SparkSession, tables_dir: str, *, end_date: dt.date = DEFAULT_END_DATE,
                    as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    src = _src(spark, tables_dir)
    return E.coupon_features(src["coupon_transactions"], src["coupon"], end_date=end_date, as_of=as_of)


def reward_features(spark: SparkSession, tables_dir: str, *, end_date: dt.date = DEFAULT_END_DATE,
                    as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    src = _src(spark, tables_dir)
    return E.reward_features(src["reward_transactions"], src["rewards"], end_date=end_date, as_of=as_of)


def transfer_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.transfer_features(E.logged_as(_src(spark, tables_dir)["engagement_log"], "transfer_delights"))


def news_feed_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    feed = E.logged_as(_src(spark, tables_dir)["engagement_log"], "news_feed_activity")
    return E.news_feed_features(feed.withColumnRenamed("customerId", "userId"))


def scratch_card_features(spark: SparkSession, tables_dir: str, *,
                          end_date: dt.date = DEFAULT_END_DATE) -> DataFrame:
    return E.scratch_card_features(_src(spark, tables_dir)["scratch_card_transactions"], end_date=end_date)


def game_features(spark: SparkSession, tables_dir: str, *, end_date: dt.date = DEFAULT_END_DATE) -> DataFrame:
    src = _src(spark, tables_dir)
    return E.game_features(src["scratch_card_transactions"], src.get("spin_wheel_transactions"),
                           end_date=end_date)


def scan_win_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.scan_win_features(_src(spark, tables_dir)["scan_win_transactions"])


def notification_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.notification_features(_src(spark, tables_dir)["notification_click"])


def gem_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.gem_features(_src(spark, tables_dir)["customer_gem_transactions"])


def referral_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.referral_features(_src(spark, tables_dir)["customer_points_transactions"])


# -- reports over kept scans and offers ------------------------------------------------

def retailer_scan_summary(spark: SparkSession, tables_dir: str, *,
                          end_date: dt.date = DEFAULT_END_DATE) -> DataFrame:
    clean, dim = _clean(_src(spark, tables_dir), end_date)
    return SM.retailer_scan_summary(clean, dim)


def retailer_rejection_rates(spark: SparkSession, tables_dir: str, *,
                             end_date: dt.date = DEFAULT_END_DATE) -> DataFrame:
    """How often review rejects each retailer's receipts, month by month."""
    return SM.retailer_rejection_rates(_clean(_src(spark, tables_dir), end_date)[0])


def mall_scan_summary(spark: SparkSession, tables_dir: str, *, end_date: dt.date = DEFAULT_END_DATE) -> DataFrame:
    return SM.mall_scan_summary(_clean(_src(spark, tables_dir), end_date)[0])


def category_scan_summary(spark: SparkSession, tables_dir: str, *,
                          end_date: dt.date = DEFAULT_END_DATE) -> DataFrame:
    return SM.category_scan_summary(_clean(_src(spark, tables_dir), end_date)[0])


def daily_scan_outcomes(spark: SparkSession, tables_dir: str, *, end_date: dt.date = DEFAULT_END_DATE) -> DataFrame:
    return SM.daily_scan_outcomes(_clean(_src(spark, tables_dir), end_date)[0])


def monthly_active_scanners(spark: SparkSession, tables_dir: str, *,
                            end_date: dt.date = DEFAULT_END_DATE) -> DataFrame:
    return SM.monthly_active_scanners(_clean(_src(spark, tables_dir), end_date)[0])


def weekday_hour_profile(spark: SparkSession, tables_dir: str, *,
                         end_date: dt.date = DEFAULT_END_DATE) -> DataFrame:
    return SM.weekday_hour_profile(_clean(_src(spark, tables_dir), end_date)[0])


def signup_cohort_activity(spark: SparkSession, tables_dir: str, *,
                           end_date: dt.date = DEFAULT_END_DATE) -> DataFrame:
    src = _src(spark, tables_dir)
    return SM.signup_cohort_activity(_clean(src, end_date)[0], src["customer_user"])


def coupon_transaction_status(spark: SparkSession, tables_dir: str, *, end_date: dt.date = DEFAULT_END_DATE,
                              as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    src = _src(spark, tables_dir)
    return SM.coupon_transaction_status(src["coupon_transactions"], src["coupon"], end_date=end_date, as_of=as_of)


def coupon_offer_funnel(spark: SparkSession, tables_dir: str, *, end_date: dt.date = DEFAULT_END_DATE,
                        as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    src = _src(spark, tables_dir)
    return SM.coupon_offer_funnel(src["coupon_transactions"], src["coupon"], end_date=end_date, as_of=as_of)


def coupon_redemption_lag(spark: SparkSession, tables_dir: str, *,
                          end_date: dt.date = DEFAULT_END_DATE) -> DataFrame:
    src = _src(spark, tables_dir)
    return SM.coupon_redemption_lag(src["coupon_transactions"], src["coupon"], end_date=end_date)


def device_mix(spark: SparkSession, tables_dir: str, *, end_date: dt.date = DEFAULT_END_DATE) -> DataFrame:
    return SM.device_mix(_src(spark, tables_dir)["customer_fcm"], end_date=end_date)


def top_referrers(spark: SparkSession, tables_dir: str, *, n: int = 100) -> DataFrame:
    points = _src(spark, tables_dir)["customer_points_transactions"]
    return SM.top_referrers(E.referral_features(points), n)


def top_retailers_per_mall(spark: SparkSession, tables_dir: str, *, end_date: dt.date = DEFAULT_END_DATE,
                           k: int = 5) -> DataFrame:
    return SM.top_retailers_per_mall(_clean(_src(spark, tables_dir), end_date)[0], k)


def preferred_malls(spark: SparkSession, tables_dir: str, *, end_date: dt.date = DEFAULT_END_DATE) -> DataFrame:
    return SM.preferred_malls(_clean(_src(spark, tables_dir), end_date)[0])


def reused_receipts(spark: SparkSession, tables_dir: str, *, end_date: dt.date = DEFAULT_END_DATE) -> DataFrame:
    """Receipts that another customer had scanned within the 30 days before."""
    return RC.reused_receipts(_clean(_src(spark, tables_dir), end_date)[0])


def retailer_affinity(spark: SparkSession, tables_dir: str, *, end_date: dt.date = DEFAULT_END_DATE) -> DataFrame:
    """How much more often than by chance customers visit two retailers on one day."""
    return AF.retailer_affinity(_clean(_src(spark, tables_dir), end_date)[0])


def coupon_visit_lift(spark: SparkSession, tables_dir: str, *, end_date: dt.date = DEFAULT_END_DATE) -> DataFrame:
    """Visits in the week after a coupon's redemptions compared with the week before."""
    src = _src(spark, tables_dir)
    return VL.coupon_visit_lift(_clean(src, end_date)[0], src["coupon_transactions"], src["coupon"], end_date=end_date)


def receipt_rings(spark: SparkSession, tables_dir: str, *, end_date: dt.date = DEFAULT_END_DATE) -> DataFrame:
    """Customers who share receipts, directly or through others, as one ring for reviewers."""
    return RR.receipt_rings(reused_receipts(spark, tables_dir, end_date=end_date))


CONTACT_TABLES = ("coupon_transactions", "reward_transactions", "scratch_card_transactions", "spin_wheel_transactions")
CONTACT_LOGS = ("notification_click", "news_feed_activity")


def visit_attribution(spark: SparkSession, tables_dir: str, *, end_date: dt.date = DEFAULT_END_DATE) -> DataFrame:
    """Visits per month and the kind of contact with the app that came last in the week before them."""
    src = _src(spark, tables_dir)
    contacts = {name: src[name] for name in CONTACT_TABLES} | {name: E.logged_as(src["engagement_log"], name) for name in CONTACT_LOGS}
    return AT.visit_attribution(_clean(src, end_date)[0], contacts)


def retailer_recommendations(spark: SparkSession, tables_dir: str, *, end_date: dt.date = DEFAULT_END_DATE) -> DataFrame:
    """Ten shops for each customer that they haven't been to by the cutoff and are likely to visit."""
    return RE.retailer_recommendations(_clean(_src(spark, tables_dir), end_date)[0], end_date=end_date)


# -- per-customer history -----------------------------------------------------------------

def visit_gaps(spark: SparkSession, tables_dir: str, *, end_date: dt.date = DEFAULT_END_DATE) -> DataFrame:
    return H.visit_gaps(_clean(_src(spark, tables_dir), end_date)[0])


def customer_daily_scans(spark: SparkSession, tables_dir: str, *,
                         end_date: dt.date = DEFAULT_END_DATE) -> DataFrame:
    return H.customer_daily_scans(_clean(_src(spark, tables_dir), end_date)[0])


def activation_latency(spark: SparkSession, tables_dir: str, *, end_date: dt.date = DEFAULT_END_DATE) -> DataFrame:
    src = _src(spark, tables_dir)
    return H.activation_latency(_clean(src, end_date)[0], src["customer_user"])


def mean_revisit_interval(spark: SparkSession, tables_dir: str, *,
                          end_date: dt.date = DEFAULT_END_DATE) -> DataFrame:
    return H.mean_revisit_interval(_clean(_src(spark, tables_dir), end_date)[0])


def scan_gap_series(spark: SparkSession, tables_dir: str, *, end_date: dt.date = DEFAULT_END_DATE) -> DataFrame:
    return H.scan_gap_series(_clean(_src(spark, tables_dir), end_date)[0])


def scan_regularity(spark: SparkSession, tables_dir: str, *, end_date: dt.date = DEFAULT_END_DATE) -> DataFrame:
    return H.scan_regularity(_clean(_src(spark, tables_dir), end_date)[0])


# How many scans, with what is made of them for every snapshot date, one task handles.
SCANS_PER_TASK = 250_000


def _tasks(scans: DataFrame) -> int:
    """Tasks for snapshots of the customers in ``scans``; a Parquet table's rows are counted from its footers."""
    return 1 + scans.count() // SCANS_PER_TASK


SNAPSHOT_FIRST = dt.date(2021, 1, 31)
SNAPSHOT_LAST = dt.date(2022, 12, 31)


def scan_outcome_snapshots(
    spark: SparkSession,
    tables_dir: str,
    *,
    snapshot_dates: list[dt.date] | None = None,
    target: TableTarget | None = None,
) -> DataFrame:
    """Scan outcomes as of every month end, written partitioned by ``snapshotDate``.

    Rerunning with a subset of ``snapshot_dates`` rewrites only those partitions.
    """
    dates = snapshot_dates or H.month_ends(SNAPSHOT_FIRST, SNAPSHOT_LAST)
    src = _src(spark, tables_dir)
    result = H.scan_outcome_snapshots(_clean(src, max(dates))[0], dates, partitions=_tasks(src["customer_scans"]))
    return _publish_snapshots(spark, result, target, "scanOutcomeSnapshots", dates)


SNAPSHOT_TABLES = (
    "customer_user", "customer_scans", "retailers", "categories", "customer_fcm", "coupon_transactions", "coupon",
    "reward_transactions", "rewards", "scratch_card_transactions", "spin_wheel_transactions", "engagement_log",
)


def activity_snapshots(
    spark: SparkSession,
    tables_dir: str,
    *,
    snapshot_dates: list[dt.date] | None = None,
    strict: bool = True,
    target: TableTarget | None = None,
) -> DataFrame:
    """The whole activity table as of every month end, written partitioned by ``snapshotDate``.

    Rerunning with a subset of ``snapshot_dates`` rewrites only those partitions.
    """
    dates = snapshot_dates or H.month_ends(SNAPSHOT_FIRST, SNAPSHOT_LAST)
    tables = _src(spark, tables_dir).load(SNAPSHOT_TABLES)
    result = AS.activity_snapshots(tables, dates, strict=strict, partitions=_tasks(tables["customer_scans"]))
    return _publish_snapshots(spark, result, target, "activitySnapshots", dates)


def activity_changes(
    spark: SparkSession,
    tables_dir: str,
    *,
    old_date: dt.date = DEFAULT_END_DATE - dt.timedelta(days=7),
    new_date: dt.date = DEFAULT_END_DATE,
    target: TableTarget | None = None,
) -> DataFrame:
    """Bring the weekly activity table ``currentActivity`` to ``new_date``; return whose rows changed since ``old_date``.

    Both states come from one pass over the logs, so the list is right even if
    the published table was older or missing.
    """
    src = _src(spark, tables_dir).load(SNAPSHOT_TABLES)
    snapshots = AS.activity_snapshots(src, [old_date, new_date], partitions=_tasks(src["customer_scans"]))
    update = materialize(AS.activity_update(snapshots, old_date, new_date))
    _publish(spark, update.drop("change", "changedColumns"), target, "currentActivity")
    return update.where("change IS NOT NULL").select(CUSTOMER_KEY, "change", "changedColumns")


def customer_churn_labels(spark: SparkSession, tables_dir: str, *, label_end: dt.date = SNAPSHOT_LAST,
                          horizon_days: int = 60) -> DataFrame:
    """Month-end recency features and 60-day return labels per customer, for churn models.

    Kept scans are read up to ``label_end``; a month end is labelled only when
    its whole return horizon falls on or before it.
    """
    dates = H.churn_snapshot_dates(SNAPSHOT_FIRST, label_end, horizon_days)
    clean, _ = _clean(_src(spark, tables_dir), label_end)
    return H.customer_churn_labels(clean, dates, horizon_days=horizon_days)


def scan_feature_snapshots(spark: SparkSession, tables_dir: str, *, end_date: dt.date = DEFAULT_END_DATE,
                           snapshot_dates: list[dt.date] | None = None) -> DataFrame:
    """The scan features of every customer as of each month end up to ``end_date``, and as of ``end_date``.

    Rows use only scans on or before their snapshot date, for point-in-time
    training sets; the rows at ``end_date`` equal ``scan_features``.
    """
    dates = snapshot_dates or [m for m in H.month_ends(SNAPSHOT_FIRST, end_date) if m < end_date] + [end_date]
    src = _src(spark, tables_dir)
    clean, dim = _clean(src, max(dates))
    return SN.scan_feature_snapshots(clean, dim, dates, partitions=_tasks(src["customer_scans"]))


# -- audits -------------------------------------------------------------------------------------

def orphan_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    src = _src(spark, tables_dir)
    return AU.orphan_activity(src["customer_user"], {n: src[n] for n in AU.LOG_CUSTOMER_COLUMNS})


def source_snapshot(spark: SparkSession, tables_dir: str, *, targets: dict[str, TableTarget] | None = None
                    ) -> DataFrame:
    """Land each of the twelve source tables, schema-checked, as its own folder."""
    src = _src(spark, tables_dir)
    tables = src.load(CORE_TABLES)
    targets = targets or {n: default_target(spark, f"sourceSnapshot/{n}") for n in CORE_TABLES}
    return AU.source_snapshot(spark, tables, targets, CORE_TABLES)


# -- estimates -----------------------------------------------------------------------------------

def approx_mall_scanners(spark: SparkSession, tables_dir: str, *,
                         end_date: dt.date = DEFAULT_END_DATE) -> DataFrame:
    return AP.approx_mall_scanners(_clean(_src(spark, tables_dir), end_date)[0])


def approx_bill_quantiles(spark: SparkSession, tables_dir: str, *,
                          end_date: dt.date = DEFAULT_END_DATE) -> DataFrame:
    return AP.approx_bill_quantiles(_clean(_src(spark, tables_dir), end_date)[0])


def approx_top_retailers(spark: SparkSession, tables_dir: str, *,
                         end_date: dt.date = DEFAULT_END_DATE) -> DataFrame:
    return AP.approx_top_retailers(_clean(_src(spark, tables_dir), end_date)[0])


# -- streams -------------------------------------------------------------------------------------
#
# Each streaming job reads its log as a stream of arriving Parquet files: by
# default the table's file or files in the landing folder, or every file of
# ``source_folder`` when one is given (the folder new files land in).  The job
# runs the stream until the available input is processed and returns the table
# it maintains; run it again after more files arrive and it resumes from its
# checkpoint.  ``start_keyed`` and friends in ``footfall.streaming.scans`` run
# the same plans continuously with any trigger.

def _stream_source(spark: SparkSession, tables_dir: str, name: str, source_folder: str | None) -> tuple[str, str]:
    """The path to stream, and a name of its state.

    A landed table is one file or a folder of part files; the pattern matches
    both.  A stream resumes when files were added to the landing.  It starts afresh
    when one that it may have read has changed, which the stream itself wouldn't notice.
    """
    if source_folder:
        return source_folder, source_folder
    landed = f"{tables_dir}/{name}.parquet"
    seen = stream_paths(spark, f"landed-{name}", landed).table("files")
    return f"{tables_dir}/[{name[0]}]{name[1:]}.parquet", f"{landed}|{landing_generation(spark, landed, seen)}"


def _clean_stream(spark: SparkSession, tables_dir: str, end_date: dt.date, source_folder: str | None,
                  max_files_per_trigger: int | None) -> tuple[DataFrame, DataFrame, str]:
    path, state = _stream_source(spark, tables_dir, "customer_scans", source_folder)
    scans = ST.read_stream(spark, path, "customer_scans", max_files_per_trigger=max_files_per_trigger)
    dim = _dim(_src(spark, tables_dir))
    return ST.clean_scan_stream(scans, dim, end_date=end_date), dim, state


# Bumped whenever a stream's state layout changes, so no stream resumes from state it cannot read.
STREAM_STATE_VERSION = 3


def _paths(spark: SparkSession, name: str, plan: DataFrame, source: str, *params: object) -> StreamPaths:
    """Stream folders named after the job, its parameters, its state layout, output shape and source."""
    return stream_paths(
        spark, "-".join([name, *map(str, params)]),
        f"{source}|v{STREAM_STATE_VERSION}|{plan.schema.json()}",
    )


def streaming_scan_outcomes(spark: SparkSession, tables_dir: str, *, end_date: dt.date = DEFAULT_END_DATE,
                            source_folder: str | None = None, max_files_per_trigger: int | None = None
                            ) -> DataFrame:
    """Scan outcome counts per customer, kept current as scans arrive."""
    clean, _, source = _clean_stream(spark, tables_dir, end_date, source_folder, max_files_per_trigger)
    updates = ST.outcome_count_stream(clean)
    paths = _paths(spark, "scan_outcomes", updates, source, end_date)
    ST.run_to_end(lambda: ST.start_keyed(updates, paths, "outcomes"))
    return ST.keyed_table(spark, paths, "outcomes", updates.schema, (SF.K,))


def streaming_scan_features(spark: SparkSession, tables_dir: str, *, end_date: dt.date = DEFAULT_END_DATE,
                            source_folder: str | None = None, max_files_per_trigger: int | None = None
                            ) -> DataFrame:
    """The scan feature block per customer, rebuilt for the customers each batch of scans touches."""
    clean, dim, source = _clean_stream(spark, tables_dir, end_date, source_folder, max_files_per_trigger)
    cells = ST.scan_cell_stream(clean)
    paths = _paths(spark, "scan_features", cells, source, end_date)
    ST.run_to_end(lambda: ST.start_feature_refresh(cells, dim, paths))
    return ST.merged_features(paths, cells, dim).read(spark).select(*SF.SCAN_FEATURE_COLUMNS)


def streaming_shopping_interval(spark: SparkSession, tables_dir: str, *, end_date: dt.date = DEFAULT_END_DATE,
                                source_folder: str | None = None, max_files_per_trigger: int | None = None
                                ) -> DataFrame:
    """Median days between visit days per customer, kept current as scans arrive."""
    clean, _, source = _clean_stream(spark, tables_dir, end_date, source_folder, max_files_per_trigger)
    updates = shopping_interval_stream(clean)
    paths = _paths(spark, "shopping_interval", updates, source, end_date)
    ST.run_to_end(lambda: ST.start_keyed(updates, paths, "intervals"))
    return ST.keyed_table(spark, paths, "intervals", updates.schema, (SF.K,))


def streaming_daily_mall_scans(spark: SparkSession, tables_dir: str, *, end_date: dt.date = DEFAULT_END_DATE,
                               source_folder: str | None = None, max_files_per_trigger: int | None = None
                               ) -> DataFrame:
    """Kept and accepted scans per scan mall and day; a late row still updates its day."""
    clean, _, source = _clean_stream(spark, tables_dir, end_date, source_folder, max_files_per_trigger)
    updates = ST.daily_mall_count_stream(clean)
    paths = _paths(spark, "daily_mall_scans", updates, source, end_date)
    ST.run_to_end(lambda: ST.start_keyed(updates, paths, "daily"))
    return ST.keyed_table(spark, paths, "daily", updates.schema, ("mallId", "Date"))


def streaming_clean_scan_upsert(spark: SparkSession, tables_dir: str, *, end_date: dt.date = DEFAULT_END_DATE,
                                source_folder: str | None = None, max_files_per_trigger: int | None = None
                                ) -> DataFrame:
    """One row per kept scan id, merged from each arriving batch of scans."""
    clean, _, source = _clean_stream(spark, tables_dir, end_date, source_folder, max_files_per_trigger)
    rows = clean.select(*ST.UPSERT_COLUMNS)
    paths = _paths(spark, "clean_scan_upsert", rows, source, end_date)
    ST.run_to_end(lambda: ST.start_clean_scan_upsert(clean, paths))
    return ST.merged_scans(paths, clean).read(spark)


def streaming_click_counts(spark: SparkSession, tables_dir: str, *, source_folder: str | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Push-notification clicks per customer, kept current as clicks arrive."""
    path, state = _stream_source(spark, tables_dir, "notification_click", source_folder)
    clicks = ST.read_stream(spark, path, "notification_click", max_files_per_trigger=max_files_per_trigger)
    updates = ST.click_count_stream(clicks)
    paths = _paths(spark, "click_counts", updates, state)
    ST.run_to_end(lambda: ST.start_keyed(updates, paths, "clicks"))
    return ST.keyed_table(spark, paths, "clicks", updates.schema, (SF.K,))


# -- learned models ------------------------------------------------------------------------------

def scan_rejection_model(spark: SparkSession, tables_dir: str, *, end_date: dt.date = DEFAULT_END_DATE
                         ) -> DataFrame:
    """Train the rejection model on kept scans and score every kept scan id.

    Rows carry their split (``train``, ``holdout`` or ``pending`` for scans
    still under review); ``footfall.plans.models.rejection_metrics`` reports
    held-out accuracy.
    """
    clean, _ = _clean(_src(spark, tables_dir), end_date)
    examples = materialize(MD.rejection_examples(clean))
    model = MD.fit_rejection_model(examples)
    return MD.score_scans(model, examples)


def customer_return_scores(spark: SparkSession, tables_dir: str, *, end_date: dt.date = DEFAULT_END_DATE) -> DataFrame:
    """The learned chance that each customer scans again within 60 days of the cutoff."""
    return MD.customer_return_scores(_clean(_src(spark, tables_dir), end_date)[0], end_date=end_date)


def customer_segments(spark: SparkSession, tables_dir: str, *, end_date: dt.date = DEFAULT_END_DATE,
                      k: int = 5) -> DataFrame:
    """Cluster registered customers with kept scans into ``k`` behavioural segments."""
    src = _src(spark, tables_dir)
    clean, dim = _clean(src, end_date)
    inputs = MD.segment_inputs(SF.scan_features(clean, dim), src["customer_user"])
    return MD.customer_segments(inputs, k=k)
