"""Learned models over the scan log, trained and applied with Spark ML.

* Rejection model: a logistic regression that scores how likely review is to
  reject a receipt scan, from the scan itself (amount, blank bill, time,
  sentinel retailers) and from point-in-time history: the customer's and the
  retailer's decided and rejected scans on earlier days.  History is built
  from per-(customer, day) and per-(retailer, day) counts -- aggregated
  map-side, so a very hot customer or retailer is split over its days -- and
  accumulated over at most one row per calendar day, then attached to each
  scan by an equi-join on (key, day).  Scans are split into training and
  held-out rows by a hash of the scan id, so copies of a scan fall on the same
  side and the split does not depend on partitioning.
* Return scores: a logistic regression that gives the chance that a customer
  visits again within a horizon, learned at earlier dates whose horizon is over.
* Customer segments: k-means (k-means|| start, Lloyd iterations, each one a
  distributed pass) over standardised, log-scaled scan features of every
  registered customer with a kept scan.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.operators.core import broadcast_if_small, materialize
from footfall.plans.scans import is_accepted
from footfall.settings import (
    CUSTOMER_KEY,
    NO_RETAILER_ID,
    PROMOTIONAL_RETAILER_ID,
    REJECTED_RESPONSES,
)

K = CUSTOMER_KEY

# Share of scans held out from training, by hash of the scan id.
HOLDOUT_SHARE = 0.2
# A short history's reject share is pulled towards this share with this many pseudo-scans.
# A fixed prior keeps the plan free of an extra pass over the scans; the model recalibrates.
HISTORY_PRIOR_SHARE = 0.25
HISTORY_PRIOR_WEIGHT = 5.0

REJECTION_FEATURES = (
    "logAmount", "billBlank", "hourOfDay", "dayOfWeek", "noRetailer", "promotional",
    "customerPriorScans", "customerPriorRejectShare", "customerDaysActive",
    "retailerPriorScans", "retailerPriorRejectShare",
)

SEGMENT_FEATURES = (
    "logScans", "logVisitDays", "shoppingInterval", "logSpend", "refuteRejectPercent",
    "numberMalls", "totalRetailers", "customerLifetime",
)


def _is_rejected(col: str = "response") -> Column:
    return F.col(col).isin(*REJECTED_RESPONSES)


def _split(id_col: str = "id") -> Column:
    bucket = F.pmod(F.xxhash64(F.col(id_col)), F.lit(1000))
    return F.when(bucket < F.lit(int(HOLDOUT_SHARE * 1000)), F.lit("holdout")).otherwise(F.lit("train"))


def _prior_history(daily: DataFrame, key: str, prefix: str, prior: Column) -> DataFrame:
    """Per (key, day): decided and rejected scans of the key on earlier days, and a smoothed share."""
    w = Window.partitionBy(key).orderBy("Date").rowsBetween(Window.unboundedPreceding, -1)
    decided = F.coalesce(F.sum("decided").over(w), F.lit(0))
    rejected = F.coalesce(F.sum("rejected").over(w), F.lit(0))
    share = (rejected + prior * F.lit(HISTORY_PRIOR_WEIGHT)) / (decided + F.lit(HISTORY_PRIOR_WEIGHT))
    out = daily.select(
        key, "Date",
        F.log1p(decided).alias(f"{prefix}PriorScans"),
        share.alias(f"{prefix}PriorRejectShare"),
        F.datediff(F.col("Date"), F.min("Date").over(Window.partitionBy(key))).alias(f"{prefix}DaysActive"),
    )
    return out


def rejection_examples(clean: DataFrame) -> DataFrame:
    """One row per kept scan id with its model features, label and split.

    Label 1 for a rejected scan, 0 for an accepted one, NULL for a scan still
    pending review (its split is ``pending``).
    """
    read = ("id", K, "retailerId", "Date", "response", "createdAt", "billTotal", "scan_amount_proc")
    scans = materialize(clean.select(*read).dropDuplicates(["id"]))
    decided = is_accepted() | _is_rejected()
    prior = F.lit(HISTORY_PRIOR_SHARE)
    per_day = {
        key: scans.groupBy(key, "Date").agg(
            F.count_if(decided).alias("decided"), F.count_if(_is_rejected()).alias("rejected")
        )
        for key in (K, "retailerId")
    }
    customer = _prior_history(per_day[K], K, "customer", prior)
    retailer = _prior_history(per_day["retailerId"], "retailerId", "retailer", prior).drop(
        "retailerDaysActive"
    )
    bill = F.trim(F.col("billTotal"))
    label = F.when(_is_rejected(), F.lit(1.0)).when(is_accepted(), F.lit(0.0))
    base = scans.select(
        "id", K, "retailerId", "Date",
        label.alias("label"),
        F.when(label.isNull(), F.lit("pending")).otherwise(_split()).alias("split"),
        F.log1p(F.greatest(F.col("scan_amount_proc"), F.lit(0.0))).alias("logAmount"),
        (bill.isNull() | (bill == F.lit(""))).cast("double").alias("billBlank"),
        F.hour("createdAt").cast("double").alias("hourOfDay"),
        F.dayofweek("createdAt").cast("double").alias("dayOfWeek"),
        (F.col("retailerId") == F.lit(NO_RETAILER_ID)).cast("double").alias("noRetailer"),
        (F.col("retailerId") == F.lit(PROMOTIONAL_RETAILER_ID)).cast("double").alias("promotional"),
    )
    return (
        base.join(customer, [K, "Date"], "left")
        .join(broadcast_if_small(retailer), ["retailerId", "Date"], "left")
        .select("id", K, "retailerId", "Date", "label", "split", *REJECTION_FEATURES)
    )


def fit_rejection_model(examples: DataFrame, *, max_iter: int = 50, reg: float = 0.01) -> PipelineModel:
    """Standardise the features and fit a logistic regression on the training rows."""
    return _fit_logistic(examples.where(F.col("split") == F.lit("train")), REJECTION_FEATURES, max_iter=max_iter, reg=reg)


def _probability(model: PipelineModel, features: Sequence[str]) -> Column:
    """The chance that a fitted scaler and logistic regression give, as a column expression.

    It needs no model object on the executors.
    """
    scaler, regression = model.stages[1], model.stages[2]
    margin = F.lit(float(regression.intercept))
    for name, weight, mean, std in zip(features, regression.coefficients, scaler.mean, scaler.std):
        if std > 0:
            margin = margin + (F.col(name) - F.lit(float(mean))) * F.lit(float(weight / std))
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-margin))


def _fit_logistic(train: DataFrame, features: Sequence[str], *, max_iter: int, reg: float) -> PipelineModel:
    """Standardise ``features`` and fit a logistic regression to ``label``."""
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=list(features), outputCol="raw", handleInvalid="keep"),
            StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=max_iter, regParam=reg),
        ]
    )
    train = train.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return pipeline.fit(train)
    finally:
        train.unpersist()


def score_scans(model: PipelineModel, examples: DataFrame) -> DataFrame:
    """Every example with its rejection probability and the 0/1 decision at probability 0.5."""
    scored = examples.withColumn("rejectProbability", _probability(model, REJECTION_FEATURES))
    return scored.select(
        "id", K, "retailerId", "Date", "label", "split", "rejectProbability",
        (F.col("rejectProbability") > 0.5).cast("int").alias("predictedReject"),
    )


def rejection_metrics(scored: DataFrame) -> DataFrame:
    """Area under the ROC curve, accuracy and base rate per split of the decided scans."""
    rows = []
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="rejectProbability", labelCol="label")
    for split in ("train", "holdout"):
        part = scored.where(F.col("split") == F.lit(split))
        stats = part.agg(
            F.count(F.lit(1)).alias("scans"),
            F.avg("label").alias("rejectRate"),
            F.avg((F.col("predictedReject") == F.col("label")).cast("double")).alias("accuracy"),
        ).first()
        auc = evaluator.evaluate(part) if stats["scans"] else None
        rows.append((split, stats["scans"], stats["rejectRate"], stats["accuracy"], auc))
    return scored.sparkSession.createDataFrame(
        rows, "split string, scans long, rejectRate double, accuracy double, areaUnderROC double"
    )


RETURN_FEATURES = ("logVisits", "logRecency", "logTenure", "visits30", "visits90", "visits365", "recencyShare", "logMeanGap")


def return_examples(calendars: DataFrame, dates: Sequence[dt.date], horizon_days: int) -> DataFrame:
    """Visit history of each customer as of each of ``dates`` on or after the first visit, and whether they came back.

    ``calendars`` holds each customer's sorted visit ``days``: at most one entry
    per calendar day, so a busy account stays small.
    """
    known = F.filter(F.array(*[F.lit(d) for d in sorted(dates)]), lambda d: d >= F.get("days", 0))
    rows = calendars.select(K, "days", F.explode(known).alias("asOf"))
    as_of = F.col("asOf")
    rows = rows.withColumn("past", F.filter("days", lambda d: d <= as_of))
    visits, last, first = F.size("past"), F.element_at("past", -1), F.element_at("past", 1)
    recency, tenure = F.datediff(as_of, last), F.datediff(as_of, first)

    def recent(n: int) -> Column:
        return F.log1p(F.size(F.filter("past", lambda d: d > F.date_sub(as_of, n))))

    came = F.exists("days", lambda d: (d > as_of) & (d <= F.date_add(as_of, horizon_days)))
    return rows.select(
        K, "asOf", visits.cast("bigint").alias("visitDays"), recency.alias("daysSinceLastVisit"), came.cast("double").alias("label"),
        F.log(visits).alias("logVisits"), F.log1p(recency).alias("logRecency"), F.log1p(tenure).alias("logTenure"),
        recent(30).alias("visits30"), recent(90).alias("visits90"), recent(365).alias("visits365"),
        (recency / (tenure + 1)).alias("recencyShare"), F.log1p(F.datediff(last, first) / visits).alias("logMeanGap"),
    )


def customer_return_scores(clean: DataFrame, *, end_date: dt.date, horizon_days: int = 60, cutoffs: int = 6) -> DataFrame:
    """The chance that each customer visits again in the ``horizon_days`` after ``end_date``.

    Learned from what customers did after ``cutoffs`` earlier dates, a half
    horizon apart, of which the last has its horizon just over at ``end_date``.
    Visits after ``end_date`` are never read.  If no visit is old enough to learn
    from, every chance is 0.5.
    """
    visits = clean.where(F.col(K).isNotNull() & (F.col("Date") <= F.lit(end_date))).select(K, "Date").distinct()
    calendars = materialize(visits.groupBy(K).agg(F.sort_array(F.collect_list("Date")).alias("days")))
    earlier = [end_date - dt.timedelta(days=horizon_days + i * horizon_days // 2) for i in range(cutoffs)]
    past = return_examples(calendars, earlier, horizon_days)
    chance = F.lit(0.5)
    if not past.isEmpty():
        chance = _probability(_fit_logistic(past, RETURN_FEATURES, max_iter=50, reg=0.001), RETURN_FEATURES)
    return return_examples(calendars, [end_date], horizon_days).select(
        K, "visitDays", "daysSinceLastVisit", chance.alias("returnProbability")
    )


def segment_inputs(features: DataFrame, users: DataFrame) -> DataFrame:
    """Registered customers with a kept scan and the behavioural columns clustered on."""
    registered = users.select(F.col("id").alias(K), "createdAt")
    joined = features.join(registered, K, "inner")
    return joined.select(
        K,
        F.log1p("scanCount").alias("logScans"),
        F.log1p("userVisitCount").alias("logVisitDays"),
        F.col("shoppingInterval"),
        F.log1p(F.greatest(F.col("totalScanAmount"), F.lit(0.0))).alias("logSpend"),
        F.col("refuteRejectPercent"),
        F.col("numberMalls").cast("double"),
        F.col("totalRetailers").cast("double"),
        F.datediff(F.col("lastScan").cast("date"), F.col("createdAt").cast("date")).cast("double")
        .alias("customerLifetime"),
    ).na.fill(0.0)


def customer_segments(inputs: DataFrame, *, k: int = 5, seed: int = 7, max_iter: int = 40) -> DataFrame:
    """Each customer's segment (0..k-1) and squared distance to its segment centre.

    Columns are standardised first so no single scale dominates the distance.
    """
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=list(SEGMENT_FEATURES), outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
            KMeans(featuresCol="features", predictionCol="segment", k=k, seed=seed, maxIter=max_iter),
        ]
    )
    data = materialize(inputs)
    model = pipeline.fit(data)
    centres = model.stages[-1].clusterCenters()
    assigned = model.transform(data)
    centre = F.array(*[F.array(*[F.lit(float(x)) for x in c]) for c in centres])
    point = vector_to_array(F.col("features"))
    own = F.element_at(centre, F.col("segment") + 1)
    dist = F.aggregate(
        F.zip_with(point, own, lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda acc, x: acc + x
    )
    return assigned.select(K, F.col("segment").cast("int"), dist.alias("distance"), *SEGMENT_FEATURES)
