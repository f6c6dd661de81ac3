"""Retailer lookup: primary category names and the dimension scans join to."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.columns import parse_id_list
from footfall.operators.core import broadcast_if_small, has_at_most
from footfall.settings import (
    BROADCAST_ROW_LIMIT,
    NO_CATEGORY,
    NO_RETAILER_ID,
    NO_RETAILER_NAME,
    PROMOTIONAL_RETAILER_ID,
    PROMOTIONAL_RETAILER_NAME,
)


def retailer_category_ids(retailers: DataFrame, *, strict: bool = True) -> DataFrame:
    """Every retailer with the full list of category ids in its category text."""
    return retailers.select(
        F.col("id").alias("retailerId"),
        parse_id_list(F.col("retailerCategoryId"), strict=strict).alias("categoryIds"),
    )


def _with_primary_category(retailers: DataFrame, categories: DataFrame, strict: bool) -> DataFrame:
    ids = parse_id_list(F.col("retailerCategoryId"), strict=strict)
    parsed = retailers.withColumn("__first_id", F.get(ids, 0))
    names = broadcast_if_small(
        categories.select(F.col("id").alias("__cat_id"), F.col("categoryName").alias("__cat_name"))
    )
    joined = parsed.join(names, F.col("__first_id") == F.col("__cat_id"), "left")
    unknown = F.col("__first_id").isNotNull() & F.col("__cat_id").isNull()
    name = F.when(F.col("__first_id").isNull(), F.lit(NO_CATEGORY)).otherwise(F.col("__cat_name"))
    if strict:
        name = F.when(
            unknown,
            F.raise_error(
                F.concat(
                    F.lit("first category id of retailer "),
                    F.col("id").cast("string"),
                    F.lit(" is not in categories: "),
                    F.col("__first_id").cast("string"),
                )
            ),
        ).otherwise(name)
    else:
        name = F.when(unknown, F.lit(NO_CATEGORY)).otherwise(name)
    return joined.withColumn("retailerCategory", name)


def primary_category(retailers: DataFrame, categories: DataFrame, *, strict: bool = True) -> DataFrame:
    """Each retailer's primary category: the name of the first listed category id.

    An empty list gives ``No_Category``; later ids are ignored.  With
    ``strict``, NULL or unreadable text, or a first id missing from
    ``categories``, fails the job.
    """
    return _with_primary_category(retailers, categories, strict).select(
        F.col("id").alias("retailerId"), "retailerCategoryId", "retailerCategory"
    )


def retailer_dimension(retailers: DataFrame, categories: DataFrame, *, strict: bool = True) -> DataFrame:
    """The retailer lookup scans join to, plus two sentinel retailers.

    Names and category text are kept as stored; same-named retailers stay
    separate rows.  Sentinels: 99999999 ``Not Available`` for scans without a
    retailer and 99999998 ``Promotional`` for promotional receipts, with NULL
    mall and category text and a category name equal to their name.

    The retailers table is counted once here; when it fits the broadcast
    limit the dimension carries a broadcast hint, which every later join of
    scans to it (and any selection from it) inherits without counting again.
    """
    spark = retailers.sparkSession
    rows = _with_primary_category(retailers, categories, strict).select(
        F.col("id").alias("retailerId"),
        "retailerName",
        F.col("mallId").alias("retailerMallId"),
        "retailerCategoryId",
        "retailerCategory",
    )

    def sentinel(key: int, name: str):
        return F.struct(
            F.lit(key).cast("bigint").alias("retailerId"),
            F.lit(name).alias("retailerName"),
            F.lit(None).cast("bigint").alias("retailerMallId"),
            F.lit(None).cast("string").alias("retailerCategoryId"),
            F.lit(name).alias("retailerCategory"),
        )

    sentinels = spark.range(1).select(
        F.inline(F.array(sentinel(NO_RETAILER_ID, NO_RETAILER_NAME),
                         sentinel(PROMOTIONAL_RETAILER_ID, PROMOTIONAL_RETAILER_NAME)))
    )
    dim = rows.unionByName(sentinels)
    return F.broadcast(dim) if has_at_most(retailers, BROADCAST_ROW_LIMIT - 2) else dim
