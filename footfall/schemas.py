"""Declared schemas of the loyalty app's source tables.

Every job reads its inputs through these declarations and refuses to start when
a source differs in column names or types, naming the offending table.  Names
are the ones the landed tables carry (snake case); the app's own database uses
camel case, see ``APP_TABLE_NAMES``.
"""

from __future__ import annotations

from pyspark.sql import types as T

_L = T.LongType()
_I = T.IntegerType()
_S = T.StringType()
_TS = T.TimestampNTZType()
_D = T.DateType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "categories": _struct(("id", _L), ("categoryName", _S)),
    "retailers": _struct(
        ("id", _L), ("retailerName", _S), ("mallId", _L), ("retailerCategoryId", _S)
    ),
    "coupon": _struct(("id", _L), ("categorization", _I), ("endDate", _D)),
    "customer_user": _struct(
        ("id", _L),
        ("createdAt", _TS),
        ("preferredMallId", _L),
        ("userName", _S),
        ("firstName", _S),
        ("lastName", _S),
        ("lastLogin", _TS),
        ("email", _S),
        ("gender", _S),
        ("dob", _D),
        ("source", _S),
        ("tierId", _I),
        ("isActive", _I),
    ),
    "customer_scans": _struct(
        ("id", _L),
        ("customerId", _L),
        ("retailerId", _S),
        ("mallId", _L),
        ("billTotal", _S),
        ("response", _I),
        ("createdAt", _TS),
    ),
    "customer_fcm": _struct(
        ("customerId", _L), ("device", _S), ("reason", _S), ("createdAt", _TS)
    ),
    "coupon_transactions": _struct(
        ("id", _L),
        ("customerId", _L),
        ("couponId", _L),
        ("couponRedeemDateTime", _TS),
        ("createdAt", _TS),
    ),
    "scratch_card_transactions": _struct(("id", _L), ("customerId", _L), ("createdAt", _TS)),
    "scan_win_transactions": _struct(("customerId", _L), ("isAwarded", _I)),
    "notification_click": _struct(("userId", _L)),
    "customer_gem_transactions": _struct(
        ("customerId", _L), ("type", _I), ("debitType", _I), ("value", _L)
    ),
    "customer_points_transactions": _struct(("id", _L), ("customerId", _L), ("creditType", _I)),
    # Logs the full app has but the landed tables may lack.
    "rewards": _struct(("id", _L), ("categorization", _I), ("endDate", _D)),
    "reward_transactions": _struct(
        ("id", _L),
        ("customerId", _L),
        ("rewardId", _L),
        ("rewardRedeemDateTime", _TS),
        ("createdAt", _TS),
    ),
    "spin_wheel_transactions": _struct(("id", _L), ("customerId", _L), ("createdAt", _TS)),
    # Six logs in one, each row with its time and the name of its log.
    "engagement_log": _struct(
        ("id", _L),
        ("source", _S),
        ("createdAt", _TS),
        ("customerId", _L),
        ("isAwarded", _I),
        ("type", _I),
        ("debitType", _I),
        ("value", _L),
        ("creditType", _I),
    ),
    "transfer_delights": _struct(("id", _L), ("customerId", _L)),
    "news_feed_activity": _struct(("id", _L), ("userId", _L)),
}

# The twelve tables every landing of the app carries.
CORE_TABLES: tuple[str, ...] = (
    "customer_user",
    "customer_scans",
    "retailers",
    "categories",
    "customer_fcm",
    "coupon_transactions",
    "coupon",
    "scratch_card_transactions",
    "scan_win_transactions",
    "notification_click",
    "customer_gem_transactions",
    "customer_points_transactions",
)

# Table names in the app's own database, for JDBC sources.
APP_TABLE_NAMES: dict[str, str] = {
    "categories": "categories",
    "retailers": "retailers",
    "coupon": "coupon",
    "customer_user": "customerUser",
    "customer_scans": "customerScans",
    "customer_fcm": "customerFCM",
    "coupon_transactions": "couponTransactions",
    "scratch_card_transactions": "scratchCardTransactions",
    "scan_win_transactions": "scanWinTransactions",
    "notification_click": "notificationClick",
    "customer_gem_transactions": "customerGemTransactions",
    "customer_points_transactions": "customerPointsTransactions",
    "rewards": "rewards",
    "reward_transactions": "rewardTransactions",
    "spin_wheel_transactions": "spinWheelTransactions",
    "transfer_delights": "transferDelights",
    "news_feed_activity": "newsFeedActivity",
}


class SchemaMismatchError(ValueError):
    """A source table's columns or types differ from its declaration."""

    def __init__(self, table: str, detail: str):
        super().__init__(f"source table '{table}' does not match its declared schema: {detail}")
        self.table = table


def _shape(schema: T.StructType) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


def check_schema(table: str, actual: T.StructType, declared: T.StructType | None = None) -> None:
    """Raise ``SchemaMismatchError`` unless ``actual`` has the declared names and types.

    Column order and nullability are not compared: readers select columns by
    name, and Parquet and JDBC readers report every column as nullable while
    the declarations say nothing stronger.
    """
    declared = declared if declared is not None else SOURCE_SCHEMAS[table]
    want, got = _shape(declared), _shape(actual)
    if sorted(want) == sorted(got):
        return
    missing = [c for c in want if c not in got]
    extra = [c for c in got if c not in want]
    raise SchemaMismatchError(table, f"missing or retyped {missing}, unexpected {extra}")
