"""A small hand-checked case covering every table of the app.

Rows are invented for the test.  Fields are separated by ``;``; ``~`` is NULL
and an empty field is the empty string.  A bare date in a timestamp column is
midnight.  Expected values were worked out by hand from the feature
definitions, with cutoff 2022-08-17 and as-of date 2022-09-01.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from footfall.schemas import SOURCE_SCHEMAS

END_DATE = dt.date(2022, 8, 17)
AS_OF = dt.date(2022, 9, 1)

TABLES = """
@categories
1;Food
2;Fashion
3;Books
@retailers
10;Cafe;100;[1]
11;Cafe;200;[1,2]
12;Denim;100;[2, 1]
13;Kiosk;100;[]
14;Novel;200;[3]
@customer_scans
1;1;10;100;100.50;1;2022-08-01 09:00:00
2;1;11;200;50;3;2022-08-01 18:00:00
3;1;12;100;;5;2022-08-03 10:00:00
4;1;13;100;20;1;2022-08-06 10:00:00
5;1;14;300;30;1;2022-08-06 11:00:00
6;1;10;100;999;2;2022-08-06 12:00:00
7;1;10;100;999;0;2022-08-06 13:00:00
8;1;10;100;999;4;2022-08-06 14:00:00
9;1;10;100;999;6;2022-08-07 10:00:00
10;1;10;100;999;~;2022-08-08 10:00:00
11;1;77;100;999;1;2022-08-09 10:00:00
12;1;10;100;999;1;2022-08-18 00:00:00
13;2;;100;10;1;2022-08-10 08:00:00
14;2;~;~;~;1;2022-08-13 08:00:00
15;2;99999998;100;5;5;2022-08-17 08:00:00
16;2;10;100;999;4;2022-08-17 23:59:59
17;3;10;100;999;2;2022-08-05 12:00:00
18;9;10;100;7;1;2022-08-02 12:00:00
@customer_fcm
1;android;~;2022-07-01
1;ios;Token Invalidated By Script;2022-07-02
1;ios;Token Invalidated By Script;2022-07-03
4;android;~;2022-07-01
4;~;~;2022-07-02
4;ios;~;2022-08-18
@coupon
1;1;2022-09-01
2;1;2022-09-02
3;2;2022-01-01
4;1;~
@coupon_transactions
1;1;1;2022-08-20;2022-08-01
2;1;1;~;2022-08-01
3;1;2;~;2022-08-01
4;1;3;~;2022-08-01
5;4;4;~;2022-08-01
6;4;1;~;2022-08-18
@rewards
1;1;2022-08-25
2;2;2022-08-25
@reward_transactions
1;2;1;~;2022-08-01
2;2;2;~;2022-08-01
3;4;1;2022-08-02;2022-08-01
@scratch_card_transactions
1;1;2022-08-01
2;1;2022-08-18
@spin_wheel_transactions
1;4;2022-08-01
2;4;2022-08-02
@scan_win_transactions
1;1
1;0
4;~
@notification_click
1
1
4
~
@transfer_delights
1;2
@news_feed_activity
1;3
2;3
@customer_gem_transactions
1;2;2;10
1;2;3;5
1;2;1;99
1;2;~;99
4;1;2;99
@customer_points_transactions
1;4;12
2;4;11
@customer_user
1;2022-07-01 23:00:00;100;u1;A;One;2022-08-30;u1@example.com;F;1990-01-01;app;1;1
2;2022-01-01;100;u2;B;Two;~;u2@example.com;M;~;web;2;1
3;2022-08-05;~;u3;C;Three;~;~;~;~;app;1;0
4;2021-09-01;200;u4;D;Four;~;~;~;~;app;1;1
5;2022-01-01;200;u5;E;Five;~;~;~;~;app;1;1
"""

# Expected activity columns per customer (profile pass-through columns omitted).
N = None
EXPECTED_ACTIVITY = {
    "customerLifetime": (62, 243, 27, 365),
    "refute": (1, 0, 0, N),
    "directSuccess": (3, 2, 0, N),
    "directReject": (1, 0, 1, N),
    "refuteSuccess": (1, 0, 0, N),
    "refuteReject": (1, 1, 0, N),
    "manualSuccess": (1, 1, 0, N),
    "userVisitCount": (3, 3, 1, N),
    "scanCount": (8, 4, 1, N),
    "shoppingInterval": (2.0, 4.0, 0.0, N),
    "firstScan": (dt.datetime(2022, 8, 1, 9), dt.datetime(2022, 8, 10, 8), dt.datetime(2022, 8, 5, 12), N),
    "lastScan": (dt.datetime(2022, 8, 6, 14), dt.datetime(2022, 8, 17, 23, 59, 59),
                 dt.datetime(2022, 8, 5, 12), N),
    "numberMalls": (3, 1, 0, N),
    "totalCategories": (5, 0, 0, N),
    "totalRetailers": (5, 2, 0, N),
    "totalScanAmount": (200.5, 15.0, 0.0, N),
    "averageScanAmount": (40.1, 5.0, 0.0, N),
    "isRisky": (0, 1, 0, N),
    "refuteSuccessRate": (0.12, 0.0, 0.0, N),
    "refuteRejectPercent": (0.12, 0.25, 0.0, N),
    "preferredCategory1": ("Food", "Not Available", N, N),
    "preferredCategory2": ("Books", "Promotional", N, N),
    "preferredCategory3": ("Fashion", N, N, N),
    "preferredretailer1": ("Cafe", "Not Available", N, N),
    "preferredretailer2": ("Denim", "Promotional", N, N),
    "preferredretailer3": ("Kiosk", N, N, N),
    "Number_devices": (2, N, N, 1),
    "uninstallCount": (2, N, N, 0),
    "isMultiSource": (1, N, N, 0),
    "couponUnlockCount": (3, N, N, 1),
    "couponUsedCount": (1, N, N, N),
    "couponExpired": (1, N, N, N),
    "rewardUnlockCount": (N, 1, N, 1),
    "rewardUsedCount": (N, N, N, 1),
    "rewardExpired": (N, 1, N, N),
    "scardUsed": (1, N, N, N),
    "swheelUsed": (N, N, N, 2),
    "scanwinParticipation": (2, N, N, 1),
    "scanwinCompletion": (1, N, N, N),
    "notificationClicked": (2, N, N, 1),
    "delightTransfer": (N, 1, N, N),
    "newsFeedInteraction": (N, N, 2, N),
    "gemsUsed": (15, N, N, N),
    "usersReferred": (N, N, N, 1),
}
EXPECTED_CUSTOMERS = (1, 2, 3, 4)


def _value(text: str, dtype: T.DataType):
    if text == "~":
        return None
    if isinstance(dtype, T.StringType):
        return text
    if isinstance(dtype, (T.LongType, T.IntegerType)):
        return int(text)
    if isinstance(dtype, T.DateType):
        return dt.date.fromisoformat(text)
    if isinstance(dtype, T.TimestampNTZType):
        return dt.datetime.fromisoformat(text)
    raise TypeError(dtype)


def parse_tables(text: str = TABLES) -> dict[str, list[tuple]]:
    rows: dict[str, list[tuple]] = {}
    current = None
    for line in text.strip().splitlines():
        if line.startswith("@"):
            current = line[1:].strip()
            rows[current] = []
            continue
        schema = SOURCE_SCHEMAS[current]
        fields = line.split(";")
        rows[current].append(tuple(_value(f, s.dataType) for f, s in zip(fields, schema.fields)))
    return rows


def golden_tables(spark: SparkSession) -> dict[str, DataFrame]:
    return {
        name: spark.createDataFrame(values, SOURCE_SCHEMAS[name])
        for name, values in parse_tables().items()
    }
