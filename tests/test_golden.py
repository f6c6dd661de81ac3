"""The hand-checked case: every activity column for every customer."""

from __future__ import annotations

import pytest

from footfall.plans.activity import PROFILE_COLUMNS, customer_activity
from footfall.plans.retailers import retailer_dimension
from footfall.plans.scan_features import SCAN_FEATURE_COLUMNS, scan_features
from footfall.plans.scans import clean_scans
from footfall.schemas import CORE_TABLES, SOURCE_SCHEMAS
from tests.golden_case import AS_OF, END_DATE, EXPECTED_ACTIVITY, EXPECTED_CUSTOMERS, golden_tables


@pytest.fixture(scope="module")
def tables(spark):
    return golden_tables(spark)


@pytest.fixture(scope="module")
def activity(tables):
    df = customer_activity(tables, end_date=END_DATE, as_of=AS_OF)
    return df, {r["customerId"]: r for r in df.collect()}


def test_rows_are_registered_customers_with_activity(activity):
    _, rows = activity
    assert sorted(rows) == list(EXPECTED_CUSTOMERS)


@pytest.mark.parametrize("column", sorted(EXPECTED_ACTIVITY))
def test_activity_column(activity, column):
    _, rows = activity
    got = tuple(rows[c][column] for c in EXPECTED_CUSTOMERS)
    assert got == EXPECTED_ACTIVITY[column]


def test_column_order(activity):
    df, _ = activity
    features = [c for c in EXPECTED_ACTIVITY if c != "customerLifetime"]
    assert df.columns == ["customerId", "customerLifetime", *PROFILE_COLUMNS, *features]


def test_profile_passes_through(activity, tables):
    _, rows = activity
    users = {r["id"]: r for r in tables["customer_user"].collect()}
    for c in EXPECTED_CUSTOMERS:
        for col in PROFILE_COLUMNS:
            assert rows[c][col] == users[c][col]


def test_scan_block_keeps_customers_without_profile(tables):
    dim = retailer_dimension(tables["retailers"], tables["categories"])
    clean = clean_scans(tables["customer_scans"], dim, end_date=END_DATE)
    block = scan_features(clean, dim)
    assert block.columns == list(SCAN_FEATURE_COLUMNS)
    rows = {r["customerId"]: r for r in block.collect()}
    assert sorted(rows) == [1, 2, 3, 9]
    assert rows[9]["directSuccess"] == 1 and rows[9]["totalScanAmount"] == 7.0


def test_empty_inputs_give_the_full_schema_and_no_rows(spark, activity):
    df, _ = activity
    empty = {n: spark.createDataFrame([], SOURCE_SCHEMAS[n]) for n in CORE_TABLES}
    out = customer_activity(empty, end_date=END_DATE, as_of=AS_OF)
    optional = {"rewardUnlockCount", "rewardUsedCount", "rewardExpired", "swheelUsed", "delightTransfer",
                "newsFeedInteraction"}
    want = [(f.name, f.dataType) for f in df.schema.fields if f.name not in optional]
    assert [(f.name, f.dataType) for f in out.schema.fields] == want
    assert out.count() == 0
