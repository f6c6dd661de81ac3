"""Constants of the loyalty app and defaults of the feature jobs.

The code tables here are the app's own values; job functions take them as
arguments so the same operators work for other event logs.
"""

from __future__ import annotations

import datetime as dt

# The cutoff and snapshot date of the activity table's regular run.
DEFAULT_END_DATE = dt.date(2022, 8, 17)
DEFAULT_AS_OF = dt.date(2022, 9, 1)

CUSTOMER_KEY = "customerId"

# Review outcome codes of a receipt scan and the feature column each is counted in.
RESPONSE_COLUMNS: dict[int, str] = {
    0: "refute",
    1: "directSuccess",
    2: "directReject",
    3: "refuteSuccess",
    4: "refuteReject",
    5: "manualSuccess",
}
VOID_RESPONSE = 6
ACCEPTED_RESPONSES = (1, 3, 5)
REJECTED_RESPONSES = (2, 4)

# Sentinel retailers: scans without a retailer, and promotional receipts.
NO_RETAILER_ID = 99999999
NO_RETAILER_NAME = "Not Available"
PROMOTIONAL_RETAILER_ID = 99999998
PROMOTIONAL_RETAILER_NAME = "Promotional"
NO_CATEGORY = "No_Category"

# Risk flag: rounded refute-reject share at least this, on at most this many visit days.
RISKY_REJECT_SHARE = 0.25
RISKY_MAX_VISIT_DAYS = 3

# Offers of this class are the ones counted in the unlock funnel.
ELIGIBLE_OFFER_CLASS = 1

# Push-token reason written when a token is dropped on uninstall.
UNINSTALL_REASON = "Token Invalidated By Script"

# Gem debits of this type are not counted as spending.
GEM_DEBIT = 2
GEM_EXCLUDED_DEBIT_TYPE = 1

# Points credit type of a referral.
REFERRAL_CREDIT_TYPE = 12

# Day-first text format in which app exports write timestamps.
DAY_FIRST_FORMAT = "dd/MM/yyyy HH:mm:ss"

# Average days per month of the Gregorian calendar, used to turn day spans into months.
DAYS_PER_MONTH = 30.436875

# Largest dimension, in rows, that a join is allowed to broadcast.
BROADCAST_ROW_LIMIT = 2_000_000
