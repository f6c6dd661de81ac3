"""The usual number of days between visits, kept current as scans arrive.

A customer's state is the sorted visit days and how often each gap between
neighbours occurs.  A new visit day splits one gap in two, or adds one at
either end, so late scans cost as little as new ones and no scan is read again.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from footfall.settings import CUSTOMER_KEY

K = CUSTOMER_KEY


def add_visit(days: list[int], gaps: Counter, day: int) -> None:
    """Put ``day`` among the sorted ``days`` and update the counts of their gaps."""
    at = bisect_left(days, day)
    if at < len(days) and days[at] == day:
        return
    before = days[at - 1] if at else None
    after = days[at] if at < len(days) else None
    if before is not None and after is not None:
        gaps[after - before] -= 1
    if before is not None:
        gaps[day - before] += 1
    if after is not None:
        gaps[after - day] += 1
    days.insert(at, day)


def median_gap(gaps: Counter) -> float:
    """The median gap, rounded half to even; 0.0 without one."""
    total = sum(gaps.values())
    middle, passed = [], 0
    for gap in sorted(gaps):
        for rank in ((total - 1) // 2, total // 2):
            if passed <= rank < passed + gaps[gap]:
                middle.append(gap)
        passed += gaps[gap]
    return float(round(sum(middle) / 2)) if middle else 0.0


def _update(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    days, gap_days, times = (list(x) for x in state.get) if state.exists else ([], [], [])
    gaps = Counter(dict(zip(gap_days, times)))
    for batch in batches:
        for day in batch["day"]:
            add_visit(days, gaps, int(day))
    gaps = +gaps
    state.update((days, list(gaps), list(gaps.values())))
    yield pd.DataFrame({K: [key[0]], "shoppingInterval": [median_gap(gaps)]})


def shopping_interval_stream(clean: DataFrame) -> DataFrame:
    """``shoppingInterval`` of each customer whose visit days changed.

    Each visit day is passed on once per customer, so a busy account sends
    at most a row per calendar day to its state.
    """
    days = clean.where(F.col(K).isNotNull()).select(K, "Date").dropDuplicates([K, "Date"])
    return days.select(K, F.unix_date("Date").alias("day")).groupBy(K).applyInPandasWithState(
        _update, f"{K} long, shoppingInterval double", "days array<int>, gaps array<int>, times array<int>",
        "update", GroupStateTimeout.NoTimeout,
    )
