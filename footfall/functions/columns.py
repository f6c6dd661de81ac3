"""Column -> Column building blocks.

All of these are built from Spark's native expressions, so they run inside
whole-stage code generation and never call back into Python.  Functions that
read text take ``strict``: when True, unreadable input fails the job with a
message naming the column and value; when False it is treated as blank.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from footfall.settings import DAY_FIRST_FORMAT

# English month and weekday names, in calendar order (weekdays from Sunday, as
# Spark's dayofweek counts them).
MONTH_NAMES = (
    "January", "February", "March", "April", "May", "June",
    "July", "August", "September", "October", "November", "December",
)
WEEKDAY_NAMES = ("Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday")

# Exact money arithmetic: amounts are summed as decimals of this type so a
# total does not depend on how rows are split across tasks.
MONEY_TYPE = "decimal(28,4)"
# Amounts of this size and more can't be summed exactly and count as unreadable.
MONEY_LIMIT = 1e23


def _fail(message: str, value: Column) -> Column:
    return F.raise_error(F.concat(F.lit(message), F.coalesce(value.cast("string"), F.lit("NULL"))))


def _blank(text: Column) -> Column:
    return text.isNull() | (text == F.lit(""))


def parse_id_list(text: Column, *, strict: bool = True, name: str = "retailerCategoryId") -> Column:
    """Read id-list text such as ``[5, 9]``, ``5,9`` or ``7`` into ``array<bigint>``.

    Leading ``[`` and trailing ``]`` characters are removed, the rest is split on
    commas and each piece read as an integer (spaces around it allowed).  ``[]``
    and ``''`` give an empty list.  NULL or unreadable text fails the job when
    ``strict``; otherwise it gives an empty list.
    """
    inner = F.regexp_replace(F.regexp_replace(text, r"\]+$", ""), r"^\[+", "")
    parsed = F.transform(F.split(inner, ","), lambda piece: F.trim(piece).try_cast("bigint"))
    ids = F.when(inner == F.lit(""), F.array().cast("array<bigint>")).otherwise(parsed)
    bad = text.isNull() | F.exists(ids, lambda x: x.isNull())
    if strict:
        return F.when(bad, _fail(f"unreadable id list in {name}: ", text)).otherwise(ids)
    return F.when(bad, F.array().cast("array<bigint>")).otherwise(ids)


def default_key(text: Column, sentinel: int, *, strict: bool = True, name: str = "retailerId") -> Column:
    """Read a key stored as text; ``''`` and NULL become ``sentinel``.

    Text that is not an integer fails the job when ``strict``; otherwise it is
    treated as blank and gets the sentinel too.
    """
    value = text.try_cast("bigint")
    if strict:
        value = F.when(value.isNull(), _fail(f"non-integer {name}: ", text)).otherwise(value)
    return F.when(_blank(text), F.lit(sentinel).cast("bigint")).otherwise(
        F.coalesce(value, F.lit(sentinel).cast("bigint"))
    )


def clean_amount(text: Column, *, strict: bool = True, name: str = "billTotal") -> Column:
    """Read an amount stored as text as a double; ``''`` and NULL become 0.

    Unreadable, non-finite or absurdly large amounts (``MONEY_LIMIT``) fail the job when ``strict``; otherwise it
    counts as 0.
    """
    value = text.try_cast("double")
    ok = value.isNotNull() & ~F.isnan(value) & (F.abs(value) < F.lit(MONEY_LIMIT))
    if strict:
        value = F.when(~ok, _fail(f"non-numeric {name}: ", text)).otherwise(value)
    else:
        value = F.when(ok, value)
    return F.when(_blank(text), F.lit(0.0)).otherwise(F.coalesce(value, F.lit(0.0)))


def money(text: Column) -> Column:
    """An amount text as an exact decimal for summing; blank or unreadable is 0.

    Text that reads as a number but not as a decimal, such as ``12.5d``, counts as that number.
    """
    number = text.try_cast("double").try_cast(MONEY_TYPE)
    return F.coalesce(text.try_cast(MONEY_TYPE), number, F.lit(0).cast(MONEY_TYPE))


def amount_is_unreadable(text: Column) -> Column:
    """True for non-blank amount text that is not a finite number."""
    value = text.try_cast("double")
    finite = value.isNotNull() & ~F.isnan(value) & (F.abs(value) < F.lit(MONEY_LIMIT))
    return ~_blank(text) & ~finite


def key_is_unreadable(text: Column) -> Column:
    """True for non-blank key text that is not an integer."""
    return ~_blank(text) & text.try_cast("bigint").isNull()


def parse_day_first(text: Column, *, strict: bool = True, name: str = "createdAt") -> Column:
    """Read ``dd/MM/yyyy HH:mm:ss`` text (fractional seconds allowed) as ``timestamp_ntz``.

    Parsing builds the value from its fields, so it never goes through the
    session time zone: ``13/03/2022 02:30:00`` stays 02:30 even where that
    wall-clock time does not exist locally.  NULL stays NULL.
    """
    pattern = r"^(\d{2})/(\d{2})/(\d{4}) (\d{2}):(\d{2}):(\d{2}(?:\.\d{1,6})?)$"

    def part(i: int) -> Column:
        return F.regexp_extract(text, pattern, i)

    matched = text.rlike(pattern)
    value = F.when(
        matched,
        F.try_make_timestamp_ntz(
            part(3).cast("int"),
            part(2).cast("int"),
            part(1).cast("int"),
            part(4).cast("int"),
            part(5).cast("int"),
            part(6).cast("decimal(16,6)"),
        ),
    )
    if strict:
        return F.when(text.isNotNull() & value.isNull(),
                      _fail(f"not a {DAY_FIRST_FORMAT} time in {name}: ", text)).otherwise(value)
    return value


def format_day_first(ts: Column) -> Column:
    """Write a ``timestamp_ntz`` as ``dd/MM/yyyy HH:mm:ss`` text, without time-zone conversion."""
    s = ts.cast("string")
    return F.concat(
        F.substring(s, 9, 2), F.lit("/"), F.substring(s, 6, 2), F.lit("/"),
        F.substring(s, 1, 4), F.lit(" "), F.substring(s, 12, 8),
    )


def calendar_columns(ts: Column) -> dict[str, Column]:
    """Calendar attributes of a timestamp, keyed by output column name.

    ``Week_Number`` is the ISO week while ``Year`` is the calendar year, so
    2022-01-01 is week 52 of year 2022.  Names are full English names.  None of
    these depend on the session time zone for ``timestamp_ntz`` input.
    """
    day = F.to_date(ts)
    year = F.year(day)
    month_name = F.element_at(F.array(*[F.lit(m) for m in MONTH_NAMES]), F.month(day))
    return {
        "Date": day,
        "Time": F.substring(ts.cast("string"), 12, 8),
        "Year": year,
        "Month_Number": month_name,
        "Month_Year": F.concat(month_name, F.lit("-"), year.cast("string")),
        "Week_Number": F.weekofyear(day),
        "Day_of_Week": F.element_at(F.array(*[F.lit(d) for d in WEEKDAY_NAMES]), F.dayofweek(day)),
    }


def days_since(ts: Column, as_of: dt.date) -> Column:
    """Whole calendar days from the date of ``ts`` to ``as_of``; negative when later."""
    return F.datediff(F.lit(as_of), F.to_date(ts))


def round_half_even(x: Column) -> Column:
    """Nearest integer, ties to even (2.5 -> 2, 3.5 -> 4), as a double."""
    return F.rint(x)


def rounded_ratio(a: Column, b: Column, places: int = 2) -> Column:
    """``a / b`` as a double rounded to ``places`` decimals: scale, round half-even, unscale.

    NULL when ``b`` is 0.
    """
    scale = float(10**places)
    return F.rint(F.try_divide(a.cast("double"), b.cast("double")) * F.lit(scale)) / F.lit(scale)


def threshold_flag(predicate: Column) -> Column:
    """1 where ``predicate`` holds, else 0 (NULL counts as not holding)."""
    return F.when(predicate, F.lit(1)).otherwise(F.lit(0))


def nullify_non_finite(x: Column) -> Column:
    """Positive and negative infinity and NaN become NULL."""
    return F.when(~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))), x)


def cutoff_predicate(ts: Column, end_date: dt.date) -> Column:
    """True for timestamps on or before the whole of ``end_date`` (23:59:59.999999 included)."""
    return F.to_date(ts) <= F.lit(end_date)
