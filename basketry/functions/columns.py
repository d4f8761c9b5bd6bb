"""Column expressions shared by the jobs.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never move rows into Python.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Largest magnitude a DECIMAL(10,2) money column can hold is 99,999,999.99.
MONEY_LIMIT = "100000000.00"


def month_start(ts: Column | str) -> Column:
    """First instant of the calendar month of a TIMESTAMP_NTZ, no zone shift.

    ``date_trunc`` would return a zoned TIMESTAMP, which shifts the result by
    the session time zone; truncating the date and casting back keeps the
    wall-clock month.
    """
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.trunc(c.cast("date"), "month").cast("timestamp_ntz")


def day_start(ts: Column | str) -> Column:
    c = F.col(ts) if isinstance(ts, str) else ts
    return c.cast("date").cast("timestamp_ntz")


def months_between_starts(later: Column, earlier: Column) -> Column:
    """Whole calendar months from ``earlier`` to ``later`` (both month starts)."""
    return (
        (F.year(later) - F.year(earlier)) * 12 + (F.month(later) - F.month(earlier))
    ).cast("int")


def cents_from_double(raw: Column | str) -> Column:
    """Round a raw double to cents, half away from zero, as DECIMAL(38,2).

    The double is first written as its shortest decimal text, so 1.005 is
    read as 1.005 (giving 1.01) rather than its binary neighbour 1.00499...;
    decimal rounding in Spark is half-up, i.e. away from zero, and the text keeps
    all its places until then. NaN, infinities, null and amounts of ten billion
    or more give null.
    """
    c = F.col(raw) if isinstance(raw, str) else raw
    text = F.when(~F.isnan(c), c.cast("string"))
    return F.round(text.try_cast("decimal(38,28)"), 2)


def money_fits(rounded: Column) -> Column:
    """True when a rounded amount fits DECIMAL(10,2)."""
    return F.abs(rounded) < F.lit(MONEY_LIMIT).cast("decimal(38,2)")


def conform_money(raw: Column | str) -> tuple[Column, Column]:
    """(amount as DECIMAL(10,2) or null, ok flag) for a raw double.

    ok is false for NaN, infinities and amounts whose rounded magnitude is
    100000000.00 or more; a null input is a missing value, not a bad one, so
    it gives (null, true).
    """
    c = F.col(raw) if isinstance(raw, str) else raw
    rounded = cents_from_double(c)
    ok = c.isNull() | (rounded.isNotNull() & money_fits(rounded))
    amount = F.when(ok, rounded.cast("decimal(10,2)"))
    return amount, ok


def brand_of(name: Column | str) -> Column:
    """Brand part of a product name: the text before the first double space.

    A name without a double space is its own brand; nothing is trimmed or
    case-folded.
    """
    c = F.col(name) if isinstance(name, str) else name
    return F.substring_index(c, "  ", 1)


def chart_label(id_col: Column | str, name_col: Column | str) -> Column:
    """``"<id> - <name>"`` with the name exactly as stored."""
    i = F.col(id_col) if isinstance(id_col, str) else id_col
    n = F.col(name_col) if isinstance(name_col, str) else name_col
    return F.concat(i.cast("string"), F.lit(" - "), n)


def exact_mean(total: Column, count: Column, scale: int = 6) -> Column:
    """``total / count`` rounded half away from zero to ``scale`` places.

    ``total`` is an exact decimal with at most 2 places (a money sum) and
    ``count`` a positive integer. Spark's own decimal average divides at a
    fixed scale and then rounds again, which can round a value just below a
    half up when the divisor is large; here the quotient is taken in whole
    units of 10^-scale and corrected with its exact remainder, so the one
    rounding step is exact for any count.
    """
    unit = F.lit(10**scale).cast("decimal(20,0)")
    n = count.cast("decimal(20,0)")
    a = F.abs(total) * unit  # an integral value: total has at most 2 places
    q0 = F.floor(a / n)
    r0 = a - q0 * n
    q1 = F.when(r0 < 0, q0 - 1).when(r0 >= n, q0 + 1).otherwise(q0)
    r1 = a - q1 * n
    q = F.when(r1 * 2 >= n, q1 + 1).otherwise(q1)
    signed = F.when(total < 0, -q).otherwise(q)
    return (signed / unit).cast(f"decimal({18 + scale},{scale})")


def exact_floor_div(x: Column, d: Column) -> Column:
    """floor(x / d) for exact decimals with d > 0, immune to division rounding.

    Spark divides decimals at a bounded scale and rounds; a quotient just
    below an integer can round up to it. The candidate is corrected with
    exact products.
    """
    q = F.floor(x / d)
    q = F.when(q * d > x, q - 1).otherwise(q)
    return F.when((q + 1) * d <= x, q + 1).otherwise(q)


def ntz(value: dt.datetime) -> Column:
    """A TIMESTAMP_NTZ literal of a wall-clock time, with no time zone applied.

    ``lit(datetime)`` makes a zoned TIMESTAMP from the Python process's zone,
    and casting that to TIMESTAMP_NTZ uses the session's zone; going through
    the text keeps the wall clock whatever either zone is.
    """
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")
