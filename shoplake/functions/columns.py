"""Date, flag, classification and money expressions shared by the models."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from shoplake.schemas import MONEY, SHARE

_MICROS_PER_DAY = 86_400_000_000


def utc_date(ts: Column | str) -> Column:
    """Calendar day of an instant in UTC, whatever the session time zone."""
    micros = F.unix_micros(F.col(ts) if isinstance(ts, str) else ts)
    days = (micros - F.pmod(micros, F.lit(_MICROS_PER_DAY))) / F.lit(_MICROS_PER_DAY)
    return F.date_from_unix_date(days.cast("int"))


def month_start(day: Column | str) -> Column:
    """First day of the month of a DATE, as a DATE."""
    return F.trunc(F.col(day) if isinstance(day, str) else day, "month")


def month_label(day: Column | str) -> Column:
    """English month and year, e.g. ``February 2024``."""
    return F.date_format(F.col(day) if isinstance(day, str) else day, "MMMM yyyy")


def months_between_months(start: Column, end: Column) -> Column:
    """Whole calendar months from ``start`` to ``end`` (both DATEs), as bigint."""
    return ((F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)).cast("long")


def is_paid(status: Column | str) -> Column:
    """Completed order: status is exactly ``paid``; NULL gives false.

    Written as a null-safe equality so the predicate reaches the Parquet scan.
    """
    return (F.col(status) if isinstance(status, str) else status).eqNullSafe(F.lit("paid"))


def contains_ci(text: Column | str, needle: str) -> Column:
    """Lower-cased text contains ``needle`` anywhere; NULL text gives false."""
    col = F.col(text) if isinstance(text, str) else text
    return F.coalesce(F.lower(col).contains(needle.lower()), F.lit(False))


# Placeholder marketing channel by remainder of the order id divided by 5.
CHANNEL_LABELS = ("Referral", "Google Shopping", "Meta Ads", "Organic / Direct", "Google Search")


def channel_by_order_id(order_id: Column | str, labels: tuple[str, ...] = CHANNEL_LABELS) -> Column:
    """Channel from ``order_id mod len(labels)``; the remainder takes the dividend's sign,
    so a negative id matches no label and gives NULL."""
    col = F.col(order_id) if isinstance(order_id, str) else order_id
    rem = col.cast("long") % F.lit(len(labels))
    expr = None
    for i, label in enumerate(labels):
        expr = F.when(rem == i, label) if expr is None else expr.when(rem == i, label)
    return expr


# Lifetime-value tier thresholds on total revenue.
HIGH_VALUE_MIN = 200
MID_VALUE_MIN = 80


def ltv_tier(revenue: Column | str, high: float = HIGH_VALUE_MIN, mid: float = MID_VALUE_MIN) -> Column:
    """First match wins: >= high 'High Value', >= mid 'Mid Value', > 0 'Low Value', else 'No Purchase'."""
    r = F.coalesce(F.col(revenue) if isinstance(revenue, str) else revenue, F.lit(0))
    return (F.when(r >= F.lit(high), "High Value")
            .when(r >= F.lit(mid), "Mid Value")
            .when(r > 0, "Low Value")
            .otherwise("No Purchase"))


def to_money(x: Column) -> Column:
    return x.cast(MONEY)


def round_money(x: Column) -> Column:
    """Round half away from zero to cents, as decimal(18,2)."""
    return F.round(x, 2).cast(MONEY)


def round_share(x: Column) -> Column:
    """Round half away from zero to 4 places, as decimal(18,4)."""
    return F.round(x, 4).cast(SHARE)


def safe_ratio(num: Column, den: Column) -> Column:
    """``num / den`` with NULL for a zero or NULL denominator.

    Both sides are narrowed to decimal(18,2) first so the quotient keeps 20 places and
    rounding it afterwards happens once.
    """
    return F.try_divide(num.cast(MONEY), den.cast(MONEY))
