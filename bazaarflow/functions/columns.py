"""Column expressions shared by the jobs.

All of them are built from Spark's own functions, so they stay inside
whole-stage code generation and never call back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from bazaarflow.sources.schemas import PURCHASE_STATUSES


def int_div(a: Column, b: Column) -> Column:
    """Floor division of two non-negative integers, exact below 2**53."""
    a = a.cast("long")
    b = b.cast("long")
    return ((a - F.pmod(a, b)) / b).cast("long")


def hundredths_to_rating(hundredths: Column) -> Column:
    return (hundredths.cast("decimal(20,0)") / F.lit(100)).cast("decimal(3,2)")


def stored_rating(rating_sum: Column, rating_count: Column) -> Column:
    """Mean rating rounded half up once to two places, as a stored decimal(3,2).

    In hundredths this is (200*s + n) div (2*n) for sum s and count n.
    """
    s, n = rating_sum.cast("long"), rating_count.cast("long")
    return hundredths_to_rating(int_div(F.lit(200) * s + n, F.lit(2) * n))


def twice_rounded_rating(rating_sum: Column, rating_count: Column) -> Column:
    """Mean rating rounded half up to four places and then to two.

    This is what the rating lookup function returns: its intermediate is a
    four-place decimal, so 50 ratings of 4 and 51 of 5 give 4.51, where a
    single rounding gives 4.50.
    """
    s, n = rating_sum.cast("long"), rating_count.cast("long")
    ten_thousandths = int_div(F.lit(20000) * s + n, F.lit(2) * n)
    return hundredths_to_rating(int_div(ten_thousandths + F.lit(50), F.lit(100)))


def truncated_mean(total: Column, count: Column) -> Column:
    """Integer mean that truncates, as an integer AVG does: 4 and 5 give 4."""
    return int_div(total, count).cast("int")


def date_id(ts: Column) -> Column:
    """Calendar key yyyyMMdd as an int."""
    return (F.year(ts) * 10000 + F.month(ts) * 100 + F.dayofmonth(ts)).cast("int")


def month_start(ts: Column) -> Column:
    return F.trunc(F.to_date(ts), "month")


def hours_between(start: Column, end: Column) -> Column:
    """(end - start) in hours as a double; negative when end is earlier."""
    return F.timestamp_diff("MICROSECOND", start, end).cast("double") / F.lit(3.6e9)


def days_between_dates(start: Column, end: Column) -> Column:
    """Calendar days from the date of ``start`` to the date of ``end``."""
    return F.datediff(F.to_date(end), F.to_date(start))


def utf16_length(text: Column) -> Column:
    """Length in UTF-16 code units: a character outside the BMP counts 2."""
    return (F.octet_length(F.encode(text, "UTF-16LE")) / F.lit(2)).cast("int")


def longer_than(text: Column, limit: int) -> Column:
    """True when ``text`` has more than ``limit`` UTF-16 code units.

    UTF-16 never uses more than two units per character, so the encoding is
    only computed for text whose character count makes the answer unsure.
    """
    chars = F.length(text)
    return (chars > limit) | ((chars * 2 > limit) & (utf16_length(text) > limit))


def lower_rtrim(text: Column) -> Column:
    """Lower-cased, without trailing blanks (U+0020); leading blanks stay."""
    return F.rtrim(F.lower(text))


def lower_trim(text: Column) -> Column:
    """Lower-cased, without leading or trailing blanks (U+0020)."""
    return F.trim(F.lower(text))


def is_purchase_status(status: Column) -> Column:
    """Order status that counts as a purchase; compared exactly."""
    return status.isin(*PURCHASE_STATUSES)


def line_amount(unit_price: Column, quantity: Column) -> Column:
    """unit price x quantity, exact: decimal(10,2) x int gives decimal(21,2)."""
    return unit_price * quantity
