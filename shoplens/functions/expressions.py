"""Column expressions shared by the reports.

Every helper returns a plain ``Column`` built from Spark's own functions, so the
expressions stay inside whole-stage code generation and never reach Python.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

_EXACT = DecimalType(38, 0)

PURCHASE = "purchase"
VIEW = "view"
CART = "cart"

# Tier names, best first; the order every tier report is sorted in.
TIERS = ("Gold", "Silver", "Bronze")

# Three-letter day names for dayofweek() values 1 (Sunday) to 7 (Saturday).
DAY_NAMES = ("Sun", "Mon", "Tue", "Wed", "Thu", "Fri", "Sat")


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_type(event_type: str, column: str | Column = "event_type") -> Column:
    """True when the row's event type is exactly ``event_type`` (case-sensitive)."""
    return col(column) == F.lit(event_type)


def count_where(cond: Column) -> Column:
    """Rows for which ``cond`` is true; 0 for an empty group."""
    return F.coalesce(F.count_if(cond), F.lit(0)).cast("bigint")


def sum_where(value: str | Column, cond: Column) -> Column:
    """Sum of ``value`` over rows where ``cond`` holds; NULL values add nothing."""
    return F.sum(F.when(cond, col(value)))


def money_sum(value: str | Column, cond: Column | None = None) -> Column:
    """Sum of a decimal(18,2) amount as decimal(28,2), 0 when nothing is added."""
    v = col(value) if cond is None else F.when(cond, col(value))
    return F.coalesce(F.sum(v), F.lit(0).cast("decimal(28,2)")).cast("decimal(28,2)")


def cents(amount: str | Column) -> Column:
    """A money amount with two decimals as an exact whole number of cents."""
    return (col(amount) * F.lit(100)).cast(_EXACT)


def _half_up_quotient(num: Column, den: Column) -> Column:
    """round(num / den) to a whole number, halves away from zero, exactly.

    ``num`` and ``den`` are whole numbers (any integral or scale-0 decimal).
    Works in decimal(38,0) so that large money totals cannot overflow, and
    rounds with integer arithmetic so the result never depends on how a
    binary double happens to represent the quotient.
    """
    n = num.cast(_EXACT)
    d = den.cast(_EXACT)
    ad = F.abs(d)
    x = F.abs(n) * 2 + ad
    y = ad * 2
    q = (x - F.pmod(x, y)) / y
    sign = F.when((n < 0) != (d < 0), F.lit(-1)).otherwise(F.lit(1))
    return F.when(d != 0, sign * q)


def round_ratio(num: str | Column, den: str | Column, places: int = 2, factor: int = 1) -> Column:
    """``factor * num / den`` rounded half away from zero to ``places`` decimals.

    ``num`` and ``den`` must be whole numbers (counts, or money in cents). The
    result is a double; NULL when ``den`` is 0 or NULL.
    """
    scale = 10**places
    q = _half_up_quotient(col(num).cast(_EXACT) * F.lit(factor * scale), col(den))
    return (q.cast("double") / F.lit(float(scale))).cast("double")


def pct(num: str | Column, den: str | Column, places: int = 2) -> Column:
    """``100 * num / den`` rounded half away from zero; NULL on a zero divisor."""
    return round_ratio(num, den, places=places, factor=100)


def money_ratio(amount: str | Column, den: str | Column, places: int = 2) -> Column:
    """A money amount divided by a count, rounded half away from zero."""
    scale = 10**places
    q = _half_up_quotient(cents(amount) * F.lit(scale), col(den).cast(_EXACT) * F.lit(100))
    return (q.cast("double") / F.lit(float(scale))).cast("double")


def money_pct(part: str | Column, whole: str | Column, places: int = 2) -> Column:
    """``100 * part / whole`` for two money amounts, rounded half away from zero."""
    return round_ratio(cents(part), cents(whole), places=places, factor=100)


def round_half_up(value: str | Column, places: int) -> Column:
    """Rounds a floating value half away from zero (Spark's ``round``, never ``bround``)."""
    return F.round(col(value), places).cast("double")


def event_date(ts: str | Column = "event_time") -> Column:
    return F.to_date(col(ts))


def week_start(d: str | Column) -> Column:
    """The Monday on or before date ``d``."""
    return F.trunc(col(d), "week")


def week_display(monday: str | Column) -> Column:
    """Label of a week by its Monday: ``yyyy-MM-W<n>``, n = floor((day - 1) / 7) + 1.

    It numbers weeks within the Monday's month, so 2019-12-30 is ``2019-12-W5``;
    it is not an ISO week number.
    """
    m = col(monday)
    n = F.floor((F.dayofmonth(m) - 1) / 7) + 1
    return F.concat(F.date_format(m, "yyyy-MM"), F.lit("-W"), n.cast("string"))


def price_status(price: str | Column = "price") -> Column:
    """'Negative' below zero, 'Zero' at zero, otherwise 'Positive' (NULL included)."""
    p = col(price)
    return F.when(p < 0, "Negative").when(p == 0, "Zero").otherwise("Positive")


def day_name(dow: str | Column) -> Column:
    expr = None
    for i, name in enumerate(DAY_NAMES, start=1):
        expr = (F.when(col(dow) == i, name) if expr is None else expr.when(col(dow) == i, name))
    return expr


def is_weekday(ts: str | Column = "event_time") -> Column:
    """Monday to Friday (dayofweek 2 to 6)."""
    return F.dayofweek(col(ts)).between(2, 6)


def tier_order(segment: str | Column = "user_segment") -> Column:
    """1 for Gold, 2 for Silver, 3 for Bronze, 4 for anything else."""
    s = col(segment)
    return F.when(s == TIERS[0], 1).when(s == TIERS[1], 2).when(s == TIERS[2], 3).otherwise(4)


def ladder(value: str | Column, bounds: Sequence[tuple[float, str]], otherwise: str) -> Column:
    """Labels ``value`` by the first inclusive upper bound it does not exceed."""
    v = col(value)
    expr = None
    for bound, label in bounds:
        expr = F.when(v <= bound, label) if expr is None else expr.when(v <= bound, label)
    return expr.otherwise(otherwise)


def ladder_order(value: str | Column, bounds: Sequence[tuple[float, str]]) -> Column:
    """Position (1-based) of the bucket ``ladder`` would choose; overflow is last."""
    v = col(value)
    expr = None
    for i, (bound, _) in enumerate(bounds, start=1):
        expr = F.when(v <= bound, i) if expr is None else expr.when(v <= bound, i)
    return expr.otherwise(len(bounds) + 1)


def brand_key(brand: str | Column = "brand") -> Column:
    """Brand with surrounding white space removed and lower-cased; '(none)' when empty.

    Accents are kept. ``lower`` is Unicode-aware in Spark.
    """
    b = F.lower(F.regexp_replace(col(brand), r"^\s+|\s+$", ""))
    return F.when(b.isNull() | (b == ""), F.lit("(none)")).otherwise(b)


def top_category(code: str | Column = "category_code") -> Column:
    """The part of a dotted category path before its first dot; 'unknown' when missing."""
    c = col(code)
    head = F.substring_index(c, ".", 1)
    return F.when(c.isNull() | (c == ""), F.lit("unknown")).otherwise(head)


def computed_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Adds ``columns`` to ``df``, each computed a single time per row.

    Ordinary columns are put back into every expression that mentions them,
    filters included, so a parser behind twenty fields may run twenty times.
    """
    return df.select("*", F.inline(F.array(F.struct(*(column.alias(name) for name, column in columns.items())))))


def iso_parts_time(text: Column) -> Column:
    """The time in the first 19 characters of ``text`` (YYYY-MM-DD, any character, HH:MM:SS); NULL where there is none."""
    return F.try_make_timestamp_ntz(*(F.substring(text, start, size).try_cast("int")
                                      for start, size in ((1, 4), (6, 2), (9, 2), (12, 2), (15, 2), (18, 2))))
