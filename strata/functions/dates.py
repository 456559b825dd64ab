"""Date rules: integer yyyyMMdd dates and the load-time horizon."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from strata.functions.text import _c


def int_date_shape_ok(c: Column | str) -> Column:
    """True when the integer can spell a date: positive with exactly eight digits."""
    return _c(c).between(10_000_000, 99_999_999)


def _calendar_date(v: Column) -> Column:
    """The date named by an eight-digit yyyyMMdd integer, NULL if it names none.

    Built from integer parts with one validating constructor: no string
    formatting or pattern parsing, and compact generated code.
    """
    y = F.call_function("div", v, F.lit(10000))
    m = F.call_function("div", v, F.lit(100)) % 100
    d = v % 100
    zero = F.lit(0)
    return F.try_make_timestamp_ntz(y, m, d, zero, zero, zero).cast("date")


def parse_int_date(c: Column | str, on_invalid: str = "raise") -> Column:
    """Date spelled by a yyyyMMdd integer.

    NULL, zero, negative and non-8-digit values give NULL. An 8-digit value
    that is no calendar date raises (the load fails) unless on_invalid is
    'null', which gives NULL instead.
    """
    if on_invalid not in ("raise", "null"):
        raise ValueError("on_invalid must be 'raise' or 'null'")
    v = _c(c)
    parsed = _calendar_date(v)
    if on_invalid == "raise":
        failure = F.raise_error(F.concat(F.lit("impossible yyyyMMdd date: "), v.cast("string"))).cast("date")
        parsed = F.coalesce(parsed, failure)
    return F.when(int_date_shape_ok(v), parsed)


def impossible_int_date(c: Column | str) -> Column:
    """True for an 8-digit positive value that is no calendar date."""
    v = _c(c)
    return F.coalesce(int_date_shape_ok(v) & _calendar_date(v).isNull(), F.lit(False))


def load_time(as_of: _dt.datetime) -> Column:
    """`as_of` as a timestamp without time zone, the same in every session time zone."""
    return F.lit(as_of.isoformat(sep=" ")).cast("timestamp_ntz")


def null_future_date(c: Column | str, as_of: _dt.datetime) -> Column:
    """NULL when the date's midnight is later than as_of; no lower bound."""
    d = _c(c)
    return F.when(d.cast("timestamp_ntz") > load_time(as_of), F.lit(None).cast("date")).otherwise(d)


def whole_years_between(earlier: Column | str, later: Column | str) -> Column:
    """Completed years from `earlier` to `later` (a birthday on `later` counts)."""
    a, b = _c(earlier), _c(later)
    not_yet = (F.month(b) < F.month(a)) | ((F.month(b) == F.month(a)) & (F.dayofmonth(b) < F.dayofmonth(a)))
    return F.year(b) - F.year(a) - F.when(not_yet, 1).otherwise(0)
