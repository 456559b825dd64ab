"""Amount rules for order lines and product costs.

Both sales repairs read the raw row: neither sees the other's result, so
repaired sales need not equal quantity times repaired price. Compute them
in one projection over the raw columns.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from strata.functions.text import _c


INT_MIN, INT_MAX = -(2**31), 2**31 - 1


def checked_int(value: Column, what: str) -> Column:
    """A 64-bit value as a 32-bit int; raises when it does not fit, whatever the ANSI setting."""
    fits = value.between(INT_MIN, INT_MAX)
    failure = F.raise_error(F.concat(F.lit(f"32-bit overflow in {what}: "), value.cast("string")))
    return F.when(value.isNull() | fits, value.cast("int")).otherwise(failure.cast("int"))


def repair_sales(sales: Column | str, qty: Column | str, price: Column | str) -> Column:
    """Quantity times |price| when sales is NULL, <= 0, or differs from it; else sales.

    A comparison with a NULL operand counts as no difference. The product is
    computed in 64 bits and must fit in 32 bits, or the job fails.
    """
    s, q, p = _c(sales), _c(qty), _c(price)
    expected = q.cast("bigint") * F.abs(p.cast("bigint"))
    bad = s.isNull() | (s <= 0) | F.coalesce(s.cast("bigint") != expected, F.lit(False))
    return F.when(bad, checked_int(expected, "sales repair")).otherwise(s)


def repair_price(sales: Column | str, qty: Column | str, price: Column | str) -> Column:
    """Raw sales / quantity, truncated toward zero, when price is NULL or <= 0."""
    s, q, p = _c(sales), _c(qty), _c(price)
    derived = _int_div(s, q)
    return F.when(p.isNull() | (p <= 0), derived).otherwise(p)


def _int_div(s: Column, q: Column) -> Column:
    # `div` truncates toward zero like integer division in the source system.
    return checked_int(F.call_function("div", s.cast("bigint"), F.nullif(q, F.lit(0)).cast("bigint")), "price repair")


def default_cost(c: Column | str) -> Column:
    """NULL cost becomes 0.00; negative costs are kept."""
    return F.coalesce(_c(c), F.lit(0)).cast("decimal(10,2)")
