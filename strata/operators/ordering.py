"""Sort specifications shared by windows and numbering."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def ascending_nulls_first(columns: Sequence[str]) -> list[Column]:
    return [F.col(c).asc_nulls_first() for c in columns]


def complete_order(leading: Sequence[str], all_columns: Sequence[str]) -> list[str]:
    """`leading` columns, then every other column in schema order: a total order on rows."""
    rest = [c for c in all_columns if c not in leading]
    return list(leading) + rest
