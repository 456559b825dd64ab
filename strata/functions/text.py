"""String rules for codes, keys and names.

Source systems compare text case-insensitively and ignore trailing spaces,
but not leading ones. `key` reproduces that equality for joins; `code`
(trim both ends, upper-case) is the form the decoding rules compare.
Only the space character is trimmed: tabs and other whitespace survive.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def code(c: Column | str) -> Column:
    """Trimmed, upper-cased value: the form compared by code decoders."""
    return F.upper(F.trim(_c(c)))


def key(c: Column | str) -> Column:
    """Upper-cased value without trailing spaces: the form used for key equality."""
    return F.upper(F.rtrim(_c(c)))


def trim_spaces(c: Column | str) -> Column:
    """Strip leading and trailing spaces; tabs and inner spaces are kept."""
    return F.trim(_c(c))


def extract_category_id(prd_key: Column | str) -> Column:
    """First five characters of the trimmed product key, '-' written '_'."""
    return F.translate(F.substring(F.trim(_c(prd_key)), 1, 5), "-", "_")


def extract_product_number(prd_key: Column | str) -> Column:
    """Characters 7 onward of the untrimmed key, at most its right-trimmed length.

    A key shorter than seven characters gives '' (not NULL); a leading space
    shifts the split, so ' BK-MT-M400' gives '-M400'.
    """
    c = _c(prd_key)
    return F.call_function("substring", c, F.lit(7), F.length(F.rtrim(c)))


def strip_id_prefix(cid: Column | str, prefix: str = "NAS") -> Column:
    """Remove one leading prefix in any letter case, without trimming first."""
    c = _c(cid)
    n = len(prefix)
    return F.when(
        F.upper(F.substring(c, 1, n)) == prefix.upper(),
        F.call_function("substr", c, F.lit(n + 1)),
    ).otherwise(c)


def strip_id_separators(cid: Column | str, separator: str = "-") -> Column:
    """Remove every separator character from an id."""
    return F.replace(_c(cid), F.lit(separator), F.lit(""))
