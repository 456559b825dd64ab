"""Code decoders: map a raw code to its business spelling.

Every decoder compares `code(c)` (trimmed, upper-cased) against a mapping and
falls back to a fixed value; the five source rules are configurations of
`decode_codes`.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from strata.functions.text import _c, code, key

# Marital status codes of the CRM customer extract.
MARITAL_STATUS = {"M": "Married", "S": "Single"}
# Gender codes of the CRM customer extract (full words are not codes there).
CRM_GENDER = {"M": "Male", "F": "Female"}
# Product line codes of the CRM product extract.
PRODUCT_LINE = {"M": "Mountain", "R": "Road", "S": "Other Sales", "T": "Touring"}
# Gender spellings of the ERP demographics extract.
ERP_GENDER = {"F": "Female", "FEMALE": "Female", "M": "Male", "MALE": "Male"}
# Country codes of the ERP location extract.
COUNTRY = {"DE": "Germany", "US": "United States", "USA": "United States"}

UNKNOWN = "n/a"
ERP_UNKNOWN = "N/A"


def decode_codes(c: Column | str, mapping: Mapping[str, str], otherwise: Column | str | None) -> Column:
    """`mapping[code(c)]`, else `otherwise` (a literal or a Column)."""
    normalized = code(c)
    expr = None
    for raw, decoded in mapping.items():
        cond = normalized == F.lit(raw)
        expr = F.when(cond, F.lit(decoded)) if expr is None else expr.when(cond, F.lit(decoded))
    fallback = otherwise if isinstance(otherwise, Column) else F.lit(otherwise)
    return expr.otherwise(fallback)


def decode_marital_status(c: Column | str) -> Column:
    return decode_codes(c, MARITAL_STATUS, UNKNOWN)


def decode_crm_gender(c: Column | str) -> Column:
    return decode_codes(c, CRM_GENDER, UNKNOWN)


def decode_product_line(c: Column | str) -> Column:
    return decode_codes(c, PRODUCT_LINE, UNKNOWN)


def decode_erp_gender(c: Column | str) -> Column:
    return decode_codes(c, ERP_GENDER, ERP_UNKNOWN)


def standardize_country(c: Column | str) -> Column:
    """Spell out known codes; blank or NULL is 'n/a'; anything else is kept as sent."""
    raw = _c(c)
    blank = raw.isNull() | (code(raw) == F.lit(""))
    return F.when(blank, F.lit(UNKNOWN)).otherwise(decode_codes(raw, COUNTRY, raw))


def prefer_source(primary: Column | str, fallback: Column | str) -> Column:
    """Primary value unless it is unknown ('n/a' in any case), then fallback, then 'n/a'."""
    p = _c(primary)
    return F.when(key(p) != F.lit(UNKNOWN.upper()), p).otherwise(F.coalesce(_c(fallback), F.lit(UNKNOWN)))
