"""Strings one typing error apart, against an all-pairs comparison of strings made up for the test."""

import random

from strata.operators.edits import one_error_apart
from strata.plans.mistyped_ids import likely_customers


def one_error(text, alphabet):
    """Every string that one typing error makes of `text`."""
    cuts = [(text[:i], text[i:]) for i in range(len(text) + 1)]
    found = {a + b[1:] for a, b in cuts if b} | {a + c + b for a, b in cuts for c in alphabet}
    found |= {a + c + b[1:] for a, b in cuts if b for c in alphabet} | {a + b[1] + b[0] + b[2:] for a, b in cuts if len(b) > 1}
    return found - {text}


def test_pairs_equal_all_pairs(spark):
    chosen = random.Random(3)
    left, right = ([None, "", "a", "ß€"] + ["".join(chosen.choices("abc", k=chosen.randrange(7))) for _ in range(150)] for _ in range(2))
    found = one_error_apart(*(spark.createDataFrame([(s,) for s in side], "s string") for side in (left, right))).collect()
    expected = {(a, b) for a in left if a is not None for b in right if b is not None and b in one_error(a, "abcß€")}
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected


def test_only_customers_without_an_erp_row_are_meant(spark):
    customers = spark.createDataFrame([("CU10",), ("CU20",), ("cu35 ",), (None,)], "cst_key string")
    erp = spark.createDataFrame([("CU20",), ("CU30",), ("CU30",), ("CU53",), ("XX",), (None,)], "cid string")
    found = {tuple(r) for r in likely_customers(customers, erp).collect()}
    assert found == {("CU30", "CU10", 2), ("CU30", "CU35", 2), ("CU53", "CU35", 1)}
    assert likely_customers(customers, erp.limit(0)).count() == likely_customers(customers.limit(0), erp).count() == 0
