"""Similarity join of short strings that are one typing error apart."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _deletions(text: Column) -> Column:
    """The string itself, at place 0, and the string without each of its characters."""
    whole = F.struct(text.alias("rest"), F.lit(0).alias("at"), F.lit("").alias("char"))
    places = F.when(F.length(text) > 0, F.sequence(F.lit(1), F.length(text))).otherwise(F.array().cast("array<int>"))
    shorter = F.transform(
        places,
        lambda at: F.struct(
            F.concat(F.substring(text, F.lit(1), at - 1), F.substring(text, at + 1, F.length(text))).alias("rest"),
            at.alias("at"),
            F.substring(text, at, F.lit(1)).alias("char"),
        ),
    )
    return F.concat(F.array(whole), shorter)


def one_error_apart(left: DataFrame, right: DataFrame) -> DataFrame:
    """Pairs (`left`, `right`) of strings that differ by one wrong, missing, extra or swapped character.

    Both tables have one column of strings; repeats count once, NULL matches nothing and equal
    strings are no pair. Two such strings become equal when at most one character is deleted from
    each, so they meet in an equality join. Few strings share a deletion, as they can differ in one character only.
    """
    sides = []
    for name, strings in (("left", left), ("right", right)):
        text = F.col(strings.columns[0])
        distinct = strings.select(text.alias(name)).where(F.col(name).isNotNull()).distinct()
        deletion = F.explode(_deletions(F.col(name))).alias("deletion")
        sides.append(distinct.select(name, deletion).select(name, F.col("deletion.rest").alias("rest"), F.struct("deletion.at", "deletion.char").alias(f"{name}_cut")))
    a, b = F.col("left_cut"), F.col("right_cut")
    one_longer = (a["at"] == 0) | (b["at"] == 0)
    swapped = (F.abs(a["at"] - b["at"]) == 1) & (a["char"] == b["char"])
    met = sides[0].join(sides[1], "rest").where((F.col("left") != F.col("right")) & (one_longer | (a["at"] == b["at"]) | swapped))
    return met.select("left", "right").distinct()
