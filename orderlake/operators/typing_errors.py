"""Codes that differ by one typing error, found without comparing every pair.

Two codes that are one character apart agree once the right character is left out of one or
both. Each code is therefore indexed under itself and under every text that leaving out one
character gives; only codes that meet there are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _with_one_left_out(code: Column) -> Column:
    """The code itself and every text that it becomes without one of its characters."""
    shorter = F.transform(
        F.sequence(F.lit(1), F.length(code)),
        lambda i: F.concat(F.substring(code, F.lit(1), i - 1), F.substring(code, i + 1, F.length(code))),
    )
    return F.array_distinct(F.concat(F.array(code), F.when(F.length(code) > 0, shorter).otherwise(F.array().cast("array<string>"))))


def one_error_apart(asked: DataFrame, known: DataFrame) -> DataFrame:
    """asked, known, edits: the pairs of codes that are equal (0) or one error apart (1).

    Both tables have a column ``code``. An error is one character put in, left out or typed
    wrongly. Null codes match nothing; repeated ones count once.
    """
    indexed = lambda codes, name: codes.select(F.col("code").alias(name)).where(F.col(name).isNotNull()).distinct().withColumn(
        "_variant", F.explode(_with_one_left_out(F.col(name)))
    )
    met = indexed(asked, "asked").join(indexed(known, "known"), "_variant").select("asked", "known").distinct()
    return met.withColumn("edits", F.levenshtein("asked", "known")).where(F.col("edits") <= 1)
