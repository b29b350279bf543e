"""Vietnamese number notation: '.' groups thousands, ',' is the decimal point."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderlake.functions import patterns as P
from orderlake.functions.text import strip

AMOUNT_TYPE = "decimal(18,4)"


def normalised_amount(raw: Column) -> Column:
    """'1.898.148,50' -> '1898148.50'; null when the text cannot be a number."""
    plain = F.regexp_replace(F.regexp_replace(strip(raw), r"\.", ""), ",", ".")
    return F.when(plain.rlike(P.PLAIN_NUMBER), plain)


def parse_amount(raw: Column) -> Column:
    """Decimal value of an amount cell, or null for a blank, malformed or overflowing cell.

    Values are rounded half-up to four decimal places; ASCII digits only.
    """
    return normalised_amount(raw).try_cast(AMOUNT_TYPE)
