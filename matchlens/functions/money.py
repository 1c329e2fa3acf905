"""Market-value text such as `€1.25bn`, `€850.50m` or `€900k` to euros."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Scale suffixes, checked in this order as case-sensitive substrings.
MONEY_SCALES = (("bn", 1e9), ("m", 1e6), ("k", 1e3))


def parse_money(text: Column) -> Column:
    """Drop `€`, read the first run of digits and dots, scale by the first suffix found.

    A text without a number, or with an unparseable one such as `1.2.3`, gives NULL.
    A comma ends the number, so `€1,200m` reads as 1 × 1e6.
    """
    cleaned = F.replace(text, F.lit("€"), F.lit(""))
    digits = F.regexp_extract(cleaned, r"([0-9.]+)", 1)
    number = F.nullif(digits, F.lit("")).try_cast("double")
    scale = F.lit(1.0)
    for suffix, factor in reversed(MONEY_SCALES):
        scale = F.when(F.contains(cleaned, F.lit(suffix)), F.lit(factor)).otherwise(scale)
    return number * scale
