"""The two rounding rules used for published figures.

Cleaned tables (asset ages, stored metrics) round the value scaled by 100 to the
nearest integer with ties to even; reports round the scaled value with ties away
from zero. Scaling explicitly keeps results identical across engines.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even_2(c: Column) -> Column:
    return F.rint(c * F.lit(100.0)) / F.lit(100.0)


def round_half_up_2(c: Column) -> Column:
    return F.round(c * F.lit(100.0), 0) / F.lit(100.0)
