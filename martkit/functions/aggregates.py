"""Aggregate expressions over doubles that skip NaN values like nulls.

Sums are plain double sums: any magnitude counts and an infinite value gives an
infinite sum.  Adding in another order can change the last bits, so compare results
with a tolerance.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def number_sum(c: str | Column, skip_nan: bool = True) -> Column:
    """Sum of a double column; null over no values.

    With ``skip_nan`` NaN values are ignored like nulls; otherwise a NaN
    anywhere makes the sum NaN.
    """
    x = _col(c)
    return F.sum(F.when(~F.isnan(x), x)) if skip_nan else F.sum(x)
