"""Statistics written as aggregate expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def pearson(y: str | Column, x: str | Column) -> Column:
    """Sample Pearson correlation over rows where both sides are non-NULL.

    Written as sxy / sqrt(sxx * syy) so that fewer than two pairs or a
    constant side give NULL instead of an error; Spark's ``corr`` raises
    on a zero variance under ANSI mode.
    """
    y = F.col(y) if isinstance(y, str) else y
    x = F.col(x) if isinstance(x, str) else x
    return F.try_divide(F.regr_sxy(y, x), F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x)))
