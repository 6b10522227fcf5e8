"""Statistics as native column expressions (no Python UDFs).

Degenerate inputs never raise: correlation of a constant or one-row group,
coefficient of variation with a zero mean and similar cases give null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def safe_corr(x: Column | str, y: Column | str) -> Column:
    """Pearson correlation aggregate; null for n < 2 or a constant side."""
    x = F.col(x) if isinstance(x, str) else x
    y = F.col(y) if isinstance(y, str) else y
    both = x.isNotNull() & y.isNotNull()
    spread = lambda c: F.min(F.when(both, c)) < F.max(F.when(both, c))
    # a constant side is told by its extremes: its computed deviation may be a little above 0
    return F.when(spread(x) & spread(y), F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y)))


def corr_from_sums(n: Column, sx: Column, sy: Column, sxx: Column, syy: Column,
                   sxy: Column) -> Column:
    """Pearson r from the six sums; null when either side has no spread.

    With integer-valued inputs the sums are exact, so r carries no
    cancellation error however many rows were summed.
    """
    cov = n * sxy - sx * sy
    vx = n * sxx - sx * sx
    vy = n * syy - sy * sy
    return F.when((vx > 0) & (vy > 0), cov / F.sqrt(vx * vy))


def exact_quantile(c: Column | str, q: float) -> Column:
    """Exact quantile with linear interpolation at position q(n-1)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.percentile(c, F.lit(q))


def cv(std: Column, mean: Column) -> Column:
    """Coefficient of variation std / mean; null when std is null or mean is 0."""
    return F.when(mean != 0, std / mean)
