"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.  Divisions that can meet a zero denominator use
``try_divide`` (ANSI mode raises on x / 0).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from staysort import config


def col_or_lit(c) -> Column:
    return c if isinstance(c, Column) else F.col(c)


def safe_div(num, den) -> Column:
    """num / den, NULL when den is 0 or NULL."""
    return F.try_divide(col_or_lit(num), col_or_lit(den))


def smoothed_rate(successes, n, prior_count: float = config.PRIOR_COUNT, prior_rate: float = config.PRIOR_RATE) -> Column:
    """Bayesian-smoothed rate (successes + C*p) / (n + C)."""
    return (col_or_lit(successes) + F.lit(prior_count * prior_rate)) / (col_or_lit(n) + F.lit(float(prior_count)))


def price_log(price="price_usd") -> Column:
    """ln(1 + max(price, 0))."""
    return F.log1p(F.greatest(col_or_lit(price), F.lit(0.0)))


def power_law(position, alpha, beta) -> Column:
    """Examination propensity alpha * max(position, 1) ** -beta."""
    return col_or_lit(alpha) * F.pow(F.greatest(col_or_lit(position).cast("double"), F.lit(1.0)), -col_or_lit(beta))


def ips_raw_weight(clicked, propensity) -> Column:
    """1 / max(propensity, 1e-6) for clicked rows, 1 otherwise."""
    return F.when(
        col_or_lit(clicked) == 1, F.lit(1.0) / F.greatest(col_or_lit(propensity), F.lit(config.MIN_PROPENSITY))
    ).otherwise(F.lit(1.0))


def pearson(x, y) -> Column:
    """Pearson correlation over rows where both are non-NULL; NULL without variance or under 2 rows.

    ``corr`` raises under ANSI mode when a side is constant, so the ratio is
    taken with ``try_divide`` on sample moments.
    """
    xc, yc = col_or_lit(x).cast("double"), col_or_lit(y).cast("double")
    both = xc.isNotNull() & yc.isNotNull()
    xs, ys = F.when(both, xc), F.when(both, yc)
    den = F.stddev_samp(xs) * F.stddev_samp(ys)
    r = F.try_divide(F.covar_samp(xs, ys), F.when(den > 0, den))
    return F.when(F.count(xs) >= 2, F.least(F.greatest(r, F.lit(-1.0)), F.lit(1.0)))


def count_true(conds: Sequence[Column]) -> Column:
    """Row-wise number of true conditions (NULL counts as false)."""
    total = F.lit(0)
    for c in conds:
        total = total + F.when(c, 1).otherwise(0)
    return total


def equal_width_bin(x, lo, hi, n: int) -> Column:
    """1-based bin of x over [lo, hi] with n equal bins; the last bin includes hi.

    Everything falls in bin 1 when the range is empty.
    """
    xc, loc, hic = col_or_lit(x), col_or_lit(lo), col_or_lit(hi)
    width = (hic - loc) / F.lit(float(n))
    raw = F.floor(F.try_divide(xc - loc, F.when(width > 0, width))).cast("int") + 1
    return F.when(width > 0, F.least(F.greatest(raw, F.lit(1)), F.lit(n))).otherwise(F.lit(1))


def round_half_away(x, digits: int = 2) -> Column:
    """Round half away from zero (Spark ``round`` on doubles is HALF_UP on the decimal text)."""
    return F.round(col_or_lit(x), digits)
