"""Forecast-error aggregates as Spark Column expressions.

Each function returns an aggregate Column, so it can be used in
``df.agg(...)`` or ``df.groupBy(keys).agg(...)`` and gets Spark's partial
(map-side) aggregation for free. NaN counts as missing everywhere: Spark's
``sum`` would otherwise propagate it.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Standard normal quantiles of the two-sided 80% and 90% prediction intervals.
Z_80 = 1.2815515655
Z_90 = 1.6448536270


def present(c: Column) -> Column:
    """``c`` as a double, with NaN turned into null."""
    c = c.cast("double")
    return F.nanvl(c, F.lit(None).cast("double"))


def abs_error(y: Column, y_hat: Column, mask: Column | None = None) -> Column:
    """Element-wise ``mask * |y - y_hat|``; null where either value is missing."""
    err = F.abs(present(y) - present(y_hat))
    return err if mask is None else present(mask) * err


def _ratio(num: Column, den: Column) -> Column:
    # A missing forecast leaves only the numerator, so an empty numerator is 0;
    # an empty or zero denominator gives null.
    return F.when(den.isNotNull(), F.try_divide(F.coalesce(num, F.lit(0.0)), den))


def wmape(y: Column, y_hat: Column) -> Column:
    """Weighted MAPE as a fraction: sum |y - y_hat| over rows with both, over sum |y| over rows with y."""
    return masked_wmape(y, y_hat, None)


def masked_wmape(y: Column, y_hat: Column, mask: Column | None = None) -> Column:
    """WMAPE with a 0/1 mask multiplying both sums; actuals divide, never forecasts."""
    y = present(y)
    y_hat = present(y_hat)
    m = F.lit(1.0) if mask is None else present(mask)
    num = F.sum(m * F.abs(y - y_hat))
    den = F.sum(m * F.abs(y))
    return _ratio(num, den)


def mse(y: Column, y_hat: Column) -> Column:
    """Mean squared error over rows where both values are present."""
    return F.avg(F.pow(present(y) - present(y_hat), 2))


def both_present(y: Column, y_hat: Column) -> Column:
    """Rows counted by ``mse``."""
    return F.count(present(y) - present(y_hat))


def sigma_from_band(lo: Column, hi: Column, z: float = Z_90) -> Column:
    """Standard deviation of a normal forecast from its central band at quantile ``z``."""
    return (present(hi) - present(lo)) / F.lit(2.0 * z)


def _nll_term(y: Column, mu: Column, sigma: Column) -> Column:
    y, mu, sigma = present(y), present(mu), present(sigma)
    ok = y.isNotNull() & mu.isNotNull() & sigma.isNotNull() & (sigma > 0)
    term = F.log(sigma) + F.lit(math.log(2 * math.pi) / 2) + F.pow((y - mu) / sigma, 2) / 2
    return F.when(ok, term)


def gaussian_nll(y: Column, mu: Column, sigma: Column) -> Column:
    """Mean negative log-likelihood of ``y`` under Normal(mu, sigma), over rows with all three and sigma > 0."""
    return F.avg(_nll_term(y, mu, sigma))


def gaussian_nll_count(y: Column, mu: Column, sigma: Column) -> Column:
    """Rows counted by ``gaussian_nll``."""
    return F.count(_nll_term(y, mu, sigma))


LOSSES = {"WMAPE": masked_wmape, "MSE": mse}


def loss_name(raw: Column) -> Column:
    """Canonical loss name: upper-cased with a trailing "()" removed, so "WMAPE()" equals "WMAPE"."""
    return F.regexp_replace(F.upper(F.trim(raw)), r"\(\)$", "")
