"""Text labels of run reports.

Numbers are formatted by Python's correctly rounded formatting, which rounds
the exact binary value to nearest with ties to even (0.125 shows as 0.12);
Spark's ``format_string`` rounds the decimal text half up instead. The work
is a vectorized pandas function over Arrow batches, on report rows only.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _fixed(values: pd.Series, digits: int) -> pd.Series:
    # Nulls arrive as NaN; callers keep nulls out, so NaN here is a real NaN ("nan").
    return values.map(lambda v: f"{float(v):.{digits}f}")


@F.pandas_udf(T.StringType())
def _two_decimals(values: pd.Series) -> pd.Series:
    return _fixed(values, 2)


@F.pandas_udf(T.StringType())
def _four_decimals(values: pd.Series) -> pd.Series:
    return _fixed(values, 4)


def fixed_decimals(value: Column, digits: int) -> Column:
    """``value`` as text with ``digits`` decimals (2 or 4), exact-binary rounding, ties to even."""
    kernels = {2: _two_decimals, 4: _four_decimals}
    if digits not in kernels:
        raise ValueError("digits must be 2 or 4")
    return F.when(value.isNotNull(), kernels[digits](value.cast("double")))


def artifact_name(prefix: str, run_date) -> Column:
    """``prefix`` followed by the run date as yyyy-MM-dd."""
    return F.concat(F.lit(prefix), F.date_format(F.lit(run_date).cast("date"), "yyyy-MM-dd"))


def percent_label(fraction: Column, title: str = "WMAPE") -> Column:
    """``"<title>: 12.34%"`` from a fraction; null when the fraction is null."""
    return F.when(fraction.isNotNull(), F.concat(F.lit(f"{title}: "), fixed_decimals(fraction * 100, 2), F.lit("%")))


def epoch_line(epoch: Column, epochs: Column, loss: Column) -> Column:
    """``"Epoch [e/E], Loss: 0.1234"``."""
    return F.concat(
        F.lit("Epoch ["), epoch.cast("string"), F.lit("/"), epochs.cast("string"), F.lit("], Loss: "), fixed_decimals(loss, 4)
    )
