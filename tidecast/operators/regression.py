"""A ridge regression per series on trend, weekday and time of year.

The fit needs only sums of products of the inputs, so Spark adds them up with partial
aggregation and one row per series is left to solve, however long the series are.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EPOCH = dt.date(2018, 1, 1)
#: Constant, trend, seven weekdays, sine and cosine of the year.
SIZE = 11


def inputs(ds: Column) -> list[Column]:
    """What the forecast of a date is linear in. Time is in years since EPOCH."""
    years = F.datediff(ds, F.lit(EPOCH)) / F.lit(365.25)
    weekdays = [(F.dayofweek(ds) == day).cast("double") for day in range(1, 8)]
    return [F.lit(1.0), years, *weekdays, F.sin(2 * np.pi * years), F.cos(2 * np.pi * years)]


def fit(train: DataFrame, penalty: float = 1.0) -> DataFrame:
    """``(unique_id, weights)`` minimising the squared errors plus ``penalty`` times the squared weights but the constant."""
    rows = train.select("unique_id", "y", *[x.alias(f"x{i}") for i, x in enumerate(inputs(F.col("ds")))])
    pairs = [(i, j) for i in range(SIZE) for j in range(i, SIZE)]
    sums = rows.groupBy("unique_id").agg(
        F.array(*[F.sum(F.col(f"x{i}") * F.col(f"x{j}")) for i, j in pairs]).alias("products"),
        F.array(*[F.sum(F.col(f"x{i}") * F.col("y")) for i in range(SIZE)]).alias("target"))
    rows_at, columns_at = np.array(pairs).T
    ridge = np.diag([0.0] + [penalty] * (SIZE - 1))

    def solve(batches):
        for pdf in batches:
            if len(pdf):
                left = np.zeros((len(pdf), SIZE, SIZE))
                left[:, rows_at, columns_at] = left[:, columns_at, rows_at] = np.stack(pdf["products"])
                weights = np.linalg.solve(left + ridge, np.stack(pdf["target"])[:, :, None])[:, :, 0]
                yield pd.DataFrame({"unique_id": pdf["unique_id"], "weights": list(weights)})

    return sums.mapInPandas(solve, "unique_id string, weights array<double>")


def forecast(weights: DataFrame, calendar: DataFrame) -> DataFrame:
    """``(unique_id, step, ds, y_hat)`` for every calendar row."""
    y_hat = sum((F.get("weights", F.lit(i)) * x for i, x in enumerate(inputs(F.col("ds")))), F.lit(0.0))
    return calendar.join(weights, "unique_id").select("unique_id", "step", "ds", y_hat.alias("y_hat"))
