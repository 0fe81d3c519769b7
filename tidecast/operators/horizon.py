"""The forecast horizon: its length and the future dates of each series."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def infer_horizon(valid: DataFrame) -> DataFrame:
    """One row, ``h``: distinct validation dates over all series together (0 when there are none)."""
    return valid.agg(F.count_distinct("ds").alias("h")).select(F.col("h").cast("bigint"))


def _step_date(last: Column, step: Column, freq: str) -> Column:
    if freq == "D":
        return F.date_add(last, step)
    if freq == "M":
        # add_months keeps the day of month (02-28 + 1 month is 03-28), so snap to the month end.
        return F.last_day(F.add_months(F.last_day(last), step))
    raise ValueError(f"unknown frequency {freq!r}; use 'D' or 'M'")


def future_calendar(train: DataFrame, h, freq: str = "D") -> DataFrame:
    """``(unique_id, step, ds)`` for steps 1..h after each series' last training date.

    ``h`` is an int or a one-row DataFrame with column ``h`` (as from
    ``infer_horizon``), which enters as a scalar subquery so the plan stays
    lazy. ``freq`` "D" counts calendar days, "M" month ends.
    """
    last = train.groupBy("unique_id").agg(F.max("ds").alias("_last"))
    if isinstance(h, DataFrame):
        last = last.withColumn("_h", h.select(F.col("h").cast("int")).scalar())
    else:
        last = last.withColumn("_h", F.lit(int(h)))
    # sequence(1, 0) would count down, so a horizon below 1 yields no steps.
    steps = F.when(F.col("_h") >= 1, F.sequence(F.lit(1), F.col("_h"))).otherwise(F.array().cast("array<int>"))
    exploded = last.select("unique_id", "_last", F.explode(steps).alias("step"))
    return exploded.select("unique_id", F.col("step").cast("int"), _step_date(F.col("_last"), F.col("step"), freq).alias("ds"))
