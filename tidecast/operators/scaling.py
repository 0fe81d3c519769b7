"""Scalers fitted on training rows and applied to all rows, with statistics kept for the inverse.

Statistics are small tables (one row per window position, per series, or one
row in all), computed with partial aggregation. Per-series statistics join on
the series key; global and per-position statistics enter the plan as scalar
subqueries (per-position ones as arrays whose length is the window length).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidecast.operators.series import by_series


def fit_minmax_positions(train_samples: DataFrame, column: str = "x") -> DataFrame:
    """``(pos, lo, hi)``: min and max of each window position over training samples."""
    exploded = train_samples.select(F.posexplode(column).alias("pos", "_v"))
    return exploded.groupBy("pos").agg(F.min("_v").alias("lo"), F.max("_v").alias("hi"))


def fit_minmax_windows(train: DataFrame, w: int) -> DataFrame:
    """``fit_minmax_positions`` of all windows of ``w`` values in ``train``, without building them.

    ``train`` holds the panel rows up to the last training day. A row stands in the windows
    after it, at every position from ``_first`` to ``_last``: at all of them but near the ends
    of its series. Rows with the same range are reduced together, so that the positions of a
    few thousand ranges are unfolded rather than those of every window.
    """
    row = F.row_number().over(by_series())
    ranked = train.select("y", row.alias("_row"), F.count("*").over(by_series().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing)).alias("_rows"))
    served = ranked.select("y", F.greatest(F.col("_row") - F.col("_rows") + w, F.lit(0)).cast("int").alias("_first"),
                           F.least(F.col("_row") - 1, F.lit(w - 1)).cast("int").alias("_last"))
    ranges = served.filter("_first <= _last").groupBy("_first", "_last").agg(F.min("y").alias("lo"), F.max("y").alias("hi"))
    return ranges.select(F.explode(F.sequence("_first", "_last")).alias("pos"), "lo", "hi").groupBy("pos").agg(
        F.min("lo").alias("lo"), F.max("hi").alias("hi"))


def _with_stat_arrays(samples: DataFrame, stats: DataFrame) -> DataFrame:
    """``samples`` plus ``_lo`` and ``_hi``: the per-position bounds as arrays, from scalar subqueries."""
    ordered = F.sort_array(F.collect_list(F.struct("pos", "lo", "hi")))
    arrays = stats.agg(ordered.alias("_s"))
    lo = arrays.select(F.transform("_s", lambda s: s["lo"])).scalar()
    hi = arrays.select(F.transform("_s", lambda s: s["hi"])).scalar()
    return samples.withColumn("_lo", lo).withColumn("_hi", hi)


def _minmax(v: Column, lo: Column, hi: Column) -> Column:
    return F.when(hi == lo, F.lit(0.0)).otherwise((v - lo) / (hi - lo))


def apply_minmax_positions(samples: DataFrame, stats: DataFrame, column: str = "x",
                           name: str = "x_scaled") -> DataFrame:
    """Scale x[i] by lo_i and hi_i (0 where they are equal); later samples may leave [0, 1]."""
    joined = _with_stat_arrays(samples, stats)
    scaled = F.transform(column, lambda v, i: _minmax(v, F.element_at("_lo", i + 1), F.element_at("_hi", i + 1)))
    return joined.withColumn(name, scaled).drop("_lo", "_hi")


def invert_minmax_positions(samples: DataFrame, stats: DataFrame, column: str = "x_scaled",
                            name: str = "x") -> DataFrame:
    """Map scaled windows back to values."""
    joined = _with_stat_arrays(samples, stats)
    back = F.transform(column, lambda v, i: F.element_at("_lo", i + 1) + v * (F.element_at("_hi", i + 1) - F.element_at("_lo", i + 1)))
    return joined.withColumn(name, back).drop("_lo", "_hi")


def fit_minmax(train: DataFrame, column: str = "target") -> DataFrame:
    """One row ``(lo, hi)``: the global min and max of ``column`` over training rows."""
    return train.agg(F.min(column).alias("lo"), F.max(column).alias("hi"))


def apply_minmax(df: DataFrame, stats: DataFrame, column: str = "target", name: str = "target_scaled") -> DataFrame:
    """``(column - lo) / (hi - lo)``, 0 when hi equals lo."""
    lo, hi = stats.select("lo").scalar(), stats.select("hi").scalar()
    return df.withColumn(name, _minmax(F.col(column), lo, hi))


def invert_minmax(df: DataFrame, stats: DataFrame, column: str = "target_scaled", name: str = "target") -> DataFrame:
    """``lo + scaled * (hi - lo)``."""
    lo, hi = stats.select("lo").scalar(), stats.select("hi").scalar()
    return df.withColumn(name, lo + F.col(column) * (hi - lo))


def fit_robust(train: DataFrame, key: str = "unique_id", value: str = "y") -> DataFrame:
    """``(key, shift, scale)``: the median and the median absolute deviation (1 when it is 0) per series."""
    shift = train.groupBy(key).agg(F.median(value).alias("shift"))
    dev = train.join(shift, key).select(key, "shift", F.abs(F.col(value) - F.col("shift")).alias("_dev"))
    mad = dev.groupBy(key, "shift").agg(F.median("_dev").alias("_mad"))
    scale = F.when(F.col("_mad") == 0, F.lit(1.0)).otherwise(F.col("_mad"))
    return mad.select(key, "shift", scale.alias("scale"))


def apply_robust(df: DataFrame, stats: DataFrame, key: str = "unique_id", value: str = "y",
                 name: str = "y_scaled") -> DataFrame:
    """``(value - shift) / scale`` for series with statistics; others are dropped."""
    joined = df.join(stats, key)
    return joined.withColumn(name, (F.col(value) - F.col("shift")) / F.col("scale"))


def invert_robust(df: DataFrame, stats: DataFrame, key: str = "unique_id", value: str = "y_hat_scaled",
                  name: str = "y_hat") -> DataFrame:
    """``scaled * scale + shift``, undoing the robust scaling of forecasts."""
    joined = df.join(stats, key)
    return joined.withColumn(name, F.col(value) * F.col("scale") + F.col("shift")).drop("shift", "scale")


def robust_scale(labelled: DataFrame) -> DataFrame:
    """Train and valid rows scaled by their series' training median and MAD."""
    train = labelled.filter(F.col("split") == "train")
    stats = fit_robust(train)
    kept = labelled.filter(F.col("split").isin("train", "valid"))
    return apply_robust(kept, stats).select("unique_id", "ds", "y_scaled", "shift", "scale")
