"""Filters and train/validation splits of a panel."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidecast.operators.ordering import global_position
from tidecast.operators.series import by_series_desc

DateLike = str | dt.date


def _date(d: DateLike):
    return F.lit(d if isinstance(d, dt.date) else dt.date.fromisoformat(d))


def filter_history(panel: DataFrame, start: DateLike = "2018-01-01") -> DataFrame:
    """Rows strictly after ``start``; a row dated exactly ``start`` is dropped."""
    return panel.filter(F.col("ds") > _date(start))


def filter_series(panel: DataFrame, ids) -> DataFrame:
    """Rows of the series in ``ids`` (exact match; an empty list keeps nothing)."""
    ids = list(dict.fromkeys(ids))
    if not ids:
        return panel.filter(F.lit(False))
    return panel.filter(F.col("unique_id").isin(ids))


def split_by_date(
    panel: DataFrame,
    start: DateLike = "2018-01-01",
    cutoff: DateLike = "2024-09-01",
    end: DateLike = "2024-12-20",
) -> DataFrame:
    """Label rows "train" (start < ds < cutoff) or "valid" (cutoff <= ds < end); drop the rest."""
    kept = panel.filter((F.col("ds") > _date(start)) & (F.col("ds") < _date(end)))
    label = F.when(F.col("ds") < _date(cutoff), F.lit("train")).otherwise(F.lit("valid"))
    return kept.withColumn("split", label)


def split_last_periods(panel: DataFrame, n: int = 12) -> DataFrame:
    """Label rows "test" from the n-th latest distinct date of the whole panel on, else "train".

    The distinct dates are one per calendar day, so the top-n runs on a small
    table and the cutoff enters the plan as a scalar subquery.
    """
    dates = panel.select("ds").distinct()
    cutoff = dates.orderBy(F.col("ds").desc()).limit(n).agg(F.min("ds")).scalar()
    label = F.when(F.col("ds") >= cutoff, F.lit("test")).otherwise(F.lit("train"))
    return panel.withColumn("split", label)


def split_validation_tail(train: DataFrame, n: int = 30) -> DataFrame:
    """Label each series' ``n`` latest rows "val" and the rest "train"; rows count, not days."""
    r = F.row_number().over(by_series_desc())
    label = F.when(r <= n, F.lit("val")).otherwise(F.lit("train"))
    return train.withColumn("split", label)


def sample_hash(seed: int, *keys) -> "F.Column":
    """A seeded 64-bit hash of a sample's key, independent of partitioning and input order."""
    return F.xxhash64(F.lit(int(seed)), *[F.col(k) for k in keys])


def label_random(samples: DataFrame, fraction: float = 0.8, seed: int = 0,
                 keys=("unique_id", "ds")) -> DataFrame:
    """``samples`` plus ``split``: exactly ``floor(fraction * n)`` rows "train" and the rest "valid".

    Samples are ranked by a seeded hash of their key (ties by the key itself),
    so the choice depends only on the seed and the keys. The ranking
    checkpoints the rows once, so later readers of the result do not rebuild
    ``samples``.
    """
    keys = list(keys)
    order = [sample_hash(seed, *keys)] + [F.col(k) for k in keys]
    ranked = global_position(samples, order, "_r")
    total = ranked.agg(F.count(F.lit(1))).scalar()
    # floor(fraction * n) in exact decimal arithmetic, so 0.8 * 10 is 8 and not 7.
    n_train = F.floor(total.cast("decimal(20,0)") * F.lit(Decimal(repr(float(fraction)))))
    label = F.when(F.col("_r") < n_train, F.lit("train")).otherwise(F.lit("valid"))
    return ranked.withColumn("split", label).drop("_r")


def split_random(samples: DataFrame, fraction: float = 0.8, seed: int = 0,
                 keys=("unique_id", "ds")) -> DataFrame:
    """``(keys..., split)``: the random split of ``label_random`` for the sample keys."""
    keys = list(keys)
    return label_random(samples.select(*keys), fraction, seed, keys).select(*keys, "split")
