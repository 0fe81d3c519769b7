"""Hand-worked cases of the formulas, on small rows built here."""

import datetime as dt
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidecast.functions import metrics as M
from tidecast.functions.symbols import bare_symbol, vendor_ticker
from tidecast.operators import  horizon, ordering, scaling, splits

D = dt.date


def panel_of(spark, series: dict, start=D(2024, 1, 1)):
    rows = [(k, start + dt.timedelta(days=i), float(v)) for k, vals in series.items() for i, v in enumerate(vals)]
    return spark.createDataFrame(rows, "unique_id string, ds date, y double")


def test_wmape_skips_missing_values(spark):
    df = spark.createDataFrame([(10.0, 12.0), (20.0, 17.0), (None, 5.0), (30.0, None)], "y double, y_hat double")
    assert df.agg(M.wmape(F.col("y"), F.col("y_hat"))).first()[0] == pytest.approx(5 / 60)


def test_wmape_nan_counts_as_missing(spark):
    df = spark.createDataFrame([(10.0, 12.0), (20.0, float("nan"))], "y double, y_hat double")
    assert df.agg(M.wmape(F.col("y"), F.col("y_hat"))).first()[0] == pytest.approx(2 / 30)


def test_wmape_zero_or_empty_denominator_is_null(spark):
    zeros = spark.createDataFrame([(0.0, 1.0), (0.0, 2.0)], "y double, y_hat double")
    assert zeros.agg(M.wmape(F.col("y"), F.col("y_hat"))).first()[0] is None
    assert zeros.filter("false").agg(M.wmape(F.col("y"), F.col("y_hat"))).first()[0] is None


def test_masked_wmape_divides_by_actuals(spark):
    df = spark.createDataFrame([(10.0, 12.0, 1.0), (20.0, 17.0, 1.0), (40.0, 10.0, 0.0)], "y double, y_hat double, m double")
    y, yh = F.col("y"), F.col("y_hat")
    assert df.agg(M.masked_wmape(y, yh)).first()[0] == pytest.approx(0.5)
    assert df.agg(M.masked_wmape(y, yh, F.col("m"))).first()[0] == pytest.approx(5 / 30)
    assert df.agg(M.mse(y, yh)).first()[0] == pytest.approx(913 / 3)


def test_gaussian_nll(spark):
    df = spark.createDataFrame([(1.0, 0.0, 1.0)], "y double, mu double, s double")
    assert df.agg(M.gaussian_nll(F.col("y"), F.col("mu"), F.col("s"))).first()[0] == pytest.approx(1.418939, abs=1e-6)


def test_minmax_windows_position_wise(spark):
    df = spark.createDataFrame([([1.0, 5.0],), ([3.0, 5.0],)], "x array<double>")
    stats = scaling.fit_minmax_positions(df)
    got = sorted(r["x_scaled"] for r in scaling.apply_minmax_positions(df, stats).collect())
    assert got == [[0.0, 0.0], [1.0, 0.0]]
    back = scaling.invert_minmax_positions(scaling.apply_minmax_positions(df, stats), stats).collect()
    assert sorted(r["x"] for r in back) == [[1.0, 5.0], [3.0, 5.0]]


def test_minmax_target_round_trip(spark):
    df = spark.createDataFrame([(2.0,), (4.0,), (10.0,)], "target double")
    stats = scaling.fit_minmax(df)
    scaled = scaling.apply_minmax(df, stats)
    assert sorted(r["target_scaled"] for r in scaled.collect()) == [0.0, 0.25, 1.0]
    back = scaling.invert_minmax(scaled, stats, "target_scaled", "t2")
    assert sorted(r["t2"] for r in back.collect()) == [2.0, 4.0, 10.0]


def test_robust_scale(spark):
    p = panel_of(spark, {"A": [1, 2, 4, 8, 100]}).withColumn("split", F.lit("train"))
    out = sorted(r["y_scaled"] for r in scaling.robust_scale(p).collect())
    assert out == pytest.approx([-1, -2 / 3, 0, 4 / 3, 32])


def test_future_calendar(spark):
    daily = horizon.future_calendar(spark.createDataFrame([("A", D(2024, 8, 30))], "unique_id string, ds date"), 77)
    dates = [r["ds"] for r in daily.orderBy("step").collect()]
    assert dates[0] == D(2024, 8, 31) and dates[-1] == D(2024, 11, 15)
    assert sum(d.weekday() < 5 for d in dates) == 55
    monthly = horizon.future_calendar(spark.createDataFrame([("A", D(2001, 2, 28))], "unique_id string, ds date"), 3, "M")
    assert [r["ds"] for r in monthly.orderBy("step").collect()] == [D(2001, 3, 31), D(2001, 4, 30), D(2001, 5, 31)]
    assert horizon.future_calendar(spark.createDataFrame([("A", D(2001, 2, 28))], "unique_id string, ds date"), 0).count() == 0


def test_split_by_date_boundaries(spark):
    p = spark.createDataFrame([("A", D(2018, 1, 1), 1.0), ("A", D(2024, 9, 1), 2.0), ("A", D(2024, 12, 20), 3.0),
                               ("A", D(2020, 1, 1), 4.0)], "unique_id string, ds date, y double")
    got = {r["ds"]: r["split"] for r in splits.split_by_date(p).collect()}
    assert got == {D(2024, 9, 1): "valid", D(2020, 1, 1): "train"}


def test_split_random_exact_sizes(spark):
    p = panel_of(spark, {"A": list(range(11))})
    labels = splits.split_random(p, 0.8, seed=3).collect()
    assert sum(r["split"] == "train" for r in labels) == 8
    again = splits.split_random(p.repartition(3), 0.8, seed=3).collect()
    assert sorted(map(tuple, labels)) == sorted(map(tuple, again))


def test_global_order_ties_and_binary_order(spark):
    p = spark.createDataFrame([(k, D(2024, 1, 1), 1.0) for k in ["9", "10", "^XBR", "ABC", "abc"]],
                              "unique_id string, ds date, y double")
    got = [r["unique_id"] for r in ordering.sort_panel(p).orderBy("idx").collect()]
    assert got == ["10", "9", "ABC", "^XBR", "abc"]
    assert [r["unique_id"] for r in ordering.first_k_series(p, 2).orderBy("rank").collect()] == ["10", "9"]


def test_symbols(spark):
    df = spark.createDataFrame([(" abcd3.sa ", ".SA"), ("^XBR", None), ("DIS", None), ("X.SA.SA", ".SA")],
                               "symbol string, vendor_suffix string")
    got = [r[0] for r in df.select(vendor_ticker(F.col("symbol"), F.col("vendor_suffix"))).collect()]
    assert got == ["ABCD3.SA", "^XBR", "DIS", "X.SA.SA"]
    assert [r[0] for r in df.select(bare_symbol(F.col("symbol"))).collect()] == ["ABCD3", "^XBR", "DIS", "X.SA"]
