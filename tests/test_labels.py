"""Report labels against Python's own formatting of the same numbers."""

import datetime as dt

from pyspark.sql import functions as F

from tidecast.functions import labels as L


def test_labels_round_the_binary_value_ties_to_even(spark):
    values = [0.00125, 0.125, 0.5, 1 / 3, 0.98765, 12.0, None]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v double")
    got = {r["i"]: r["label"] for r in df.select("i", L.percent_label(F.col("v")).alias("label")).collect()}
    for i, v in enumerate(values):
        assert got[i] == (None if v is None else f"WMAPE: {100 * v:.2f}%")
    assert got[1] == "WMAPE: 12.50%"
    lines = df.filter(F.col("v").isNotNull()).select(
        "i", "v", L.epoch_line(F.col("i") + 1, F.lit(6), F.col("v")).alias("line")).collect()
    assert all(r["line"] == f"Epoch [{r['i'] + 1}/6], Loss: {r['v']:.4f}" for r in lines)


def test_artifact_name_uses_the_run_date(spark):
    row = spark.range(1).select(L.artifact_name("forecast_plot_", dt.date(2024, 3, 9)).alias("n")).first()
    assert row["n"] == "forecast_plot_2024-03-09"
