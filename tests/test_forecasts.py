"""Jobs that forecast with saved and shared models, on small tables and small networks."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F
from tidecast.sources import quotes as Q
from tidecast.sources import schemas, vendor

SMALL = {"h": 7, "hidden": 4, "layers": 1, "context": 2, "dec_hidden": 4, "dec_layers": 1, "lr": 0.01, "loss": "WMAPE",
         "seed": 0, "batch_size": 8, "window": 14, "steps": 10}
NIGHT = dt.datetime(2024, 12, 20, 3)


def tables(spark, folder, series, last=dt.date(2024, 12, 19)):
    """Raw tables made up for the test: ``series`` maps a ticker to its number of daily closes."""
    rows = [(1, name, dt.datetime.combine(last - dt.timedelta(days=i), dt.time()), *[None] * 3, 50.0 + i % 7 + n, None, None)
            for name, n in series.items() for i in range(n)]
    spark.createDataFrame(rows, schemas.QUOTES).write.mode("overwrite").parquet(f"{folder}/quotes.parquet")
    log = [(1, 1, 1, "A", NIGHT, None, None, "ok", None)]
    spark.createDataFrame(log, schemas.FETCH_LOG).write.mode("overwrite").parquet(f"{folder}/fetch_log.parquet")
    return str(folder)


def test_panel_changes_by_hand(spark):
    day, since = dt.date(2024, 1, 2), dt.datetime(2024, 2, 1)
    at = lambda d: dt.datetime(2024, d, 1)
    rows = [(1, at(1), "same", day, 1.0), (2, at(2), "same", day, 1.0), (1, at(1), "restated", day, 1.0), (2, at(2), "restated", day, 2.0),
            (1, at(1), "taken back", day, 1.0), (2, at(2), "taken back", day, 9.0), (3, at(3), "taken back", day, 1.0), (3, at(3), "late", day, 4.0)]
    usable = spark.createDataFrame(rows, "fetch_id long, requested_at timestamp_ntz, unique_id string, ds date, y double")
    changes = lambda when: sorted(map(tuple, Q.panel_changes(usable, F.lit(when).cast("timestamp_ntz")).collect()))
    assert changes(since) == [("late", day, "added", None, 4.0), ("restated", day, "restated", 1.0, 2.0)]
    assert changes(dt.datetime(2025, 1, 1)) == []
    assert {r[2] for r in changes(dt.datetime(2023, 1, 1))} == {"added"} and len(changes(dt.datetime(2023, 1, 1))) == 4


def test_frames_are_flattened_line_by_line(spark):
    nan = float("nan")
    frame = "day int, tickers array<string>, " + ", ".join(f"{name} array<{'long' if name == 'volume' else 'double'}>" for name in vendor.BAR_FIELDS)
    none = [None, None, None]
    line = (1, [" a.b ", "^X", "gone"], [1.0, None, None], none, none, [2.0, nan, None], none, [2**60 + 1, None, None])
    empty = (2, [], [], [], [], [], [], [])
    got = vendor.flatten_frames(spark.createDataFrame([line, line, empty], frame)).collect()
    assert len(got) == 4 and {r["ticker"] for r in got} == {" a.b ", "^X"}
    first = next(r for r in got if r["ticker"] == " a.b ")
    assert (first["day"], first["open"], first["high"], first["close"], first["volume"]) == (1, 1.0, None, 2.0, 2**60 + 1)
    assert all(math.isnan(r["close"]) for r in got if r["ticker"] == "^X")


def traffic_tables(spark, folder, late=1.0):
    """Three made-up routes with a yearly season; ``late`` multiplies the counts of the last twelve months."""
    days = [dt.date(2019, 1, 1) + dt.timedelta(days=i) for i in range(0, 6 * 365, 15)]
    rows = [(r, d, int((1000 + 400 * math.sin(d.month / 2)) * r * (late if d >= dt.date(2024, 1, 1) else 1)), NIGHT) for r in (1, 2, 3) for d in days]
    spark.createDataFrame(rows, schemas.TRAFFIC).write.parquet(f"{folder}/traffic.parquet")
    spark.createDataFrame([(1, "a", "leisure", 5, None), (2, "b", None, None, None)], schemas.ROUTES).write.parquet(f"{folder}/routes.parquet")
    return str(folder)


def test_regression_matches_least_squares(spark):
    import numpy as np

    from tidecast.operators import regression

    rng = np.random.default_rng(2)
    days = [dt.date(2019, 3, 1) + dt.timedelta(days=i) for i in range(500)]
    y = [100 + 0.1 * i + 20 * (d.weekday() == 6) + 9 * math.sin(i / 58) + rng.normal() for i, d in enumerate(days)]
    panel = spark.createDataFrame([(k, d, float(v * n)) for k, n in (("A", 1), ("B", 3)) for d, v in zip(days, y)] + [("C", days[0], 5.0)],
                                  "unique_id string, ds date, y double")
    weights = {r["unique_id"]: np.array(r["weights"]) for r in regression.fit(panel).collect()}
    u = np.array([(d - dt.date(2018, 1, 1)).days / 365.25 for d in days])
    x = np.column_stack([np.ones(500), u, *[[d.isoweekday() % 7 == k for d in days] for k in range(7)], np.sin(2 * np.pi * u), np.cos(2 * np.pi * u)])
    # The penalty as ten more rows of a plain least-squares problem.
    more = np.vstack([x, np.eye(11)[1:]])
    assert np.allclose(weights["A"], np.linalg.lstsq(more, np.append(y, np.zeros(10)), rcond=None)[0], atol=1e-6)
    assert np.allclose(weights["B"], 3 * weights["A"], atol=1e-6)
    ahead = spark.createDataFrame([("A", 1, days[7]), ("C", 1, days[0])], "unique_id string, step int, ds date")
    found = {r["unique_id"]: r["y_hat"] for r in regression.forecast(regression.fit(panel), ahead).collect()}
    assert found["A"] == pytest.approx(x[7] @ weights["A"]) and found["C"] == pytest.approx(5.0)
