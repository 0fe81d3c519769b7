"""Backtests and scores of forecasts against the panel's actual closes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidecast.operators import baseline
from tidecast.operators import evaluation as E
from tidecast.operators.horizon import future_calendar, infer_horizon
from tidecast.plans.common import labelled_panel, panel, raw, reused, with_panel


def baseline_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Seasonal-naive (m 7, daily calendar) backtest of every series over the study period."""
    return baseline.backtest(reused(labelled_panel(spark, root)), m=7, freq="D")


BASELINE_BACKTEST_SQL = with_panel("""
, season AS (
  SELECT unique_id, y, row_number() OVER (PARTITION BY unique_id ORDER BY ds DESC) AS r FROM train),
sizes AS (SELECT unique_id, count(*) AS n FROM train GROUP BY unique_id),
fc AS (
  SELECT c.unique_id, c.step, c.ds, CASE WHEN z.n >= 7 THEN s.y END AS y_hat
  FROM calendar c JOIN sizes z ON c.unique_id = z.unique_id
  LEFT JOIN season s ON s.unique_id = c.unique_id AND s.r = 7 - ((c.step - 1) % 7)),
scored AS (
  SELECT fc.unique_id, count(*) AS n_forecast, count(v.y) AS n_matched,
         sum(abs(v.y - fc.y_hat)) AS num, sum(abs(v.y)) AS den
  FROM fc LEFT JOIN valid v ON v.unique_id = fc.unique_id AND v.ds = fc.ds GROUP BY fc.unique_id)
SELECT t.unique_id, coalesce(s.n_forecast, 0) AS n_forecast, coalesce(s.n_matched, 0) AS n_matched,
       CASE WHEN s.den IS NOT NULL AND s.den <> 0 THEN coalesce(s.num, 0) / s.den END AS wmape
FROM (SELECT DISTINCT unique_id FROM train) t LEFT JOIN scored s ON s.unique_id = t.unique_id
""")


def _scored(spark: SparkSession, root: str) -> DataFrame:
    return E.join_actuals(raw(spark, root, "forecasts"), panel(spark, root))


def join_actuals(spark: SparkSession, root: str) -> DataFrame:
    """Distinct stored forecasts beside the actual close of their series and date."""
    return _scored(spark, root)


# Distinct forecasts (NaN forecasts as null for the error sums) left-joined to the panel.
SCORED_SQL = """
, fc AS (SELECT DISTINCT * FROM forecasts),
scored AS (
  SELECT fc.run_id, fc.model, fc.unique_id, fc.ds, fc.step, fc.y_hat, p.y,
         CASE WHEN isnan(fc.y_hat) THEN NULL ELSE fc.y_hat END AS yh
  FROM fc LEFT JOIN panel p ON p.unique_id = fc.unique_id AND p.ds = fc.ds)
"""

JOIN_ACTUALS_SQL = with_panel(SCORED_SQL + "SELECT run_id, model, unique_id, ds, step, y_hat, y FROM scored")


def wmape(spark: SparkSession, root: str) -> DataFrame:
    """WMAPE of stored forecasts per run and series, with forecast and match counts."""
    return E.score_series(_scored(spark, root)).select(
        "run_id", "unique_id", "model", "n_forecast", "n_matched", "wmape"
    )


_RATIO = "CASE WHEN sum(abs(y)) IS NOT NULL AND sum(abs(y)) <> 0 THEN coalesce(sum(abs(y - yh)), 0) / sum(abs(y)) END"

WMAPE_SQL = with_panel(SCORED_SQL + f"""
SELECT run_id, unique_id, min(model) AS model, count(*) AS n_forecast, count(y) AS n_matched, {_RATIO} AS wmape
FROM scored GROUP BY run_id, unique_id
""")


def compare_models(spark: SparkSession, root: str) -> DataFrame:
    """Runs ranked by pooled WMAPE over all their series."""
    return E.compare_models(_scored(spark, root))


COMPARE_MODELS_SQL = with_panel(SCORED_SQL + f"""
, runs AS (
  SELECT run_id, min(model) AS model, count(DISTINCT unique_id) AS n_series, count(*) AS n_forecast,
         count(y) AS n_matched, {_RATIO} AS wmape
  FROM scored GROUP BY run_id)
SELECT *, CAST(row_number() OVER (ORDER BY wmape ASC NULLS LAST, run_id) AS INTEGER) AS rank FROM runs
""")


def masked_wmape(spark: SparkSession, root: str, max_step: int | None = None) -> DataFrame:
    """Masked WMAPE per run; with ``max_step`` the mask drops later steps."""
    return E.masked_wmape_by_run(_scored(spark, root), max_step)


MASKED_WMAPE_SQL = with_panel(SCORED_SQL + f"SELECT run_id, {_RATIO} AS value FROM scored GROUP BY run_id")


def mse(spark: SparkSession, root: str) -> DataFrame:
    """Mean squared error of stored forecasts per run."""
    return E.mse_by_run(_scored(spark, root))


MSE_SQL = with_panel(SCORED_SQL + """
SELECT run_id, count(y - yh) AS n, avg(power(y - yh, 2)) AS value FROM scored GROUP BY run_id
""")


def gaussian_nll(spark: SparkSession, root: str) -> DataFrame:
    """Mean normal negative log-likelihood of actuals per run under the stored 90% bands."""
    return E.gaussian_nll_by_run(raw(spark, root, "forecasts"), panel(spark, root))


GAUSSIAN_NLL_SQL = with_panel("""
, fc AS (SELECT DISTINCT * FROM forecasts),
terms AS (
  SELECT fc.run_id, p.y,
         CASE WHEN isnan(fc.y_hat) THEN NULL ELSE fc.y_hat END AS mu,
         CASE WHEN isnan(fc.hi_90) OR isnan(fc.lo_90) THEN NULL
              ELSE (fc.hi_90 - fc.lo_90) / (2 * 1.6448536270) END AS sigma
  FROM fc LEFT JOIN panel p ON p.unique_id = fc.unique_id AND p.ds = fc.ds),
ok AS (SELECT run_id, ln(sigma) + ln(2 * pi()) / 2 + power((y - mu) / sigma, 2) / 2 AS t
       FROM terms WHERE y IS NOT NULL AND mu IS NOT NULL AND sigma IS NOT NULL AND sigma > 0)
SELECT run_id, count(*) AS n, avg(t) AS value FROM ok GROUP BY run_id
""")


def seasonal_naive(spark: SparkSession, root: str, m: int = 7) -> DataFrame:
    """Seasonal-naive forecasts of every series over the inferred horizon."""
    train, calendar = _train_and_calendar(spark, root)
    return baseline.seasonal_naive(train, calendar, m)


def _train_and_calendar(spark: SparkSession, root: str):
    labelled = reused(labelled_panel(spark, root))
    train = labelled.filter(F.col("split") == "train").select("unique_id", "ds", "y")
    valid = labelled.filter(F.col("split") == "valid")
    return train, future_calendar(train, infer_horizon(valid), "D")


SEASONAL_NAIVE_SQL = with_panel("""
, season AS (
  SELECT unique_id, y, row_number() OVER (PARTITION BY unique_id ORDER BY ds DESC) AS r FROM train),
sizes AS (SELECT unique_id, count(*) AS n FROM train GROUP BY unique_id)
SELECT c.unique_id, c.step, c.ds, CASE WHEN z.n >= 7 THEN s.y END AS y_hat
FROM calendar c JOIN sizes z ON c.unique_id = z.unique_id
LEFT JOIN season s ON s.unique_id = c.unique_id AND s.r = 7 - ((c.step - 1) % 7)
""")


def seasonal_naive_intervals(spark: SparkSession, root: str, m: int = 7) -> DataFrame:
    """Seasonal-naive forecasts with 80% and 90% prediction intervals."""
    train, calendar = _train_and_calendar(spark, root)
    return baseline.seasonal_naive_intervals(train, calendar, m)


SEASONAL_NAIVE_INTERVALS_SQL = with_panel("""
, season AS (
  SELECT unique_id, y, row_number() OVER (PARTITION BY unique_id ORDER BY ds DESC) AS r FROM train),
diffs AS (SELECT unique_id, y - lag(y, 7) OVER (PARTITION BY unique_id ORDER BY ds) AS d FROM train),
stats AS (SELECT unique_id, count(*) AS n, CASE WHEN count(*) > 7 THEN sqrt(avg(d * d)) END AS sigma
          FROM diffs GROUP BY unique_id),
fc AS (
  SELECT c.unique_id, c.step, c.ds, CASE WHEN z.n >= 7 THEN s.y END AS y_hat, z.sigma,
         sqrt(floor((c.step - 1) / 7) + 1) AS g
  FROM calendar c JOIN stats z ON c.unique_id = z.unique_id
  LEFT JOIN season s ON s.unique_id = c.unique_id AND s.r = 7 - ((c.step - 1) % 7))
SELECT unique_id, step, ds, y_hat,
       y_hat - 1.2815515655 * sigma * g AS lo_80, y_hat + 1.2815515655 * sigma * g AS hi_80,
       y_hat - 1.6448536270 * sigma * g AS lo_90, y_hat + 1.6448536270 * sigma * g AS hi_90
FROM fc
""")


def history_with_forecast(spark: SparkSession, root: str, run_id: int | None = None, n: int = 30) -> DataFrame:
    """Chart rows of one run (by default the smallest run_id): recent history stacked on its forecasts."""
    forecasts = raw(spark, root, "forecasts")
    if run_id is None:
        run_id = forecasts.agg(F.min("run_id")).first()[0]
    return E.history_with_forecast(panel(spark, root), forecasts, run_id, n)


HISTORY_WITH_FORECAST_SQL = with_panel("""
, run AS (SELECT DISTINCT * FROM forecasts WHERE run_id = (SELECT min(run_id) FROM forecasts)),
origins AS (SELECT unique_id, min(ds) - 1 AS origin FROM run GROUP BY unique_id),
hist AS (
  SELECT p.unique_id, p.ds, p.y, row_number() OVER (PARTITION BY p.unique_id ORDER BY p.ds DESC) AS r
  FROM panel p JOIN origins o ON p.unique_id = o.unique_id WHERE p.ds <= o.origin)
SELECT unique_id, ds, 'history' AS kind, y, CAST(NULL AS DOUBLE) AS y_hat FROM hist WHERE r <= 30
UNION ALL
SELECT unique_id, ds, 'forecast', CAST(NULL AS DOUBLE), y_hat FROM run
""")


def align_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Stored forecasts beside the test rows at the same position after their origin."""
    return E.align_predictions(raw(spark, root, "forecasts"), panel(spark, root))


ALIGN_PREDICTIONS_SQL = with_panel("""
, fc AS (SELECT DISTINCT * FROM forecasts),
origins AS (SELECT run_id, unique_id, min(ds) - 1 AS origin FROM fc GROUP BY run_id, unique_id),
tests AS (
  SELECT o.run_id, o.unique_id, p.ds AS test_ds, p.y,
         CAST(row_number() OVER (PARTITION BY o.run_id, o.unique_id ORDER BY p.ds) AS INTEGER) AS step
  FROM origins o JOIN panel p ON p.unique_id = o.unique_id AND p.ds > o.origin)
SELECT fc.run_id, fc.unique_id, fc.step, fc.y_hat, t.test_ds, t.y
FROM fc LEFT JOIN tests t ON t.run_id = fc.run_id AND t.unique_id = fc.unique_id AND t.step = fc.step
""")


def forecast_calibration(spark: SparkSession, root: str) -> DataFrame:
    """How error, bias and interval coverage of stored forecasts change with the forecast step, per model."""
    return E.calibration(raw(spark, root, "forecasts"), panel(spark, root))


FORECAST_CALIBRATION_SQL = with_panel("""
, rows AS (
  SELECT f.model, f.step, p.y, nullif(f.y_hat, 'nan') AS h, nullif(f.lo_80, 'nan') AS l8, nullif(f.hi_80, 'nan') AS h8,
         nullif(f.lo_90, 'nan') AS l9, nullif(f.hi_90, 'nan') AS h9
  FROM (SELECT DISTINCT * FROM forecasts) f LEFT JOIN panel p ON p.unique_id = f.unique_id AND p.ds = f.ds)
SELECT model, step, count(*) AS n_forecast, count(y) AS n_matched,
       CASE WHEN sum(abs(y)) <> 0 THEN coalesce(sum(abs(y - h)), 0) / sum(abs(y)) END AS wmape,
       CASE WHEN sum(abs(y)) FILTER (h IS NOT NULL) <> 0 THEN sum(h - y) / sum(abs(y)) FILTER (h IS NOT NULL) END AS bias,
       avg(CASE WHEN y BETWEEN l8 AND h8 THEN 1.0 ELSE 0.0 END) FILTER (y IS NOT NULL AND l8 IS NOT NULL AND h8 IS NOT NULL) AS coverage_80,
       avg(CASE WHEN y BETWEEN l9 AND h9 THEN 1.0 ELSE 0.0 END) FILTER (y IS NOT NULL AND l9 IS NOT NULL AND h9 IS NOT NULL) AS coverage_90
FROM rows GROUP BY model, step
""")
