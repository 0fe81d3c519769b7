"""Jobs over training logs, tuning trials and run reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidecast.functions import labels as L
from tidecast.operators import evaluation as E
from tidecast.operators import runs as R
from tidecast.plans.common import panel, raw
from tidecast.session import new_location, ship_package
from tidecast.sources.store import append_partitioned


def mean_batch_loss(spark: SparkSession, root: str) -> DataFrame:
    """Epoch loss per run and split as the unweighted mean of its distinct batches."""
    return R.mean_batch_loss(raw(spark, root, "batch_losses"))


MEAN_BATCH_LOSS_SQL = """
WITH b AS (SELECT run_id, epoch, split, batch_id, avg(loss) AS l FROM batch_losses GROUP BY ALL)
SELECT run_id, split, epoch, count(*) AS n_batches,
       CASE WHEN bool_or(isnan(l)) THEN 'NaN'::DOUBLE ELSE avg(l) END AS loss
FROM b GROUP BY run_id, split, epoch
"""


def best_trial(spark: SparkSession, root: str) -> DataFrame:
    """The configuration of each experiment's best trial."""
    return R.best_trial(raw(spark, root, "trials"))


BEST_TRIAL_SQL = r"""
SELECT experiment, trial_id, val_loss, h, input_size, encoder_hidden_size, learning_rate,
       regexp_replace(upper(trim(loss)), '\(\)$', '') AS loss_name
FROM (SELECT *, row_number() OVER (PARTITION BY experiment ORDER BY val_loss, trial_id) AS r
      FROM trials WHERE val_loss IS NOT NULL AND NOT isnan(val_loss))
WHERE r = 1
"""


def save_run_results(spark: SparkSession, root: str) -> DataFrame:
    """Per-epoch train and val losses as metric rows, appended to a results table by run."""
    metrics = R.epoch_metrics(raw(spark, root, "batch_losses"))
    path = new_location(spark, "run-metrics")
    append_partitioned(metrics, path, ["run_id"])
    stored = spark.read.schema("metric string, step int, value double, run_id bigint").parquet(path)
    return stored.select("run_id", "metric", "step", "value")


SAVE_RUN_RESULTS_SQL = """
WITH b AS (SELECT run_id, epoch, split, batch_id, avg(loss) AS l FROM batch_losses
           WHERE split IN ('train', 'val') GROUP BY ALL)
SELECT run_id, CASE WHEN split = 'train' THEN 'train_loss' ELSE 'val_loss' END AS metric, epoch AS step,
       CASE WHEN bool_or(isnan(l)) THEN 'NaN'::DOUBLE ELSE avg(l) END AS value
FROM b GROUP BY run_id, split, epoch
"""


def report_labels(spark: SparkSession, root: str, run_date: dt.date | str | None = None) -> DataFrame:
    """Per run: the dated chart name, the percent WMAPE label and the epoch loss lines."""
    ship_package(spark)
    run_date = run_date or dt.date.today()
    runs = E.compare_models(E.join_actuals(raw(spark, root, "forecasts"), panel(spark, root)))
    train = R.mean_batch_loss(raw(spark, root, "batch_losses")).filter(F.col("split") == "train")
    epochs = Window.partitionBy("run_id")
    lines = train.select(
        "run_id", "epoch", L.epoch_line(F.col("epoch"), F.count(F.lit(1)).over(epochs), F.col("loss")).alias("_line")
    )
    joined = lines.groupBy("run_id").agg(
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("epoch", "_line"))), lambda s: s["_line"]), "\n")
        .alias("epoch_lines")
    )
    out = runs.join(joined, "run_id", "left")
    return out.select(
        "run_id",
        L.artifact_name("forecast_plot_", run_date).alias("name"),
        L.percent_label(F.col("wmape")).alias("wmape_label"),
        "epoch_lines",
    )
