"""Model jobs: the next-value model and the shared horizon forecaster."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidecast.models import step as STEP
from tidecast.models import store as MS
from tidecast.plans.common import panel, raw
from tidecast.session import new_location

# Small sizes keep the jobs quick on one machine; they are arguments, not limits.
STEP_WINDOW = 14
STEP_EPOCHS = 3


def _step_run(spark: SparkSession, root: str, w: int, epochs: int, loss: str = "WMAPE"):
    scaled, wstats, tstats = STEP.prepare_samples(panel(spark, root), w, 0.8, seed=19)
    model = STEP.fit(scaled, wstats, tstats, STEP.default_spec(loss=loss), epochs)
    path = new_location(spark, "step-model")
    MS.save(spark, path, "step", model.spec, model.state, {"window_stats": wstats, "target_stats": tstats})
    return model, scaled, path


def _history(spark: SparkSession, rows, with_val: bool) -> DataFrame:
    if with_val:
        return spark.createDataFrame([(int(e), float(t), float(v)) for e, t, v in rows],
                                     "epoch int, train_loss double, val_loss double")
    return spark.createDataFrame([(int(e), float(t)) for e, t, _ in rows], "epoch int, train_loss double")


def step_model_fit(spark: SparkSession, root: str, w: int = STEP_WINDOW, epochs: int = STEP_EPOCHS) -> DataFrame:
    """Train the next-value model on window samples; one row per epoch with its mean batch loss."""
    model, _, _ = _step_run(spark, root, w, epochs)
    return _history(spark, model.history, False)


def step_model_score(spark: SparkSession, root: str, w: int = STEP_WINDOW, epochs: int = STEP_EPOCHS) -> DataFrame:
    """Validation samples with the saved model's prediction beside the actual target."""
    _, scaled, path = _step_run(spark, root, w, epochs)
    spec, state = MS.load(spark, path, "step")
    model = STEP.StepModel(spec, state, MS.stats(spark, path, "window_stats", "step"),
                           MS.stats(spark, path, "target_stats", "step"))
    return STEP.score(model, scaled)


def train_step_job(spark: SparkSession, root: str, w: int = STEP_WINDOW, epochs: int = STEP_EPOCHS) -> DataFrame:
    """Window, split, scale, batch, train, save, validate; logs per-epoch losses and scores as run results."""
    model, scaled, path = _step_run(spark, root, w, epochs)
    STEP.score(model, scaled).write.parquet(f"{path}/scores")
    history = _history(spark, model.history, True)
    metrics = history.select(
        F.lit("step").alias("run_id"), F.explode(F.array(
            F.struct(F.lit("train_loss").alias("metric"), "epoch", F.col("train_loss").alias("value")),
            F.struct(F.lit("val_loss").alias("metric"), "epoch", F.col("val_loss").alias("value")),
        )).alias("m")
    ).select("run_id", "m.metric", F.col("m.epoch").alias("step"), "m.value")
    metrics.write.mode("append").partitionBy("run_id").parquet(f"{path}/run_metrics")
    return history


def save_model(spark: SparkSession, root: str, w: int = STEP_WINDOW, epochs: int = 1) -> DataFrame:
    """Fit, save and read back the stored tensors of a model."""
    _, _, path = _step_run(spark, root, w, epochs)
    return spark.read.schema("tensor string, shape array<int>, values array<double>, model_id string").parquet(
        f"{path}/weights").select("model_id", "tensor", "shape", "values")


# ---- the shared horizon forecaster -------------------------------------------------

#: Times that the shards' weights are averaged while a model trains.
HORIZON_ROUNDS = 5
#: Used where no trial is stored.
DEFAULT_CONFIG = {"h": None, "hidden": 50, "layers": 1, "context": 10, "dec_hidden": 64, "dec_layers": 2, "lr": 0.005,
                  "loss": "WMAPE", "seed": 0, "batch_size": 32, "window": 154, "steps": 1000}


def stored_config(spark: SparkSession, root: str, experiment: str | None = None) -> dict:
    """The best stored trial's configuration as it is stored. A ``window`` of None reads all history."""
    from tidecast.functions.metrics import loss_name
    from tidecast.operators.runs import best_trial_config

    trials = raw(spark, root, "trials")
    row = best_trial_config(trials, experiment).withColumn("loss_name", loss_name(F.col("loss"))).first()
    if row is None:
        return dict(DEFAULT_CONFIG)
    if row["loss_name"] not in ("WMAPE", "MSE"):
        raise ValueError(f"trial {row['trial_id']} has an unknown loss: {row['loss_name']}")
    return {
        "h": row["h"], "hidden": row["encoder_hidden_size"], "layers": row["encoder_n_layers"],
        "context": row["context_size"], "dec_hidden": row["decoder_hidden_size"],
        "dec_layers": row["decoder_layers"] or DEFAULT_CONFIG["dec_layers"], "lr": float(row["learning_rate"]),
        "loss": row["loss_name"], "seed": int(row["random_seed"]), "batch_size": int(row["batch_size"]),
        "window": row["input_size"] if row["input_size"] and row["input_size"] > 0 else None,
        "steps": int(row["max_steps"]),
    }


#: A larger network for few steps, for normal forecasts and those with covariates.
COVARIATE_CONFIG = {"h": None, "hidden": 128, "layers": 2, "context": 10, "dec_hidden": 128, "dec_layers": 2, "lr": 0.001,
                    "loss": "WMAPE", "seed": 1, "batch_size": 32, "window": None, "steps": 200}


def _spec(h: int, features, cfg: dict, loss: str | None = None):
    from tidecast.models import horizon as HZ

    sizes = ("hidden", "layers", "context", "dec_hidden", "dec_layers", "lr", "batch_size", "seed", "window", "steps")
    return HZ.make_spec(h, features, loss=loss or cfg["loss"], **{name: cfg[name] for name in sizes})


def horizon_inputs(spark: SparkSession, root: str, labelled=None, h: int | None = None):
    """Training rows, validation rows, horizon (that of the validation dates unless given) and its calendar."""
    from tidecast.operators.horizon import future_calendar, infer_horizon
    from tidecast.plans.common import labelled_panel, reused

    labelled = reused(labelled if labelled is not None else labelled_panel(spark, root))
    train = labelled.filter(F.col("split") == "train").select("unique_id", "ds", "y")
    valid = labelled.filter(F.col("split") == "valid").select("unique_id", "ds", "y")
    h = int(infer_horizon(valid).first()["h"]) if h is None else int(h)
    return train, valid, h, future_calendar(train, h, "D")


def fit_horizon(spark: SparkSession, rows: DataFrame, stats: DataFrame, features, cfg: dict, h: int, model_name: str,
                loss: str | None = None, rounds: int = HORIZON_ROUNDS, tables: dict | None = None):
    """Train the shared forecaster on ``rows`` (from ``channel_rows``) and save it; the fitted model and its folder."""
    from tidecast.models import horizon as HZ

    if h < 1:
        raise ValueError("no validation dates: the horizon is empty")
    if cfg["window"] is None:
        longest = rows.groupBy("unique_id").count().agg(F.max("count")).first()[0]
        cfg = dict(cfg, window=int(longest or 1))
    spec = _spec(h, features, cfg, loss)
    states, history = HZ.fit_trials(HZ.series_rows(rows, features), {0: spec}, rounds, seed=spec.seed,
                                    max_samples=rows.count())
    if states[0].t and not all(math.isfinite(x) for _, x in history[0]):
        raise FloatingPointError(f"training of {model_name} diverged: {history[0]}")
    path = new_location(spark, f"{model_name}-model")
    MS.save(spark, path, model_name, spec, states[0], {"robust_stats": stats, **(tables or {})})
    return HZ.HorizonModel(spec, states[0], stats, history[0]), path


def fit_forecast(spark: SparkSession, root: str, features, cfg: dict, loss: str | None = None,
                  rounds: int = HORIZON_ROUNDS, model_name: str = "horizon", inputs=None):
    """Fit the shared forecaster and forecast every series; ``inputs`` reuses ``horizon_inputs``' result."""
    from tidecast.models import horizon as HZ
    from tidecast.operators import covariates as C
    from tidecast.operators import scaling as S

    train, valid, h, calendar = inputs if inputs is not None else horizon_inputs(spark, root)
    macro = raw(spark, root, "macro_series") if features.covariate else None
    symbols = raw(spark, root, "symbols") if features.static else None
    stats = S.fit_robust(train).checkpoint(eager=True)
    tables = {}
    if features.static:
        features = HZ.with_categories(features, symbols)
        tables["categories"] = HZ.category_table(spark, features)
    rows = HZ.channel_rows(train, stats, features, macro, symbols).checkpoint(eager=True)
    model, path = fit_horizon(spark, rows, stats, features, cfg, h, model_name, loss, rounds, tables)
    future = None
    if features.covariate:
        origins = train.groupBy("unique_id").agg(F.max("ds").alias("origin"))
        future, _ = C.join_future_covariates(calendar, origins, macro, features.covariate)
        mu = rows.agg(F.avg("value")).scalar()
        sd = rows.agg(F.stddev_pop("value")).scalar()
        sd = F.when(sd > 0, sd).otherwise(F.lit(1.0))
        # A day whose value is not known yet takes the last one that is.
        last = rows.where("value is not null").groupBy("unique_id").agg(F.max_by("value", "ds").alias("last"))
        so_far = Window.partitionBy("unique_id").orderBy("step")
        known = F.coalesce(F.last("value", ignorenulls=True).over(so_far), F.col("last"))
        future = future.join(last, "unique_id", "left").select("unique_id", "step", ((known - mu) / sd).alias("value"))
    inputs = HZ.forecast_inputs(rows, features, model.spec.window, future)
    fc = HZ.forecast(inputs, {0: model.spec}, {0: model.state}, calendar)
    return fc.drop("trial_id"), model.history, path, valid, h


def lstm_fit(spark: SparkSession, root: str, cfg: dict | None = None) -> DataFrame:
    """Train the shared forecaster with the best stored configuration; one row per round with its mean batch loss."""
    from tidecast.models.horizon import Features

    _, history, _, _, _ = fit_forecast(spark, root, Features(), cfg or stored_config(spark, root))
    return spark.createDataFrame([(int(r), float(l)) for r, l in history], "round int, train_loss double")


def lstm_forecast(spark: SparkSession, root: str, cfg: dict | None = None) -> DataFrame:
    """h forecasts per series from the shared forecaster, in price units."""
    from tidecast.models.horizon import Features

    fc, _, _, _, _ = fit_forecast(spark, root, Features(), cfg or stored_config(spark, root))
    return fc.select("unique_id", "step", "ds", "y_hat")


def lstm_probabilistic(spark: SparkSession, root: str, cfg: dict = COVARIATE_CONFIG) -> DataFrame:
    """Normal forecasts per series and step: mean, median and 80% and 90% bands, trained on the normal NLL."""
    from tidecast.models import horizon as HZ

    fc, _, _, _, _ = fit_forecast(spark, root, HZ.Features(), cfg, loss="NORMAL",
                                   model_name="horizon-normal")
    return HZ.bands(fc).select("unique_id", "step", "ds", "y_hat", "y_median", "lo_80", "hi_80", "lo_90", "hi_90")


def lstm_covariates(spark: SparkSession, root: str, code: str = "POLICY_RATE", lag: int = 12,
                    cfg: dict = COVARIATE_CONFIG) -> DataFrame:
    """Forecasts using static attributes, a lag feature and a covariate known at the origin."""
    from tidecast.models.horizon import Features

    fc, _, _, _, _ = fit_forecast(spark, root, Features(covariate=code, lag=lag, static=True), cfg,
                                   model_name="horizon-covariates")
    return fc.select("unique_id", "step", "ds", "y_hat")


def train_from_config(spark: SparkSession, root: str, experiment: str | None = None, cfg: dict | None = None) -> DataFrame:
    """Train on all history before the cutoff with a stored configuration and save it; one row per round.

    The model becomes the current one for ``root``, which ``publish_forecasts`` loads.
    """
    from tidecast.models.horizon import Features
    from tidecast.operators.splits import split_by_date
    from tidecast.plans.common import CUTOFF, END

    labelled = split_by_date(panel(spark, root), "1900-01-01", CUTOFF, END)
    cfg = cfg or stored_config(spark, root, experiment)
    inputs = horizon_inputs(spark, root, labelled, cfg["h"])
    _, history, path, _, _ = fit_forecast(spark, root, Features(), cfg, model_name="from-config", inputs=inputs)
    MS.make_current(spark, root, path, "from-config")
    return spark.createDataFrame([(int(r), float(l), path) for r, l in history],
                                 "round int, train_loss double, model_path string")


def _tune(spark: SparkSession, train: DataFrame, h: int, n_trials: int, seed: int, val_size: int = 30,
          space: dict | None = None):
    """Random search: fit every sampled config on train minus each series' last ``val_size`` rows, score on them."""
    from tidecast.functions.metrics import wmape
    from tidecast.models import horizon as HZ
    from tidecast.operators import scaling as S
    from tidecast.operators.horizon import future_calendar
    from tidecast.operators.series import by_series
    from tidecast.operators.splits import split_validation_tail

    features = HZ.Features()
    tail = split_validation_tail(train, val_size).checkpoint(eager=True)
    fit_part = tail.filter(F.col("split") == "train").select("unique_id", "ds", "y")
    held = tail.filter(F.col("split") == "val").select(
        "unique_id", F.row_number().over(by_series()).cast("int").alias("step"), "y")
    configs = HZ.sample_configs(n_trials, seed, space or HZ.SEARCH_SPACE)
    specs = {i + 1: _spec(h, features, dict(c, loss="WMAPE", seed=seed)) for i, c in enumerate(configs)}
    stats = S.fit_robust(fit_part)
    rows = HZ.channel_rows(fit_part, stats, features).checkpoint(eager=True)
    states, _ = HZ.fit_trials(HZ.series_rows(rows, features), specs, HORIZON_ROUNDS, seed=seed,
                              max_samples=rows.count())
    fc = HZ.forecast(HZ.forecast_inputs(rows, features, max(c["window"] for c in configs)), specs, states, future_calendar(fit_part, h))
    # A trial with any forecast that is no finite number has no score, so it cannot win.
    broken = F.max(F.coalesce(F.isnan("y_hat") | (F.abs("y_hat") == float("inf")), F.lit(True)))
    scored = fc.join(held, ["unique_id", "step"]).groupBy("trial_id").agg(
        F.when(~broken, wmape(F.col("y"), F.col("y_hat"))).alias("val_loss"))
    table = spark.createDataFrame(
        [(t, c["hidden"], c["layers"], c["context"], c["dec_hidden"], c["dec_layers"], c["window"], c["lr"],
          c["steps"], c["batch_size"]) for t, c in zip(specs, configs)],
        "trial_id bigint, encoder_hidden_size int, encoder_n_layers int, context_size int, decoder_hidden_size int, "
        "decoder_layers int, input_size int, learning_rate double, max_steps int, batch_size int",
    ).join(scored, "trial_id", "left")
    best = table.orderBy(F.col("val_loss").asc_nulls_last(), "trial_id").first()
    cfg = dict(configs[int(best["trial_id"]) - 1], loss="WMAPE", seed=seed)
    return table, cfg


def lstm_tune(spark: SparkSession, root: str, n_trials: int = 3, seed: int = 13, space: dict | None = None) -> DataFrame:
    """Sampled configurations scored on each series' held-out training tail; the best is refit and saved.

    ``space`` names the values to sample from, as ``horizon.SEARCH_SPACE`` does.
    """
    from tidecast.models.horizon import Features

    inputs = horizon_inputs(spark, root)
    table, cfg = _tune(spark, inputs[0], inputs[2], n_trials, seed, space=space)
    _, _, path, _, _ = fit_forecast(spark, root, Features(), cfg, model_name="tuned", inputs=inputs)
    best = table.orderBy(F.col("val_loss").asc_nulls_last(), "trial_id").limit(1).select(
        "trial_id", F.lit(True).alias("_best"))
    return table.join(best, "trial_id", "left").select(
        "*", F.coalesce("_best", F.lit(False)).alias("is_best"), F.lit(path).alias("model_path")).drop("_best")


def tune_and_evaluate(spark: SparkSession, root: str, k: int | None = None, n_trials: int = 3, seed: int = 13) -> DataFrame:
    """Filter, keep the first k series (all by default), split, tune, refit, save, forecast, score; per-series and pooled WMAPE.

    Also records the parameters and pooled WMAPE as run results and writes the chart rows.
    """
    from tidecast.functions.metrics import wmape
    from tidecast.models.horizon import Features
    from tidecast.operators import ordering
    from tidecast.operators.evaluation import history_with_forecast
    from tidecast.operators.splits import filter_history, split_by_date
    from tidecast.operators.runs import params_map
    from tidecast.plans.common import CUTOFF, END, START

    p = filter_history(panel(spark, root), START)
    if k is not None:
        p = ordering.restrict_to_series(p, ordering.first_k_series(p, k))
    labelled = split_by_date(p, START, CUTOFF, END)
    inputs = horizon_inputs(spark, root, labelled)
    train, _, h, _ = inputs
    if h < 1:
        # No validation dates for these series: nothing to forecast or score.
        series = train.select("unique_id").distinct().unionByName(
            spark.createDataFrame([(None,)], "unique_id string"))
        return series.select("unique_id", F.lit(0).cast("bigint").alias("n_forecast"),
                             F.lit(0).cast("bigint").alias("n_matched"), F.lit(None).cast("double").alias("wmape"))
    _, cfg = _tune(spark, train, h, n_trials, seed)
    fc, _, path, valid, h = fit_forecast(spark, root, Features(), cfg, model_name="tune-and-evaluate", inputs=inputs)
    fc = fc.checkpoint(eager=True)
    joined = fc.join(valid, ["unique_id", "ds"], "left")
    aggs = [F.count(F.lit(1)).alias("n_forecast"), F.count("y").alias("n_matched"), wmape(F.col("y"), F.col("y_hat")).alias("wmape")]
    per_series = joined.groupBy("unique_id").agg(*aggs)
    pooled = joined.agg(*aggs).select(F.lit(None).cast("string").alias("unique_id"), "n_forecast", "n_matched", "wmape")
    result = per_series.unionByName(pooled).checkpoint(eager=True)
    run = result.filter(F.col("unique_id").isNull()).select(
        F.lit("tune_and_evaluate").alias("run"), params_map({**cfg, "h": h}).alias("params"),
        F.lit("wmape").alias("metric"), F.col("wmape").alias("value"))
    run.write.mode("append").parquet(f"{path}/run_results")
    stored = fc.select("unique_id", "ds", "y_hat").withColumn("run_id", F.lit(0).cast("bigint"))
    history_with_forecast(p, stored, 0, 30).write.mode("append").parquet(f"{path}/chart_rows")
    return result.select("unique_id", F.col("n_forecast").cast("bigint"), F.col("n_matched").cast("bigint"), "wmape")
