"""Declared schemas of the raw inputs and of the tables this package writes.

Reading with a declared schema keeps types stable whatever the files hold: a
series key such as "007" stays a string instead of being inferred as a number
from a partition directory name.
"""

from pyspark.sql import types as T

SYMBOLS = T.StructType([
    T.StructField("symbol_id", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("venue", T.StringType()),
    T.StructField("vendor_suffix", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("sector", T.StringType()),
    T.StructField("currency", T.StringType()),
    T.StructField("shares_out", T.LongType()),
    T.StructField("listed_on", T.DateType()),
    T.StructField("delisted_on", T.DateType()),
    T.StructField("is_index", T.BooleanType()),
])

FETCH_LOG = T.StructType([
    T.StructField("fetch_id", T.LongType()),
    T.StructField("job_id", T.LongType()),
    T.StructField("symbol_id", T.LongType()),
    T.StructField("vendor_symbol", T.StringType()),
    T.StructField("requested_at", T.TimestampNTZType()),
    T.StructField("range_start", T.DateType()),
    T.StructField("range_end", T.DateType()),
    T.StructField("status", T.StringType()),
    T.StructField("error", T.StringType()),
])

QUOTES = T.StructType([
    T.StructField("fetch_id", T.LongType()),
    T.StructField("ticker", T.StringType()),
    T.StructField("trade_date", T.TimestampNTZType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("adj_close", T.DoubleType()),
    T.StructField("volume", T.LongType()),
])

FORECASTS = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("model", T.StringType()),
    T.StructField("unique_id", T.StringType()),
    T.StructField("ds", T.DateType()),
    T.StructField("step", T.IntegerType()),
    T.StructField("y_hat", T.DoubleType()),
    T.StructField("y_median", T.DoubleType()),
    T.StructField("lo_80", T.DoubleType()),
    T.StructField("hi_80", T.DoubleType()),
    T.StructField("lo_90", T.DoubleType()),
    T.StructField("hi_90", T.DoubleType()),
    T.StructField("created_at", T.TimestampNTZType()),
])

BATCH_LOSSES = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("epoch", T.IntegerType()),
    T.StructField("batch_id", T.IntegerType()),
    T.StructField("split", T.StringType()),
    T.StructField("loss", T.DoubleType()),
    T.StructField("n_samples", T.IntegerType()),
    T.StructField("logged_at", T.TimestampNTZType()),
])

TRIALS = T.StructType([
    T.StructField("trial_id", T.LongType()),
    T.StructField("experiment", T.StringType()),
    T.StructField("h", T.IntegerType()),
    T.StructField("input_size", T.IntegerType()),
    T.StructField("encoder_n_layers", T.IntegerType()),
    T.StructField("encoder_hidden_size", T.IntegerType()),
    T.StructField("context_size", T.IntegerType()),
    T.StructField("decoder_layers", T.IntegerType()),
    T.StructField("decoder_hidden_size", T.IntegerType()),
    T.StructField("learning_rate", T.DoubleType()),
    T.StructField("max_steps", T.IntegerType()),
    T.StructField("batch_size", T.IntegerType()),
    T.StructField("check_val_every_n_epoch", T.IntegerType()),
    T.StructField("random_seed", T.IntegerType()),
    T.StructField("loss", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("val_loss", T.DoubleType()),
    T.StructField("started_at", T.TimestampNTZType()),
    T.StructField("duration_s", T.DoubleType()),
])

MACRO_SERIES = T.StructType([
    T.StructField("series_code", T.StringType()),
    T.StructField("obs_date", T.DateType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("published_at", T.TimestampNTZType()),
])

ROUTES = T.StructType([
    T.StructField("route_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("distance_km", T.IntegerType()),
    T.StructField("opened_on", T.DateType()),
])

TRAFFIC = T.StructType([
    T.StructField("route_id", T.LongType()),
    T.StructField("day", T.DateType()),
    T.StructField("passengers", T.LongType()),
    T.StructField("reported_at", T.TimestampNTZType()),
])

# The long panel: one row per series and day.
PANEL = T.StructType([
    T.StructField("unique_id", T.StringType()),
    T.StructField("ds", T.DateType()),
    T.StructField("y", T.DoubleType()),
])

# Every delivered bar, kept with the request that delivered it.
DELIVERIES = T.StructType([
    T.StructField("unique_id", T.StringType()),
    T.StructField("ds", T.DateType()),
    T.StructField("y", T.DoubleType()),
    T.StructField("fetch_id", T.LongType()),
])

# Forecasts published from a saved model, one run per model and state of the data.
PUBLISHED = T.StructType([
    T.StructField("run_key", T.StringType()),
    T.StructField("unique_id", T.StringType()),
    T.StructField("origin", T.DateType()),
    T.StructField("step", T.IntegerType()),
    T.StructField("ds", T.DateType()),
    T.StructField("y_hat", T.DoubleType()),
])

RAW = {
    "symbols": SYMBOLS,
    "fetch_log": FETCH_LOG,
    "quotes": QUOTES,
    "forecasts": FORECASTS,
    "batch_losses": BATCH_LOSSES,
    "trials": TRIALS,
    "macro_series": MACRO_SERIES,
    "routes": ROUTES,
    "traffic": TRAFFIC,
}
