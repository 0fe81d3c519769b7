"""Which days of the panel are missing, as date ranges to request from the vendor."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidecast.functions.symbols import bare_symbol, vendor_ticker
from tidecast.operators.series import by_series


def market_days(panel: DataFrame) -> DataFrame:
    """``(day)``: dates on which at least half of the open series have a row. A series is open from its first to its last row."""
    spans = panel.groupBy("unique_id").agg(F.min("ds").alias("first"), F.max("ds").alias("last"))
    opened = spans.select(F.col("first").alias("day"), F.lit(1).alias("change"), F.lit(0).alias("held"))
    closed = spans.select(F.date_add("last", 1).alias("day"), F.lit(-1).alias("change"), F.lit(0).alias("held"))
    rows = panel.select(F.col("ds").alias("day"), F.lit(0).alias("change"), F.lit(1).alias("held"))
    by_day = opened.union(closed).union(rows).groupBy("day").agg(F.sum("change").alias("change"), F.sum("held").alias("held"))
    # One row per calendar day meets here, however large the panel is.
    is_open = F.sum("change").over(Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0))
    return by_day.withColumn("open", is_open).filter((F.col("held") > 0) & (2 * F.col("held") >= F.col("open"))).select("day")


def missing_ranges(panel: DataFrame, symbols: DataFrame) -> DataFrame:
    """``(unique_id, ticker, range_start, range_end, n_days)``: runs of market days that a listed series lacks.

    ``range_end`` is exclusive. A series needs every market day from its listing to its
    delisting, if any. Only a day that the panel has ends a run, so weekends and holidays never
    split a request. Of several listings of one series that with the least symbol_id counts.
    """
    listing = F.min(F.struct("symbol_id", vendor_ticker(F.col("symbol"), F.col("vendor_suffix")).alias("ticker"), "listed_on", "delisted_on"))
    listed = symbols.groupBy(bare_symbol(F.col("symbol")).alias("unique_id")).agg(listing.alias("_l")).select("unique_id", "_l.*")
    days = market_days(panel).agg(F.sort_array(F.collect_list("day"))).scalar()
    wanted = F.filter("_days", lambda day: (day >= F.col("listed_on")) & (F.col("delisted_on").isNull() | (day < F.col("delisted_on"))))
    needed = listed.withColumn("_days", days).select("unique_id", "ticker", F.explode(wanted).alias("ds"))
    held = needed.join(panel.select("unique_id", "ds", F.lit(1).alias("held")), ["unique_id", "ds"], "left")
    runs = held.withColumn("run", F.count("held").over(by_series())).filter(F.col("held").isNull())
    return runs.groupBy("unique_id", "ticker", "run").agg(
        F.min("ds").alias("range_start"), F.date_add(F.max("ds"), 1).alias("range_end"), F.count(F.lit(1)).alias("n_days")).drop("run")
