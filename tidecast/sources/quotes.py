"""From the vendor's raw daily bars to the long panel ``(unique_id, ds, y)``.

The vendor delivers bars per request; the same day can come from several
requests, a later request may restate the close, some bars have no close, and
some requests fail or deliver nothing. The functions here label every raw row,
keep the usable ones and resolve each (series, day) to one close.

Scale notes: ``fetch_log`` is joined on ``fetch_id`` after projecting it to two
columns; Spark broadcasts it only while its measured size stays under
``spark.sql.autoBroadcastJoinThreshold`` and otherwise sort-merge joins it.
Resolving a day is an aggregate with partial (map-side) aggregation, so a hot
index ticker delivered thousands of times is combined before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidecast.functions.symbols import bare_symbol

QUARANTINE_REASONS = ("orphan_fetch", "null_close", "nan_close")


def label_quotes(quotes: DataFrame, fetch_log: DataFrame) -> DataFrame:
    """Every raw quote row with its request time, series key, day and a ``reason`` (null when usable).

    The reason is "orphan_fetch" when no request delivered the row, else
    "null_close" or "nan_close" for a bar without a usable close.
    """
    requests = fetch_log.select("fetch_id", F.col("requested_at").alias("_requested_at"))
    joined = quotes.join(requests, "fetch_id", "left")
    reason = (
        F.when(F.col("_requested_at").isNull(), F.lit("orphan_fetch"))
        .when(F.col("close").isNull(), F.lit("null_close"))
        .when(F.isnan("close"), F.lit("nan_close"))
    )
    return joined.select(
        *quotes.columns,
        F.col("_requested_at").alias("requested_at"),
        bare_symbol(F.col("ticker")).alias("unique_id"),
        F.to_date("trade_date").alias("ds"),
        reason.alias("reason"),
    )


def usable_quotes(quotes: DataFrame, fetch_log: DataFrame) -> DataFrame:
    """Quote rows that can enter the panel: a known request and a close that is neither null nor NaN.

    An inner join drops orphans without the null-extended side of a left join.
    """
    requests = fetch_log.select("fetch_id", "requested_at")
    good = quotes.filter(F.col("close").isNotNull() & ~F.isnan("close"))
    return good.join(requests, "fetch_id", "inner").select(
        "fetch_id",
        "requested_at",
        bare_symbol(F.col("ticker")).alias("unique_id"),
        F.to_date("trade_date").alias("ds"),
        F.col("close").alias("y"),
    )


def quarantined_quotes(quotes: DataFrame, fetch_log: DataFrame) -> DataFrame:
    """Raw quote rows that cannot enter the panel, each with its reason; copies stay separate rows."""
    labelled = label_quotes(quotes, fetch_log)
    return labelled.filter(F.col("reason").isNotNull()).select(
        "fetch_id", "ticker", "trade_date", "close", "reason"
    )


def latest_delivery(usable: DataFrame) -> DataFrame:
    """One row per (unique_id, ds): the close of the latest request, ties by larger fetch_id, then larger close."""
    winner = F.max(F.struct("requested_at", "fetch_id", "y")).alias("_w")
    return usable.groupBy("unique_id", "ds").agg(winner).select("unique_id", "ds", F.col("_w.y").alias("y"))


def build_panel(quotes: DataFrame, fetch_log: DataFrame) -> DataFrame:
    """The long panel of closing prices, latest delivery winning; a lazy plan, nothing is written."""
    return latest_delivery(usable_quotes(quotes, fetch_log))


def rejected_fetches(fetch_log: DataFrame, quotes: DataFrame) -> DataFrame:
    """Requests that failed or delivered no usable bar, with reason "error" or "empty".

    Each request is judged alone: a symbol can be rejected on one request and
    load on another.
    """
    delivered = (
        quotes.filter(F.col("close").isNotNull() & ~F.isnan("close")).select("fetch_id").distinct()
    )
    missing = fetch_log.join(delivered, "fetch_id", "left_anti")
    reason = F.when(F.col("status") == "error", F.lit("error")).otherwise(F.lit("empty"))
    return missing.select("fetch_id", "symbol_id", "vendor_symbol", reason.alias("reason"), "error")


def deliveries(quotes: DataFrame, fetch_log: DataFrame) -> DataFrame:
    """Every usable bar with the request that delivered it, nothing merged."""
    return usable_quotes(quotes, fetch_log).select("unique_id", "ds", "y", "fetch_id")


def panel_changes(usable: DataFrame, since) -> DataFrame:
    """What requests made at ``since`` or later changed in the panel: ``(unique_id, ds, change, y_before, y_after)``.

    ``usable`` comes from ``usable_quotes``. A day is "added" when no earlier request
    delivered it, and "restated" when its close differs now. Both versions of the panel
    come from one aggregate, so a restatement that a later request took back gives no row.
    """
    delivery = F.struct("requested_at", "fetch_id", "y")
    versions = usable.groupBy("unique_id", "ds").agg(
        F.max(F.when(F.col("requested_at") < since, delivery)).alias("_old"), F.max(delivery).alias("_new"))
    change = F.when(F.col("_old").isNull(), "added").when(F.col("_old.y") != F.col("_new.y"), "restated")
    return versions.select("unique_id", "ds", change.alias("change"), F.col("_old.y").alias("y_before"),
                           F.col("_new.y").alias("y_after")).filter(F.col("change").isNotNull())
