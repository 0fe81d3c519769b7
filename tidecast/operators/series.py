"""Window specifications over one series.

A panel holds at most one row per series and day, so a per-series window is
bounded by the length of the calendar (about 252 rows a year), not by the data
volume: growing the data adds series, and series spread over tasks by hash.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KEY = "unique_id"
TIME = "ds"


def by_series(key: str = KEY, time: str = TIME):
    """Rows of one series in time order."""
    return Window.partitionBy(key).orderBy(time)


def by_series_desc(key: str = KEY, time: str = TIME):
    """Rows of one series, latest first."""
    return Window.partitionBy(key).orderBy(F.col(time).desc())


def histories(panel: DataFrame, origins: list | None = None) -> DataFrame:
    """``(unique_id, origin, history)``: each series' values in date order up to and on every one of ``origins``.

    A series without a row by an origin has none there. Without ``origins`` each series is
    taken whole and its origin is its last day. All cuts are slices of one array per
    series, so the panel is read and shuffled once however many there are.
    """
    series = panel.groupBy("unique_id").agg(F.sort_array(F.collect_list(F.struct("ds", "y"))).alias("_s"))
    ends = F.array(F.element_at("_s", -1)["ds"]) if origins is None else F.array(*[F.lit(day) for day in origins])
    cut = series.withColumn("origin", F.explode(ends))
    past = F.transform(F.filter("_s", lambda s: s["ds"] <= F.col("origin")), lambda s: s["y"])
    return cut.select("unique_id", "origin", past.alias("history")).filter(F.size("history") > 0)
