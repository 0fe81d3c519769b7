"""Global order over all rows: dense positions without a single-partition window.

``global_position`` range-partitions the rows on the ordering, numbers rows
inside each partition, and adds the row count of all earlier partitions. The
only table that meets in one place has one row per partition, so its size is
bounded by the partition count, not by the data. The range-partitioned rows
are checkpointed to the cluster's checkpoint folder first: the range bounds
come from a sample, and the checkpoint pins one partitioning for both the
count pass and the numbering pass (and survives lost executors).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidecast.operators.series import by_series_desc
from tidecast.session import checkpoint_dir

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row number in its low 33 bits


def _as_columns(order) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order]


def global_position(df: DataFrame, order, name: str = "pos", num_partitions: int | None = None) -> DataFrame:
    """``df`` plus ``name``: the zero-based position of each row in ``order``, 0 to n-1 without gaps.

    ``order`` must be a total order (end it with a unique key) for the
    numbering to be reproducible.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    n = num_partitions or max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)
    cols = _as_columns(order)
    local = (
        df.repartitionByRange(n, *cols)
        .sortWithinPartitions(*cols)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_mono", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    sizes = local.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_offset"))
    local_index = F.col("_mono").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    return (
        local.join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.col("_offset") + local_index).cast("bigint"))
        .drop("_part", "_mono", "_offset")
    )


def sort_panel(panel: DataFrame) -> DataFrame:
    """The panel with ``idx``: position by series key (binary order) then date, from zero."""
    return global_position(panel, ["unique_id", "ds"], "idx").select("unique_id", "ds", "y", "idx")


def time_rank(panel: DataFrame) -> DataFrame:
    """The panel with ``pos``: position of all series together by date, then series key."""
    return global_position(panel, ["ds", "unique_id"], "pos").select("unique_id", "ds", "y", "pos")


def distinct_series(panel: DataFrame) -> DataFrame:
    """One row per series key with its row count and first and last date."""
    return panel.groupBy("unique_id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.min("ds").alias("first_ds"), F.max("ds").alias("last_ds")
    )


def first_k_series(panel: DataFrame, k: int = 2) -> DataFrame:
    """The ``k`` smallest series keys in binary order, ranked from 1 (a top-k, so a limit)."""
    top = panel.select("unique_id").distinct().orderBy("unique_id").limit(k)
    return top.select("unique_id", F.row_number().over(Window.orderBy("unique_id")).cast("int").alias("rank"))


def restrict_to_series(panel: DataFrame, keys: DataFrame) -> DataFrame:
    """Panel rows whose key is in ``keys`` (a semi join: rows are never duplicated)."""
    return panel.join(keys.select("unique_id"), "unique_id", "left_semi")


def tail_per_series(panel: DataFrame, n: int = 30) -> DataFrame:
    """The ``n`` latest rows of each series (Spark plans this as a per-group limit before the shuffle)."""
    r = F.row_number().over(by_series_desc())
    return panel.withColumn("_r", r).filter(F.col("_r") <= n).drop("_r")


def panel_shape(panel: DataFrame, filtered: DataFrame) -> DataFrame:
    """Row and column counts of the panel and of a filtered panel, one row per stage."""
    def stage(name, df):
        return df.agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(name).alias("stage"), "n_rows", F.lit(len(df.columns)).cast("int").alias("n_columns")
        )
    return stage("all", panel).unionByName(stage("filtered", filtered))
