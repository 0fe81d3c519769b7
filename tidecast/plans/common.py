"""Inputs shared by the jobs, built lazily from the raw tables of a dataset folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidecast.operators.splits import split_by_date
from tidecast.sources.quotes import build_panel
from tidecast.sources.tables import load

# The study period of the stock-quote workload: history after START, validation
# from CUTOFF up to but not including END.
START = "2018-01-01"
CUTOFF = "2024-09-01"
END = "2024-12-20"


def raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    return load(spark, root, name)


def panel(spark: SparkSession, root: str) -> DataFrame:
    """The long panel of closing prices from the vendor's quotes and request log."""
    return build_panel(raw(spark, root, "quotes"), raw(spark, root, "fetch_log"))


def labelled_panel(spark: SparkSession, root: str) -> DataFrame:
    """The panel split into train and valid rows by the study period."""
    return split_by_date(panel(spark, root), START, CUTOFF, END)


def reused(df: DataFrame) -> DataFrame:
    """``df`` written once to the checkpoint folder, for plans that read it in several branches.

    Without it each branch recomputes the panel from the raw quotes; the
    reliable checkpoint also survives lost executors.
    """
    from tidecast.session import checkpoint_dir

    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


# SQL for DuckDB over the raw tables registered as views under their names:
# the panel and its study-period split, shared by the reference SQL of the jobs.
PANEL_SQL = r"""
usable AS (
  SELECT regexp_replace(upper(regexp_replace(q.ticker, '^\s+|\s+$', '', 'g')), '\.SA$', '') AS unique_id,
         CAST(q.trade_date AS DATE) AS ds, q.close AS y, q.fetch_id, f.requested_at
  FROM quotes q JOIN fetch_log f ON q.fetch_id = f.fetch_id
  WHERE q.close IS NOT NULL AND NOT isnan(q.close)
),
panel AS (
  SELECT unique_id, ds, y FROM (
    SELECT unique_id, ds, y, row_number() OVER (
      PARTITION BY unique_id, ds ORDER BY requested_at DESC, fetch_id DESC, y DESC) AS rn
    FROM usable) WHERE rn = 1
),
labelled AS (
  SELECT unique_id, ds, y, CASE WHEN ds < DATE '2024-09-01' THEN 'train' ELSE 'valid' END AS split
  FROM panel WHERE ds > DATE '2018-01-01' AND ds < DATE '2024-12-20'
),
train AS (SELECT unique_id, ds, y FROM labelled WHERE split = 'train'),
valid AS (SELECT unique_id, ds, y FROM labelled WHERE split = 'valid'),
horizon AS (SELECT count(DISTINCT ds) AS h FROM valid),
calendar AS (
  SELECT unique_id, CAST(step AS INTEGER) AS step, last + CAST(step AS INTEGER) AS ds
  FROM (SELECT t.unique_id, t.last, unnest(range(1, horizon.h + 1)) AS step
        FROM (SELECT unique_id, max(ds) AS last FROM train GROUP BY unique_id) t, horizon)
)
"""


def with_panel(body: str) -> str:
    """A full query: the panel CTEs followed by ``body``, which may add ``, name AS (...)`` CTEs first."""
    return "WITH" + PANEL_SQL + body
