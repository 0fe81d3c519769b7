"""Panel jobs: ingestion, the store, filters, splits, selection and ordering."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidecast.operators import ordering, splits
from tidecast.operators.horizon import infer_horizon as horizon_of
from tidecast.plans.common import END, CUTOFF, START, labelled_panel, panel, raw, reused, with_panel
from tidecast.session import new_location
from tidecast.sources import coverage
from tidecast.sources import quotes as Q
from tidecast.sources import schemas, store
from tidecast.functions.symbols import bare_symbol, vendor_ticker as ticker_of


def ingest_quotes(spark: SparkSession, root: str, partition_by=("unique_id",)) -> DataFrame:
    """Load the vendor's bars into a series-partitioned panel table and return the stored panel.

    Writes three tables in a fresh folder: the panel, the quarantined quote
    rows with their reasons, and the rejected requests.
    """
    quotes, fetch_log = raw(spark, root, "quotes"), raw(spark, root, "fetch_log")
    panel_path = new_location(spark, "panel")
    Q.quarantined_quotes(quotes, fetch_log).write.mode("errorifexists").parquet(new_location(spark, "quarantine"))
    Q.rejected_fetches(fetch_log, quotes).write.mode("errorifexists").parquet(new_location(spark, "rejects"))
    store.append_partitioned(Q.build_panel(quotes, fetch_log), panel_path, partition_by)
    return store.scan(spark, panel_path, schemas.PANEL)


INGEST_QUOTES_SQL = with_panel("SELECT unique_id, ds, y FROM panel")


def ingest_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Requests that failed ("error") or delivered no usable bar ("empty")."""
    return Q.rejected_fetches(raw(spark, root, "fetch_log"), raw(spark, root, "quotes"))


INGEST_REJECTS_SQL = r"""
SELECT f.fetch_id, f.symbol_id, f.vendor_symbol,
       CASE WHEN f.status = 'error' THEN 'error' ELSE 'empty' END AS reason, f.error
FROM fetch_log f
WHERE NOT EXISTS (SELECT 1 FROM quotes q WHERE q.fetch_id = f.fetch_id
                  AND q.close IS NOT NULL AND NOT isnan(q.close))
"""


def validate_quotes(spark: SparkSession, root: str) -> DataFrame:
    """Quote rows that cannot enter the panel with their reason, also written to their own table."""
    bad = Q.quarantined_quotes(raw(spark, root, "quotes"), raw(spark, root, "fetch_log"))
    path = new_location(spark, "quarantine")
    bad.write.mode("errorifexists").parquet(path)
    return spark.read.schema(bad.schema).parquet(path)


VALIDATE_QUOTES_SQL = r"""
SELECT q.fetch_id, q.ticker, q.trade_date, q.close,
       CASE WHEN f.fetch_id IS NULL THEN 'orphan_fetch'
            WHEN q.close IS NULL THEN 'null_close' ELSE 'nan_close' END AS reason
FROM quotes q LEFT JOIN fetch_log f ON q.fetch_id = f.fetch_id
WHERE f.fetch_id IS NULL OR q.close IS NULL OR isnan(q.close)
"""


def append_partitioned(spark: SparkSession, root: str) -> DataFrame:
    """Every usable delivered bar appended to a series-partitioned table, repeats kept."""
    path = new_location(spark, "deliveries")
    rows = Q.deliveries(raw(spark, root, "quotes"), raw(spark, root, "fetch_log"))
    store.append_partitioned(rows, path)
    return store.scan(spark, path, schemas.DELIVERIES)


APPEND_PARTITIONED_SQL = with_panel("SELECT unique_id, ds, y, fetch_id FROM usable")


def append_skip_existing(spark: SparkSession, root: str) -> DataFrame:
    """First deliveries appended, then the same input appended again to show it adds nothing."""
    path = new_location(spark, "first-deliveries")
    rows = Q.usable_quotes(raw(spark, root, "quotes"), raw(spark, root, "fetch_log"))
    store.append_skip_existing(rows, path)
    store.append_skip_existing(rows, path)
    return store.scan(spark, path, schemas.DELIVERIES)


APPEND_SKIP_EXISTING_SQL = with_panel("""
SELECT unique_id, ds, y, fetch_id FROM (
  SELECT unique_id, ds, y, fetch_id, row_number() OVER (
    PARTITION BY unique_id, ds ORDER BY requested_at, fetch_id, y) AS rn
  FROM usable) WHERE rn = 1
""")


def replicate_table(spark: SparkSession, root: str) -> DataFrame:
    """The panel stored, then copied to a second location with a description; returns the copy."""
    source = new_location(spark, "panel")
    store.append_partitioned(panel(spark, root), source)
    target = new_location(spark, "panel-copy")
    store.replicate_table(spark, source, target, "Daily closing prices by series, latest delivery winning")
    return store.scan(spark, target, schemas.PANEL)


REPLICATE_TABLE_SQL = INGEST_QUOTES_SQL


def vendor_ticker(spark: SparkSession, root: str) -> DataFrame:
    """The ticker each listed instrument is requested under at the vendor."""
    symbols = raw(spark, root, "symbols")
    return symbols.select("symbol_id", ticker_of(F.col("symbol"), F.col("vendor_suffix")).alias("ticker"))


BARE_SYMBOL_SQL = r"regexp_replace(upper(regexp_replace(symbol, '^\s+|\s+$', '', 'g')), '\.SA$', '')"

VENDOR_TICKER_SQL = f"""
SELECT symbol_id, CASE WHEN vendor_suffix IS NULL THEN {BARE_SYMBOL_SQL}
                       ELSE {BARE_SYMBOL_SQL} || vendor_suffix END AS ticker
FROM symbols
"""


def normalize_symbols(spark: SparkSession, root: str) -> DataFrame:
    """One row per distinct series key of the symbol list, with its smallest symbol_id and listing count."""
    symbols = raw(spark, root, "symbols")
    keyed = symbols.select(bare_symbol(F.col("symbol")).alias("unique_id"), "symbol_id")
    return keyed.groupBy("unique_id").agg(F.min("symbol_id").alias("symbol_id"), F.count(F.lit(1)).alias("n_listings"))


NORMALIZE_SYMBOLS_SQL = f"""
SELECT {BARE_SYMBOL_SQL} AS unique_id, min(symbol_id) AS symbol_id, count(*) AS n_listings
FROM symbols GROUP BY 1
"""


def filter_history(spark: SparkSession, root: str, start: str = START) -> DataFrame:
    """Panel rows strictly after ``start``."""
    return splits.filter_history(panel(spark, root), start)


FILTER_HISTORY_SQL = with_panel("SELECT unique_id, ds, y FROM panel WHERE ds > DATE '2018-01-01'")


def filter_series(spark: SparkSession, root: str, ids=None) -> DataFrame:
    """Panel rows of the series in ``ids``; by default the three smallest keys, repeated, and one unknown key."""
    p = panel(spark, root)
    if ids is None:
        first = [r["unique_id"] for r in ordering.first_k_series(p, 3).collect()]
        ids = first + first[:1] + ["NO SUCH SERIES"]
    return splits.filter_series(p, ids)


FILTER_SERIES_SQL = with_panel("""
SELECT unique_id, ds, y FROM panel
WHERE unique_id IN (SELECT DISTINCT unique_id FROM panel ORDER BY unique_id LIMIT 3)
""")


def split_by_date(spark: SparkSession, root: str) -> DataFrame:
    """Panel rows labelled train or valid by the study period."""
    return labelled_panel(spark, root)


SPLIT_BY_DATE_SQL = with_panel("SELECT unique_id, ds, y, split FROM labelled")


def split_last_periods(spark: SparkSession, root: str, n: int = 12) -> DataFrame:
    """Panel rows labelled test from the n-th latest date of the whole panel, else train."""
    return splits.split_last_periods(panel(spark, root), n)


SPLIT_LAST_PERIODS_SQL = with_panel("""
, cut AS (SELECT min(ds) AS c FROM (SELECT DISTINCT ds FROM panel ORDER BY ds DESC LIMIT 12))
SELECT unique_id, ds, y, CASE WHEN ds >= cut.c THEN 'test' ELSE 'train' END AS split FROM panel, cut
""")


def split_validation_tail(spark: SparkSession, root: str, n: int = 30) -> DataFrame:
    """Training rows with each series' last ``n`` rows reserved as "val"."""
    train = labelled_panel(spark, root).filter(F.col("split") == "train").drop("split")
    return splits.split_validation_tail(train, n)


SPLIT_VALIDATION_TAIL_SQL = with_panel("""
SELECT unique_id, ds, y,
       CASE WHEN row_number() OVER (PARTITION BY unique_id ORDER BY ds DESC) <= 30 THEN 'val' ELSE 'train' END AS split
FROM train
""")


def panel_shape(spark: SparkSession, root: str) -> DataFrame:
    """Row and column counts of the panel before and after the history filter."""
    p = panel(spark, root)
    return ordering.panel_shape(p, splits.filter_history(p, START))


PANEL_SHAPE_SQL = with_panel("""
SELECT 'all' AS stage, count(*) AS n_rows, 3 AS n_columns FROM panel
UNION ALL
SELECT 'filtered', count(*), 3 FROM panel WHERE ds > DATE '2018-01-01'
""")


def distinct_series(spark: SparkSession, root: str) -> DataFrame:
    """Distinct series keys with row counts and date ranges."""
    return ordering.distinct_series(panel(spark, root))


DISTINCT_SERIES_SQL = with_panel(
    "SELECT unique_id, count(*) AS n_rows, min(ds) AS first_ds, max(ds) AS last_ds FROM panel GROUP BY unique_id"
)


def infer_horizon(spark: SparkSession, root: str) -> DataFrame:
    """The horizon: distinct validation dates over all series."""
    return horizon_of(labelled_panel(spark, root).filter(F.col("split") == "valid"))


INFER_HORIZON_SQL = with_panel("SELECT h FROM horizon")


def first_k_series(spark: SparkSession, root: str, k: int = 2) -> DataFrame:
    """The ``k`` smallest series keys, ranked."""
    return ordering.first_k_series(panel(spark, root), k)


FIRST_K_SERIES_SQL = with_panel("""
SELECT unique_id, CAST(row_number() OVER (ORDER BY unique_id) AS INTEGER) AS rank
FROM (SELECT DISTINCT unique_id FROM panel ORDER BY unique_id LIMIT 2)
""")


def restrict_to_series(spark: SparkSession, root: str, k: int = 2) -> DataFrame:
    """Panel rows of the series chosen by ``first_k_series``."""
    p = panel(spark, root)
    return ordering.restrict_to_series(p, ordering.first_k_series(p, k))


RESTRICT_TO_SERIES_SQL = with_panel("""
SELECT unique_id, ds, y FROM panel
WHERE unique_id IN (SELECT DISTINCT unique_id FROM panel ORDER BY unique_id LIMIT 2)
""")


def sort_panel(spark: SparkSession, root: str) -> DataFrame:
    """The panel numbered from zero by series key, then date."""
    return ordering.sort_panel(panel(spark, root))


SORT_PANEL_SQL = with_panel(
    "SELECT unique_id, ds, y, row_number() OVER (ORDER BY unique_id, ds) - 1 AS idx FROM panel"
)


def time_rank(spark: SparkSession, root: str) -> DataFrame:
    """The panel numbered from zero by date, then series key."""
    return ordering.time_rank(panel(spark, root))


TIME_RANK_SQL = with_panel(
    "SELECT unique_id, ds, y, row_number() OVER (ORDER BY ds, unique_id) - 1 AS pos FROM panel"
)


def tail_per_series(spark: SparkSession, root: str, n: int = 30) -> DataFrame:
    """The last ``n`` rows of each series."""
    return ordering.tail_per_series(panel(spark, root), n)


TAIL_PER_SERIES_SQL = with_panel("""
SELECT unique_id, ds, y FROM (
  SELECT *, row_number() OVER (PARTITION BY unique_id ORDER BY ds DESC) AS r FROM panel) WHERE r <= 30
""")


def restart_ingest(spark: SparkSession, root: str, jobs_per_commit: int = 32) -> DataFrame:
    """The panel loaded job by job with two interruptions and restarts; returns the final table."""
    from tidecast.sources import restart

    quotes, fetch_log = raw(spark, root, "quotes"), raw(spark, root, "fetch_log")
    target = new_location(spark, "panel-by-job")
    restart.load_by_job(quotes, fetch_log, target, jobs_per_commit, max_commits=1)
    restart.load_by_job(quotes, fetch_log, target, jobs_per_commit, max_commits=2)
    restart.load_by_job(quotes, fetch_log, target, jobs_per_commit)
    return restart.read_loaded_panel(spark, target)


RESTART_INGEST_SQL = INGEST_QUOTES_SQL


def stream_ingest_quotes(spark: SparkSession, root: str) -> DataFrame:
    """The panel maintained by a stream over the quote rows, run, restarted on the same input, and read."""
    from tidecast.streaming import ingest

    fetch_log = raw(spark, root, "fetch_log")
    target = new_location(spark, "panel-stream")
    checkpoint = new_location(spark, "panel-stream-checkpoint")
    source = ingest.file_glob(f"{root.rstrip('/')}/quotes.parquet")
    for _ in range(2):
        ingest.start_panel_stream(spark, source, fetch_log, target, checkpoint).awaitTermination()
    return ingest.read_streamed_panel(spark, target)


STREAM_INGEST_QUOTES_SQL = INGEST_QUOTES_SQL


def panel_changes(spark: SparkSession, root: str, since: str = "2024-09-01 00:00:00") -> DataFrame:
    """Days that the vendor added or restated from ``since`` on, to decide whether a model needs training again."""
    usable = Q.usable_quotes(raw(spark, root, "quotes"), raw(spark, root, "fetch_log"))
    return Q.panel_changes(usable, F.lit(since).cast("timestamp_ntz"))


PANEL_CHANGES_SQL = with_panel("""
, earlier AS (
  SELECT unique_id, ds, y FROM (
    SELECT unique_id, ds, y, row_number() OVER (
      PARTITION BY unique_id, ds ORDER BY requested_at DESC, fetch_id DESC, y DESC) AS rn
    FROM usable WHERE requested_at < TIMESTAMP '2024-09-01') WHERE rn = 1)
SELECT p.unique_id, p.ds, CASE WHEN e.y IS NULL THEN 'added' ELSE 'restated' END AS change, e.y AS y_before, p.y AS y_after
FROM panel p LEFT JOIN earlier e ON e.unique_id = p.unique_id AND e.ds = p.ds WHERE e.y IS DISTINCT FROM p.y
""")


def plan_downloads(spark: SparkSession, root: str) -> DataFrame:
    """The date ranges to request from the vendor so that every listed series becomes complete."""
    return coverage.missing_ranges(reused(panel(spark, root)), raw(spark, root, "symbols"))


PLAN_DOWNLOADS_SQL = with_panel(f"""
, ranges AS (SELECT unique_id, min(ds) AS lo, max(ds) AS hi FROM panel GROUP BY unique_id),
market AS (
  SELECT d.ds FROM (SELECT ds, count(*) AS held FROM panel GROUP BY ds) d
  JOIN ranges r ON d.ds BETWEEN r.lo AND r.hi GROUP BY d.ds, d.held HAVING 2 * d.held >= count(*)),
listed AS (
  SELECT {BARE_SYMBOL_SQL} AS unique_id, {BARE_SYMBOL_SQL} || coalesce(vendor_suffix, '') AS ticker, listed_on, delisted_on
  FROM symbols QUALIFY row_number() OVER (PARTITION BY {BARE_SYMBOL_SQL} ORDER BY symbol_id) = 1),
needed AS (
  SELECT l.unique_id, l.ticker, m.ds, p.y IS NOT NULL AS held,
         count(p.y) OVER (PARTITION BY l.unique_id ORDER BY m.ds) AS run
  FROM listed l JOIN market m ON m.ds >= l.listed_on AND (l.delisted_on IS NULL OR m.ds < l.delisted_on)
  LEFT JOIN panel p ON p.unique_id = l.unique_id AND p.ds = m.ds)
SELECT unique_id, ticker, min(ds) AS range_start, max(ds) + 1 AS range_end, count(*) AS n_days
FROM needed WHERE NOT held GROUP BY unique_id, ticker, run
""")
