"""The vendor's deliveries: downloads with a caller-supplied fetcher, and download frames of many tickers.

The symbol list is spread over tasks and each task calls ``fetcher(ticker)``
for its symbols, so downloads run in parallel across the cluster. A fetcher
returns a pandas frame with a date column and a close column (or raises).
A symbol whose fetch raises, or returns no usable bar, becomes a reject with
its reason; the others load. Nothing is collected on the Spark driver.
"""

from __future__ import annotations

from typing import Callable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidecast.functions.symbols import bare_symbol, suffixed_unless
from tidecast.session import ship_package

FETCHED = "symbol string, ticker string, ds date, y double, error string"


def fetch_symbols(symbols: DataFrame, fetcher: Callable[[str], pd.DataFrame], exempt=("DIS",),
                  date_col: str = "Date", close_col: str = "Close", tasks: int | None = None) -> DataFrame:
    """One row per fetched bar, or one row with ``error`` set per failed or empty symbol.

    ``symbols`` has a ``symbol`` column; the requested ticker gets ".SA" unless
    the symbol is in ``exempt``. ``tasks`` sets how many downloads run at once.
    """
    ship_package(symbols.sparkSession)
    requests = symbols.select(F.col("symbol"), suffixed_unless(F.col("symbol"), list(exempt)).alias("ticker"))
    if tasks:
        requests = requests.repartition(tasks)

    def fetch_all(batches):
        for pdf in batches:
            for symbol, ticker in zip(pdf["symbol"], pdf["ticker"]):
                try:
                    raw = fetcher(ticker)
                except Exception as exc:  # a failing symbol is reported, the rest load
                    yield pd.DataFrame({"symbol": [symbol], "ticker": [ticker], "ds": [None], "y": [None],
                                        "error": [f"{type(exc).__name__}: {exc}"]})
                    continue
                frame = _flatten(raw, ticker, date_col, close_col)
                if frame.empty:
                    yield pd.DataFrame({"symbol": [symbol], "ticker": [ticker], "ds": [None], "y": [None],
                                        "error": ["empty: no usable bar"]})
                    continue
                yield pd.DataFrame({"symbol": symbol, "ticker": ticker, "ds": frame["ds"], "y": frame["y"], "error": None})

    return requests.mapInPandas(fetch_all, FETCHED)


def _flatten(raw: pd.DataFrame, ticker: str, date_col: str, close_col: str) -> pd.DataFrame:
    """Date and close of a vendor frame; a second column level named by ticker is dropped."""
    if raw is None or len(raw) == 0:
        return pd.DataFrame({"ds": [], "y": []})
    frame = raw
    if isinstance(frame.columns, pd.MultiIndex):
        frame = frame.xs(ticker, axis=1, level=1) if ticker in frame.columns.get_level_values(1) else frame.droplevel(1, axis=1)
    if date_col not in frame.columns:
        frame = frame.reset_index()
    out = pd.DataFrame({"ds": pd.to_datetime(frame[date_col]).dt.date, "y": pd.to_numeric(frame[close_col], errors="coerce")})
    return out[out["y"].notna()]


def loaded_series(fetched: DataFrame) -> DataFrame:
    """The panel rows of successful fetches, keyed by the bare symbol."""
    ok = fetched.filter(F.col("error").isNull())
    return ok.select(bare_symbol(F.col("symbol")).alias("unique_id"), "ds", "y")


def rejected_symbols(fetched: DataFrame) -> DataFrame:
    """``(symbol, ticker, error)`` of symbols that failed or delivered nothing."""
    return fetched.filter(F.col("error").isNotNull()).select("symbol", "ticker", "error")


#: The first column level of a download frame.
BAR_FIELDS = ("open", "high", "low", "close", "adj_close", "volume")


def flatten_frames(frames: DataFrame, fields=BAR_FIELDS) -> DataFrame:
    """Plain rows from two-level download frames: one for each line and ticker with a value in any field.

    A row of ``frames`` is one line of a frame. ``tickers`` names the second column level, and
    every field holds one value per ticker in that order. Other columns, such as the line's
    date, are repeated. Values stay as they are: a NaN is a value, and repeated lines stay repeated.
    A frame of thousands of tickers is unpivoted line by line, with no shuffle.
    """
    others = [name for name in frames.columns if name not in ("tickers", *fields)]
    bars = F.inline(F.arrays_zip("tickers", *fields))
    flat = frames.select(*others, bars).withColumnRenamed("tickers", "ticker")
    return flat.filter(F.coalesce(*[F.when(F.col(name).isNotNull(), F.lit(True)) for name in fields], F.lit(False)))
