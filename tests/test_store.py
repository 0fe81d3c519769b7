"""The store, the resumable load, the stream and the fetcher source."""

import datetime as dt
import os
import threading

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tidecast.session import Steps
from tidecast.sources import  vendor
from tidecast.sources.tables import load


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def raw(spark, data_dir):
    root = f"{data_dir}/odd"
    return load(spark, root, "quotes"), load(spark, root, "fetch_log")


def test_fetcher_rejects_failures_and_empty_downloads(spark):
    # Made-up vendor responses for three made-up symbols.
    def fetcher(ticker):
        if ticker == "GOOD.SA":
            return pd.DataFrame({"Date": pd.to_datetime(["2024-01-02", "2024-01-03"]), "Close": [1.0, 2.0]})
        if ticker == "EMPTY.SA":
            return pd.DataFrame({"Date": [], "Close": []})
        raise RuntimeError("vendor unavailable")

    symbols = spark.createDataFrame([("GOOD",), ("EMPTY",), ("BAD",)], "symbol string")
    fetched = vendor.fetch_symbols(symbols, fetcher).cache()
    assert _rows(vendor.loaded_series(fetched)) == [("GOOD", dt.date(2024, 1, 2), 1.0), ("GOOD", dt.date(2024, 1, 3), 2.0)]
    assert sorted(r["symbol"] for r in vendor.rejected_symbols(fetched).collect()) == ["BAD", "EMPTY"]


def test_steps_hold_only_the_latest_table(spark):
    steps = Steps(spark, "doubled")
    rows = steps.keep(spark.range(3))
    for _ in range(3):
        rows = steps.keep(rows.select((F.col("id") * 2).alias("id")))
    assert sorted(r.id for r in rows.collect()) == [0, 8, 16]
    folder = steps.folder.removeprefix("file:")
    assert os.listdir(folder) == ["step-3"]
    assert steps.keep(rows.where("false")).collect() == []
    steps.end()
    assert os.listdir(folder) == []
