"""Reading the raw input tables of a dataset folder with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidecast.sources import schemas


def load(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` (one Parquet file or folder under ``root``) with its declared schema."""
    schema = schemas.RAW.get(name)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(f"{root.rstrip('/')}/{name}.parquet")


def read_table(spark: SparkSession, path: str, schema, fmt: str = "parquet") -> DataFrame:
    """Read a table written by this package, partition columns included, in schema order.

    The declared schema stops partition discovery from turning numeric-looking
    series keys into integers.
    """
    df = spark.read.format(fmt).schema(schema).load(path)
    return df.select(*schema.fieldNames())
