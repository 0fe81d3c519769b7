"""Token counts of documents in flat token files that have no index.

Such a file is nothing but ids, with one reserved id after each document. Files are cut
into blocks and every block is searched at once. A document that began in an earlier
block is completed by a prefix scan over the blocks' last separators.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidecast.session import ship_package

BLOCK_IDS = 1 << 19


def find_separators(blocks: pa.Array, separator: int, width: int) -> pa.Array:
    """Places of ``separator`` in each block of ``width``-byte ids."""
    return pa.array([np.flatnonzero(np.frombuffer(x.as_py(), dtype=f"<u{width}") == separator) for x in blocks], pa.list_(pa.int64()))


def document_lengths(spark: SparkSession, path: str, separator: int, width: int = 2, block_ids: int = BLOCK_IDS) -> DataFrame:
    """(file, doc_no, start, n_tokens, closed) per document of every file under ``path``.

    start and n_tokens count ids within the file, without separators in n_tokens. Ids
    after the last separator are a document that is not ``closed``. Two separators in a
    row enclose an empty document. An empty file has none.
    """
    ship_package(spark)
    size = block_ids * width
    files = spark.read.format("binaryFile").load(path).where("length > 0")
    blocks = files.select(F.element_at(F.split("path", "/"), -1).alias("file"), (F.col("length") / width).cast("long").alias("n_ids"), F.inline(F.expr(
        f"transform(sequence(0, cast((length - 1) div {size} as int)), i -> struct(i as block, substring(content, i * {size} + 1, {size}) as ids))")))
    search = F.arrow_udf(lambda x: find_separators(x, separator, width), "array<bigint>")
    offset = F.col("block").cast("long") * block_ids
    found = blocks.select("file", "n_ids", "block", search("ids").alias("ends")).withColumn(
        "ends", F.transform("ends", lambda x: x + offset))

    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    last = F.when(F.size("ends") > 0, F.element_at("ends", -1))
    at_end = offset + block_ids >= F.col("n_ids")
    stitched = found.withColumn("before", F.coalesce(F.last(last, ignorenulls=True).over(earlier), F.lit(-1))).withColumn(
        "docs_before", F.coalesce(F.sum(F.size("ends")).over(earlier), F.lit(0)))
    open_end = at_end & (F.coalesce(last, F.col("before")) < F.col("n_ids") - 1)
    ends = F.when(open_end, F.concat("ends", F.array("n_ids"))).otherwise(F.col("ends"))
    starts = F.transform(F.concat(F.array("before"), "ends"), lambda x: x + 1)
    return stitched.select("file", "docs_before", "n_ids", F.posexplode(F.arrays_zip(ends.alias("end"), starts.alias("start")))).where(
        "col.end is not null").select("file", (F.col("docs_before") + F.col("pos")).alias("doc_no"), "col.start",
        (F.col("col.end") - F.col("col.start")).alias("n_tokens"), (F.col("col.end") < F.col("n_ids")).alias("closed"))
