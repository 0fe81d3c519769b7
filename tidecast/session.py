"""Session settings and shared folders used by the jobs."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

STORE_CONF = "tidecast.store.dir"


def build_session(master: str | None = None, app_name: str = "tidecast", **conf) -> SparkSession:
    """A session with adaptive execution on and the web UI off; ``conf`` overrides any setting."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    }
    settings.update(conf)
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    Reliable checkpoints survive the loss of executors, unlike cached blocks.
    The folder must be set by whoever configures the session.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder shared by all executors")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def store_root(spark: SparkSession) -> str:
    """Folder for tables the jobs write: ``tidecast.store.dir``, else beside the checkpoints."""
    configured = spark.conf.get(STORE_CONF, None)
    if configured:
        return configured.rstrip("/")
    base = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir(spark)
    return f"{base.rstrip('/')}/tidecast-tables"


def new_location(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run's table ``name``; runs never share or overwrite a location."""
    return f"{store_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


class Steps:
    """Tables that a job hands from one of its steps to the next, in a new folder of their own.

    Each is on shared storage, so a lost executor costs one step at most, and is removed once
    the next one is written, so that a job of many rounds holds the table of one. A step
    is computed once, where ``checkpoint`` computes what follows its last shuffle twice.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark, self.folder, self.count = spark, new_location(spark, name), 0

    def keep(self, rows: DataFrame) -> DataFrame:
        """``rows`` written and read back. What was kept before can no longer be read."""
        rows.write.parquet(f"{self.folder}/step-{self.count}")
        self.count += 1
        if self.count > 1:
            self._remove(self.count - 2)
        return self.spark.read.schema(rows.schema).parquet(f"{self.folder}/step-{self.count - 1}")

    def end(self) -> None:
        """Remove the last table too."""
        if self.count:
            self._remove(self.count - 1)

    def _remove(self, step: int) -> None:
        sc = self.spark.sparkContext
        path = sc._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/step-{step}")
        path.getFileSystem(sc._jsc.hadoopConfiguration()).delete(path, True)


_SHIPPED: set = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by the session's Python workers (once per Spark context).

    Code that runs Python on executors (pandas UDFs, model kernels) calls this,
    so a job works even when the package is not installed on the workers.
    """
    import os
    import shutil
    import tempfile

    sc = spark.sparkContext
    key = sc.applicationId
    if key in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    folder = tempfile.mkdtemp(prefix="tidecast-pkg-")
    archive = shutil.make_archive(
        os.path.join(folder, "tidecast"), "zip", os.path.dirname(package_dir), os.path.basename(package_dir)
    )
    sc.addPyFile(archive)
    _SHIPPED.add(key)


def release_shuffles(spark: SparkSession) -> None:
    """Have Spark delete the shuffle files of steps whose results are written or checkpointed.

    Spark does so once the JVM has collected the plans that made them, by itself only every
    half hour. Jobs of many large steps would keep the files of all of them on disk.
    """
    import gc

    spark.range(1).collect()  # Spark holds on to the plan of its latest query
    gc.collect()
    spark.sparkContext._jvm.System.gc()
