"""Spark session settings and the shared scratch folder.

Loads write intermediate results (checkpoints, working warehouses) to the
folder the cluster names in ``spark.checkpoint.dir``. On a cluster that setting
must point at shared storage; only a ``local[...]`` session without it gets a
private temporary folder, since then driver and executors share one machine.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", app_name: str = "quayside",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def scratch_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and working tables.

    Reads ``spark.checkpoint.dir`` (or the checkpoint folder already set on the
    context). A local session without one gets a fresh temporary folder; a
    cluster session without one is an error, because a machine-local folder
    is not visible to other executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at shared storage")
        configured = tempfile.mkdtemp(prefix="quayside-")
    sc.setCheckpointDir(configured)
    return (sc.getCheckpointDir() or configured).rstrip("/")


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh, never-used path under the scratch folder."""
    return f"{scratch_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, label: str, repetitive: bool = True) -> DataFrame:
    """Write ``df`` once to the shared scratch folder and read it back.

    Later steps read only the stored columns they need instead of recomputing
    them, and a lost executor cannot change what they see. Values that are not
    ``repetitive`` are written faster without a dictionary.
    """
    path = new_scratch_path(df.sparkSession, label)
    df.write.option("parquet.enable.dictionary", str(repetitive).lower()).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
