"""Session defaults and the shared checkpoint folder."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # The JVM interprets methods beyond 8,000 bytes for every row; typing all fields at once exceeds that.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}


def build_session(app_name: str = "mobiflow", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """Return a session with adaptive execution, skew-join splitting and UTC time.

    On a cluster leave ``master`` unset so that spark-submit decides it.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Iterative jobs cut their lineage there and streaming jobs keep their
    progress there.  On a cluster the folder must be on storage that every
    executor sees, so it has to be set; only a session that runs in a single
    process gets a new temporary folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured and re.match(r"local(\[|$)", sc.master):
        configured = tempfile.mkdtemp(prefix="checkpoints-")
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder on shared storage"
        )
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def written_once(df: DataFrame) -> DataFrame:
    """The rows read back from new parquet files in the shared folder.

    For tables that several steps read and that are costly to compute.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark).rstrip('/')}/rows-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.parquet(path)
