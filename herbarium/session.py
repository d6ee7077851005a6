"""Session helpers: building a session and finding the shared working folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are tuned for; a cluster deployment can override any of them.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "herbarium", **conf: str) -> SparkSession:
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**DEFAULT_CONF, **conf}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job output, as the cluster names it.

    Reads ``spark.checkpoint.dir`` (or a directory already set on the context).
    Only a local-mode session with neither gets a private temporary folder;
    on a cluster the setting is required, because a machine-local folder is
    not visible to every executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
    elif sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="herbarium-checkpoints-"))
    else:
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on this cluster")
    return sc.getCheckpointDir()


def new_workspace(spark: SparkSession, job: str) -> str:
    """A fresh folder under the checkpoint folder for one run of a writing job."""
    return f"{checkpoint_dir(spark).rstrip('/')}/herbarium-runs/{job}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Write a frame once to the shared checkpoint folder and read it back.

    This cuts the lineage like ``checkpoint()`` but computes the frame only
    once (a reliable checkpoint of an unpersisted frame computes it twice),
    and the files survive the loss of any executor.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/herbarium-frames/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
