"""Session helpers: sensible defaults and the shared work folder.

Jobs that cut lineage or persist artifacts write under the folder the cluster
names in ``spark.checkpoint.dir``; it must be a shared file system on a
cluster, so it is read from the session.  Only a local-mode session without
the setting gets a private folder.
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
}


def build_session(master: str = "local[*]", app: str = "fleetpulse", shuffle_partitions: int = 8,
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume."""
    b = SparkSession.builder.master(master).appName(app)
    for k, v in {**DEFAULT_CONF, "spark.sql.shuffle.partitions": str(shuffle_partitions), **(extra or {})}.items():
        b = b.config(k, v)
    spark = b.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    On a cluster it must be configured; only a local-mode session without
    one gets a private folder.
    """
    d = spark.sparkContext.getCheckpointDir()
    if not d:
        d = spark.conf.get("spark.checkpoint.dir", None)
        if d:
            spark.sparkContext.setCheckpointDir(d)
            d = spark.sparkContext.getCheckpointDir()
    if not d and spark.sparkContext.master.startswith("local"):
        # A single-machine session has no shared file system to name; a private folder serves.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="fleetpulse-ckpt-"))
        d = spark.sparkContext.getCheckpointDir()
    if not d:
        raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for checkpoints and artifacts")
    return d.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one job's artifacts inside the shared checkpoint folder."""
    return f"{checkpoint_dir(spark)}/fleetpulse/{name}/{uuid.uuid4().hex}"


def cut(df: DataFrame) -> DataFrame:
    """Materialise ``df`` to the reliable checkpoint folder and cut its lineage.

    Used where a plan is consumed several times or its row order must stay
    fixed (global positions, fitted-model inputs); survives executor loss.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
