"""Session construction and shared storage locations.

Jobs that persist intermediate tables (refresh, publish, streaming checkpoints)
write under the folder the cluster names in ``spark.checkpoint.dir``.  A local
folder is only created when that setting is absent (for example in tests).
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings that matter at scale: adaptive execution re-plans joins from runtime
# sizes, coalesces small shuffle partitions and splits skewed join partitions.
SCALE_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, shuffle_partitions: int | None = None,
                  app_name: str = "serieslake") -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are tuned for."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in SCALE_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for persisted intermediates.

    Reads ``spark.checkpoint.dir`` from the session (or a checkpoint folder set
    on the context).  Only when neither exists is a fresh local folder made and
    registered as the checkpoint directory, as in tests on one machine.
    """
    sc = spark.sparkContext
    configured = (spark.conf.get("spark.checkpoint.dir", None)
                  or sc.getConf().get("spark.checkpoint.dir", None)
                  or sc.getCheckpointDir())
    if configured:
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="serieslake-"))
    return sc.getCheckpointDir().rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` under the shared folder."""
    path = f"{shared_dir(spark)}/serieslake/{job}/{uuid.uuid4().hex}"
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).mkdirs(folder)
    return path
