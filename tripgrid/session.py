"""Session helpers: building a session and finding shared scratch space."""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import SparkSession

# Avro ships with Spark as an external module; its file format is addressed by class.
AVRO = "org.apache.spark.sql.avro.AvroFileFormat"


def build_session(
    master: str | None = "local[*]", shuffle_partitions: int | None = 8, app: str = "tripgrid"
) -> SparkSession:
    """A session with the settings the jobs are tuned for.

    ``master`` and ``shuffle_partitions`` of ``None`` keep what the launcher
    (``spark-submit``) configured; the defaults suit a single machine.

    Adaptive execution re-plans joins from runtime sizes, coalesces small shuffle
    partitions and splits skewed ones (one hotel carries a tenth of all bookings).
    """
    builder = SparkSession.builder.master(master) if master else SparkSession.builder
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = (
        builder.appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this is the shared file system every executor sees.  Only when the
    session is local and has none is a fresh local folder chosen and set.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not re.match(r"local(\[|$)", sc.master):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        configured = tempfile.mkdtemp(prefix="tripgrid-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder path under the shared checkpoint folder."""
    root = checkpoint_root(spark)
    if root.startswith("file:"):
        root = root[len("file:"):]
    return os.path.join(root, f"{purpose}-{uuid.uuid4().hex[:12]}")
