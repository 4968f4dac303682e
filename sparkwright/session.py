"""Session helpers: building a session and finding shared storage.

Jobs never assume a machine-local folder. Work areas (checkpoints, published
files, written tables) live under the folder the cluster names in
``spark.checkpoint.dir``; only in local mode without that setting (a laptop or
a test) is a fresh temporary folder made and registered in its place.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", app_name: str = "sparkwright",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """A session with UTC time, adaptive execution and the UI off."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    The context's checkpoint folder (``<root>/<application id>``, set from
    ``spark.checkpoint.dir`` or by ``setCheckpointDir``) names the root. Only
    when neither is set, and only in local mode, does it make a new temporary
    folder and register it (local tests); on a cluster it must be shared storage.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/").rsplit("/", 1)[0]
    root = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if not root:
        if not sc.master.startswith("local"):
            raise ValueError(f"set {CHECKPOINT_CONF} to a folder on shared storage")
        root = tempfile.mkdtemp(prefix="sparkwright-")
    sc.setCheckpointDir(root)
    return root.rstrip("/")


def hadoop_fs(spark: SparkSession, path: str):
    """The Hadoop file system of ``path`` (local, HDFS or an object store), the
    ``Path`` object for it, and the JVM view for building more paths."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p, _ = hadoop_fs(spark, path)
    return bool(fs.exists(p))
