"""Session helpers: building a session and locating the shared work folder.

Jobs that write durable intermediate results (checkpoints, quarantine tables, streaming
progress) put them under the folder the cluster names in ``spark.checkpoint.dir``.  That
folder is shared by all executors, so a lost executor never takes written state with it.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import SparkSession

WORK_DIR_CONF = "quarry.work.dir"


def build_session(master: str | None = None, app_name: str = "quarry",
                  shuffle_partitions: int | None = None, **conf: str) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume.

    UTC session time, adaptive execution with skew-join splitting, and Arrow transfer for
    the few pandas-backed steps.  ``shuffle_partitions`` should be sized so one shuffle
    partition stays well below executor memory (roughly input bytes / 128 MB at scale).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
    }
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf)
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def ship_library_code() -> None:
    """Pickle this package's functions by value when they run in Python workers.

    Tasks that call back into Python (per-partition writers, pandas batch functions) then
    work on executors where the package is not installed.
    """
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules["quarry"])


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session.

    Read from the SparkContext (``spark.checkpoint.dir`` is applied when the context
    starts).  A session without one is a configuration error: the jobs never fall back to
    a machine-local folder.
    """
    sc = spark.sparkContext
    configured = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        raise RuntimeError(
            "no checkpoint folder configured: set spark.checkpoint.dir (or call "
            "sparkContext.setCheckpointDir) to a folder shared by all executors")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(configured)
    return configured


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A stable folder for a job's durable outputs, under the shared work root.

    The root is ``quarry.work.dir`` if set, else a ``quarry`` folder beside the session's
    checkpoint folder.  Stable paths make reruns replace earlier output.
    """
    root = spark.conf.get(WORK_DIR_CONF, None)
    if not root:
        base = checkpoint_root(spark).rstrip("/")
        # getCheckpointDir() returns a per-application subfolder; keep outputs next to it
        # so they survive the application and reruns find them.
        parent = spark.conf.get("spark.checkpoint.dir", None) or os.path.dirname(base)
        root = parent.rstrip("/") + "/quarry"
    return "/".join([root.rstrip("/"), *parts])


def input_tag(path: str) -> str:
    """Short stable tag for an input location, to keep outputs of different inputs apart."""
    return hashlib.sha1(path.encode("utf-8")).hexdigest()[:12]


def table_path(tables_dir: str, name: str) -> str:
    """Location of a named Parquet table inside a folder of tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str):
    """Read one Parquet table of a folder of tables with its own schema."""
    return spark.read.parquet(table_path(tables_dir, name))
