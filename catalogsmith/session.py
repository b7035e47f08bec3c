"""Session-level helpers: checkpoint storage, task counts and bounded broadcasts."""

from __future__ import annotations

import os
import tempfile
import threading
import uuid
import zipfile
import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and written intermediate tables.

    Uses the folder the cluster names in ``spark.checkpoint.dir``; on a
    cluster a job that cuts lineage cannot run without one, so a missing
    setting is an error there. Only a local-mode session gets a new folder
    of its own.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at shared storage "
                "so that intermediate results survive executor loss"
            )
        # A single-machine session has no shared storage to name: its own
        # new folder is as reachable as any other.
        configured = tempfile.mkdtemp(prefix="catalogsmith-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the checkpoint root for one run's output."""
    return f"{checkpoint_root(spark)}/catalogsmith/{purpose}-{uuid.uuid4().hex}"


def published_path(spark: SparkSession, root: str, name: str) -> str:
    """The one place where jobs over the data root ``root`` publish ``name``, the same in every session.

    It lies in the folder that the setting ``spark.checkpoint.dir`` names. A local session
    without that setting publishes in its own new folder.
    """
    shared = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    root = root.rstrip("/")
    return f"{(shared or checkpoint_root(spark)).rstrip('/')}/catalogsmith/published/{root.rsplit('/', 1)[-1]}-{zlib.crc32(root.encode()):08x}/{name}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` reliably in the checkpoint folder.

    Used where one expensive result (parsed pages) feeds several branches, so
    the pages are parsed once and a lost executor does not re-parse them.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def task_count(spark: SparkSession) -> int:
    """Number of tasks to spread per-row heavy work (page parsing) over."""
    configured = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(configured, spark.sparkContext.defaultParallelism)


def small_table(df: DataFrame, max_rows: int) -> DataFrame | None:
    """``df`` as an in-memory local table if it holds at most ``max_rows`` rows.

    Returns None beyond the bound. A local table is broadcast without running
    a Spark job each time.
    """
    rows = df.limit(max_rows + 1).collect()
    return _local_table(df, rows) if len(rows) <= max_rows else None


# Jobs may run side by side, and a setting that one of them changes for a moment holds for all.
_SETTINGS = threading.Lock()


def _local_table(df: DataFrame, rows: list) -> DataFrame:
    """Rows gathered from ``df`` as a local relation with the same schema.

    Going through pandas and Arrow gives a plan that holds the rows itself;
    a plain list would become a Python-fed RDD that every read deserializes.
    """
    import pandas as pd

    spark = df.sparkSession
    frame = pd.DataFrame([tuple(r) for r in rows], columns=df.columns, dtype=object)
    arrow = "spark.sql.execution.arrow.pyspark.enabled"
    with _SETTINGS:
        before = spark.conf.get(arrow)
        spark.conf.set(arrow, "true")
        try:
            return spark.createDataFrame(frame, df.schema)
        finally:
            spark.conf.set(arrow, before)


def bounded_broadcast(df: DataFrame, max_rows: int = 100_000) -> DataFrame:
    """Broadcast ``df`` only after checking that it holds at most ``max_rows``.

    Beyond the bound the frame is returned unchanged and the planner falls
    back to a shuffle join. Meant for configuration and lookup lists whose
    size does not grow with the crawled data.
    """
    small = small_table(df, max_rows)
    return df if small is None else F.broadcast(small)


_SHIPPED: set = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the Python workers of the session.

    Jobs that run Python inside tasks call this; it adds a zip of the
    package to the context once, the same as ``spark-submit --py-files``.
    """
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    package = os.path.dirname(os.path.abspath(__file__))
    base = os.path.dirname(package)
    archive = os.path.join(tempfile.mkdtemp(prefix="catalogsmith-"), "catalogsmith.zip")
    with zipfile.ZipFile(archive, "w") as z:
        for folder, _, files in os.walk(package):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    z.write(full, os.path.relpath(full, base))
    sc.addPyFile(archive)
    _SHIPPED.add(sc.applicationId)
