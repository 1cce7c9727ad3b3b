"""Session construction and the storage locations jobs write to.

Jobs never pick machine-local scratch space on their own.  Written tables go
under the session's output root, and lineage is cut with ``checkpoint()`` in
the folder the session names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import SparkSession

OUTPUT_ROOT_KEY = "skein.output.dir"
CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(master: str | None = None, app_name: str = "skein",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with adaptive execution switched on.

    Adaptive execution coalesces small shuffle partitions, splits skewed join
    partitions and turns sort-merge joins into broadcast joins once the real
    size of a side is known, which is what the jobs rely on for skewed keys.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def output_root(spark: SparkSession) -> str:
    """Folder under which jobs write their tables.

    ``skein.output.dir`` when set, otherwise the session's warehouse folder,
    which on a cluster is shared storage.
    """
    root = spark.conf.get(OUTPUT_ROOT_KEY, None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def job_folder(spark: SparkSession, job: str, source: str) -> str:
    """A stable folder for one job run over one input location.

    The folder name carries a short digest of the input location, so that a
    rerun over the same input finds its earlier output and progress, and runs
    over different inputs never share state.
    """
    place = source if ":" in source.split("/", 1)[0] else os.path.abspath(source)
    digest = hashlib.sha1(place.encode("utf-8")).hexdigest()[:12]
    return f"{output_root(spark)}/skein/{job}/{digest}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint folder, registering the configured one if needed.

    Uses the folder already registered with the context, else the session's
    ``spark.checkpoint.dir``; only when neither is set does it fall back to a
    folder under the output root.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(CHECKPOINT_KEY, None) or sc.getConf().get(CHECKPOINT_KEY, None)
    if not configured:
        configured = f"{output_root(spark)}/skein/_checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured
