"""Spark session set-up and the shared checkpoint location."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession


def build_session(app_name: str = "eventlens", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the settings the operators assume.

    Time zone UTC (all epoch conversions and formatting are UTC), adaptive
    query execution with skew-join splitting, and no web UI.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Read from ``spark.checkpoint.dir``; a cluster names a shared file system
    there. Fails when unset, so that no job silently writes to a machine-local
    folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root and spark.sparkContext.getCheckpointDir():
        root = os.path.dirname(spark.sparkContext.getCheckpointDir())
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; set it to a shared folder")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the checkpoint root for one run's outputs."""
    return os.path.join(checkpoint_root(spark).rstrip("/"), "eventlens",
                        f"{purpose}-{uuid.uuid4().hex[:12]}")


_shipped: set[str] = set()

# Modules whose functions and classes run inside Python workers.
WORKER_MODULES = ("eventlens.operators.lookup", "eventlens.functions.text",
                  "eventlens.operators.accumulators", "eventlens.streaming.keyed",
                  "eventlens.streaming.timers", "eventlens.sinks.kv")


def ship_package(spark: SparkSession) -> None:
    """Make ``eventlens`` importable in Python workers, once per application.

    Jobs that run Python on executors (pandas UDFs, ``mapInPandas``, keyed
    state processors, partition writers) need the package there. It is
    zipped in memory, written under the shared checkpoint folder and added
    with ``addPyFile``.
    """
    import io
    import zipfile

    import importlib

    from pyspark import cloudpickle

    sc = spark.sparkContext
    app = sc.applicationId
    if app in _shipped:
        return
    # Code that Python workers run travels with the job, so a worker needs no
    # installed copy (some streaming runners do not see added files).
    for name in WORKER_MODULES:
        cloudpickle.register_pickle_by_value(importlib.import_module(name))
    package_dir = os.path.dirname(os.path.abspath(__file__))
    parent = os.path.dirname(package_dir)
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for folder, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    archive.write(full, os.path.relpath(full, parent))
    target = os.path.join(scratch_path(spark, "pyfiles"), "eventlens.zip")
    jvm = spark._jvm
    path = jvm.org.apache.hadoop.fs.Path(target)
    fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
    out = fs.create(path, False)
    try:
        out.write(bytearray(buffer.getvalue()))
    finally:
        out.close()
    sc.addPyFile(target)
    _shipped.add(app)
