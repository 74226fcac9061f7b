"""Session helpers.

Every job works in UTC: window alignment, calendar days and formatted times
are all defined in UTC, so the session time zone is pinned before a plan is
built.
"""

from __future__ import annotations

import os
import sys
import tempfile

from pyspark import cloudpickle
from pyspark.sql import SparkSession


def build_session(master: str | None = None, app_name: str = "eventide",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create or reuse a session configured for the jobs in this package."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def ensure_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC; all window and day logic assumes it."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    On a cluster this setting must point at shared storage and is read as is; without it
    an error is raised. Only in local mode a fresh folder is created and registered, so
    that ``DataFrame.checkpoint()`` and streaming checkpoints have a home.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return configured
    if not spark.sparkContext.master.startswith("local") or spark.sparkContext.master.startswith("local-cluster"):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    local = tempfile.mkdtemp(prefix="eventide-ckpt-")
    spark.conf.set("spark.checkpoint.dir", local)
    spark.sparkContext.setCheckpointDir(local)
    return local


ROWS_PER_BUCKET = 500_000


def default_buckets(spark: SparkSession, rows: int = 0) -> int:
    """How many buckets a distributed step is cut into. With the number of ``rows`` it works
    on, a bucket stays about as large however many there are."""
    try:
        n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    except (TypeError, ValueError):
        n = spark.sparkContext.defaultParallelism
    return max(1, n, rows // ROWS_PER_BUCKET)


def carry_code(*classes: type) -> None:
    """Let the code of the modules of ``classes`` travel with their objects. Spark loads
    stateful operators and data sources on the driver in processes without shipped files."""
    for kind in classes:
        cloudpickle.register_pickle_by_value(sys.modules[kind.__module__])


_SHIPPED: set = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (pandas UDFs, grouped
    and stateful functions), as ``--py-files`` would: the package is zipped
    once per application and distributed by Spark's file server. Nothing is
    done when the application was already submitted with it."""
    sc = spark.sparkContext
    key = sc.applicationId
    if key in _SHIPPED:
        return
    if "eventide" in (sc.getConf().get("spark.submit.pyFiles", "") or ""):
        _SHIPPED.add(key)
        return
    import shutil
    package_dir = os.path.dirname(os.path.abspath(__file__))
    out = tempfile.mkdtemp(prefix="eventide-pkg-")
    archive = shutil.make_archive(os.path.join(out, "eventide"), "zip",
                                  root_dir=os.path.dirname(package_dir), base_dir="eventide")
    sc.addPyFile(archive)
    _SHIPPED.add(key)
