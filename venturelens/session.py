"""Session settings and the shared working folder.

Jobs that persist intermediate tables (stored company tables, model files,
shard exports) write under the shared folder named by
``spark.checkpoint.dir``. On a cluster that setting must point at shared
storage; only a local session without it gets a fresh private folder.
"""

from __future__ import annotations

import io
import os
import tempfile
import uuid
import zipfile

from pyspark.sql import SparkSession

from venturelens.files import write_bytes

UTC = "UTC"


def build_session(master: str | None = None, app_name: str = "venturelens",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Build or reuse a session with the settings the jobs assume.

    Times are interpreted in UTC, AQE re-plans joins and coalesces small
    shuffle partitions, and the web UI stays off.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": UTC,
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", UTC)
    return spark


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC; years and stamps are UTC-based."""
    if spark.conf.get("spark.sql.session.timeZone", None) != UTC:
        spark.conf.set("spark.sql.session.timeZone", UTC)


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide working folder: ``spark.checkpoint.dir``.

    When the setting is absent on a local session, a new private folder is
    created and registered as the checkpoint folder. A non-local session
    without the setting is an error, since executor-local folders would not
    survive the loss of an executor.
    """
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        current = spark.sparkContext.getCheckpointDir()
        if current:
            return current
        if not _is_local(spark):
            raise RuntimeError(
                "spark.checkpoint.dir must name a shared folder on a cluster")
        configured = tempfile.mkdtemp(prefix="venturelens-")
        spark.conf.set("spark.checkpoint.dir", configured)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(configured)
    return configured


def job_dir(spark: SparkSession, *parts: str) -> str:
    """A folder for one job's outputs under the shared working folder."""
    return "/".join([shared_dir(spark).rstrip("/"), "venturelens", *parts])


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on the executors, once per application.

    Jobs whose tasks run package code (``mapInPandas`` over fitted trees)
    need it there; the package is zipped into the shared folder and added
    with ``addPyFile``, as ``--py-files`` would do at submit time.
    """
    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    here = os.path.dirname(os.path.abspath(__file__))
    packed = io.BytesIO()
    with zipfile.ZipFile(packed, "w", zipfile.ZIP_DEFLATED) as archive:
        for folder, _, names in os.walk(here):
            for name in names:
                if name.endswith(".py"):
                    path = os.path.join(folder, name)
                    archive.write(path, os.path.relpath(path, os.path.dirname(here)))
    target = f"{job_dir(spark, 'pyfiles')}/venturelens-{uuid.uuid4().hex}.zip"
    write_bytes(spark, target, packed.getvalue())
    spark.sparkContext.addPyFile(target)
    _SHIPPED.add(app)
