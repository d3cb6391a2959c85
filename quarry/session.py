"""Session helpers: building a session, and shared folders for checkpoints and job output.

Jobs that cut lineage or write intermediate tables use the folder the cluster
names in ``spark.checkpoint.dir``. Only a local session without that setting
gets a private temporary folder; on a cluster the setting is required, since a
machine-local folder would not survive the loss of an executor.
"""

from __future__ import annotations

import hashlib
import os
import shutil
import tempfile
import uuid

from pyspark.sql import SparkSession

WORK_DIR_CONF = "spark.quarry.work.dir"


def build_session(master: str | None = None, app_name: str = "quarry", **conf: str) -> SparkSession:
    """A session with the settings these jobs are tuned for.

    Adaptive execution re-plans joins and coalesces small shuffle partitions at
    run time and splits skewed join partitions; timestamps are handled in UTC;
    streaming state is kept in RocksDB.
    Extra settings are passed as keyword arguments with dots replaced by
    double underscores, e.g. ``spark__sql__shuffle__partitions="8"``.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        # Streaming state (de-duplication ids, running aggregates) lives on local disk
        # in RocksDB rather than on the JVM heap, and is snapshotted to the checkpoint.
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
    }
    for key, value in conf.items():
        defaults[key.replace("__", ".")] = value
    for key, value in defaults.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The reliable checkpoint folder of this session.

    Uses the folder already set on the context, else ``spark.checkpoint.dir``.
    A local session with neither gets a fresh temporary folder; any other
    session must name a shared folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="quarry-checkpoint-"))
        return sc.getCheckpointDir()
    raise RuntimeError(
        "spark.checkpoint.dir is not set; name a folder on shared storage "
        "(HDFS, object store) that every executor can reach"
    )


def work_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path for a table written by a job.

    The root is ``spark.quarry.work.dir`` when set, else a ``quarry-work``
    folder inside the checkpoint folder. Every call returns a path that does
    not exist yet, so a job never writes over another run's output.
    """
    root = spark.conf.get(WORK_DIR_CONF, None)
    if not root:
        root = checkpoint_dir(spark).rstrip("/") + "/quarry-work"
    return f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def lasting_path(spark: SparkSession, base_dir: str, name: str) -> str:
    """The folder in which a job over the tables of ``base_dir`` keeps what its next run must find again.

    Issued keys live here. The path depends on the two
    names only, so it is the same in every session with the same
    ``spark.quarry.work.dir`` or, without that, ``spark.checkpoint.dir``.
    """
    root = spark.conf.get(WORK_DIR_CONF, None) or spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    tables = hashlib.sha256(base_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{(root or checkpoint_dir(spark)).rstrip('/')}/quarry-kept/{tables}/{name}"


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession | None = None) -> None:
    """Make this package importable in the Python workers of ``spark``'s application.

    Steps that run Python on executors (pandas UDFs, ``mapInPandas``) refer to
    functions of this package, which the workers import by name. The package
    is zipped once per application and added with ``addPyFile``, so it is
    found whether or not it is installed on the executors.
    """
    spark = spark or SparkSession.getActiveSession()
    if spark is None:
        return
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    target = os.path.join(tempfile.mkdtemp(prefix="quarry-pyfiles-"), "quarry")
    archive = shutil.make_archive(target, "zip", root_dir=os.path.dirname(package_dir), base_dir="quarry")
    sc.addPyFile(archive)
    _SHIPPED.add(sc.applicationId)
