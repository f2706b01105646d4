"""Session settings and the shared work folder jobs write into.

Jobs that write tables (new ledger versions, feeds, markers, ingest state)
write under the cluster's checkpoint folder, which every executor can reach.
The folder comes from the session (``spark.checkpoint.dir`` or the
SparkContext's checkpoint dir). When neither is set, a local session gets a fresh
local folder; on a cluster that is an error, as executors could not share it.
"""

from __future__ import annotations

import contextlib
import os
import tempfile
import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession


def build_session(app_name: str = "ledgerfeed", master: str | None = None, **conf: str) -> SparkSession:
    """A session with the settings the jobs assume: UTC, AQE, no UI."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        # Batches of feed documents sent to the parser are cut at this size, not only by row count.
        "spark.sql.execution.arrow.maxBytesPerBatch": str(256 << 20),
    }
    defaults.update(conf)
    for key, value in defaults.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, installing a local one if unset."""
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured
    current = sc.getCheckpointDir()
    if current:
        return current
    if not sc.master.startswith("local[") and sc.master != "local":
        raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    local = tempfile.mkdtemp(prefix="ledgerfeed-checkpoints-")
    sc.setCheckpointDir(local)
    return local


_TEMPORARY: list[str] = []


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A new, unused folder for one run of a job, under the shared checkpoint folder."""
    parent = _TEMPORARY[-1] if _TEMPORARY else _join(checkpoint_root(spark), "ledgerfeed-runs")
    return _join(parent, f"{job}-{uuid.uuid4().hex}")


@contextlib.contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Remove at the end of the block whatever jobs write in it without being given a path.

    Results are lazy and read such tables, so write a result to a path of its own inside the block.
    """
    folder = new_run_dir(spark, "temporary")
    _TEMPORARY.append(folder)
    try:
        yield
    finally:
        _TEMPORARY.remove(folder)
        made = spark._jvm.org.apache.hadoop.fs.Path(folder)
        made.getFileSystem(spark._jsc.hadoopConfiguration()).delete(made, True)


def _join(*parts: str) -> str:
    head, *rest = parts
    if "://" in head:
        return "/".join([head.rstrip("/"), *[p.strip("/") for p in rest]])
    return os.path.join(head, *rest)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Reliable checkpoint into the shared checkpoint folder (survives executor loss)."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def write_and_read(df: DataFrame, job: str) -> DataFrame:
    """Write a table into the shared folder and read it back.

    Like a checkpoint this cuts the lineage; besides, Spark then knows the table's size and can
    broadcast it by itself when it is small.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, job)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by the Python workers of the application.

    Operators that run Python inside tasks (``mapInArrow``) need the package
    on the executors. When it was not deployed with the application
    (``--py-files``), it is zipped once per application on the driver and
    handed to ``addPyFile``, which serves it to every executor.
    """
    sc = spark.sparkContext
    key = sc.applicationId
    if key in _SHIPPED:
        return
    if "ledgerfeed" in (sc.getConf().get("spark.submit.pyFiles", "") or ""):
        _SHIPPED.add(key)
        return
    import shutil

    import ledgerfeed

    package_dir = os.path.dirname(os.path.abspath(ledgerfeed.__file__))
    out_dir = tempfile.mkdtemp(prefix="ledgerfeed-pyfiles-")
    archive = shutil.make_archive(
        os.path.join(out_dir, "ledgerfeed"), "zip",
        root_dir=os.path.dirname(package_dir), base_dir="ledgerfeed",
    )
    sc.addPyFile(archive)
    _SHIPPED.add(key)
