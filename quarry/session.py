"""Session helpers: shipping the package to Python workers and picking a
shared working folder for written tables and checkpoints."""

from __future__ import annotations

import os
import tempfile
import threading
import zipfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

_lock = threading.Lock()
_shipped: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``quarry`` importable on executors before a Python pass runs.

    The package is zipped once per process and added with ``addPyFile`` so
    that Arrow passes (``mapInArrow``, pandas UDFs) can unpickle functions
    defined here on any worker of the cluster.
    """
    app = spark.sparkContext.applicationId
    with _lock:
        if app in _shipped:
            return
        pkg_dir = os.path.dirname(os.path.abspath(__file__))
        out = tempfile.mkdtemp(prefix="quarry-pkg-")
        path = os.path.join(out, "quarry.zip")
        with zipfile.ZipFile(path, "w", zipfile.ZIP_DEFLATED) as zf:
            root = os.path.dirname(pkg_dir)
            for base, _dirs, files in os.walk(pkg_dir):
                for name in files:
                    if name.endswith(".py") or name.endswith(".sql"):
                        full = os.path.join(base, name)
                        zf.write(full, os.path.relpath(full, root))
        spark.sparkContext.addPyFile(path)
        _shipped.add(app)


def work_dir(spark: SparkSession) -> str:
    """Shared folder for written tables, from ``spark.checkpoint.dir``.

    On a cluster the folder must be shared storage named by the session.  When
    the setting is absent and Spark runs in local mode (tests, a laptop), a
    fresh folder is made under the system temporary folder and set as the
    checkpoint folder, so later ``checkpoint()`` calls work too.
    """
    conf = spark.sparkContext.getConf()
    configured = conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running quarry jobs")
    with _lock:
        chosen = spark.sparkContext.getCheckpointDir()
        if chosen:
            return chosen.rstrip("/")
        folder = tempfile.mkdtemp(prefix="quarry-work-")
        spark.sparkContext.setCheckpointDir(folder)
        # setCheckpointDir creates a uuid subfolder; use the folder we made
        return folder


def run_folder(spark: SparkSession, name: str) -> str:
    """A new folder for one run of a job, under the shared working folder."""
    import uuid

    return f"{work_dir(spark)}/{name}/{uuid.uuid4().hex}"


def materialise(df, name: str):
    """Write ``df`` once to a fresh folder under the shared working folder
    and read it back.  This cuts the lineage, so an expensive pass (a Python
    decode) runs once however many actions follow, and a lost executor
    re-reads the written files instead of redoing the pass."""
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


@contextmanager
def settings(spark: SparkSession, values: dict[str, object]) -> Iterator[None]:
    """Spark SQL settings that hold inside; afterwards the session has its own again."""
    before = {name: spark.conf.get(name, None) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, str(value))
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def shuffled_joins(spark: SparkSession):
    """Joins planned inside are shuffled, not broadcast unless a hint asks for it.

    The driver builds every broadcast and holds tens of megabytes for each, even a small
    one, until the query ends; a query of dozens of joins does not fit there.
    """
    return settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1, "spark.sql.adaptive.autoBroadcastJoinThreshold": -1})
