"""Session settings and the shared folder used for checkpoints and job outputs."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings every job relies on: UTC wall clock (event times are epoch based),
# adaptive execution for skew and partition coalescing, Arrow for pandas functions.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app: str = "eventide", warehouse: str | None = None, **conf: str) -> SparkSession:
    """Create (or reuse) a session with the library's defaults plus ``conf``.

    Without ``master`` the one given to ``spark-submit`` is used, or a local
    session when there is none. With ``warehouse``, a folder, tables are kept
    there and listed in a metastore, so that later sessions find them by name.
    The metastore is a file database for one session at a time, unless ``conf``
    names a shared one (``spark.hadoop.hive.metastore.uris``).
    """
    builder = SparkSession.builder.appName(app)
    if master is None and "PYSPARK_GATEWAY_PORT" not in os.environ:
        master = "local[*]"  # started with plain python, not by spark-submit
    if master is not None:
        builder = builder.master(master)
    if warehouse is not None:
        builder = builder.enableHiveSupport()
        conf = {"spark.sql.warehouse.dir": warehouse,
                "spark.hadoop.javax.jdo.option.ConnectionURL": f"jdbc:derby:;databaseName={warehouse}/metastore;create=true", **conf}
    for k, v in {**DEFAULT_CONF, **conf}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    It is read from ``spark.checkpoint.dir``. Only a local-mode session without
    that setting gets a fresh folder of its own; a cluster session must name a
    shared folder, since a machine-local one is invisible to other executors.
    """
    try:
        sc = spark.sparkContext
    except Exception:  # a remote session exposes settings only
        sc = None
    root = (sc.getCheckpointDir() if sc is not None else None) or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    master = sc.master if sc is not None else spark.conf.get("spark.master", "")
    if not master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder shared by all executors")
    root = tempfile.mkdtemp(prefix="eventide-")
    if sc is None:
        spark.conf.set("spark.checkpoint.dir", root)
        return root
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir() or root


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared folder for one run of a job."""
    base = shared_dir(spark)
    path = f"{base}/{name}-{uuid.uuid4().hex[:12]}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.replace("file:", ""), exist_ok=True)
    return path


@contextmanager
def brief_shuffles(spark: SparkSession) -> Iterator[None]:
    """Let each query that runs inside remove its shuffle files when it ends.

    Otherwise they stay until the driver's garbage collector finds them, and a
    job of many steps holds the shuffles of all of them on disk at once. For
    results that are written and read back, not for frames that run again.
    """
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name, None)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (pandas functions, UDTFs).

    Unless the package's folder is already on the workers' ``PYTHONPATH``, it
    is zipped once per session on the driver and added with ``addPyFile``,
    which copies it to every executor.
    """
    import zipfile

    import eventide

    try:
        sc = spark.sparkContext
    except Exception:  # a remote session ships code with addArtifacts instead
        return
    if getattr(sc, "_eventide_shipped", False):
        return
    pkg_dir = os.path.dirname(os.path.abspath(eventide.__file__))
    root = os.path.dirname(pkg_dir)
    on_path = root in os.environ.get("PYTHONPATH", "").split(os.pathsep)
    if not (on_path and sc.master.startswith("local")):
        target = os.path.join(tempfile.mkdtemp(prefix="eventide-code-"), "eventide.zip")
        with zipfile.ZipFile(target, "w") as zf:
            for folder, _, files in os.walk(pkg_dir):
                for f in files:
                    if f.endswith(".py"):
                        full = os.path.join(folder, f)
                        zf.write(full, os.path.relpath(full, root))
        sc.addPyFile(target)
    sc._eventide_shipped = True
