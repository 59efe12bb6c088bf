"""Session settings and the shared working folder for written tables."""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import SparkSession

#: Settings every job in this package assumes: UTC timestamps, adaptive execution
#: (partition coalescing and skew-join splitting at run time) and Arrow transfer
#: for the few Python helpers.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str = "local[*]", app: str = "firmgraph", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the package's recommended settings."""
    builder = SparkSession.builder.master(master).appName(app)
    settings = dict(RECOMMENDED_CONF)
    settings.setdefault("spark.ui.enabled", "false")
    settings.update(conf)
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ship_package(spark)
    return spark


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    It is ``spark.checkpoint.dir`` as the cluster sets it (or the checkpoint
    directory already registered on the context). Only a local-mode session
    without either gets a fresh temporary folder, registered as its checkpoint
    directory; a cluster session without one is an error.
    """
    sc = spark.sparkContext
    jdir = sc._jsc.sc().getCheckpointDir()
    if jdir.isDefined():
        return jdir.get()
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        if not (sc.master or "").startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs")
        root = tempfile.mkdtemp(prefix="firmgraph-")
    sc.setCheckpointDir(root)
    return sc._jsc.sc().getCheckpointDir().get()


def new_run_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the working root for one run of one job."""
    return os.path.join(work_root(spark), "runs", f"{name}-{uuid.uuid4().hex[:12]}")


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (once per Spark context).

    The package is zipped into a temporary folder of the driver and added with
    ``addPyFile``. Spark then serves the archive to the executors itself, so it
    need not lie in a shared folder and works with any kind of checkpoint store.
    """
    sc = spark.sparkContext
    key = sc.applicationId
    if key in _SHIPPED:
        return
    package = os.path.dirname(os.path.abspath(__file__))
    target = os.path.join(os.path.realpath(tempfile.mkdtemp(prefix="firmgraph-code-")), "firmgraph-code.zip")
    with zipfile.ZipFile(target, "w") as archive:
        for base, _folders, files in os.walk(package):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(base, name)
                    archive.write(full, os.path.relpath(full, os.path.dirname(package)))
    sc.addPyFile(target)
    _SHIPPED.add(key)
