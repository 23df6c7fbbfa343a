"""Session helpers: building a session and finding shared storage for job outputs.

Jobs that cut lineage or write results need a folder every executor can reach.
On a cluster that folder is the one named by ``spark.checkpoint.dir``; it is
read from the session and never replaced.  Only a local session without the
setting (unit tests, a laptop) gets a fresh folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def local_session(cores: str = "*", shuffle_partitions: int = 8, app: str = "pricelens") -> SparkSession:
    """A local session with the settings the library is tuned for.

    Adaptive execution stays on: it coalesces small shuffle partitions and
    splits skewed ones (a packaging-deposit code can fill a tenth of all rows).
    """
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by the session's Python workers.

    Jobs with Python helpers call it, so they run from any working folder and
    without ``--py-files``.  The archive is sent once per application.
    """
    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    package = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="pricelens-package-"), "pricelens.zip")
    with zipfile.ZipFile(archive, "w") as out:
        for folder, _, names in os.walk(package):
            for name in names:
                if name.endswith(".py"):
                    path = os.path.join(folder, name)
                    out.write(path, os.path.relpath(path, os.path.dirname(package)))
    spark.sparkContext.addPyFile(archive)
    _SHIPPED.add(app)


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs.

    Reads ``spark.checkpoint.dir``.  When it is unset and the session is local,
    a new temporary folder is created and registered; on a cluster an unset
    value is an error, because a machine-local folder is not shared.
    """
    current = spark.sparkContext.getCheckpointDir()
    configured = spark.conf.get(_CHECKPOINT_KEY, None)
    if current:
        # getCheckpointDir() is a per-application subfolder of the configured root.
        return configured or os.path.dirname(current.rstrip("/"))
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return configured
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at storage shared by all executors"
        )
    folder = tempfile.mkdtemp(prefix="pricelens-checkpoints-")
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def new_output_dir(spark: SparkSession, job: str) -> str:
    """A folder, new for this run, under the shared root for a job's outputs."""
    root = checkpoint_root(spark)
    return f"{root.rstrip('/')}/pricelens-runs/{job}/{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Cut the lineage of ``df`` with a reliable checkpoint in the shared folder.

    The rows are written once; later reads see the same rows in the same
    partitions, and a lost executor does not force a recomputation upstream.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
