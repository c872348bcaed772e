"""Where jobs keep their output and checkpoints.

Jobs write under the shared folder the cluster names in `spark.checkpoint.dir`,
which every executor can reach.  Only on one machine (a laptop, a test) may that
setting be absent: a local scratch folder then serves all jobs of the session.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_SCRATCH: dict[str, str] = {}


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    Raises ValueError on a cluster that names none: each machine would write to
    its own disk, and later reads would miss most of the files.
    """
    base = spark.conf.get(CHECKPOINT_DIR_KEY, None) or spark.sparkContext.getConf().get(CHECKPOINT_DIR_KEY, None)
    if base:
        return base.rstrip("/")
    master = spark.sparkContext.master or ""
    if master != "local" and not master.startswith("local["):
        raise ValueError(f"set {CHECKPOINT_DIR_KEY} to a folder that all machines of the cluster share")
    app = spark.sparkContext.applicationId
    if app not in _SCRATCH:
        _SCRATCH[app] = tempfile.mkdtemp(prefix="qalake-")
        spark.sparkContext.setCheckpointDir(_SCRATCH[app])
    return _SCRATCH[app]


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder path (not yet created) for one run of job `name`."""
    return f"{shared_dir(spark)}/qalake-runs/{name}-{uuid.uuid4().hex[:12]}"


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on the executors' Python workers.

    Operators that run Python on the executors call this once per application;
    it zips the installed package and adds it with `addPyFile`, as
    `--py-files` would.
    """
    import os
    import zipfile

    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    root = os.path.dirname(pkg_dir)
    archive = os.path.join(tempfile.mkdtemp(prefix="qalake-pkg-"), "qalake.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, root))
    sc.addPyFile(archive)
    _SHIPPED.add(app)


def stored(df: DataFrame, name: str) -> DataFrame:
    """`df` written to a fresh folder of the shared store and read again.

    Cuts the lineage: later steps survive lost executors and don't compute `df` again.
    """
    folder = new_run_dir(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Within it, Spark drops a write's shuffle files as soon as the write has ended."""
    key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "true")
    try:
        yield
    finally:
        spark.conf.set(key, before)
