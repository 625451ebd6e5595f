"""Session helpers: a tuned local session for tests and the shared work folder.

Jobs that materialise intermediate tables (versioned snapshots, merge
staging, stream checkpoints) write below the folder the cluster names in
``spark.checkpoint.dir``.  That setting is read from the session; only
:func:`ensure_checkpoint_dir` sets one, and only when none is configured.
"""

from __future__ import annotations

import tempfile
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings every tidepool job relies on: UTC session time, adaptive query
# execution with skew-join splitting, and Arrow for pandas UDF batches.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", app_name: str = "tidepool",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with tidepool's defaults."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(SESSION_DEFAULTS)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    A local-mode session without one gets a private folder (see
    :func:`ensure_checkpoint_dir`).  A cluster session must name a shared
    file system itself, so there the folder is never guessed.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; tidepool needs a shared work folder")
        path = ensure_checkpoint_dir(spark)
    return path.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint folder, creating a private one only when unset.

    Intended for local sessions (tests, single-machine runs); a cluster
    session always names its own shared folder.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        path = tempfile.mkdtemp(prefix="tidepool-ckpt-")
        spark.conf.set("spark.checkpoint.dir", path)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder below the checkpoint folder for one job run."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{checkpoint_dir(spark)}/{name}/{stamp}-{uuid.uuid4().hex[:12]}"


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so the path can be used with ``os``."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


def is_local(path: str) -> bool:
    return "://" not in path or path.startswith("file:")


__all__ = ["build_session", "checkpoint_dir", "ensure_checkpoint_dir", "new_run_dir",
           "local_path", "is_local", "SESSION_DEFAULTS"]


def materialize(df, name: str):
    """Write ``df`` once to a fresh folder below the checkpoint folder and read it back.

    Cuts the lineage like ``checkpoint()`` but evaluates the plan exactly
    once (a reliable checkpoint of an unpersisted plan evaluates it twice),
    which matters for plans with side effects such as requests or object
    writes, and for values that must not change between two reads
    (generated ids, partition numbers).
    """
    spark = df.sparkSession
    path = new_run_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def changed_setting(spark: SparkSession, setting: str, value: int) -> Iterator[None]:
    """Change a setting of the session for what Spark runs inside the block."""
    before = spark.conf.get(setting)
    spark.conf.set(setting, value)
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def small_arrow_batches(spark: SparkSession, rows: int = 1000):
    """Send long rows to Python workers in small batches, for what Spark runs inside the block."""
    return changed_setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", rows)


_SHIPPED: set[tuple[str, str]] = set()


def ship_code(spark: SparkSession | None = None, packages: tuple[str, ...] = ("tidepool",)) -> None:
    """Make ``packages`` importable in the Python workers of ``spark``.

    UDFs and Arrow functions defined in a package are pickled by reference,
    so each worker must import the package.  The package folders are zipped
    once per process and added with ``addPyFile``; later calls are free.
    """
    import importlib
    import zipfile
    from pathlib import Path

    spark = spark or SparkSession.getActiveSession()
    if spark is None:
        return
    app = spark.sparkContext.applicationId
    for name in packages:
        if (app, name) in _SHIPPED:
            continue
        module = importlib.import_module(name)
        root = Path(module.__file__).parent
        archive = Path(tempfile.mkdtemp(prefix="tidepool-code-")) / f"{name}.zip"
        with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
            for path in root.rglob("*"):
                if path.is_file() and "__pycache__" not in path.parts:
                    zf.write(path, Path(name) / path.relative_to(root))
        spark.sparkContext.addPyFile(str(archive))
        _SHIPPED.add((app, name))
