"""Session helpers: a tuned local session for tests and tools, and the shared
checkpoint folder used to cut long lineages."""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_CONF = "spark.checkpoint.dir"
BROADCAST_GROUPS = 100_000


def local_session(cores: int = 8, shuffle_partitions: int | None = None, app: str = "gridlens") -> SparkSession:
    """A local session configured the way the jobs expect (UTC clock, AQE on, UI off)."""
    parts = shuffle_partitions or cores
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(parts))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "16g")
        .getOrCreate()
    )


_LOCAL_ROOTS: dict[str, str] = {}


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting names storage every executor can reach and is
    read as it is. Only when it is unset (a local run or a test) is a fresh
    folder made, once per application, and registered with the context. A
    running session may refuse to change this core setting, so the folder is
    also remembered here."""
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        app = spark.sparkContext.applicationId
        root = _LOCAL_ROOTS.get(app)
        if root is None:
            if not spark.sparkContext.master.startswith("local"):
                raise ValueError(f"set {CHECKPOINT_CONF} to a folder that all executors share")
            root = tempfile.mkdtemp(prefix="gridlens-ckpt-")
            _LOCAL_ROOTS[app] = root
            try:
                spark.conf.set(CHECKPOINT_CONF, root)
            except AnalysisException:
                pass
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique path under the shared checkpoint folder for a written table."""
    root = checkpoint_root(spark)
    return os.path.join(root, f"{name}-{uuid.uuid4().hex[:12]}")


def stored_path(spark: SparkSession, root: str, name: str) -> str:
    """Where a table made from the landings under ``root`` is kept between jobs."""
    tag = hashlib.sha1(root.rstrip("/").encode()).hexdigest()[:16]
    return os.path.join(checkpoint_root(spark), "tables", tag, name)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and go on from there.

    For rows that several passes read. Cuts the lineage, so a lost executor
    recomputes nothing upstream."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def join_per_group(df: DataFrame, groups: DataFrame, keys: list[str], how: str = "inner", few: int = BROADCAST_GROUPS) -> DataFrame:
    """Join ``groups`` (one row per group) to the rows of ``df``.

    The groups are counted first. Up to ``few`` go to every task, so
    the rows stay where they are, also those of a group with a large share of
    them. More are joined by a shuffle, where Spark splits large groups."""
    groups = materialize(groups)
    return df.join(F.broadcast(groups) if groups.count() <= few else groups, keys, how)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in executor Python workers of a local
    session (once per context).

    Python UDF stages pickle functions by reference to their module. On a
    cluster the package is installed on executors or passed with
    ``--py-files``, and nothing is done here; a local session gets the
    package zipped and added with ``addPyFile``."""
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED or not sc.master.startswith("local"):
        return
    import importlib.util
    import zipfile

    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    base = os.path.dirname(pkg_dir)
    if importlib.util.find_spec("gridlens") is None:
        return
    target = os.path.join(tempfile.mkdtemp(prefix="gridlens-pkg-"), "gridlens.zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, base))
    sc.addPyFile(target)
    _SHIPPED.add(app)
