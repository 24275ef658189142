"""Spark session helpers and the shared scratch folder used to cut lineage."""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


# Settings the jobs are designed for on a large cluster.  Adaptive execution sizes
# shuffle partitions from measured map output, converts joins to broadcasts only
# after measuring the small side, and splits skewed partitions (hot sellers,
# customers and products); scans read 256 MB splits.
SCALE_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.autoBroadcastJoinThreshold": "64m",
}


def apply_scale_defaults(spark: SparkSession) -> dict[str, str]:
    """Set each of ``SCALE_CONF`` that the session leaves unset; returns what was set."""
    applied = {}
    for key, value in SCALE_CONF.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
            applied[key] = value
    return applied


def local_session(app: str = "glowcart", cores: int | str = "*", partitions: int = 8,
                  extra: dict | None = None) -> SparkSession:
    """A local session for tests and command-line runs.

    On a cluster the session comes from the launcher instead; only the settings
    above (UTC clock, adaptive execution) matter to the library.
    """
    builder = (SparkSession.builder.master(f"local[{cores}]").appName(app)
               .config("spark.sql.shuffle.partitions", str(partitions))
               .config("spark.driver.memory", "8g"))
    for key, value in {**DEFAULT_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _context_checkpoint_dir(spark: SparkSession) -> str | None:
    try:
        return spark.sparkContext.getCheckpointDir()
    except Exception:  # sessions without a local SparkContext (Spark Connect) keep it in the conf only
        return None


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).  When
    neither is set, a local session gets a fresh folder; any other is refused.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or _context_checkpoint_dir(spark)
    if not root:
        master = spark.conf.get("spark.master", "")
        if master.split("[")[0] != "local":
            raise ValueError("spark.checkpoint.dir must name a folder that the whole cluster shares")
        root = tempfile.mkdtemp(prefix="glowcart-ckpt-")
        try:
            spark.conf.set("spark.checkpoint.dir", root)
        except Exception:  # a core setting some deployments refuse to change at run time
            pass
    if not _context_checkpoint_dir(spark):
        try:
            spark.sparkContext.setCheckpointDir(root)
        except Exception:  # see above: the conf setting is what such sessions use
            pass
    return root.rstrip("/")


def fresh_path(spark: SparkSession, purpose: str) -> str:
    """A new, unused path under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers, once per application.

    Grouped pandas functions run in Python workers, which import ``glowcart`` by
    name.  When the package is not installed on the executors (or on the path of a
    local session started elsewhere), a zip of it is added with ``addPyFile``, the
    same mechanism as ``spark-submit --py-files``.
    """
    try:
        sc = spark.sparkContext
        app = sc.applicationId
    except Exception:  # sessions without a local SparkContext ship code through their own client
        return
    if app in _SHIPPED:
        return
    import glowcart

    package_dir = os.path.dirname(os.path.abspath(glowcart.__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="glowcart-pkg-"), "glowcart.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for base, dirs, files in os.walk(package_dir):
            dirs[:] = [d for d in dirs if d != "__pycache__"]
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(base, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    sc.addPyFile(archive)
    _SHIPPED.add(app)


def local_path(uri: str) -> str:
    """Strip a ``file:`` scheme so Python-side code can open a local path."""
    if uri.startswith("file://"):
        return uri[len("file://"):]
    if uri.startswith("file:"):
        return uri[len("file:"):]
    return uri


def ensure_dir(path: str) -> str:
    p = local_path(path)
    if "://" not in p:
        os.makedirs(p, exist_ok=True)
    return path
