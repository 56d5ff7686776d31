"""Session settings and shared-folder helpers.

Jobs that write tables or cut lineage put their output under the shared folder the
cluster names in ``spark.checkpoint.dir``.  The setting is read from the running
session; ``ensure_checkpoint_dir`` sets one only where none is configured (tests and
local runs).
"""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import SparkSession

# Settings the library is tuned for.  AQE re-plans joins and partition counts from
# runtime sizes and splits skewed join partitions; the session time zone is pinned so
# that printed timestamps read as UTC (date logic never depends on it).
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "static",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Date-partitioned tables hold hundreds of folders; on one machine listing them in
    # the driver is faster than a listing job (a cluster on object storage may lower it).
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096",
}


def build_session(master: str = "local[*]", app: str = "spokes", shuffle_partitions: int = 8,
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.master(master).appName(app)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf["spark.ui.enabled"] = "false"
    conf["spark.ui.showConsoleProgress"] = "false"
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or set on the context).

    When nothing is configured and Spark runs in local mode (one machine), a fresh
    local folder is used; on a cluster a missing setting is an error, because a
    machine-local folder is not visible to the executors.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; jobs that write tables need a shared folder")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="spokes-ckpt-"))
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Use the configured checkpoint folder; create a local one only when none is set."""
    return checkpoint_root(spark)


def output_dir(spark: SparkSession, sf_dir: str, job: str) -> str:
    """Default output folder of ``job`` for the tables in ``sf_dir``.

    One folder per input folder keeps results of different inputs apart.
    """
    tag = os.path.basename(os.path.normpath(sf_dir)) or "tables"
    digest = hashlib.sha1(os.path.abspath(sf_dir).encode()).hexdigest()[:8]
    return f"{checkpoint_root(spark)}/spokes-output/{tag}-{digest}/{job}"


_SHIPPED: set[int] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in executor Python workers (once per context).

    Jobs that run Python on executors (grouped-map state, pandas functions) pickle
    functions by reference, so the executors need the package itself.  It is zipped
    on the driver and distributed with ``addPyFile``.
    """
    import zipfile

    sc = spark.sparkContext
    if id(sc) in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="spokes-code-"), "spokes.zip")
    with zipfile.ZipFile(archive, "w") as zf:
        for folder, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    sc.addPyFile(archive)
    _SHIPPED.add(id(sc))
