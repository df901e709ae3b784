"""Session settings and shared scratch locations.

Jobs receive a ready ``SparkSession``; they only adjust SQL settings that are
safe to change at runtime. Lake outputs that a job creates on its own (staged
versions, stream sinks, checkpoints) go under the cluster's shared checkpoint
folder, ``spark.checkpoint.dir``, never under a machine-local temp folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import SparkSession

# Runtime SQL settings every job relies on: UTC for all instant <-> date
# conversions, and adaptive execution to coalesce small shuffles, split
# skewed join partitions and rebalance partitioned writes at runtime.
# Overwrite modes are set per write, never for the whole session. Batches sent
# to Python are bounded by size as well as rows, so long texts don't pile up.
RUNTIME_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(16 << 20),
}


_SHIPPED: set[str] = set()


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the jobs depend on and return the session.

    In local mode it also ships this package to the Python workers once per
    application, so the few Python functions that run inside tasks import
    there; on a cluster, deploy the package with ``--py-files`` or install it
    on the executors.
    """
    for key, value in RUNTIME_SETTINGS.items():
        spark.conf.set(key, value)
    ship_package(spark)
    return spark


def ship_package(spark: SparkSession) -> None:
    """In local mode, zip the ``lakeshore`` package onto the Python workers' path."""
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED or not sc.master.startswith("local"):
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="lakeshore-pkg-"), "lakeshore.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    sc.addPyFile(archive)
    _SHIPPED.add(app)


def shared_root(spark: SparkSession) -> str:
    """Folder shared by all executors, taken from ``spark.checkpoint.dir``.

    On a cluster the setting must be present. In local mode, where every task
    runs in this process, a fresh temporary folder is used when it is unset.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir")
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="lakeshore-"))
        return sc.getCheckpointDir()
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")


def new_location(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under the shared root for one run of a job."""
    return f"{shared_root(spark).rstrip('/')}/lakeshore/{label}-{uuid.uuid4().hex[:12]}"


def materialize(df):
    """Compute ``df`` once into the shared checkpoint folder and cut its lineage.

    Use it when a result must not change after a later write, for example the
    rows an append job reports after appending them to the table they were
    compared against.
    """
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)


ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> SparkSession:
    """Keep streaming state in RocksDB (on executor disk) instead of the JVM heap.

    Set it before a stateful stream first starts; a checkpoint keeps the
    provider it was created with.
    """
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_STATE_STORE)
    return spark
