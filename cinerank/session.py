"""Session construction and shared working folders.

Jobs that cut lineage, keep streaming checkpoints or publish tables need a
folder that every executor can reach.  That folder is the cluster's
``spark.checkpoint.dir``; only when a session has none (a laptop or a test)
do we fall back to a folder beside the SQL warehouse.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

DATABASE = "cinerank"


def build_session(app_name: str = "cinerank", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """A session with the settings these jobs are written for.

    AQE stays on so shuffle partitions coalesce and skewed joins split at run
    time; the time zone is pinned to UTC because all feed timestamps are UTC;
    streaming state is kept in RocksDB so it can outgrow executor memory.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        # Streaming state (seen change ids, running totals) lives in RocksDB
        # on executor disk instead of the JVM heap.
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The cluster-wide working folder of this session.

    Reads ``spark.checkpoint.dir``; when it is unset, uses
    ``<warehouse>/_cinerank_work``.  The folder is also registered as the
    context's checkpoint folder when none is, so ``DataFrame.checkpoint``
    works as well.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        require_local(spark, "spark.checkpoint.dir must name a folder that all executors share")
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_cinerank_work"
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def require_local(spark: SparkSession, otherwise: str) -> None:
    """Raise an error with this advice unless the session runs on this machine alone."""
    master = spark.sparkContext.master
    if not master.startswith("local") or master.startswith("local-cluster"):
        raise RuntimeError(otherwise)


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared root."""
    return f"{shared_root(spark)}/{job}/run-{uuid.uuid4().hex[:12]}"


def job_folder(spark: SparkSession, job: str) -> str:
    """The stable folder of ``job`` under the shared root (kept across runs)."""
    return f"{shared_root(spark)}/{job}"


def ensure_database(spark: SparkSession, name: str = DATABASE) -> str:
    """Create the catalogue database if it does not exist and return its name.

    When the catalog is in memory (no metastore), the database gets a location
    unique to this driver process: table files outlive the in-memory catalog,
    and a managed table cannot be created over a folder left by an earlier
    process.
    """
    if spark.catalog.databaseExists(name):
        return name
    impl = spark.conf.get("spark.sql.catalogImplementation", "in-memory")
    if impl == "hive":
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {name}")
    else:
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        location = f"{warehouse}/{name}-{os.getpid()}-{uuid.uuid4().hex[:8]}.db"
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {name} LOCATION '{location}'")
    return name


def materialize(df, job: str):
    """Write ``df`` once under the shared root and return it read back.

    Cuts lineage for results that several later steps read, so they are not
    recomputed per step, and survives the loss of an executor.
    """
    path = run_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
