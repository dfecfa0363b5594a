"""Session settings the operators are designed around.

Nothing in the library changes a running session's settings on its own; callers pick these up
with :func:`build_session` or copy :data:`RECOMMENDED_CONF` into their cluster config.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

RECOMMENDED_CONF: dict[str, str] = {
    # Dates and timestamps are compared as UTC calendar values.
    "spark.sql.session.timeZone": "UTC",
    # Runtime re-planning: coalesce small shuffles, split skewed join partitions (one account
    # holds about a tenth of all invoices), and broadcast a join side only once its real size
    # is known to be under the threshold.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "32MB",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.driver.memory": "8g",
    # Lineage cuts write to the shared checkpoint folder; remove them once no plan refers to them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streaming aggregation state (one entry per invoice for payment reconciliation) lives in
    # RocksDB on local disk, checkpointed to the shared folder, instead of the JVM heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "tallyworks",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with :data:`RECOMMENDED_CONF` applied."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str | None:
    """The cluster-wide folder named by ``spark.checkpoint.dir`` (or set on the context)."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
    return jdir.get() if jdir.isDefined() else None


def materialize(df):
    """Cut a long lineage before a plan is reused by several actions.

    Writes the rows once as a Parquet table in the shared ``spark.checkpoint.dir`` (it survives
    the loss of an executor and is computed exactly once, unlike an RDD checkpoint, which
    computes its input twice) and returns a plan that reads it back. Tables of one application
    live under ``tallyworks-scratch/<application id>``. Fails if no shared folder is set.
    """
    spark = df.sparkSession
    folder = shared_dir(spark)
    if not folder:
        raise ValueError("no shared folder for intermediate tables: set spark.checkpoint.dir")
    path = f"{folder.rstrip('/')}/tallyworks-scratch/{spark.sparkContext.applicationId}/{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)
