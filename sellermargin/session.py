"""Spark session settings for the profitability jobs, and the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are tuned for. Adaptive execution re-plans joins and partition
# counts from real sizes, and splits a join partition that one hot key makes far
# larger than the rest (one marketplace holds close to half of all orders; one order
# or one group of copied rows may hold a large share of all lines). The splitting
# needs each join to read straight from its own shuffle, so the refund join keeps its
# own partitioning on the full line key (Spark's default) rather than reusing the
# order-key partitioning of the line facts. Times are wall-clock, so the session zone
# is pinned.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "sellermargin",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Stored reports, stream state and lineage checkpoints go below it, because every
    executor must be able to read what another one wrote. There is no fallback to a
    machine-local folder: an unset setting is an error.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(base)
    return base.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder below the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/sellermargin/{name}-{uuid.uuid4().hex[:12]}"


def session_beside(spark: SparkSession, conf: dict[str, str]) -> SparkSession:
    """A session beside `spark` with its settings, changed by `conf`."""
    session = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if session.conf.isModifiable(key):
            session.conf.set(key, value)
    for key, value in conf.items():
        session.conf.set(key, value)
    return session


def in_small_batches(df: DataFrame, rows: int = 1_000) -> DataFrame:
    """The rows of `df` in a session beside its own, where Python workers get at most `rows` at a time.

    A batch is held by Spark and by the worker; of long texts Spark's usual 10,000 take much memory.
    """
    session = session_beside(df.sparkSession, {"spark.sql.execution.arrow.maxRecordsPerBatch": str(rows)})
    name = f"rows_{uuid.uuid4().hex}"
    df.createGlobalTempView(name)
    try:
        return session.table(f"{session.conf.get('spark.sql.globalTempDatabase')}.{name}")
    finally:
        df.sparkSession.catalog.dropGlobalTempView(name)


def case_sensitive(spark: SparkSession) -> SparkSession:
    """A session beside `spark` with its settings in which column names may differ in case alone."""
    return session_beside(spark, {"spark.sql.caseSensitive": "true"})


def one_shuffle_per_key(spark: SparkSession) -> SparkSession:
    """A session beside `spark` in which joins on an order's lines reuse the rows' place by order.

    A partition that a hot order makes too large is still split, at the price of one more shuffle.
    Where one side of every partition is small, it is hashed instead of sorting both.
    """
    return session_beside(
        spark,
        {
            "spark.sql.requireAllClusterKeysForCoPartition": "false",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
            "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
        },
    )
