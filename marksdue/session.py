"""Build a Spark session with the configuration that the jobs are tuned for."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

from marksdue.runtime import is_local

# Static settings that can only be applied at session startup.
STARTUP_CONF = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A report's generated classes overflow the default codegen cache, and every batch reuses them.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Capturing the Python call site of every expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
# Defaults that cluster or command-line configuration can override.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    # One shared account can hold a third of all rows, so joins on its name need skew handling
    # even at the cost of an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Let AQE broadcast a lookup by its runtime size, or use a shuffled hash join to avoid the sort.
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64m",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Late export rows are always accepted, so streaming state is never evicted and must be on disk.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    master: str | None = None, extra_conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If ``master`` is omitted, defer to spark-submit."""
    builder = SparkSession.builder.appName("marksdue").config(
        map=STARTUP_CONF | (extra_conf or {})
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    existing_conf = spark.sparkContext.getConf()
    defaults = dict(DEFAULT_CONF)
    if is_local(spark):
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    for key, value in defaults.items():
        if not existing_conf.contains(key):
            spark.conf.set(key, value)
    return spark
