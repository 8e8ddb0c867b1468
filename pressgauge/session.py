"""SparkSession setup with the recommended configuration. The jobs also work in any other session."""

from pyspark.sql import SparkSession

from pressgauge.sources.sizing import TASK_BYTES, cores

INITIAL_PARTITIONS_SETTING = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
# Above this partition count, the overhead of tracking shuffle blocks outweighs the benefit of smaller tasks.
MAX_PARTITIONS = 100_000
RECOMMENDED_CONFIG = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Optimize skewed joins even if that adds a shuffle to a later step that could have reused the partitioning.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Prune the large side of a join at scan time with a Bloom filter on the other side's join keys (16 MB for 16M keys).
    "spark.sql.optimizer.runtime.bloomFilter.creationSideThreshold": "128m",
    "spark.sql.optimizer.runtime.bloomFilter.expectedNumItems": str(2**24),
    "spark.sql.optimizer.runtime.bloomFilter.maxNumItems": str(2**24),
    "spark.sql.optimizer.runtime.bloomFilter.numBits": str(2**27),
    "spark.sql.optimizer.runtime.bloomFilter.maxNumBits": str(2**27),
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Capturing the Python call site of every column expression doubles the number of calls needed to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A single job generates more classes than the default codegen cache holds, and isolated sessions would recompile them.
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.sql.artifact.isolation.enabled": "false",
}


def build_session(
    master: str | None = None, overrides: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, it comes from ``spark-submit`` or Spark's defaults."""
    builder = SparkSession.builder.appName("pressgauge").config(
        map={**RECOMMENDED_CONFIG, **(overrides or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def configure_shuffle_partitions(spark: SparkSession, input_bytes: int) -> None:
    """Set the initial shuffle partition count to one per ``TASK_BYTES`` of input, unless it is already configured.

    Adaptive query execution coalesces small partitions, but never splits the default 200 for an aggregation.
    """
    if all(
        spark.conf.get(key, None) is None
        for key in ("spark.sql.shuffle.partitions", INITIAL_PARTITIONS_SETTING)
    ):
        spark.conf.set(
            INITIAL_PARTITIONS_SETTING,
            max(cores(spark), min(input_bytes // TASK_BYTES, MAX_PARTITIONS)),
        )
