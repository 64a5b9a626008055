"""SparkSession setup for the CLI."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# These settings do not affect results, so the library also works with any other session.
_DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    # Recording a Python call site for every column operation costs more than the operation.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A refresh or streaming micro-batch generates more classes than the default cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Narrow rows compress so well that even 1 MB of shuffle data is worth splitting across cores.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
}


def get_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If `master` is omitted, use the one set by `spark-submit`."""
    builder = SparkSession.builder.appName("caseload").config(
        map={**_DEFAULT_SPARK_CONF, **(conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
