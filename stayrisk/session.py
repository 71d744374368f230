"""SparkSession factory and default configuration."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # A log line takes about four bytes in Parquet, so 1 MB holds enough rows to justify a task.
    "spark.sql.files.openCostInBytes": "1m",
    # Let Spark clean up unreferenced checkpoints in long-running streams.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streams retain one state row per stay indefinitely, which would outgrow the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Grid searches and streams reuse a few hundred query plans, so cache their generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a call site for every column expression makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Config precedence is `overrides`, `SETTINGS`, then spark-submit."""
    builder = SparkSession.builder.appName("stayrisk").config(
        map={**SETTINGS, **(overrides or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
