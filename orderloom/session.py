"""Spark sessions for the command line and for tests. The library works with any session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

_COMMON_SETTINGS = {"spark.cleaner.referenceTracking.cleanCheckpoints": "true"}
# First-touch page faults are slow, so reuse a small young generation instead of growing it.
_LOCAL_JVM_OPTIONS = (
    "-XX:+UseParallelGC",
    "-Xmn768m",
    "-XX:InitialRAMPercentage=6.25",
    "-XX:MetaspaceSize=256m",
    "-XX:+UseTransparentHugePages",
)
_LOCAL_SETTINGS = {
    **_COMMON_SETTINGS,
    "spark.driver.extraJavaOptions": " ".join(_LOCAL_JVM_OPTIONS),
    # By default, each sort and aggregate in each task starts by zeroing a memory page of up to 64 MB.
    "spark.buffer.pageSize": "2m",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def cluster_session() -> SparkSession:
    """Get or create the session configured by ``spark-submit``, with cleanup of unused checkpoints enabled."""
    return (
        SparkSession.builder.appName("orderloom")
        .config(map=_COMMON_SETTINGS)
        .getOrCreate()
    )


def local_session(
    cores: int = 8, memory: str = "8g", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a local-mode session."""
    options = {
        "spark.driver.memory": memory,
        "spark.sql.shuffle.partitions": str(cores),
        **_LOCAL_SETTINGS,
        **(settings or {}),
    }
    builder = SparkSession.builder.master(f"local[{cores}]").appName("orderloom")
    return builder.config(map=options).getOrCreate()
