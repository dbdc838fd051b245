"""SparkSession setup and default configuration for hazecast jobs."""

from collections.abc import Mapping

from pyspark import SparkConf
from pyspark.sql import SparkSession

# These settings do not affect results; the library works with any session.
DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    # Prevent checkpoint files from accumulating in long-running streams.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a Python call site for every column expression slows down building wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Batches repeat the same wide plans. These two settings let them reuse the codegen cache.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.artifact.isolation.enabled": "false",
}


def build_session(
    master: str | None = None, conf_overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session, applying ``conf_overrides`` on top of ``DEFAULT_SPARK_CONF``."""
    conf = (
        SparkConf()
        .setAppName("hazecast")
        .setAll(list({**DEFAULT_SPARK_CONF, **(conf_overrides or {})}.items()))
    )
    if master:
        conf.setMaster(master)
    if master and master.startswith("local["):
        # Avoid TCP latency in short Python tasks. Local only: cluster socket paths may be too long.
        conf.setIfMissing("spark.python.unix.domain.socket.enabled", "true")
    return SparkSession.builder.config(conf=conf).getOrCreate()
