"""SparkSession factory and default configuration for ledgerflow jobs."""

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    # Streaming jobs checkpoint in every micro-batch, so let Spark delete unreferenced checkpoints.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every expression costs more than running small jobs.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "ledgerflow", extra_conf: dict | None = None
) -> SparkSession:
    """Get or create a session. The master and resource settings are left to `spark-submit`."""
    builder = SparkSession.builder.appName(app_name)
    return builder.config(map=DEFAULT_SPARK_CONF | (extra_conf or {})).getOrCreate()
