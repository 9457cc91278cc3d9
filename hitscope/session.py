"""SparkSession setup for the CLI. Library functions use the session passed by the caller."""

from collections.abc import Mapping

from pyspark.logger import PySparkLogger
from pyspark.sql import SparkSession

_SETTINGS = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every Column operation makes wide aggregates slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A report generates more classes than the codegen cache's default limit of 100.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def get_spark_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Master, memory and shuffle partitions come from ``settings`` or ``spark-submit``."""
    # The jobs report a failed statement in one line. PySpark would log it again with the full stack trace.
    PySparkLogger.getLogger("SQLQueryContextLogger").disabled = True
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**_SETTINGS, **(settings or {})})
        .getOrCreate()
    )
