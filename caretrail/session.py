"""SparkSession setup shared by the CLI and the tests."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

LAUNCH_SETTINGS = {
    # The Spark UI exposes query plans, which can contain patient card numbers.
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Capturing the Python call site costs about ten JVM calls per column operation.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Applied unless overridden by the cluster config or the caller.
DEFAULT_SETTINGS = {"spark.sql.session.timeZone": "UTC"}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, ``spark-submit`` determines it."""
    builder = SparkSession.builder.appName("caretrail")
    if master is not None:
        builder = builder.master(master)
    spark = builder.config(map={**LAUNCH_SETTINGS, **(settings or {})}).getOrCreate()
    for name, value in DEFAULT_SETTINGS.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark
