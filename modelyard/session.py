"""Spark session setup for the CLI. The library itself works with any session."""

from collections.abc import Mapping

from pyspark import SparkConf
from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Recording the Python call site of every column operation triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def get_session(
    name: str = "modelyard", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return the active session or create one. ``spark-submit`` sets the master and resources."""
    if active_session := SparkSession.getActiveSession():
        return active_session
    conf = (
        SparkConf()
        .setAppName(name)
        .setAll([*SETTINGS.items(), *(settings or {}).items()])
    )
    return SparkSession.builder.config(conf=conf).getOrCreate()
