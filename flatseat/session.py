"""Recommended SparkSession settings. Every job also runs with Spark's default configuration."""

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    # Recording the call site of each Column operation makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Each digest expands to dozens of wide rows, so even small shuffle partitions justify a task.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Messages compress well, so the 4 MB default limits modest inputs to one or two cores.
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def session_builder(app_name: str = "flatseat") -> SparkSession.Builder:
    """Return a builder with the recommended settings; the caller sets the master and resources."""
    return SparkSession.builder.appName(app_name).config(map=RECOMMENDED_SETTINGS)
