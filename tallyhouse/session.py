"""Spark sessions with the settings that the jobs rely on."""

from pyspark.sql import SparkSession

REQUIRED_SETTINGS = {
    # All day, hour and month boundaries in the warehouse are in UTC.
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions at runtime, even if that adds an extra shuffle.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Parquet keeps no statistics for the default INT96, which prevents data skipping on timestamps.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # The JVM interprets larger generated methods instead of JIT-compiling them, which made decoding
    # three times slower than letting Spark split the work.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # JSON objects may contain duplicate keys. The last value is used, as in ``from_json``.
    "spark.sql.variant.allowDuplicateKeys": "true",
}

STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Recording a Python call site for each column expression slows every micro-batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # One micro-batch can use more generated classes than the default cache of 100 holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the required settings to an existing session."""
    for key, value in REQUIRED_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def clone_session(spark: SparkSession) -> SparkSession:
    """Create a session with the same SparkContext and SQL settings but isolated temporary views."""
    new_session = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if spark.conf.isModifiable(key):
            new_session.conf.set(key, value)
    return new_session


def build_session(
    master: str | None = None, settings: dict | None = None
) -> SparkSession:
    """Get or create a session. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("tallyhouse")
    if master:
        builder = builder.master(master)
    return configure(
        builder.config(map=STARTUP_SETTINGS | (settings or {})).getOrCreate()
    )
