"""Spark session builders for the CLI and tests, and job-scoped configuration overrides."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

_DEFAULT_SPARK_CONF = {
    "spark.sql.session.timeZone": "UTC",
    # Unlike the INT96 default, this encoding lets filters on arrival time skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_LOCAL_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Without Hadoop's native library, the default manager forks a process for every rename.
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing"
        ".FileSystemBasedCheckpointFileManager"
    ),
}

# Minimum parallelism for listing a table's directories, even while the cluster is starting up.
MIN_LISTING_TASKS = 64
_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def create_job_session(name: str) -> SparkSession:
    """Create a submitted job's session. Master, memory and parallelism come from spark-submit."""
    return (
        SparkSession.builder.appName(f"murmurlake-{name}")
        .config(map=_DEFAULT_SPARK_CONF)
        .getOrCreate()
    )


def create_local_session(cores: int | str = "*", memory: str = "8g") -> SparkSession:
    """Create a local-mode session for tests and experiments."""
    resource_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": memory,
        # Code generated across many queries exceeds the JVM's default code cache.
        "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=512m",
    }
    builder = SparkSession.builder.master(f"local[{cores}]").appName("murmurlake")
    return builder.config(
        map=_DEFAULT_SPARK_CONF | _LOCAL_SPARK_CONF | resource_conf
    ).getOrCreate()


def configure_listing_parallelism(spark: SparkSession) -> None:
    """Limit partition discovery to about one task per core, unless it is already configured.

    By default Spark starts a task per directory, which costs far more than listing a small one.
    The setting must persist because a file stream reads it from this session on every poll.
    """
    if spark.conf.get(_LISTING_PARALLELISM_KEY, None) is None:
        parallelism = max(MIN_LISTING_TASKS, spark.sparkContext.defaultParallelism)
        spark.conf.set(_LISTING_PARALLELISM_KEY, parallelism)


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply session settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
