"""SparkSession setup for the CLI. The library itself works with any session."""

from pyspark.sql import SparkSession

_STARTUP_SETTINGS = {
    # Boosting checkpoints repeatedly, so let Spark clean up unreferenced checkpoints.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # The history plan overflows the default codegen cache, so every run would have to recompile.
    "spark.sql.codegen.cache.maxEntries": "1000",
}

_RUNTIME_DEFAULTS = {
    # Whole-stage codegen for a profile of 80 to 100 aggregates can take minutes to JIT-compile.
    "spark.sql.codegen.maxFields": "64",
    # The JVM never JIT-compiles larger methods, such as the generated casts for a wide CSV file.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Streaming queries keep one state row per loan, which is too much to hold on the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}

RECOMMENDED_SETTINGS = _STARTUP_SETTINGS | _RUNTIME_DEFAULTS


def get_or_create_session() -> SparkSession:
    """Get or create the session. Master, memory and scratch settings come from ``spark-submit``."""
    spark = SparkSession.getActiveSession()
    if spark is None:
        spark = (
            SparkSession.builder.appName("riskloom")
            .config(map=_STARTUP_SETTINGS)
            .getOrCreate()
        )
        for name, value in _RUNTIME_DEFAULTS.items():
            spark.conf.set(name, spark.conf.get(name, value))
    return spark
