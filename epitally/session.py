"""SparkSession factory with the recommended configuration for these jobs."""

from pyspark.sql import SparkSession

# These settings affect only performance and cleanup, never results.
SETTINGS = {
    # Lookup joins rely on adaptive query execution (AQE) to split skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Use a shuffled hash join for partitions up to this size to avoid sorting both sides.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # The JVM does not JIT-compile larger methods, so skip whole-stage codegen above this size.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # A run has more distinct stages than the default codegen cache holds, and repeats them in every batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Checkpoints contain PII (names and birth dates), so delete them once they are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a Python call site for every column expression dominates the time to build a wide plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def start_session(
    app_name: str = "epitally",
    master: str | None = None,
    overrides: dict[str, str] | None = None,
) -> SparkSession:
    """Get or create a session with `SETTINGS`. Only `overrides` take precedence. Omit `master` under spark-submit."""
    builder = SparkSession.builder.appName(app_name).config(
        map=SETTINGS | (overrides or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()
