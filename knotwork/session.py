"""Build a Spark session tuned for graph workloads. Any other session works too."""

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Split join partitions skewed by high-degree vertices, even at the cost of an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Some streams keep state for every key they have seen, so the state store must scale beyond the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Iterative jobs reuse the same generated code many times.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # They also scan cached edges on every iteration and regenerate plan descriptions after every stage.
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
    "spark.sql.ui.explainMode": "simple",
    # A per-session class loader forces a remote lookup for every class that generated code references.
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site of every column expression dominates planning time in loops.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. `master` defaults to the value passed to spark-submit."""
    builder = SparkSession.builder.appName("knotwork").config(
        map=RECOMMENDED_SETTINGS | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()
