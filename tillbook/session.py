"""Build a Spark session tuned for the jobs. The library also works with any other session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Checkpoints of sorted rows are as large as their table, so clean them up once unreferenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streaming state holds every report id, so store it on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Streaming and iterative jobs reuse more plans than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of each expression makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Return a session on the master set by ``spark-submit``; ``settings`` override defaults."""
    conf = {**SETTINGS, **(settings or {})}
    return SparkSession.builder.appName("tillbook").config(map=conf).getOrCreate()


def local_session(
    cores: int, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a local-mode session that splits even small files across ``cores`` threads."""
    return build_session(
        {
            "spark.master": f"local[{cores}]",
            "spark.sql.shuffle.partitions": str(cores),
            "spark.sql.files.openCostInBytes": "256k",
            "spark.ui.showConsoleProgress": "false",
            **(settings or {}),
        }
    )
