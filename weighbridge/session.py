"""SparkSession setup and library-specific tuning settings."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark import SparkConf, SparkContext
from pyspark.sql import SparkSession

_DEFAULT_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streaming state retains every id seen, so keep it on disk rather than on the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Recording a Python call site for every column expression makes plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


@dataclass(frozen=True)
class IntSetting:
    """An integer setting that can be overridden in the Spark session configuration."""

    key: str
    default: int

    def read(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


BROADCAST_ROWS = IntSetting("spark.weighbridge.broadcastRows", 500_000)
BROADCAST_BYTES = IntSetting("spark.weighbridge.broadcastBytes", 64 << 20)
MIN_RANGE_ROWS = IntSetting("spark.weighbridge.minRangeRows", 2_000)
BLOCK_ROWS = IntSetting("spark.weighbridge.blockRows", 65_536)
STORE_BUCKETS = IntSetting("spark.weighbridge.storeBuckets", 16)


def build_session(
    app_name: str = "weighbridge", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession with the library's defaults. Any other session also works.

    ``settings`` and the cluster configuration both take precedence over the defaults.
    """
    overrides = list((settings or {}).items())
    # The cluster configuration is only available after the JVM has started.
    SparkContext._ensure_initialized(conf=SparkConf().setAll(overrides))
    conf = SparkConf().setAll(overrides)
    for key, value in _DEFAULT_CONFIG.items():
        conf.setIfMissing(key, value)
    return SparkSession.builder.config(conf=conf).appName(app_name).getOrCreate()
