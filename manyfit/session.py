"""SparkSession configuration and helpers. The library also works with an externally created session."""

import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

# With artifact isolation enabled, each session starts its own Python workers and recompiles all generated code.
_WORKER_REUSE_CONF = {"spark.sql.artifact.isolation.enabled": "false"}

DEFAULT_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Training reruns the same few plans, so keep their generated classes cached across passes to avoid recompiling.
    "spark.sql.codegen.cache.maxEntries": "2000",
    **_WORKER_REUSE_CONF,
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the call site of every column expression multiplies the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


class ConfigurableLimit(NamedTuple):
    """A size limit that can be overridden in the session config."""

    setting: str
    default: int

    def read(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.setting, str(self.default)))


# Broadcast threshold for tables of fitted values. Larger tables are shuffled.
BROADCAST_BYTES = ConfigurableLimit("spark.manyfit.broadcastBytes", 64 * 2**20)

# Workload limit per shard of examples, measured as rows * inputs * 16. A shard's fits are processed sequentially.
SHARD_CELLS = ConfigurableLimit("spark.manyfit.shardCells", 2**27)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. `master` defaults to the value passed to spark-submit."""
    builder = SparkSession.builder.appName("manyfit").config(
        map={**DEFAULT_CONF, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def create_sibling_session(
    spark: SparkSession, settings: Mapping[str, str]
) -> SparkSession:
    """Create a session on the same SparkContext with its own SQL `settings`, leaving `spark` unaffected."""
    sibling = spark.newSession()
    for key, value in {**_WORKER_REUSE_CONF, **settings}.items():
        sibling.conf.set(key, value)
    return sibling


def rebind_to_session(session: SparkSession, df: DataFrame) -> DataFrame:
    """Rebind `df` to a sibling session through a global temp view, without computing or copying any data."""
    view_name = f"manyfit_{uuid.uuid4().hex}"
    df.createGlobalTempView(view_name)
    try:
        return session.table(
            f"{session.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        session.catalog.dropGlobalTempView(view_name)


@contextmanager
def changed_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override SQL settings, restoring the original values on exit."""
    original_settings = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)
