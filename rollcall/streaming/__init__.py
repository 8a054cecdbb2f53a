"""Structured Streaming variants of the job.

Every stream keeps its progress (source offsets and operator state) in a checkpoint folder on
shared storage, so a stopped or failed query restarts where it left off: no input is lost and
none is counted twice. Sinks are either Spark's file sink (exactly-once through its commit log)
or ``foreachBatch`` writers that are idempotent per batch id.

A trigger takes files by their size, not their number: each has a fixed cost and stores its
state, so many small ones would take longer the more files an input has. Large state (exact
deduplication keeps one entry per distinct row) is held on disk by RocksDB, not in memory.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery


# Most bytes of files that one trigger takes; a larger file is taken alone.
TRIGGER_BYTES = 1 << 30

_STATE_STORE = "spark.sql.streaming.stateStore"
STATE_ON_DISK = {
    f"{_STATE_STORE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # A trigger then stores only what it changed in the state.
    f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
}


@contextmanager
def state_partitions(spark: SparkSession, partitions: int | None, on_disk: bool = False):
    """Start queries inside this block with ``partitions`` state partitions.

    A stateful query fixes its number of state partitions and its kind of state store when its
    checkpoint is first used; a query copies the session settings when it starts, so the session
    values are restored right after. ``None`` keeps the session's own number.
    """
    settings = dict(STATE_ON_DISK) if on_disk else {}
    if partitions is not None:
        settings["spark.sql.shuffle.partitions"] = str(partitions)
    before = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def drain(query: StreamingQuery, timeout_seconds: float | None = None) -> None:
    """Wait for an available-now query to finish and surface its error, if any."""
    finished = query.awaitTermination(timeout_seconds) if timeout_seconds else query.awaitTermination()
    if finished is False:
        query.stop()
        raise TimeoutError(f"stream {query.name or query.id} did not finish in time")
    if query.exception() is not None:
        raise query.exception()
