"""Session construction and the shared work folder.

Jobs that write tables, checkpoints or stream progress put them under the folder the cluster
names in ``spark.checkpoint.dir``. That folder must be shared storage (HDFS, S3, ...) on a
cluster; only a local-mode session may fall back to a folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every rollcall job relies on: adaptive execution (runtime coalescing of shuffle
# partitions and skew-join splitting), UTC session time and Arrow-based pandas transfer.
# Automatic broadcasting from size estimates is off: jobs broadcast only sides whose row
# count they have bounded (see rollcall.operators.core.broadcast_if_small), and every other
# join stays a shuffle join that cannot exhaust the driver's memory as the data grows.
RECOMMENDED_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "static",
}


def scale_conf(input_bytes: int, target_partition_bytes: int = 256 << 20,
               min_partitions: int = 200) -> dict[str, str]:
    """Shuffle and scan sizing for an input of ``input_bytes``.

    Initial shuffle partitions are set so that a partition of the largest shuffle (about the
    input size, since deduplication shuffles whole rows) holds ``target_partition_bytes``;
    adaptive execution then coalesces small partitions and splits skewed join partitions at
    run time. Example: 100 TB gives about 400,000 partitions of 256 MiB.
    """
    partitions = max(min_partitions, -(-input_bytes // target_partition_bytes))
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes),
        "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(4 * target_partition_bytes),
    }


def build_session(app_name: str = "rollcall", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When it is unset and the session runs in local mode, a private folder is created and
    registered; a cluster session without the setting is an error, because a machine-local
    folder would not be visible to the executors.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    root = tempfile.mkdtemp(prefix="rollcall-")
    sc.setCheckpointDir(root)
    return root


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the shared checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/rollcall/{purpose}-{uuid.uuid4().hex[:12]}"


def reliable_checkpoint(df):
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    A lost executor then re-reads the checkpoint instead of recomputing the whole plan.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
