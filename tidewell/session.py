"""Session settings and the shared work folder.

Jobs that persist stages, quarantine rejects or keep streaming checkpoints write
under the folder the cluster names in ``spark.checkpoint.dir``. That folder must be
on shared storage (HDFS, S3, ...) so a lost executor or a restarted driver finds it.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC time, adaptive execution with skew splitting,
# ~128 MB input splits / shuffle partitions so tasks fit executor memory, and batches
# of at most 4 MB for Python workers, whatever the length of the texts in them: a batch is held
# several times over, in the JVM and in each worker.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.files.maxPartitionBytes": str(128 * 1024 * 1024),
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(128 * 1024 * 1024),
    "spark.sql.execution.arrow.maxBytesPerBatch": str(4 * 1024 * 1024),
}

# Input bytes per initial shuffle partition. Shuffled data is usually far smaller than
# the input after pruning and partial aggregation, so ~1 GB of input per partition
# leaves reduce tasks around the 128 MB advisory size.
SHUFFLE_INPUT_BYTES_PER_PARTITION = 1024 * 1024 * 1024


def shuffle_partitions_for(input_bytes: int, min_partitions: int = 200, max_partitions: int = 100_000,
                           bytes_per_partition: int = SHUFFLE_INPUT_BYTES_PER_PARTITION) -> int:
    """Initial shuffle partition count for an input size.

    AQE coalesces small partitions and splits skewed ones afterwards, so the
    count only has to be high enough to avoid spills; the cap keeps the number of
    shuffle blocks (map tasks x reduce partitions) manageable. 100 TB gives the
    cap, 100,000 partitions.
    """
    wanted = -(-int(input_bytes) // bytes_per_partition)
    return max(min_partitions, min(max_partitions, wanted))


def size_shuffles(spark: SparkSession, input_bytes: int) -> SparkSession:
    """Set ``spark.sql.shuffle.partitions`` for a job reading ``input_bytes``."""
    spark.conf.set("spark.sql.shuffle.partitions", str(shuffle_partitions_for(input_bytes)))
    return spark


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings the jobs assume, but leave what the cluster has set itself.

    The UTC session zone is needed for right results and is always set.
    """
    given = spark.sparkContext.getConf()
    for key, value in RECOMMENDED_CONF.items():
        if key == "spark.sql.session.timeZone" or not given.contains(key):
            spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the cluster.

    Raises if the session has none: a machine-local fallback would not survive
    the loss of the machine that wrote it.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "(e.g. hdfs:///tmp/checkpoints) before running stage-writing jobs"
        )
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> SparkSession:
    """In local mode, where one machine does everything, give a session without a work folder its own.

    On a cluster nothing is set: the folder must be shared, and only the cluster knows one.
    """
    local = spark.sparkContext.master.split("[")[0] == "local"
    if local and not spark.sparkContext.getCheckpointDir() and not spark.conf.get("spark.checkpoint.dir", None):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tidewell-"))
    return spark


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint root for one run of job ``name``."""
    return f"{checkpoint_root(spark)}/tidewell/{name}/{uuid.uuid4().hex}"
