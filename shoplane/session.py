"""Session settings and shared storage locations.

Operators never build a session; these helpers serve applications, tests and
benchmarks that need one, and jobs that need a shared folder for outputs.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

#: Settings the operators are designed around.  Adaptive execution re-plans
#: joins at run time: it broadcasts a side only after measuring its shuffle
#: output, splits skewed join partitions and coalesces small ones.  The static
#: broadcast threshold is off, so no side is broadcast on a file-size guess.
#: JSON messages may repeat a key, as most parsers allow; the last value counts.
#: Checkpoint files go once the program no longer holds the DataFrame they back.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "32MB",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


#: Target bytes per shuffle partition on a cluster; adaptive execution coalesces
#: smaller partitions up to the advisory size and splits skewed ones.
TARGET_PARTITION_BYTES = 256 * 1024 * 1024


def cluster_conf(input_bytes: int, executor_cores: int) -> dict[str, str]:
    """Settings sized for a run over ``input_bytes`` of input on ``executor_cores`` cores.

    Shuffle partitions start at about one per 256 MB of input (never fewer than
    the cores, so every core has work) and adaptive execution coalesces them at
    run time; scan splits stay at 256 MB so a task's input fits in memory.
    """
    partitions = max(executor_cores, -(-input_bytes // TARGET_PARTITION_BYTES))
    return {
        **RECOMMENDED_CONF,
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(TARGET_PARTITION_BYTES),
        "spark.sql.files.maxPartitionBytes": str(TARGET_PARTITION_BYTES),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(TARGET_PARTITION_BYTES),
    }


def build_session(master: str = "local[*]", app_name: str = "shoplane",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with :data:`RECOMMENDED_CONF` applied."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions is not None:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs write intermediate tables and run outputs there, so every executor
    can read them after a loss.  When the setting is unset on a local master
    (tests, a laptop) a fresh scratch folder is created and registered; on a
    cluster an unset setting is an error, since a machine-local folder would
    not survive the loss of that machine.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    scratch = tempfile.mkdtemp(prefix="shoplane-")
    spark.sparkContext.setCheckpointDir(scratch)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under :func:`shared_dir`."""
    return f"{shared_dir(spark)}/shoplane-runs/{job}/{uuid.uuid4().hex}"
