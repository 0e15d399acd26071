"""Session helpers: the shared work folder and durable materialisation.

Long jobs cut their lineage by writing intermediate tables into the folder the
cluster names in ``spark.checkpoint.dir``. When that setting is missing (a
local development session) a private folder is created once per session.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_CONF = "spark.checkpoint.dir"
_SHUFFLE_CONF = "spark.sql.shuffle.partitions"

#: Rows of a table for each partition of the shuffles that aggregate it.
ROWS_PER_PARTITION = 2_000_000


def work_dir(spark: SparkSession) -> str:
    """Return the shared folder for intermediate tables of this session.

    Reads ``spark.checkpoint.dir``. Only a local-mode session without that
    setting gets a fresh temporary folder; a cluster session must name one,
    because a machine-local folder is not visible to other executors.
    """
    configured = spark.conf.get(_CHECKPOINT_CONF, None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            f"{_CHECKPOINT_CONF} is not set; a cluster run needs a shared folder for intermediate tables"
        )
    folder = tempfile.mkdtemp(prefix="weekcast-")
    spark.conf.set(_CHECKPOINT_CONF, folder)
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path below the work folder for one run of ``name``."""
    return f"{work_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def checkpointed(df: DataFrame, name: str = "table") -> DataFrame:
    """Write ``df`` as a Parquet table in the shared work folder and return it read back.

    Used where one expensive result (the cleaned series, fitted models) feeds
    several consumers: it is computed once, its lineage is cut, a lost
    executor re-reads it instead of recomputing the plan, and the planner
    sees its real size.
    """
    spark = df.sparkSession
    path = run_dir(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)


def widen_shuffles(spark: SparkSession, rows: int) -> None:
    """Let the session's shuffles start with a partition for every ``ROWS_PER_PARTITION`` of ``rows``, at least.

    What one task aggregates then doesn't grow with the table. A greater number stays as it is, and
    adaptive execution still merges partitions that turn out small.
    """
    wanted = -(-rows // ROWS_PER_PARTITION)
    if wanted > int(spark.conf.get(_SHUFFLE_CONF)):
        spark.conf.set(_SHUFFLE_CONF, str(wanted))


def _file_system(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, in any store that Spark can read."""
    files, hadoop_path = _file_system(spark, path)
    return bool(files.exists(hadoop_path))


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a folder that the calling function has made itself and no longer needs."""
    files, hadoop_path = _file_system(spark, path)
    files.delete(hadoop_path, True)


MB = 1024 * 1024


def scale_settings(input_bytes: int, total_cores: int, split_mb: int = 512, target_mb: int = 256) -> dict[str, str]:
    """Spark settings for a run over ``input_bytes`` of sales data on ``total_cores`` cores.

    * Scan splits of ``split_mb`` keep the task count of a 100 TB scan near
      two hundred thousand, a few waves on a thousand executors.
    * Shuffles start with enough partitions for ``target_mb`` each at full
      input size (the feed's aggregations shrink it, and adaptive execution
      coalesces partitions down to the advisory size and splits skewed ones).
    * Dimension broadcasts stay behind a 64 MB estimated-size threshold.
    * Arrow batches for the grouped model fit stay small, since one group is
      one series.
    """
    initial = max(total_cores * 3, -(-input_bytes // (target_mb * MB)))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(initial),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": f"{target_mb}m",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.shuffle.partitions": str(max(total_cores * 3, 200)),
        "spark.sql.files.maxPartitionBytes": f"{split_mb}m",
        "spark.sql.autoBroadcastJoinThreshold": str(64 * MB),
        "spark.sql.execution.arrow.maxRecordsPerBatch": "10000",
        "spark.sql.session.timeZone": "UTC",
    }
