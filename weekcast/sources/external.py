"""Inputs from outside the Parquet folder: uploaded request files and SQL databases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekcast.operators.ranking import position_in_group


def read_request_file(spark: SparkSession, path: str, column: str = "SKU",
                      batch_name: str | None = None) -> DataFrame:
    """Read an uploaded request list (CSV with a header) into the request-table layout.

    Columns: ``request_id`` (increasing in file order), ``batch_name`` (the
    given name, else the file name), ``line_no`` (1-based line within the
    file), ``sku_raw`` (the column as text, untrimmed) and ``submitted_at``
    (null). File order comes from ``monotonically_increasing_id``, which
    grows with the file split and the row inside it; line numbers are ranks
    of that id within each file, computed block by block.
    """
    raw = (
        spark.read.option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
        .select(F.col(f"`{column}`").cast("string").alias("sku_raw"))
        .withColumn("request_id", F.monotonically_increasing_id())
        .withColumn("_file", F.input_file_name())
    )
    name = F.lit(batch_name) if batch_name else F.regexp_extract("_file", r"([^/]+)$", 1)
    numbered = position_in_group(raw, ["_file"], "request_id", "request_id", "line_no")
    return numbered.select(
        "request_id",
        name.alias("batch_name"),
        "line_no",
        "sku_raw",
        F.lit(None).cast("timestamp").alias("submitted_at"),
    )


def read_jdbc_table(spark: SparkSession, url: str, table: str, partition_column: str | None = None,
                    lower: int | None = None, upper: int | None = None, partitions: int = 1,
                    properties: dict | None = None) -> DataFrame:
    """Read a database table over JDBC, split into ``partitions`` ranges of ``partition_column``.

    Filters and column selections on the result are pushed into the
    database's query by Spark's JDBC source.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column is not None:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", lower)
            .option("upperBound", upper)
            .option("numPartitions", partitions)
        )
    return reader.load()
