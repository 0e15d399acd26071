"""Report and backlog files, and durable intermediate tables.

The report is comma-separated with a header, the backlog pipe-separated; both
are folders of part files written in key or request order. Descriptions keep
their leading and trailing spaces. A run writes into a new folder, so a
resumed run never overwrites the report it is reading.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

REPORT_FILE = "SalesUnits_forecast_result_by_{level}.csv"
BACKLOG_FILE = "tobeforecastedlist.csv"

# column name in the tables -> header label in the report file
REPORT_LABELS = {"percent_error": "Percent Error(MAPE)"}
LEVEL_LABELS = {"sku": ("SKU", "SKUDescription")}


def _csv_writer(df: DataFrame, sep: str):
    return (
        df.write.option("header", True)
        .option("sep", sep)
        .option("encoding", "UTF-8")
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
    )


def report_headers(columns: list[str], key: str, label: str, level: str = "sku") -> dict[str, str]:
    key_label, name_label = LEVEL_LABELS.get(level, (key, label))
    names = {key: key_label, label: name_label}
    names.update(REPORT_LABELS)
    return {c: names.get(c, c) for c in columns}


def write_report(report: DataFrame, path: str, key: str = "sku", label: str = "sku_description",
                 level: str = "sku") -> None:
    """Write the report once, ordered by key, with the file's header labels."""
    headers = report_headers(report.columns, key, label, level)
    out = report.select([F.col(c).alias(headers[c]) for c in report.columns]).orderBy(headers[key])
    _csv_writer(out, ",").mode("errorifexists").csv(path)


def read_report(spark: SparkSession, path: str, weeks: int = 52, level: str = "sku") -> DataFrame:
    """Read a written report back with its declared types."""
    key_label, name_label = LEVEL_LABELS.get(level, (level, "label"))
    schema = T.StructType(
        [
            T.StructField(key_label, T.LongType()),
            T.StructField(name_label, T.StringType()),
            T.StructField("Percent Error(MAPE)", T.LongType()),
        ]
        + [T.StructField(str(i), T.DoubleType()) for i in range(1, weeks + 1)]
    )
    return (
        spark.read.option("header", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .schema(schema)
        .csv(path)
    )


def read_finished_keys(spark: SparkSession, path: str, level: str = "sku") -> DataFrame:
    """The keys already present in a written report, as ``(sku)``."""
    key_label, _ = LEVEL_LABELS.get(level, (level, "label"))
    return read_report(spark, path, level=level).select(F.col(key_label).alias(level)).distinct()


def write_backlog(backlog: DataFrame, path: str) -> None:
    """Write backlog lines pipe-separated in request order (range-partitioned, no single task)."""
    cols = [c for c in ("request_id", "batch_name", "line_no", "sku", "sku_raw") if c in backlog.columns]
    out = backlog.select(*cols).withColumnRenamed("sku", "SKU").orderBy("request_id")
    _csv_writer(out, "|").mode("errorifexists").csv(path)


def write_keys(keys: DataFrame, path: str, key: str = "sku") -> None:
    """Write a list of keys (such as catalogue SKUs without a forecast), pipe-separated."""
    out = keys.select(F.col(key).alias("SKU" if key == "sku" else key)).orderBy(1)
    _csv_writer(out, "|").mode("errorifexists").csv(path)


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a Parquet table and return the table read back (lineage cut)."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)
