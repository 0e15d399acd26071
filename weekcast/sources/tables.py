"""Reading the retail tables from a folder of Parquet files.

Each table has a declared schema; columns are selected by name so a wider
file still loads, and the Parquet reader prunes every column a plan does not
use.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from weekcast.session import widen_shuffles

SALES_SCHEMA = T.StructType(
    [
        T.StructField("date_key", T.IntegerType()),
        T.StructField("item_key", T.LongType()),
        T.StructField("store", T.LongType()),
        T.StructField("units", T.DoubleType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

PRODUCTS_SCHEMA = T.StructType(
    [
        T.StructField("item_key", T.LongType()),
        T.StructField("sku", T.LongType()),
        T.StructField("sku_description", T.StringType()),
        T.StructField("class_code", T.IntegerType()),
        T.StructField("class_name", T.StringType()),
        T.StructField("dept_code", T.IntegerType()),
        T.StructField("dept_name", T.StringType()),
        T.StructField("vendor_number", T.LongType()),
        T.StructField("vendor_name", T.StringType()),
    ]
)

CALENDAR_SCHEMA = T.StructType(
    [
        T.StructField("date_key", T.IntegerType()),
        T.StructField("calendar_date", T.DateType()),
        T.StructField("week_begin", T.DateType()),
        T.StructField("fiscal_week", T.IntegerType()),
        T.StructField("fiscal_year", T.IntegerType()),
        T.StructField("fiscal_period", T.IntegerType()),
    ]
)

HOLIDAYS_SCHEMA = T.StructType(
    [T.StructField("holiday", T.StringType()), T.StructField("ds", T.DateType())]
)

REQUESTS_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("batch_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("sku_raw", T.StringType()),
        T.StructField("submitted_at", T.TimestampType()),
    ]
)

PREVIOUS_REPORT_SCHEMA = T.StructType(
    [
        T.StructField("sku", T.LongType()),
        T.StructField("sku_description", T.StringType()),
        T.StructField("percent_error", T.LongType()),
    ]
    + [T.StructField(f"w{i:02d}", T.DoubleType()) for i in range(1, 53)]
)

STORES_SCHEMA = T.StructType(
    [
        T.StructField("store", T.LongType()),
        T.StructField("region", T.StringType()),
        T.StructField("format", T.StringType()),
        T.StructField("opened_on", T.DateType()),
        T.StructField("closed_on", T.DateType()),
    ]
)

SCHEMAS = {
    "store_sales": SALES_SCHEMA,
    "next_year_sales": SALES_SCHEMA,
    "stores": STORES_SCHEMA,
    "products": PRODUCTS_SCHEMA,
    "fiscal_days": CALENDAR_SCHEMA,
    "holiday_dates": HOLIDAYS_SCHEMA,
    "forecast_requests": REQUESTS_SCHEMA,
    "previous_report": PREVIOUS_REPORT_SCHEMA,
}


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet`` with its declared column types."""
    df = spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
    schema = SCHEMAS.get(name)
    if schema is None:
        return df
    return df.select([df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


@dataclass
class RetailTables:
    """Lazy handles on the tables of one folder."""

    spark: SparkSession
    tables_dir: str

    def _read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.tables_dir, name)

    def _feed(self, name: str) -> DataFrame:
        """A table of sales rows; the session's shuffles are sized by it, as jobs aggregate all of its rows."""
        rows = self._read(name)
        widen_shuffles(self.spark, rows.count())
        return rows

    @cached_property
    def sales(self) -> DataFrame:
        return self._feed("store_sales")

    @cached_property
    def next_year_sales(self) -> DataFrame:
        """The feed of the year that the report covers."""
        return self._feed("next_year_sales")

    @cached_property
    def stores(self) -> DataFrame:
        return self._read("stores")

    @cached_property
    def products(self) -> DataFrame:
        return self._read("products")

    @cached_property
    def calendar(self) -> DataFrame:
        return self._read("fiscal_days")

    @cached_property
    def holidays(self) -> DataFrame:
        return self._read("holiday_dates")

    @cached_property
    def requests(self) -> DataFrame:
        return self._read("forecast_requests")

    @cached_property
    def previous_report(self) -> DataFrame:
        return self._read("previous_report")


def load_tables(spark: SparkSession, tables_dir: str) -> RetailTables:
    return RetailTables(spark, tables_dir)
