"""Alerts for items that sold regularly in a store and fall silent there, raised while the feed streams in.

What is known of a SKU in a store is kept as a few open days: the latest one whose place among the item's sale
days is settled, and the ones after it. Each micro-batch joins its sale days to the open days of the batch before in
DataFrame functions and writes the open days that remain, so silent items are looked at whenever the feed moves on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weekcast.functions.columns import utc_date
from weekcast.session import checkpointed, remove_own

#: Sale days before an item counts as regular, and the least number of silent days that worry.
REGULAR_DAYS, LEAST_PATIENCE = 10, 28
#: A silence is this many times the item's mean distance between sale days.
PATIENCE = 6
#: Days that a row may take to arrive; older ones say nothing about today's shelf.
LATEST_DAYS = 7

ALERTS_SCHEMA = "sku bigint, store bigint, last_sale date, sale_days int, patience_days int"
#: ``place``, ``first`` and ``alerted`` belong to settled days; ``latest`` is the feed's latest sale day so far.
OPEN_SCHEMA = "sku bigint, store bigint, day int, place int, first int, alerted boolean, latest int"


def sale_days(feed: DataFrame, products: DataFrame, calendar: DataFrame) -> DataFrame:
    """``(sku, store, day)`` of the rows that show an item on the shelf: sold, in a known store, and reported in time."""
    days = calendar.select("date_key", "calendar_date")
    late = F.datediff(utc_date("loaded_at"), "calendar_date")
    sold = feed.where((F.col("units") > 0) & ~F.isnan("units") & F.col("store").isNotNull()).join(days, "date_key").where(late.between(0, LATEST_DAYS))
    return sold.join(products.select("item_key", "sku"), "item_key").select("sku", "store", F.unix_date("calendar_date").alias("day"))


def place_days(days: DataFrame, latest: int) -> DataFrame:
    """Place every open day among the sale days of its item and store, with ``patience``, ``silent`` and ``kept``.

    ``days``: one row per item, store and day (``OPEN_SCHEMA`` without ``latest``). Days more than ``LATEST_DAYS`` before
    ``latest`` are settled, since no earlier one can come any more. A silence has been long enough when all days in it are settled.
    """
    item = Window.partitionBy("sku", "store").orderBy("day")
    day, following = F.col("day"), F.lead("day").over(item)
    whole = item.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # an item's first open day is its latest settled one, if it has any
    placed = days.select(
        "sku", "store", "day", F.coalesce("alerted", F.lit(False)).alias("alerted"), following.alias("following"),
        (F.coalesce(F.first("place").over(whole), F.lit(1)) + F.row_number().over(item) - 1).alias("place"),
        F.coalesce(F.first("first").over(whole), F.first("day").over(whole)).alias("first"),
    )
    patience = F.greatest(F.lit(LEAST_PATIENCE), F.floor(F.try_divide(PATIENCE * (day - F.col("first")), F.col("place") - 1)).cast("int"))
    end, settled = day + F.col("patience"), latest - LATEST_DAYS
    unfollowed = F.col("following").isNull() | (F.col("following") > end)
    return placed.withColumn("patience", patience).select(
        "*", ((F.col("place") >= REGULAR_DAYS) & unfollowed & (end + LATEST_DAYS < latest)).alias("silent"),
        (day < settled).alias("settled"), (F.col("following").isNull() | (F.col("following") >= settled) | (day >= settled)).alias("kept"),
    )


class AlertSink:
    """``foreachBatch`` sink that appends each micro-batch's alerts and keeps the open days for the next one.

    Both go to partitions of their own, and a batch only reads the open days of the one before, so a batch that is
    repeated after a failure replaces what it wrote.
    """

    def __init__(self, products: DataFrame, calendar: DataFrame, out_dir: str):
        self.products, self.calendar, self.out_dir = products, calendar, out_dir
        self.written: dict[int, str] = {}

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark, open_dir = batch.sparkSession, f"{self.out_dir}/_open_days"
        new = sale_days(batch, self.products, self.calendar).distinct()
        before = spark.read.schema(OPEN_SCHEMA).parquet(f"{open_dir}/{batch_id - 1}") if batch_id else spark.createDataFrame([], OPEN_SCHEMA)
        sold = checkpointed(new, "sale_days")
        earlier = before.agg(F.max("latest")).first()[0]
        latest = max((day for day in (earlier, sold.agg(F.max("day")).first()[0]) if day is not None), default=0)
        if earlier is not None:  # too late to take a place
            sold = sold.where(F.col("day") >= earlier - LATEST_DAYS)
        days = before.drop("latest").unionByName(sold, allowMissingColumns=True).groupBy("sku", "store", "day").agg(
            F.max("place").alias("place"), F.max("first").alias("first"), F.max("alerted").alias("alerted")
        )
        placed = checkpointed(place_days(days, latest).where("kept or silent"), "placed_days")
        alerts = placed.where("silent and not alerted").select(
            "sku", "store", F.date_from_unix_date("day").alias("last_sale"), F.col("place").alias("sale_days"), F.col("patience").alias("patience_days")
        )
        of_settled = lambda name: F.when(F.col("settled"), F.col(name)).alias(name)
        left = placed.where("kept").select(
            "sku", "store", "day", of_settled("place"), of_settled("first"), (F.col("alerted") | F.col("silent")).alias("alerted"), F.lit(latest).alias("latest")
        )
        left.write.mode("overwrite").parquet(f"{open_dir}/{batch_id}")
        alerts.write.mode("overwrite").parquet(f"{self.out_dir}/batch_id={batch_id}")
        self.written[batch_id] = f"{open_dir}/{batch_id}"
        if batch_id - 2 in self.written:  # the batch before may still be needed to repeat this one
            remove_own(spark, self.written.pop(batch_id - 2))


def run_alerts(stream: DataFrame, products: DataFrame, calendar: DataFrame, out_dir: str, checkpoint_dir: str) -> DataFrame:
    """Append alerts to the table at ``out_dir`` for everything that the stream has to offer, and return that table.

    The feed must come in the order of ``loaded_at``. Starting again with the same ``out_dir`` and ``checkpoint_dir`` goes on where the last run ended.
    """
    spark = stream.sparkSession
    sink = AlertSink(products, calendar, out_dir)
    query = stream.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start()
    query.awaitTermination()
    return spark.read.schema(f"{ALERTS_SCHEMA}, batch_id bigint").parquet(out_dir).drop("batch_id")
