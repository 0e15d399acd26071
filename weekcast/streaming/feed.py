"""Structured Streaming over the sales feed, and incremental weekly upserts.

The feed arrives as Parquet files in ``loaded_at`` order. Two stream shapes
are offered:

* weekly units per store: every micro-batch is reduced to
  ``(sku, week_begin, store)`` partial sums in ``foreachBatch`` and written
  to its own ``batch_id`` partition. Rewriting a partition is idempotent, so
  a batch replayed after a failure replaces itself instead of counting
  twice, and the stream checkpoint records which batches are done. The
  weekly table is one aggregation over the partials (distinct stores need
  the store grain, so partial counts cannot simply be added).
* de-duplication: each micro-batch is de-duplicated on its own and
  anti-joined against the rows already stored (see :class:`DedupSink`); the
  stored table is the state, so it survives a restart, and no shuffle ever
  gathers all copies of one row into a task.

:func:`upsert_slices` keeps the same weekly table current in batch mode,
touching only the weeks that newly loaded rows change.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekcast.functions.columns import utc_date
from weekcast.session import path_exists, remove_own, widen_shuffles
from weekcast.sources.tables import SALES_SCHEMA

FEED_COLUMNS = ["date_key", "item_key", "store", "units", "loaded_at"]
# rows per file of stored weekly partials
ROWS_PER_FILE = 5_000_000

CELLS_SCHEMA = "sku bigint, store bigint, units double, rows bigint, late_rows bigint, slice string, week_begin date"
STORED_FEED_SCHEMA = "date_key int, item_key bigint, store bigint, units double, loaded_at timestamp, batch_id bigint"
APPLIED_SCHEMA = "last_period string, last_loaded_at timestamp"


def feed_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int = 1000) -> DataFrame:
    """The sales feed as a stream of Parquet files, oldest files first.

    A micro-batch takes up to ``max_files_per_trigger`` files, so that a long feed is caught up in few batches.
    """
    return (
        spark.readStream.schema(SALES_SCHEMA)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(landing_dir)
        .select(*FEED_COLUMNS)
    )


def _facts(batch: DataFrame, products: DataFrame, calendar: DataFrame) -> DataFrame:
    days = calendar.select("date_key", "week_begin")
    items = products.select("item_key", "sku")
    return batch.join(days, "date_key").join(items, "item_key")


def weekly_partials(batch: DataFrame, products: DataFrame, calendar: DataFrame,
                    grace_days: int | None = None, by: tuple[str, ...] = ()) -> DataFrame:
    """``(sku, week_begin, store, units, rows, late_rows)`` of one slice of the feed.

    With ``grace_days`` a fact is on time when its UTC load date is at most
    ``week_begin + grace_days``; later facts only count in ``late_rows``. Columns named in
    ``by`` are kept apart as well. Rows are summed by item before they meet the products.
    """
    facts = batch.join(calendar.select("date_key", "week_begin"), "date_key")
    if grace_days is None:
        on_time = F.lit(True)
    else:
        on_time = utc_date("loaded_at") <= F.date_add(F.col("week_begin"), grace_days)
    cells = facts.withColumn("_on", on_time).groupBy("item_key", "week_begin", "store", *by).agg(
        F.sum(F.when(F.col("_on"), F.col("units"))).alias("units"),
        F.count_if(F.col("_on")).alias("rows"),
        F.count_if(~F.col("_on")).alias("late_rows"),
    )
    return (
        cells.join(products.select("item_key", "sku"), "item_key").groupBy("sku", "week_begin", "store", *by)
        .agg(F.sum("units").alias("units"), F.sum("rows").alias("rows"), F.sum("late_rows").alias("late_rows"))
    )


def weekly_from_partials(partials: DataFrame) -> DataFrame:
    """``(sku, week_begin, units, stores, y, late_rows)`` from stored partial sums.

    ``stores`` counts distinct non-null stores with an on-time fact row;
    ``y = units / stores``, null without stores.
    """
    return (
        partials.groupBy("sku", "week_begin")
        .agg(
            F.sum("units").alias("units"),
            F.count_distinct(F.when(F.col("rows") > 0, F.col("store"))).alias("stores"),
            F.sum("rows").alias("rows"),
            F.sum("late_rows").alias("late_rows"),
        )
        .withColumn("y", F.try_divide(F.col("units"), F.col("stores")))
    )


def _stored(spark: SparkSession, path: str, schema: str, kind: str = "parquet") -> DataFrame | None:
    """What is stored at ``path``, or None if nothing was ever written there; unreadable data raises."""
    return spark.read.schema(schema).format(kind).load(path) if path_exists(spark, path) else None


class PartialsSink:
    """``foreachBatch`` sink writing each micro-batch's partial sums to its own partition."""

    def __init__(self, table_dir: str, products: DataFrame, calendar: DataFrame,
                 grace_days: int | None = None, late_dir: str | None = None):
        self.table_dir = table_dir
        self.products = products
        self.calendar = calendar
        self.grace_days = grace_days
        self.late_dir = late_dir

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        widen_shuffles(batch.sparkSession, batch.count())
        parts = weekly_partials(batch, self.products, self.calendar, self.grace_days)
        parts.write.mode("overwrite").parquet(f"{self.table_dir}/batch_id={batch_id}")
        if self.late_dir is not None and self.grace_days is not None:
            facts = _facts(batch, self.products, self.calendar)
            late = utc_date("loaded_at") > F.date_add(F.col("week_begin"), self.grace_days)
            facts.filter(late).select(*FEED_COLUMNS, "sku", "week_begin").write.mode("overwrite").parquet(
                f"{self.late_dir}/batch_id={batch_id}"
            )


def run_weekly_units(stream: DataFrame, products: DataFrame, calendar: DataFrame, out_dir: str,
                     checkpoint_dir: str, grace_days: int | None = None) -> DataFrame:
    """Run the weekly-units stream over everything available and return the weekly table.

    Restarting with the same ``checkpoint_dir`` resumes after the last
    committed micro-batch.
    """
    spark = stream.sparkSession
    table = f"{out_dir}/partials"
    late_dir = f"{out_dir}/late_rows" if grace_days is not None else None
    sink = PartialsSink(table, products, calendar, grace_days, late_dir)
    query = (
        stream.writeStream.foreachBatch(sink)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return weekly_from_partials(spark.read.parquet(table))


class DedupSink:
    """``foreachBatch`` sink appending each distinct feed row once.

    A micro-batch is first de-duplicated on its own (an aggregation that
    collapses copies map-side, so a row copied many times never crowds one
    task), then anti-joined, nulls equal to nulls, against stored rows loaded
    no earlier than the batch's oldest row, and written to its own
    ``batch_id`` partition. A replayed batch excludes and replaces its own
    partition, so a restart neither drops nor repeats a row, and the result
    does not depend on the order in which batches arrive.
    """

    def __init__(self, out_dir: str):
        self.out_dir = out_dir

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        distinct = batch.select(*FEED_COLUMNS).dropDuplicates(FEED_COLUMNS)
        rows, oldest = batch.agg(F.count(F.lit(1)), F.min("loaded_at")).first()
        stored = _stored(spark, self.out_dir, STORED_FEED_SCHEMA)
        widen_shuffles(spark, rows + (0 if stored is None else stored.count()))
        if stored is not None and oldest is not None:
            earlier = stored.filter((F.col("batch_id") != batch_id) & (F.col("loaded_at") >= F.lit(oldest)))
            earlier = earlier.select([F.col(c).alias(f"_e_{c}") for c in FEED_COLUMNS])
            same = [distinct[c].eqNullSafe(earlier[f"_e_{c}"]) for c in FEED_COLUMNS]
            cond = same[0]
            for c in same[1:]:
                cond = cond & c
            distinct = distinct.join(earlier, cond, "left_anti")
        distinct.write.mode("overwrite").parquet(f"{self.out_dir}/batch_id={batch_id}")


def run_dedup(stream: DataFrame, out_dir: str, checkpoint_dir: str) -> DataFrame:
    """Append each distinct feed row once to ``out_dir`` and return the table."""
    spark = stream.sparkSession
    query = (
        stream.writeStream.foreachBatch(DedupSink(out_dir))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    stored = _stored(spark, out_dir, STORED_FEED_SCHEMA)
    if stored is None:
        return spark.createDataFrame([], SALES_SCHEMA)
    return stored.select(*FEED_COLUMNS)


# ---------------------------------------------------------------- batch upsert


def last_applied(spark: SparkSession, out_dir: str) -> str | None:
    """The last load slice merged into the table at ``out_dir``, if any."""
    marker = _stored(spark, f"{out_dir}/_applied", APPLIED_SCHEMA, "json")
    return None if marker is None else marker.agg(F.max("last_period").alias("last")).first()["last"]


def _after(slice_id: str) -> dt.datetime:
    """The moment at which the slice after a day (yyyy-MM-dd), month or year begins."""
    parts = [int(x) for x in slice_id.split("-")]
    if len(parts) == 3:
        day = dt.date(*parts) + dt.timedelta(days=1)
    elif len(parts) == 2:
        day = dt.date(parts[0] + parts[1] // 12, parts[1] % 12 + 1, 1)
    else:
        day = dt.date(parts[0] + 1, 1, 1)
    return dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc)


def upsert_slices(feed: DataFrame, products: DataFrame, calendar: DataFrame, out_dir: str,
                  period: str = "day") -> DataFrame:
    """Merge what is new in the feed into a weekly table and return the table.

    Slices are the feed's load days (or months or years: ``period``). All slices after the last
    one applied are read in one scan, over their own range of ``loaded_at`` only, and reduced to
    partial sums at ``(sku, week_begin, store, slice)``. These replace the partial sums of the same slices in the
    weeks they touch; no other week is rewritten (dynamic partition overwrite). The last
    applied slice is recorded at the end: a run that stopped before that is repeated, and a slice merged twice counts once.
    """
    spark = feed.sparkSession
    fmt = {"day": "yyyy-MM-dd", "month": "yyyy-MM", "year": "yyyy"}[period]
    done = last_applied(spark, out_dir)
    pending = feed if done is None else feed.filter(F.col("loaded_at") >= F.lit(_after(done)))
    pending = pending.withColumn("slice", F.date_format(utc_date("loaded_at"), fmt))
    last = pending.agg(F.max("slice").alias("slice"), F.max("loaded_at").alias("loaded_at")).first()
    cells_dir, staging = f"{out_dir}/cells", f"{out_dir}/_staging"
    if last["slice"] is not None:
        merged = weekly_partials(pending, products, calendar, by=("slice",))
        old = _stored(spark, cells_dir, CELLS_SCHEMA)
        staging = f"{staging}/{last['slice']}-{uuid.uuid4().hex[:12]}"
        merged.write.parquet(f"{staging}/new")
        merged = new = spark.read.parquet(f"{staging}/new")
        if old is not None:
            kept = old.join(new.select("week_begin").distinct(), "week_begin", "left_semi")
            merged = kept.filter(F.lit(done is not None) & (F.col("slice") <= F.lit(done))).unionByName(new)
        merged.write.parquet(f"{staging}/merged")
        staged = spark.read.parquet(f"{staging}/merged")
        # range-partition by week and key so each task writes few weeks and files stay large
        tasks = max(spark.sparkContext.defaultParallelism, -(-staged.count() // ROWS_PER_FILE))
        (
            staged.repartitionByRange(tasks, "week_begin", F.xxhash64("sku", "store", "slice"))
            .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .option("maxRecordsPerFile", ROWS_PER_FILE)
            .partitionBy("week_begin")
            .parquet(cells_dir)
        )
        applied = spark.createDataFrame([(last["slice"], last["loaded_at"])], APPLIED_SCHEMA)
        applied.write.mode("overwrite").json(f"{out_dir}/_applied")
        remove_own(spark, staging)
    cells = _stored(spark, cells_dir, CELLS_SCHEMA)
    return weekly_from_partials(spark.createDataFrame([], CELLS_SCHEMA) if cells is None else cells)
