"""Streaming ingestion and running aggregates over raw export files arriving in a folder.

Every job reads new Parquet files from a source folder with the table's fixed schema and
keeps its progress in a checkpoint folder, so a stopped job restarts where it left off.
Sinks are exactly-once:

* append-only tables use Spark's file sink, whose commit log hides unfinished files;
* tables that change (running totals, latest state) are published through ``TableStore``
  from ``foreachBatch``, tagged with the stream's and the micro-batch's id, so a batch that is
  replayed after a failure finds its version already published and is skipped. A stream's id is
  kept in its checkpoint; with a new checkpoint, batches count from 0 under another id.

``trigger_once=True`` processes what is there and stops (``availableNow``); otherwise the
query keeps running and the caller owns it.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderlake.functions.expressions import money, money_double, payment_label, sentiment
from orderlake.plans.silver import ORDER_PRECEDENCE, latest_orders
from orderlake.schemas import TABLES
from orderlake.sources.store import TableStore

STREAM_LAYER = "stream"


def stream_source(spark: SparkSession, folder: str, table: str,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """New Parquet files of raw table ``table`` arriving in ``folder``, as a stream."""
    reader = spark.readStream.schema(TABLES[table].schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def _start(writer, trigger_once: bool) -> StreamingQuery:
    writer = writer.trigger(availableNow=True) if trigger_once else writer.trigger(
        processingTime="1 minute")
    query = writer.start()
    if trigger_once:
        query.awaitTermination()
    return query


def publish_each_batch(store: TableStore, name: str, checkpoint: str,
                       write: Callable[[DataFrame, str], object]):
    """A ``foreachBatch`` function that calls ``write(batch, run_id)``, which publishes table
    ``name``; a batch that this stream has already published is skipped."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        about = store.spark.read.text(f"{checkpoint}/metadata").first()[0]
        run_id = f"stream-{json.loads(about)['id']}-{batch_id}"
        if store.ever_written_by(STREAM_LAYER, name, run_id):
            return
        write(batch, run_id)
    return handle


# -- append-only bronze ------------------------------------------------------------------
def items_dedup_append(spark: SparkSession, source: str, target: str, checkpoint: str,
                       trigger_once: bool = True) -> StreamingQuery:
    """Append order lines to a bronze table, dropping exact repeats across the whole stream.

    The set of rows already seen is kept in the checkpointed state store (NULL equals NULL),
    and the file sink's commit log makes each micro-batch land exactly once.
    """
    rows = stream_source(spark, source, "order_items").dropDuplicates()
    writer = (rows.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).option("path", target))
    return _start(writer, trigger_once)


# -- latest state per order ------------------------------------------------------------------
def orders_latest_state(spark: SparkSession, source: str, store: TableStore, checkpoint: str,
                        trigger_once: bool = True) -> StreamingQuery:
    """Keep ``stream.orders_latest_state``: each order's most advanced exported row.

    The comparison is a total order on the row's values, so the result does not depend on
    arrival order. Each micro-batch reduces its own rows per order and upserts them; stored
    parts without any of its orders are not written again.
    """
    name = "orders_latest_state"

    def upsert(batch: DataFrame, run_id: str) -> None:
        fresh = latest_orders(batch)
        current = store.read_or_none(STREAM_LAYER, name)
        if current is not None:
            held = current.join(fresh.select("order_id"), "order_id", "left_semi")
            fresh = latest_orders(held.unionByName(fresh))
        store.upsert(fresh, STREAM_LAYER, name, ["order_id"], run_id)

    writer = (stream_source(spark, source, "shop_orders").writeStream
              .foreachBatch(publish_each_batch(store, name, checkpoint, upsert))
              .option("checkpointLocation", checkpoint))
    return _start(writer, trigger_once)


# -- running aggregates ----------------------------------------------------------------------
def _complete_aggregate(spark: SparkSession, aggregated: DataFrame, store: TableStore,
                        name: str, checkpoint: str, trigger_once: bool) -> StreamingQuery:
    """Publish the whole (small) aggregate after every micro-batch."""
    publish = lambda batch, run_id: store.replace(batch, STREAM_LAYER, name, run_id)
    writer = (aggregated.writeStream.outputMode("complete")
              .foreachBatch(publish_each_batch(store, name, checkpoint, publish))
              .option("checkpointLocation", checkpoint))
    return _start(writer, trigger_once)


def daily_order_counts(spark: SparkSession, source: str, store: TableStore, checkpoint: str,
                       trigger_once: bool = True) -> StreamingQuery:
    """Running distinct orders per purchase day and status (late rows included)."""
    rows = (stream_source(spark, source, "shop_orders")
            .where(F.col("order_purchase_timestamp").isNotNull())
            .select(F.to_date("order_purchase_timestamp").alias("day"), "order_status",
                    "order_id")
            .dropDuplicates(["day", "order_status", "order_id"]))
    agg = rows.groupBy("day", "order_status").agg(F.count("order_id").alias("orders"))
    return _complete_aggregate(spark, agg, store, "daily_order_counts", checkpoint,
                               trigger_once)


def review_sentiment_daily(spark: SparkSession, source: str, store: TableStore,
                           checkpoint: str, trigger_once: bool = True) -> StreamingQuery:
    """Running distinct reviews and mean score per creation day and sentiment label."""
    rows = stream_source(spark, source, "order_reviews").dropDuplicates()
    agg = (rows.groupBy(F.to_date("review_creation_date").alias("day"),
                        sentiment("review_score").alias("sentiment"))
           .agg(F.count(F.lit(1)).alias("reviews"), F.avg("review_score").alias("avg_score")))
    return _complete_aggregate(spark, agg, store, "review_sentiment_daily", checkpoint,
                               trigger_once)


def payment_type_totals(spark: SparkSession, source: str, store: TableStore, checkpoint: str,
                        trigger_once: bool = True) -> StreamingQuery:
    """Running distinct payments, distinct orders and paid value per payment label.

    Each row gives two facts, the payment and its order, and each fact counts once. As one query
    counts both, its table never shows payments and orders of different batches.
    """
    rows = stream_source(spark, source, "payments").withColumn("payment_type_clean", payment_label("payment_type"))
    own = [c for c in rows.columns if c not in ("payment_type_clean", "order_id")]
    fact = lambda payment: F.struct("payment_type_clean", "order_id", F.lit(payment).alias("is_payment"), *[
        (F.col(c) if payment else F.lit(None).cast(rows.schema[c].dataType)).alias(c) for c in own])
    facts = rows.select(F.explode(F.array(fact(True), fact(False))).alias("f")).select("f.*").dropDuplicates()
    agg = facts.groupBy("payment_type_clean").agg(
        F.count_if("is_payment").alias("payments"),
        F.count(F.when(~F.col("is_payment"), F.col("order_id"))).alias("orders"),
        money_double(F.sum(money("payment_value"))).alias("total_value"))
    return _complete_aggregate(spark, agg, store, "payment_type_totals", checkpoint, trigger_once)


def paid_orders(spark: SparkSession, orders: str, payments: str, store: TableStore, checkpoint: str,
                trigger_once: bool = True) -> StreamingQuery:
    """Keep ``stream.paid_orders``: every order that has a payment, with what was paid.

    Both folders feed one stream, so either side may come first. Its state holds, per order, the
    most advanced exported row and the distinct payments; each micro-batch stores anew the orders
    that it touched and that have both.
    """
    order = F.struct(*ORDER_PRECEDENCE)
    payment = F.struct("payment_sequential", money("payment_value").alias("value"))
    left = stream_source(spark, orders, "shop_orders").select("order_id", order.alias("version"))
    right = stream_source(spark, payments, "payments").select("order_id", payment.alias("payment"))
    agg = (left.unionByName(right, allowMissingColumns=True).where("order_id IS NOT NULL").groupBy("order_id")
           .agg(F.max("version").alias("version"), F.collect_set("payment").alias("paid")))
    total = F.aggregate("paid", F.lit(0).cast("decimal(28,2)"),
                        lambda x, p: (x + F.coalesce(p["value"], F.lit(0))).cast("decimal(28,2)"))
    name = "paid_orders"

    def upsert(batch: DataFrame, run_id: str) -> None:
        both = batch.where(F.col("version").isNotNull() & (F.size("paid") > 0)).select(
            "order_id", "version.order_status", "version.order_purchase_timestamp",
            F.size(F.array_distinct("paid.payment_sequential")).cast("bigint").alias("payments"),
            money_double(total).alias("paid_value"))
        store.upsert(both, STREAM_LAYER, name, ["order_id"], run_id)

    writer = (agg.writeStream.outputMode("update").foreachBatch(publish_each_batch(store, name, checkpoint, upsert))
              .option("checkpointLocation", checkpoint))
    return _start(writer, trigger_once)


def hourly_orders_watermarked(spark: SparkSession, source: str, target: str, checkpoint: str,
                              lateness: str = "2 hours",
                              trigger_once: bool = True) -> StreamingQuery:
    """Hourly order counts by purchase time, each hour finalised once the watermark (the
    latest purchase time seen minus ``lateness``) passes its end; rows arriving after that
    are dropped. Finalised hours are appended to a Parquet table through the file sink."""
    ts = F.col("order_purchase_timestamp").cast("timestamp")
    rows = (stream_source(spark, source, "shop_orders")
            .where(F.col("order_purchase_timestamp").isNotNull())
            .select(ts.alias("purchase_ts"), "order_id")
            .withWatermark("purchase_ts", lateness))
    hourly = (rows.groupBy(F.window("purchase_ts", "1 hour"))
              .agg(F.count(F.lit(1)).alias("order_rows"),
                   F.approx_count_distinct("order_id").alias("orders_estimate"))
              .select(F.col("window.start").cast("timestamp_ntz").alias("hour_start"),
                      F.col("window.end").cast("timestamp_ntz").alias("hour_end"),
                      "order_rows", "orders_estimate"))
    writer = (hourly.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).option("path", target))
    return _start(writer, trigger_once)
