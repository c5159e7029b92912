"""Running reports over extracts that arrive as streams.

Each report is a Structured Streaming query: the extract files are read as a
file stream (every file named ``<table>*.parquet`` in the source folder, so
later files of a table are picked up as they land), repeats are removed by
streaming de-duplication, and a stateful aggregation keeps the running
result.  State and progress live in a checkpoint folder, so a stopped job
resumes where it left off without counting anything twice.

The running result has one row per group (hours, days, payment types), so the
query runs in ``complete`` mode and every micro-batch publishes the whole
result as a new version of one table in a :class:`WarehouseStore`; readers
always see the last complete version, and a replayed micro-batch publishes
the same rows again.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketstar.functions import parse_timestamp_lenient
from marketstar.session import default_store
from marketstar.sources.schemas import EXTRACTS, ORDER_MILESTONES
from marketstar.sources.store import TableEntry, WarehouseStore


def extract_stream(
    spark: SparkSession, source: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A streaming DataFrame over the files of extract ``name`` in ``source``."""
    reader = spark.readStream.schema(EXTRACTS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    df = reader.parquet(os.path.join(source, f"{name}*.parquet"))
    return df.select(*[F.col(f.name).cast(f.dataType) for f in EXTRACTS[name]])


def staged_order_stream(spark: SparkSession, source: str) -> DataFrame:
    """Streaming orders with the five milestones parsed leniently."""
    df = extract_stream(spark, source, "shop_orders")
    return df.withColumns({c: parse_timestamp_lenient(c) for c in ORDER_MILESTONES})


def publish_running_result(
    result: DataFrame, store: str, table: str, checkpoint: str, available_now: bool = True
):
    """Run a streaming aggregate in complete mode, publishing each micro-batch's
    whole result as the new version of ``table`` in the store at ``store``.

    With ``available_now`` the query processes everything that has arrived and
    stops; otherwise it keeps running and the started query is returned.
    """
    spark = result.sparkSession
    ws = WarehouseStore(spark, store)

    def publish(batch: DataFrame, batch_id: int) -> None:
        path, n = ws.write_table(batch, table)
        ws.commit(f"batch-{batch_id}", "", "stream", {table: TableEntry([path], n, n)})

    writer = (
        result.writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
        .queryName(f"{table}_{hashlib.sha1(store.encode()).hexdigest()[:8]}")
    )
    if available_now:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.start()


def read_running_result(spark: SparkSession, store: str, table: str) -> DataFrame:
    """The last published version of a running result."""
    return WarehouseStore(spark, store).read(table)


def hourly_orders_running(orders: DataFrame) -> DataFrame:
    """Distinct orders per hour of purchase; an order is counted once, in its
    own hour, however late or often it arrives."""
    first_seen = orders.filter(F.col("order_date").isNotNull()).dropDuplicates(["order_id"])
    return first_seen.groupBy(F.hour("order_date").alias("order_hour")).agg(F.count(F.lit(1)).alias("orders"))


def late_deliveries_running(orders: DataFrame) -> DataFrame:
    """Per calendar day of delivery: delivered orders and late ones."""
    delivered = orders.filter(
        F.col("delivered_date").isNotNull() & F.col("estimated_time_delivery").isNotNull()
    ).dropDuplicates(["order_id"])
    late = F.to_date("delivered_date") > F.to_date("estimated_time_delivery")
    return delivered.groupBy(F.to_date("delivered_date").alias("delivery_day")).agg(
        F.count(F.lit(1)).alias("delivered"), F.count_if(late).alias("late")
    )


def payment_totals_running(payments: DataFrame) -> DataFrame:
    """Per payment type: distinct payment rows and their amount."""
    return payments.dropDuplicates().groupBy("payment_type").agg(
        F.count(F.lit(1)).alias("payments"), F.sum("payment_value").alias("total_value")
    )


def _locations(spark: SparkSession, source: str, name: str) -> tuple[str, str]:
    tag = hashlib.sha256(source.rstrip("/").encode()).hexdigest()[:16]
    root = f"{default_store(spark)}/streams/{name}-{tag}"
    return f"{root}/result", f"{root}/checkpoint"


def _run(spark: SparkSession, source: str, name: str, result: DataFrame) -> DataFrame:
    store, checkpoint = _locations(spark, source, name)
    publish_running_result(result, store, name, checkpoint)
    return read_running_result(spark, store, name)


def streaming_hourly_orders(spark: SparkSession, source: str) -> DataFrame:
    """Catch up on the order stream; returns order_hour, orders."""
    return _run(spark, source, "streaming_hourly_orders",
                hourly_orders_running(staged_order_stream(spark, source)))


def streaming_late_deliveries(spark: SparkSession, source: str) -> DataFrame:
    """Catch up on the order stream; returns delivery_day, delivered, late."""
    return _run(spark, source, "streaming_late_deliveries",
                late_deliveries_running(staged_order_stream(spark, source)))


def streaming_payment_totals(spark: SparkSession, source: str) -> DataFrame:
    """Catch up on the payment stream; returns payment_type, payments, total_value."""
    return _run(spark, source, "streaming_payment_totals",
                payment_totals_running(extract_stream(spark, source, "order_payments")))
