"""Structured Streaming forms of the daily sales table, the spin ledger and snapshot ingest.

All three write through ``foreachBatch`` into folders keyed by the micro-batch id,
overwriting that folder if a batch is replayed after a restart.  Together with the
checkpointed source offsets this gives exactly-once results: a batch that was
committed is never re-run, and one that was not is re-run into the same folder.

* Daily sales keep no state at all: each batch writes its own per (seller, day)
  partial sums, and the table is the sum of the partials.  Orders of any
  lateness are counted, because nothing is ever closed.
* The spin ledger first drops repeated log rows by ``spin_id`` with a watermark
  on ``spin_ts`` (spins arrive up to two days late, the watermark waits three), so
  de-duplication state is bounded; per-batch counts are then summed as above.
* Snapshot uploads are stateless: each batch's accepted lines and quarantined
  lines are written under that batch id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from glowcart.functions.expressions import utc_date
from glowcart.operators import changes as ch
from glowcart.operators.sales import SUM_MONEY
from glowcart.plans.bookkeeping import DAILY_PLAY_LEDGER_SQL, MERGE_CART_SQL
from glowcart.plans.ingest import INGEST_RFM_UPLOAD_SQL
from glowcart.session import fresh_path
from glowcart.sources.schemas import CART_ADDS, RFM_SNAPSHOTS, RFM_UPLOADS, SHOP_ORDERS, SPINS
from glowcart.sources.uploads import parse_upload_lines


def _write_batch(df: DataFrame, folder: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{folder}/batch_id={batch_id}")


def _start(stream: DataFrame, handler, checkpoint: str, available_now: bool,
           processing_time: str | None) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


# ---------------------------------------------------------------- daily sales

def start_daily_sales(spark: SparkSession, source: str, sink: str, checkpoint: str,
                      available_now: bool = True, processing_time: str | None = None,
                      max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Stream order files from ``source`` into per-batch (seller, day) partial sums under ``sink``."""
    reader = spark.readStream.schema(SHOP_ORDERS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    orders = reader.parquet(source).select("seller_id", "orders_date", "orders_amount")

    def handle(batch: DataFrame, batch_id: int) -> None:
        partial = (batch.groupBy("seller_id", "orders_date")
                   .agg(F.sum("orders_amount").cast(SUM_MONEY).alias("sales"),
                        F.count(F.lit(1)).alias("order_count")))
        _write_batch(partial, f"{sink}/partials", batch_id)

    return _start(orders, handle, checkpoint, available_now, processing_time)


def read_daily_sales(spark: SparkSession, sink: str) -> DataFrame:
    partials = spark.read.parquet(f"{sink}/partials")
    return (partials.groupBy("seller_id", "orders_date")
            .agg(F.sum("sales").cast(SUM_MONEY).alias("sales"),
                 F.sum("order_count").cast("bigint").alias("order_count")))


# ---------------------------------------------------------------- spin ledger

def start_spin_ledger(spark: SparkSession, source: str, sink: str, checkpoint: str,
                      available_now: bool = True, processing_time: str | None = None,
                      max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Stream spin-log files into a ledger of spins per user and day, each spin counted once.

    Spins count however late they arrive.  Every batch keeps its spins by day and counts
    anew only the days it touches, so a replayed batch changes nothing.
    """
    reader = spark.readStream.schema(SPINS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)

    def handle(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        spins = batch.select("spin_id", "user_id", utc_date(F.col("spin_ts")).alias("gameplay_date")).distinct()
        (spins.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("gameplay_date", "batch_id").parquet(f"{sink}/spins"))
        kept = session.read.parquet(f"{sink}/spins")
        touched = kept.where(F.col("batch_id") == batch_id).select("gameplay_date").distinct()
        counts = (kept.join(touched, "gameplay_date").dropDuplicates(["spin_id"])
                  .groupBy("user_id", "gameplay_date").agg(F.count(F.lit(1)).alias("spins")))
        (counts.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("gameplay_date")
         .parquet(f"{sink}/ledger"))

    return _start(reader.parquet(source), handle, checkpoint, available_now, processing_time)


def read_spin_ledger(spark: SparkSession, sink: str, allowance: int = 3) -> DataFrame:
    per_day = spark.read.parquet(f"{sink}/ledger").select("user_id", F.col("gameplay_date").cast("date"), "spins")
    return ch.ledger_from_counts(per_day, allowance)


# ---------------------------------------------------------------- snapshot uploads

def start_upload_ingest(spark: SparkSession, source: str, sink: str, checkpoint: str,
                        available_now: bool = True, processing_time: str | None = None,
                        max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Stream upload-line files into accepted snapshot rows and quarantined lines per batch."""
    reader = spark.readStream.schema(RFM_UPLOADS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    lines = reader.parquet(source)

    def handle(batch: DataFrame, batch_id: int) -> None:
        accepted, rejected = parse_upload_lines(batch)
        _write_batch(accepted, f"{sink}/accepted", batch_id)
        _write_batch(rejected, f"{sink}/rejected", batch_id)

    return _start(lines, handle, checkpoint, available_now, processing_time)


def read_uploaded(spark: SparkSession, sink: str) -> DataFrame:
    return spark.read.parquet(f"{sink}/accepted").select(*[f.name for f in RFM_SNAPSHOTS.fields])


def read_quarantine(spark: SparkSession, sink: str) -> DataFrame:
    return spark.read.parquet(f"{sink}/rejected").select("upload_name", "line_no", "reject_reason")


# ---------------------------------------------------------------- cart requests

def start_cart_adds(spark: SparkSession, source: str, sink: str, checkpoint: str,
                    available_now: bool = True, processing_time: str | None = None,
                    max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Stream add-to-cart request files into per-batch partials per (customer, product).

    A partial holds the batch's added quantity and the price of its highest ``seq``;
    combining partials by the highest ``seq`` makes the result independent of arrival
    order, so late requests still land in ``seq`` order.
    """
    reader = spark.readStream.schema(CART_ADDS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    adds = reader.parquet(source)

    def handle(batch: DataFrame, batch_id: int) -> None:
        partial = (batch.groupBy("customer_id", "product_id")
                   .agg(F.sum("quantity").cast("bigint").alias("quantity"), F.max("seq").alias("seq"),
                        F.max_by("price", "seq").alias("price")))
        _write_batch(partial, f"{sink}/adds", batch_id)

    return _start(adds, handle, checkpoint, available_now, processing_time)


def read_merged_carts(spark: SparkSession, sink: str, carts: DataFrame) -> DataFrame:
    """The carts with every streamed request merged in, as ``merge_cart`` computes it in batch."""
    partials = spark.read.parquet(f"{sink}/adds").select("customer_id", "product_id", "quantity", "seq", "price")
    return ch.merge_cart(carts, partials)


# ---------------------------------------------------------------- jobs over a table folder

def table_source(root: str, name: str) -> str:
    """Stream source path of a table under ``root``, whether it is one file or a folder of files.

    File sources need a folder or a glob, so the name is written as a glob that
    matches only itself.
    """
    return f"{root.rstrip('/')}/{name}.par[q]uet"


def _run_to_end(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_seller_daily_sales(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Consume the order table as a stream to its end and return the maintained daily sales."""
    base = work or fresh_path(spark, "stream-daily-sales")
    _run_to_end(start_daily_sales(spark, table_source(root, "shop_orders"), f"{base}/sink",
                                  f"{base}/checkpoint"))
    return read_daily_sales(spark, f"{base}/sink")


def stream_daily_play_ledger(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Consume the spin log as a stream to its end and return the maintained daily ledger."""
    base = work or fresh_path(spark, "stream-spin-ledger")
    _run_to_end(start_spin_ledger(spark, table_source(root, "spins"), f"{base}/sink",
                                  f"{base}/checkpoint"))
    return read_spin_ledger(spark, f"{base}/sink")


def stream_merge_cart(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Consume the add-to-cart requests as a stream to their end and return the merged carts."""
    from glowcart.sources.tables import scan_table

    base = work or fresh_path(spark, "stream-carts")
    _run_to_end(start_cart_adds(spark, table_source(root, "cart_adds"), f"{base}/sink", f"{base}/checkpoint"))
    return read_merged_carts(spark, f"{base}/sink", scan_table(spark, root, "carts"))


def stream_rfm_uploads(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Consume the upload lines as a stream to their end and return the appended snapshot rows."""
    base = work or fresh_path(spark, "stream-uploads")
    _run_to_end(start_upload_ingest(spark, table_source(root, "rfm_uploads"), f"{base}/sink",
                                    f"{base}/checkpoint"))
    return read_uploaded(spark, f"{base}/sink")


# SQL statements of what each stream holds once all input is consumed.
STREAM_SELLER_DAILY_SALES_SQL = """
SELECT seller_id, orders_date, CAST(sum(orders_amount) AS DECIMAL(28,2)) AS sales,
       CAST(count(*) AS BIGINT) AS order_count
FROM shop_orders GROUP BY seller_id, orders_date
"""

STREAM_DAILY_PLAY_LEDGER_SQL = DAILY_PLAY_LEDGER_SQL

STREAM_RFM_UPLOADS_SQL = INGEST_RFM_UPLOAD_SQL

STREAM_MERGE_CART_SQL = MERGE_CART_SQL
