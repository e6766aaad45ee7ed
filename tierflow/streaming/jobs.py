"""Streaming versions of the report's steps.

Every job reads Parquet files as they land in a folder, keeps what it must remember (seen ids,
running aggregates, the whole transaction history) in checkpointed state or stored tables, and
writes to a table on the shared file system.  A job stopped at any point and started again with
the same checkpoint folder neither loses nor repeats input: Spark replays an unfinished
micro-batch, and every sink here is either Spark's exactly-once file sink or a write keyed by
batch id or row key, which a replay leaves unchanged.

No job drops late rows: there is no watermark, because the report counts a transaction however
late it arrives.  Deduplication state therefore grows with the number of distinct ids; it is
held by the RocksDB state store the session is configured with, which spills to disk.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..config import DEFAULT, ReportParams
from ..operators import retention, revenue, tiers
from ..plans.refresh import refresh_tier_summary
from ..plans.report import published
from ..sources import store
from ..sources.schemas import SCHEMAS


def read_landing(spark: SparkSession, path: str, table: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the Parquet files of ``table`` arriving in the folder ``path``."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def _trigger(writer, available_now: bool, interval: str | None):
    if available_now:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=interval or "1 minute")


# ---- transaction ids, once each ---------------------------------------------------------------
def dedup_transactions(txns: DataFrame) -> DataFrame:
    """Each txn_id once, the first time it arrives; later copies are dropped however late."""
    return txns.dropDuplicates(["txn_id"])


def start_transaction_dedup(txns: DataFrame, sink: str, checkpoint: str,
                            available_now: bool = False, interval: str | None = None
                            ) -> StreamingQuery:
    """Append each new transaction to the Parquet table ``sink`` exactly once."""
    writer = (dedup_transactions(txns).writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).option("path", sink))
    return _trigger(writer, available_now, interval).start()


# ---- running customer-month metrics ----------------------------------------------------------
def customer_month_metrics(txns: DataFrame) -> DataFrame:
    """Running transactions, monetised transactions and share per (customer_id, event month),
    each txn_id counted once.  Emits the groups a micro-batch changed (update mode)."""
    once = txns.filter(F.col("customer_id").isNotNull()).dropDuplicates(["txn_id"])
    return (once.groupBy("customer_id", F.trunc("event_ts", "month").cast("date").alias("month"))
            .agg(F.count("txn_id").alias("txns"),
                 F.count(F.when(F.col("is_monetised") == 1, 1)).alias("monetised_txns"),
                 F.coalesce(F.sum("share"), F.lit(0)).cast("double").alias("share")))


def start_keyed_table(updates: DataFrame, table: str, keys: list[str], checkpoint: str,
                      available_now: bool = False, interval: str | None = None,
                      buckets: int = 64, month_of: str | None = None) -> StreamingQuery:
    """Keep the table ``table`` equal to the running aggregate ``updates``: each micro-batch's
    changed groups are merged into it by ``keys`` (a replayed batch merges the same rows).
    If ``month_of`` names a key that is a date, the table is divided by month and then into
    ``buckets`` parts.

    Plans in a stream's own session do not adapt to the data, so every task would write a file into every
    part.  The merge therefore runs in the session that started the stream."""
    session = updates.sparkSession

    def merge(batch: DataFrame, batch_id: int) -> None:
        changed, staged = store.stage(batch, "changed", session)
        store.merge_into(changed, table, keys, buckets, month_of)
        store.unstage(session, staged)

    writer = (updates.writeStream.outputMode("update").foreachBatch(merge)
              .option("checkpointLocation", checkpoint))
    return _trigger(writer, available_now, interval).start()


# ---- daily marketplace payment revenue -------------------------------------------------------
def daily_payment_revenue(payments: DataFrame, appointments: DataFrame,
                          params: ReportParams = DEFAULT) -> DataFrame:
    """Running amount per (clinic_id, bill_date) of valid marketplace payments; the appointments
    are a fixed table joined to the stream."""
    return published(revenue.payment_daily_revenue(payments, appointments, params))


# ---- bill lines ------------------------------------------------------------------------------
def stream_bill_lines(bills: DataFrame, params: ReportParams = DEFAULT) -> DataFrame:
    """Dated revenue lines of arriving bills.  Blocked prospects are dropped and repeated bill
    rows (after refund totals) are dropped across the whole stream, so a repeat that arrives
    later adds no line."""
    lines = revenue.bill_lines(revenue.parse_bills(revenue.bill_rows(bills, params)))
    return published(lines)


def start_bill_lines(bills: DataFrame, sink: str, quarantine: str, checkpoint: str,
                     params: ReportParams = DEFAULT, available_now: bool = False,
                     interval: str | None = None) -> list[StreamingQuery]:
    """Two queries over the same arriving bills: the lines, appended to ``sink``, and the
    blocked or badly dated rows, appended to ``quarantine``; each with its own checkpoint."""
    base = checkpoint.rstrip("/")
    lines = (stream_bill_lines(bills, params).writeStream.format("parquet").outputMode("append")
             .option("checkpointLocation", f"{base}/lines").option("path", sink))
    held = (revenue.bills_quarantine(bills, params).writeStream.format("parquet")
            .outputMode("append").option("checkpointLocation", f"{base}/quarantine")
            .option("path", quarantine))
    return [_trigger(lines, available_now, interval).start(),
            _trigger(held, available_now, interval).start()]


# ---- the dashboard, kept current -------------------------------------------------------------
def start_tier_dashboard(spark: SparkSession, txns: DataFrame, inputs: str, history: str,
                         dashboard: str, checkpoint: str, params: ReportParams = DEFAULT,
                         available_now: bool = False, interval: str | None = None
                         ) -> StreamingQuery:
    """Keep the published dashboard current as transactions arrive; other tables come from
    ``inputs`` and stay fixed.

    Each micro-batch moves the stored tier summary at ``history`` (see ``refresh_tier_summary``, which
    skips a batch it has taken before), and the dashboard is published whole, so readers never see a
    partial table.
    """
    def refresh(batch: DataFrame, batch_id: int) -> None:
        summary = refresh_tier_summary(spark, batch, batch_id, inputs, history, params)
        store.publish(retention.current_dashboard(summary), dashboard)

    writer = (txns.writeStream.foreachBatch(refresh).option("checkpointLocation", checkpoint))
    return _trigger(writer, available_now, interval).start()


# ---- tiers held in the past ------------------------------------------------------------------
def update_tier_history(batch: DataFrame, batch_id: int, path: str, params: ReportParams = DEFAULT,
                        buckets: int = 64) -> None:
    """Add contribution ledger rows to the tier history at ``path``.

    The state is one row per customer and month.  A batch is summed up to such rows before anything else,
    so a customer with a tenth of all rows is no burden, and appended to the state.  The periods of its
    customers are then computed from all their months, whichever months the batch brought, and appended as
    their latest version.  Both tables change together, and a batch given again is skipped.
    """
    spark = batch.sparkSession
    tables = store.StoredTables(spark, path)
    if batch_id in tables.batches:
        return
    bucket = store.key_bucket(["customer_id"], buckets)
    arrived = tables.append("months", tiers.customer_monthly_metrics(batch).drop("last_txn").withColumn(CUSTOMER_BUCKET, bucket),
                            CUSTOMER_BUCKET, compact=_month_sums)
    touched = [r[0] for r in arrived.select(CUSTOMER_BUCKET).distinct().collect()]  # one number a bucket
    months = _month_sums(tables.read("months", parts=touched).join(arrived.select("customer_id").distinct(), "customer_id", "left_semi"))
    held = tiers.tier_periods(tiers.customer_monthly_tiers(tiers.customer_rolling_metrics(months, params), params))
    periods = (held.groupBy("customer_id").agg(F.collect_list(F.struct("tier", "valid_from", "valid_to")).alias("periods"))
               .withColumns({"version": F.lit(len(tables.batches)), CUSTOMER_BUCKET: bucket}))
    tables.append("periods", periods, CUSTOMER_BUCKET, compact=_latest_periods)
    tables.commit(batch_id)


CUSTOMER_BUCKET = "customer_bucket"


def _month_sums(months: DataFrame) -> DataFrame:
    values = ("contribution", "txns", "monetised_txns")
    return (months.groupBy("customer_id", "month", CUSTOMER_BUCKET)
            .agg(*[F.sum(c).cast(months.schema[c].dataType).alias(c) for c in values]).select(months.columns))


def _latest_periods(periods: DataFrame) -> DataFrame:
    return (periods.groupBy("customer_id", CUSTOMER_BUCKET)
            .agg(F.max_by("periods", "version").alias("periods"), F.max("version").alias("version")).select(periods.columns))


def read_tier_history(spark: SparkSession, path: str) -> DataFrame:
    """Each customer's tier periods: customer_id, tier, valid_from, valid_to (null for the latest)."""
    return _latest_periods(store.StoredTables(spark, path).read("periods")).select("customer_id", F.inline("periods"))


def start_tier_history(ledger: DataFrame, path: str, checkpoint: str, params: ReportParams = DEFAULT,
                       available_now: bool = False, interval: str | None = None) -> StreamingQuery:
    """Keep the tier history at ``path`` current as rows of the contribution ledger arrive."""
    writer = (ledger.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(lambda batch, batch_id: update_tier_history(batch, batch_id, path, params)))
    return _trigger(writer, available_now, interval).start()
