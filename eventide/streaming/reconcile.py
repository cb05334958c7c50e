"""Payment reconciliation over two streams."""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.session import run_dir
from eventide.sources.tables import stream_table
from eventide.streaming.runner import run_until_done


# ---------------------------------------------------------------- match-once join over two streams

def reconcile_streams(spark: SparkSession, orders: DataFrame, receipts: DataFrame, work: str) -> DataFrame:
    """Pair order payments with receipts by transaction id, reading both logs as streams.

    Pairing follows the time order of each transaction id's rows, which a late
    row can change, so each micro-batch stores its rows (rewritten on replay)
    and re-pairs only the ids it
    touched, over all their stored rows. Each id's pairs from the latest
    micro-batch that touched it are the result, so the final rows equal the
    batch reconciliation and restarts neither lose nor repeat pairs.
    """
    from eventide.operators.joins import match_once

    o = orders.where(F.col("tx_id").isNotNull() & (F.col("tx_id") != "")).select(
        F.lit(0).alias("side"), "tx_id", "seq", "ts", "order_id", F.lit(None).cast("string").alias("pay_channel"))
    r = receipts.select(F.lit(1).alias("side"), "tx_id", "seq", "ts", F.lit(None).cast("long").alias("order_id"),
                        "pay_channel")
    both = o.unionByName(r)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{work}/kept/batch={batch_id}")
        touched = batch.select("tx_id").distinct()
        kept = spark.read.parquet(f"{work}/kept").join(touched, on="tx_id", how="left_semi")
        pairs, _ = match_once(kept.where("side = 0"), kept.where("side = 1"), ["tx_id"],
                              left_fields=["order_id"], right_fields=["pay_channel"])
        pairs = pairs.unionByName(touched.select("tx_id").withColumn("left_seq", F.lit(None).cast("long"))
                                  .withColumn("right_seq", F.lit(None).cast("long"))
                                  .withColumn("order_id", F.lit(None).cast("long"))
                                  .withColumn("pay_channel", F.lit(None).cast("string")))
        pairs.withColumn("version", F.lit(batch_id).cast("long")).write.mode("overwrite") \
            .parquet(f"{work}/pairs/batch={batch_id}")

    q = (both.writeStream.foreachBatch(per_batch).option("checkpointLocation", f"{work}/checkpoint")
         .trigger(availableNow=True).start())
    run_until_done(q)
    out = spark.read.parquet(f"{work}/pairs").drop("batch")
    latest = out.groupBy("tx_id").agg(F.max("version").alias("version"))
    final = out.join(latest, on=["tx_id", "version"]).where(F.col("left_seq").isNotNull())
    return final.select("order_id", "tx_id", F.col("left_seq").alias("order_seq"),
                        F.col("right_seq").alias("receipt_seq"), "pay_channel")


def payment_reconciliation_stream(spark: SparkSession, base: str, work_dir: str | None = None,
                                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Order payments matched with provider receipts, the order log and the receipt log read as
    two streams with declared schemas; order rows without a transaction id are dropped first."""
    work = work_dir or run_dir(spark, "reconcile")
    orders = stream_table(spark, base, "order_events", max_files_per_trigger)
    receipts = stream_table(spark, base, "receipts", max_files_per_trigger)
    return reconcile_streams(spark, orders, receipts, work)
