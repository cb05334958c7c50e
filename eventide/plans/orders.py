"""Order jobs: payment reconciliation against provider receipts and order timeouts,
plus the failed-login burst alert (a keyed pattern like the order watch)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.joins import match_once
from eventide.operators.patterns import consecutive_runs
from eventide.operators.ordered import with_next
from eventide.session import run_dir
from eventide.sources.tables import read_table

PAY_TIMEOUT = 900  # seconds a create waits for its pay


def _paid_orders(spark: SparkSession, base: str) -> DataFrame:
    """Order rows carrying a transaction id (creates carry none; empty ids count as none).

    Dropped before any shuffle, so the many id-less rows never meet in one key.
    """
    orders = read_table(spark, base, "order_events")
    return orders.where(F.col("tx_id").isNotNull() & (F.col("tx_id") != ""))


def reconcile(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    """Pairs of (order payment, receipt) by transaction id, and the rows left unpaired."""
    receipts = read_table(spark, base, "receipts")
    return match_once(_paid_orders(spark, base), receipts, ["tx_id"], left_fields=["order_id"],
                      right_fields=["pay_channel"])


PAYMENT_RECONCILIATION_SQL = """
WITH u AS (
  SELECT tx_id, ts, 0 AS side, seq, order_id, CAST(NULL AS VARCHAR) AS pay_channel FROM order_events
  WHERE tx_id IS NOT NULL AND tx_id <> ''
  UNION ALL SELECT tx_id, ts, 1, seq, NULL, pay_channel FROM receipts),
o AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY tx_id ORDER BY ts, side, seq) AS i FROM u),
p AS (SELECT o.*, LAG(side) OVER w AS ps, LAG(seq) OVER w AS pseq, LAG(order_id) OVER w AS poid,
             LAG(pay_channel) OVER w AS pch
      FROM o WINDOW w AS (PARTITION BY tx_id ORDER BY i)),
s AS (SELECT *, CASE WHEN ps IS NULL OR ps = side THEN 1 ELSE 0 END AS st FROM p),
g AS (SELECT *, SUM(st) OVER (PARTITION BY tx_id ORDER BY i ROWS UNBOUNDED PRECEDING) AS grp FROM s),
h AS (SELECT *, FIRST_VALUE(side) OVER (PARTITION BY tx_id, grp ORDER BY i) AS first_side FROM g)
SELECT CASE WHEN side = 0 THEN order_id ELSE poid END AS order_id, tx_id,
       CASE WHEN side = 0 THEN seq ELSE pseq END AS order_seq,
       CASE WHEN side = 1 THEN seq ELSE pseq END AS receipt_seq,
       CASE WHEN side = 1 THEN pay_channel ELSE pch END AS pay_channel
FROM h WHERE st = 0 AND side <> first_side
"""


def payment_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    """Each order payment matched with its receipt by transaction id, each row used at most once."""
    pairs, _ = reconcile(spark, base)
    return pairs.select("order_id", "tx_id", F.col("left_seq").alias("order_seq"),
                        F.col("right_seq").alias("receipt_seq"), "pay_channel")


UNRECONCILED_PAYMENTS_SQL = """
WITH pairs AS (""" + PAYMENT_RECONCILIATION_SQL + """),
u AS (
  SELECT 'order' AS side, seq, tx_id, ts FROM order_events WHERE tx_id IS NOT NULL AND tx_id <> ''
  UNION ALL SELECT 'receipt', seq, tx_id, ts FROM receipts)
SELECT side, seq, tx_id, ts FROM u
WHERE NOT (side = 'order' AND seq IN (SELECT order_seq FROM pairs))
  AND NOT (side = 'receipt' AND seq IN (SELECT receipt_seq FROM pairs))
"""


def unreconciled_payments(spark: SparkSession, base: str) -> DataFrame:
    """Order payments and receipts that reconciliation leaves unmatched."""
    _, unpaired = reconcile(spark, base)
    side = F.when(F.col("side") == "left", "order").otherwise("receipt")
    return unpaired.select(side.alias("side"), "seq", "tx_id", "ts")


ORDER_TIMEOUTS_SQL = """
WITH e AS (SELECT *, LEAD(event_type) OVER w AS nt, LEAD(seq) OVER w AS ns, LEAD(ts) OVER w AS nts
           FROM order_events WINDOW w AS (PARTITION BY order_id ORDER BY ts, seq))
SELECT order_id, seq AS create_seq, ts AS create_ts,
       CASE WHEN ns IS NOT NULL AND nts < ts + 900 THEN 'matched' ELSE 'timeout' END AS status,
       CASE WHEN ns IS NOT NULL AND nts < ts + 900 THEN ns END AS pay_seq,
       CASE WHEN ns IS NOT NULL AND nts < ts + 900 THEN nts END AS pay_ts,
       CASE WHEN ns IS NULL OR nts >= ts + 900 THEN ts + 900 END AS timeout_at
FROM e WHERE event_type = 'create' AND (ns IS NULL OR nts >= ts + 900 OR nt = 'pay')
"""


def order_watch(orders: DataFrame, timeout: int = PAY_TIMEOUT) -> DataFrame:
    """Each create whose very next event of the order is a pay within ``timeout`` (matched),
    or with no event before the timeout (timeout). Another event in time gives no row.

    Output has a ``status`` column; ``split_outputs`` gives the two streams.
    """
    n = with_next(orders.select("order_id", "seq", "ts", "event_type"), ["order_id"], ["event_type"], k=1,
                  prefix="_n")
    nxt = F.col("_n1")
    in_time = nxt.isNotNull() & (nxt["ts"] < F.col("ts") + F.lit(timeout))
    matched = in_time & (nxt["event_type"] == F.lit("pay"))
    timed_out = ~in_time
    out = n.where((F.col("event_type") == "create") & (matched | timed_out))
    return out.select(
        "order_id", F.col("seq").alias("create_seq"), F.col("ts").alias("create_ts"),
        F.when(matched, "matched").otherwise("timeout").alias("status"),
        F.when(matched, nxt["seq"]).alias("pay_seq"), F.when(matched, nxt["ts"]).alias("pay_ts"),
        F.when(timed_out, F.col("ts") + F.lit(timeout)).alias("timeout_at"))


def split_outputs(watch: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(matched, timed out): the main and the timeout output of the order watch."""
    return watch.where(F.col("status") == "matched"), watch.where(F.col("status") == "timeout")


def deliver_outputs(watch: DataFrame, out_dir: str) -> None:
    """Write matches and timeouts as two outputs (``status=matched``, ``status=timeout``) in one pass."""
    watch.write.mode("overwrite").partitionBy("status").parquet(out_dir)


WATCH_COLUMNS = ["order_id", "create_seq", "create_ts", "status", "pay_seq", "pay_ts", "timeout_at"]


def order_timeouts(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """For each create: matched by a directly following pay within 15 minutes, or timed out.

    Matches and timeouts are delivered as two separate outputs under
    ``out_dir`` (a new folder in the shared folder when not given); the result
    reads both back.
    """
    target = out_dir or run_dir(spark, "order-watch")
    deliver_outputs(order_watch(read_table(spark, base, "order_events")), target)
    return spark.read.parquet(target).select(*WATCH_COLUMNS)


LOGIN_FAILURE_BURSTS_SQL = """
WITH e AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY ts, seq) AS i FROM login_events),
s AS (SELECT a.user_id, a.seq AS first_seq, a.ts AS first_ts, b.seq AS last_seq, b.ts AS last_ts, b.i - a.i + 1 AS n
      FROM e a JOIN e b ON b.user_id = a.user_id AND b.i > a.i AND b.ts - a.ts < 2
      WHERE a.event_type = 'fail')
SELECT user_id, first_seq, last_seq, first_ts, last_ts, CAST(n AS INTEGER) AS fails FROM s
WHERE NOT EXISTS (SELECT 1 FROM e m WHERE m.user_id = s.user_id AND m.ts BETWEEN s.first_ts AND s.last_ts
                  AND m.event_type <> 'fail'
                  AND m.i > (SELECT i FROM e x WHERE x.seq = s.first_seq)
                  AND m.i < (SELECT i FROM e y WHERE y.seq = s.last_seq))
  AND (SELECT event_type FROM e z WHERE z.seq = s.last_seq) = 'fail'
"""


def login_bursts(logins: DataFrame, min_fails: int = 2, within: int = 2) -> DataFrame:
    """Runs of ``min_fails`` or more adjacent failed logins of a user spanning less than ``within`` s."""
    runs = consecutive_runs(logins, ["user_id"], F.col("event_type") == "fail", min_fails, within)
    return runs.select("user_id", "first_seq", "last_seq", "first_ts", "last_ts", F.col("n").alias("fails"))


def login_failure_bursts(spark: SparkSession, base: str) -> DataFrame:
    """Two or more adjacent failed logins by one user within 2 seconds; every such run."""
    return login_bursts(read_table(spark, base, "login_events"))


JOBS = {
    "payment_reconciliation": payment_reconciliation,
    "unreconciled_payments": unreconciled_payments,
    "order_timeouts": order_timeouts,
    "login_failure_bursts": login_failure_bursts,
}
