"""Jobs that follow users, orders and sensors over time: credits, funnels, life cycles and unbroken histories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.joins import asof_join, side_then_seq
from eventide.operators.ordered import prefix_aggregate, with_next, with_next_where, with_prev_where
from eventide.sources.tables import read_table

DAY_S, DAY_MS, HOUR_MS = 86_400, 86_400_000, 3_600_000

AD_CONVERSIONS_SQL = """
WITH c AS (SELECT DISTINCT user_id, ad_id, ts FROM ad_clicks),
b AS (SELECT DISTINCT user_id, item_id, ts FROM user_behavior WHERE behavior = 'buy'),
p AS (SELECT b.user_id, b.item_id, b.ts, arg_max(c.ad_id, c.ts::HUGEINT * 1000000000000 - c.ad_id) AS ad_id
      FROM b JOIN c ON c.user_id = b.user_id AND c.ts <= b.ts AND c.ts > b.ts - 86400 GROUP BY ALL)
SELECT n.ad_id, n.clicks, COALESCE(k.purchases, 0) AS purchases, COALESCE(k.buyers, 0) AS buyers
FROM (SELECT ad_id, COUNT(*) AS clicks FROM c GROUP BY ad_id) n
LEFT JOIN (SELECT ad_id, COUNT(*) AS purchases, COUNT(DISTINCT user_id) AS buyers FROM p GROUP BY ad_id) k ON k.ad_id = n.ad_id
"""


def ad_conversions(spark: SparkSession, base: str) -> DataFrame:
    """Clicks of each ad, and the purchases whose buyer clicked it last within the day before.

    Re-delivered clicks and purchases count once; of clicks at the same time the smaller ad id gets the credit.
    """
    clicks = read_table(spark, base, "ad_clicks").select("user_id", "ad_id", "ts").distinct()
    buys = read_table(spark, base, "user_behavior").where("behavior = 'buy'").select("user_id", "item_id", "ts").distinct()
    credited = asof_join(buys, clicks, ["user_id"], ["ad_id"], within=DAY_S, seq="item_id", right_seq=-F.col("ad_id"))
    per_buyer = credited.groupBy(F.col("last.ad_id").alias("ad_id"), "user_id").agg(F.count("*").alias("n")).where("ad_id is not null")
    sales = per_buyer.groupBy("ad_id").agg(F.sum("n").alias("purchases"), F.count("*").alias("buyers"))
    return (clicks.groupBy("ad_id").agg(F.count("*").alias("clicks")).join(sales, "ad_id", "left")
            .select("ad_id", "clicks", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("purchases", "buyers")]))


FUNNEL_CONVERSION_SQL = """
WITH e AS (SELECT user_id, COALESCE('=' || channel, '') AS k, channel, behavior, ts FROM marketing_events),
i AS (SELECT DISTINCT i.user_id, i.k, i.ts FROM e i JOIN e d ON d.user_id = i.user_id AND d.k = i.k
      WHERE i.behavior = 'install' AND d.behavior = 'download' AND i.ts > d.ts AND i.ts < d.ts + 86400000),
kept AS (SELECT * FROM i WHERE NOT EXISTS (SELECT 1 FROM e u WHERE u.user_id = i.user_id AND u.k = i.k
         AND u.behavior = 'uninstall' AND u.ts > i.ts AND u.ts < i.ts + 604800000)),
n AS (SELECT k, ANY_VALUE(channel) AS channel, COUNT(DISTINCT user_id) AS downloaded FROM e WHERE behavior = 'download' GROUP BY k)
SELECT channel, downloaded, (SELECT COUNT(DISTINCT user_id) FROM i WHERE i.k = n.k) AS installed,
       (SELECT COUNT(DISTINCT user_id) FROM kept WHERE kept.k = n.k) AS kept,
       (SELECT COUNT(DISTINCT user_id) FROM kept WHERE kept.k = n.k) / downloaded AS conversion
FROM n
"""


def app_funnel(events: DataFrame, install_within: int = DAY_MS, keep_for: int = 7 * DAY_MS) -> DataFrame:
    """Users per channel who download, then install in time, then do not uninstall for ``keep_for``.

    One ordered pass looks back from each install to the last download and
    ahead to the first uninstall. Events at the same time are no steps of each
    other, so uninstalls stand before installs there, and downloads after them.
    """
    keys = ["user_id", "channel"]
    place = F.when(F.col("behavior") == "uninstall", -1).when(F.col("behavior") == "download", 1).otherwise(0)
    steps = (events.where(F.col("behavior").isin("download", "install", "uninstall"))
             .select(*keys, "behavior", "ts", side_then_seq(place, F.col("seq")).alias("_ord")))
    seen = with_prev_where(steps, keys, F.col("behavior") == "download", [], seq="_ord", name="_download")
    seen = with_next_where(seen, keys, F.col("behavior") == "uninstall", [], seq="_ord", name="_gone")
    installed = F.coalesce((F.col("behavior") == "install") & (F.col("ts") - F.col("_download.ts") < install_within), F.lit(False))
    kept = installed & F.coalesce(F.col("_gone.ts") - F.col("ts") >= keep_for, F.lit(True))
    users = seen.groupBy(*keys).agg(F.max(F.col("behavior") == "download").alias("downloaded"), F.max(installed).alias("installed"),
                                    F.max(kept).alias("kept"))
    counts = users.groupBy("channel").agg(*[F.sum(F.col(c).cast("long")).alias(c) for c in ("downloaded", "installed", "kept")])
    return counts.where("downloaded > 0").withColumn("conversion", F.col("kept") / F.col("downloaded"))


def funnel_conversion(spark: SparkSession, base: str) -> DataFrame:
    """Per marketing channel: users who download, install within a day and then keep the app for a week."""
    return app_funnel(read_table(spark, base, "marketing_events"))


ORDER_LIFECYCLE_SQL = """
WITH o AS (SELECT order_id, MIN(ts) FILTER (event_type = 'create') AS created_at, MIN(ts) FILTER (event_type = 'pay') AS paid_at
           FROM order_events GROUP BY order_id),
r AS (SELECT p.order_id, MIN(r.ts) AS receipt_at FROM order_events p JOIN receipts r ON r.tx_id = p.tx_id
      WHERE p.event_type = 'pay' AND p.tx_id <> '' GROUP BY p.order_id)
SELECT o.order_id, created_at, paid_at, receipt_at,
       CASE WHEN paid_at IS NULL THEN 'unpaid' WHEN created_at IS NULL THEN 'no_create' WHEN receipt_at IS NULL THEN 'no_receipt'
            WHEN paid_at >= created_at + 900 THEN 'late' ELSE 'settled' END AS status
FROM o LEFT JOIN r ON r.order_id = o.order_id
"""


def order_lifecycle(spark: SparkSession, base: str) -> DataFrame:
    """When each order was created, paid and confirmed by a receipt, and where it stands.

    Receipts are reduced to one row per transaction before they meet the orders.
    """
    events = read_table(spark, base, "order_events")
    first = read_table(spark, base, "receipts").where("tx_id != ''").groupBy("tx_id").agg(F.min("ts").alias("receipt_at"))
    paid = events.where("event_type = 'pay' and tx_id != ''").select("order_id", "tx_id").distinct()
    confirmed = paid.join(first, "tx_id").groupBy("order_id").agg(F.min("receipt_at").alias("receipt_at"))
    at = lambda kind: F.min(F.when(F.col("event_type") == kind, F.col("ts")))
    status = (F.when(F.col("paid_at").isNull(), "unpaid").when(F.col("created_at").isNull(), "no_create")
              .when(F.col("receipt_at").isNull(), "no_receipt").when(F.col("paid_at") >= F.col("created_at") + 900, "late").otherwise("settled"))
    return (events.groupBy("order_id").agg(at("create").alias("created_at"), at("pay").alias("paid_at"))
            .join(confirmed, "order_id", "left").select("order_id", "created_at", "paid_at", "receipt_at", status.alias("status")))


SENSOR_HOURLY_HISTORY_SQL = """
WITH r AS (SELECT *, ts - ((ts % 3600000) + 3600000) % 3600000 AS h FROM sensor_readings WHERE vc IS NOT NULL),
g AS (SELECT id, UNNEST(range(MIN(h), MAX(h) + 1, 3600000)) AS hour_start FROM r GROUP BY id),
a AS (SELECT id, h, COUNT(*) AS readings, MIN(vc) AS min_vc, MAX(vc) AS max_vc, AVG(vc) AS mean_vc,
             arg_max(vc, ts::HUGEINT * 1000000000000 + seq) AS last_vc FROM r GROUP BY id, h)
SELECT g.id, g.hour_start, COALESCE(a.readings, 0) AS readings, min_vc, max_vc, mean_vc,
       LAST_VALUE(last_vc IGNORE NULLS) OVER (PARTITION BY g.id ORDER BY g.hour_start) AS last_vc
FROM g LEFT JOIN a ON a.id = g.id AND a.h = g.hour_start
"""


def unbroken_history(readings: DataFrame, step: int = HOUR_MS) -> DataFrame:
    """One row per sensor and ``step`` of time from its first to its last reading, silent ones included.

    Readings are summed up per step first, which spreads a busy sensor over
    all tasks. Each filled step then writes the silent ones that follow it, with its last level.
    """
    start = F.col("ts") - F.pmod(F.col("ts"), F.lit(step))
    filled = readings.where("vc is not null").groupBy("id", start.alias("hour_start")).agg(
        F.count("*").alias("readings"), F.min("vc").alias("min_vc"), F.max("vc").alias("max_vc"), F.avg("vc").alias("mean_vc"),
        F.max_by("vc", F.struct("ts", "seq")).alias("last_vc"))
    ahead = with_next(filled, ["id"], [], ts="hour_start", seq="readings")
    until = F.coalesce(F.col("next1.hour_start"), F.col("hour_start") + step) - step
    own = F.col("at") == F.col("hour_start")
    return (ahead.withColumn("at", F.explode(F.sequence("hour_start", until, F.lit(step).cast("long"))))
            .select("id", F.col("at").alias("hour_start"), F.when(own, F.col("readings")).otherwise(0).alias("readings"),
                    *[F.when(own, F.col(c)).alias(c) for c in ("min_vc", "max_vc", "mean_vc")], "last_vc"))


def sensor_hourly_history(spark: SparkSession, base: str) -> DataFrame:
    """Hourly levels of each sensor without gaps: silent hours carry the last level on."""
    return unbroken_history(read_table(spark, base, "sensor_readings"))


SESSION_GAP_REPORT_SQL = """
WITH r AS (SELECT 'fixed' AS kind, id, ts, ts + 2000 AS e FROM sensor_readings
           UNION ALL SELECT 'dynamic', id, ts, ts + 100 * vc FROM sensor_readings WHERE vc > 0),
o AS (SELECT *, MAX(e) OVER w AS before, LAG(ts) OVER (PARTITION BY kind, id ORDER BY ts) AS prev
      FROM r WINDOW w AS (PARTITION BY kind, id ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
n AS (SELECT *, before IS NULL OR ts > before AS fresh FROM o),
s AS (SELECT *, SUM(fresh::INT) OVER (PARTITION BY kind, id ORDER BY ts ROWS UNBOUNDED PRECEDING) AS no FROM n)
SELECT kind, id, MIN(ts) AS window_start, MAX(e) AS window_end, COUNT(*) AS readings, MAX(ts - prev) FILTER (NOT fresh) AS longest_gap
FROM s GROUP BY kind, id, no
"""


def session_gap_report(spark: SparkSession, base: str) -> DataFrame:
    """Sessions of each sensor by a fixed gap of 2 s and by a gap read from each level, with their longest silence."""
    readings = read_table(spark, base, "sensor_readings")
    fixed = readings.select(F.lit("fixed").alias("kind"), "id", "ts", (F.col("ts") + 2000).alias("end"))
    dynamic = readings.where("vc > 0").select(F.lit("dynamic"), "id", "ts", F.col("ts") + F.col("vc").cast("long") * 100)
    keys = ["kind", "id"]
    times = fixed.union(dynamic).groupBy(*keys, "ts").agg(F.max("end").alias("end"), F.count("*").alias("n"))
    seen = prefix_aggregate(times, keys, [("reach", "max", F.col("end")), ("last", "max", F.col("ts"))], order="ts", inclusive=False)
    fresh = F.col("reach").isNull() | (F.col("ts") > F.col("reach"))
    numbered = prefix_aggregate(seen.withColumn("fresh", F.when(fresh, 1)), keys, [("session", "count", F.col("fresh"))], order="ts")
    # Readings at the same time have no silence between them.
    gap = F.greatest(F.when(F.col("fresh").isNull(), F.col("ts") - F.col("last")), F.when(F.col("n") > 1, 0))
    return (numbered.groupBy(*keys, "session").agg(
        F.min("ts").alias("window_start"), F.max("end").alias("window_end"), F.sum("n").alias("readings"), F.max(gap).alias("longest_gap"))
        .drop("session"))


JOBS = {
    "ad_conversions": ad_conversions,
    "funnel_conversion": funnel_conversion,
    "order_lifecycle": order_lifecycle,
    "sensor_hourly_history": sensor_hourly_history,
    "session_gap_report": session_gap_report,
}
