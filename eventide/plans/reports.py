"""Reports over whole logs: reach of ads, installed base, login attacks, odd sensor readings, and daily figures of the shop."""

from __future__ import annotations

import zlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.components import connected_components
from eventide.operators.ordered import prefix_aggregate, with_prev
from eventide.plans.io import PARSE_EVENT_LOGS_SQL
from eventide.session import run_dir
from eventide.sources.logs import LAYOUTS, typed_records, validate_lines
from eventide.sources.tables import read_table


def utc_day(seconds: Column) -> Column:
    """UTC date of an epoch second, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(seconds / 86_400).cast("int"))


AD_REACH_REPORT_SQL = """
WITH c AS (SELECT DISTINCT user_id, ad_id, trim(lower(province), ' ') AS province, city, ts FROM ad_clicks),
d AS (SELECT *, CAST(to_timestamp(ts) AT TIME ZONE 'UTC' AS DATE) AS day FROM c)
SELECT ad_id, 'ad' AS level, NULL::VARCHAR AS province, NULL::DATE AS day, COUNT(*) AS clicks, COUNT(DISTINCT user_id) AS users
FROM d GROUP BY ad_id
UNION ALL SELECT ad_id, 'province', province, NULL, COUNT(*), COUNT(DISTINCT user_id) FROM d GROUP BY ad_id, province
UNION ALL SELECT ad_id, 'day', NULL, day, COUNT(*), COUNT(DISTINCT user_id) FROM d GROUP BY ad_id, day
UNION ALL SELECT ad_id, 'province_day', province, day, COUNT(*), COUNT(DISTINCT user_id) FROM d GROUP BY ad_id, province, day
"""


def ad_reach_report(spark: SparkSession, base: str) -> DataFrame:
    """Clicks and different users of each ad: in all, by province, by day and by both.

    Re-delivered clicks count once; provinces that differ in case or outer spaces are one. Clicks are
    summed up per user first, and each user's sums are then added to the four
    levels, so that a busy ad or user is small before its rows meet.
    """
    clicks = read_table(spark, base, "ad_clicks").withColumn("province", F.trim(F.lower("province")))
    clicks = clicks.select("user_id", "ad_id", "province", "city", "ts").distinct()
    group = ["ad_id", "province", "day"]
    per_user = clicks.groupBy(*group[:2], utc_day(F.col("ts")).alias("day"), "user_id").agg(F.count("*").alias("clicks"))
    province, day = F.col("province"), F.col("day")
    none = F.lit(None)
    place = lambda level, p, d: F.struct(F.lit(level).alias("level"), p.cast("string").alias("province"), d.cast("date").alias("day"))
    levels = F.inline(F.array(place("ad", none, none), place("province", province, none), place("day", none, day),
                              place("province_day", province, day)))
    by_level = per_user.select("ad_id", "user_id", "clicks", levels)
    group = ["ad_id", "level", "province", "day"]
    return (by_level.groupBy(*group, "user_id").agg(F.sum("clicks").alias("clicks"))
            .groupBy(*group).agg(F.sum("clicks").alias("clicks"), F.count("*").alias("users")))


INSTALLED_BASE_DAILY_SQL = """
WITH e AS (SELECT *, ts // 86400000 AS d FROM marketing_events WHERE behavior IN ('install', 'uninstall')),
days AS (SELECT UNNEST(range(MIN(d), MAX(d) + 1)) AS d FROM e),
s AS (SELECT days.d, user_id, arg_max({'b': behavior, 'c': channel}, ts::HUGEINT * 1000000000000 + seq) AS s
      FROM days JOIN e ON e.d <= days.d GROUP BY ALL),
i AS (SELECT d, user_id, COALESCE('=' || s.c, '') AS k FROM s WHERE s.b = 'install'),
ch AS (SELECT DISTINCT channel, COALESCE('=' || channel, '') AS k FROM e WHERE behavior = 'install')
SELECT channel, DATE '1970-01-01' + CAST(days.d AS INTEGER) AS day,
       (SELECT COUNT(*) FROM i WHERE i.k = ch.k AND i.d = days.d) AS installed,
       (SELECT COUNT(*) FROM i WHERE i.k = ch.k AND i.d = days.d
        AND (user_id, d - 1, i.k) NOT IN (SELECT (user_id, d, k) FROM i)) AS gained,
       (SELECT COUNT(*) FROM i WHERE i.k = ch.k AND i.d = days.d - 1
        AND (user_id, d + 1, i.k) NOT IN (SELECT (user_id, d, k) FROM i)) AS lost
FROM ch, days
"""


def installed_base(events: DataFrame) -> DataFrame:
    """Users per channel who have the app at the end of each day, and how many came and went.

    A user's last event of a day says whether they have the app and which
    channel they count for. Only changes from their day before are kept; their
    running sum per channel, over days without events too, is the installed base.
    """
    events = events.where(F.col("behavior").isin("install", "uninstall")).withColumn("day", F.floor(F.col("ts") / 86_400_000))
    last = events.groupBy("user_id", "day").agg(F.max_by(F.struct("behavior", "channel"), F.struct("ts", "seq")).alias("now"))
    steps = with_prev(last, ["user_id"], ["now"], ts="day", seq="day")
    has = lambda state: F.coalesce(state["behavior"] == "install", F.lit(False))
    now, before = F.col("now"), F.col("prev1.now")
    same = has(now) & has(before) & now["channel"].eqNullSafe(before["channel"])
    none, one = F.lit(0).cast("long"), F.lit(1).cast("long")
    first, end = events.agg(F.min("day"), F.max("day")).first()
    grid = events.where("behavior = 'install'").select("channel").distinct()
    grid = grid.withColumn("day", F.explode(F.sequence(F.lit(first or 0), F.lit(end or 0))))
    changes = (grid.select("channel", "day", none.alias("gained"), none.alias("lost"))
               .union(steps.where(has(now) & ~same).select(now["channel"], "day", one, none))
               .union(steps.where(has(before) & ~same).select(before["channel"], "day", none, one))
               .groupBy("channel", "day").agg(F.sum("gained").alias("gained"), F.sum("lost").alias("lost")))
    total = prefix_aggregate(changes, ["channel"], [("installed", "sum", F.col("gained") - F.col("lost"))], order="day")
    return total.select("channel", F.date_from_unix_date(F.col("day").cast("int")).alias("day"), "installed", "gained", "lost")


def installed_base_daily(spark: SparkSession, base: str) -> DataFrame:
    """Per marketing channel and day: users with the app installed at its end, gained and lost."""
    return installed_base(read_table(spark, base, "marketing_events"))


SENSOR_ANOMALIES_SQL = """
WITH r AS (SELECT MIN(seq) AS seq, id, ts, vc FROM sensor_readings WHERE vc IS NOT NULL GROUP BY id, ts, vc),
w AS (SELECT *, list(vc) OVER (PARTITION BY id ORDER BY ts, seq ROWS BETWEEN 25 PRECEDING AND 1 PRECEDING) AS l FROM r),
m AS (SELECT *, list_sort(l)[13] AS normal_vc FROM w WHERE len(l) = 25),
s AS (SELECT *, list_sort(list_transform(l, lambda x: abs(x::BIGINT - normal_vc)))[13] AS spread FROM m)
SELECT seq, id, ts, vc, normal_vc, spread FROM s
WHERE abs(vc::BIGINT - normal_vc) > 10 AND abs(vc::BIGINT - normal_vc) > 10 * spread
"""


def unusual_levels(readings: DataFrame, before: int = 25, least: int = 10, times: int = 10) -> DataFrame:
    """Readings far from the median of the ``before`` readings (an odd number) of the same sensor just before them.

    Far is more than ``least``, and more than ``times`` the median distance
    of those readings from their median, so drift and noise pass. Copies of a reading count once.
    """
    valued = readings.where("vc is not null")
    known = valued.groupBy("id", "ts", "vc").agg(F.min("seq").alias("seq"))
    seen = with_prev(known, ["id"], ["vc"], k=before, source=valued).where(F.col(f"prev{before}").isNotNull())
    earlier = F.array(*[F.col(f"prev{i}.vc") for i in range(1, before + 1)])
    middle = lambda values: F.sort_array(values)[before // 2]
    judged = seen.select("seq", "id", "ts", "vc", earlier.alias("earlier")).withColumn("normal_vc", middle(F.col("earlier")))
    off = lambda v: F.abs(v.cast("long") - F.col("normal_vc"))
    judged = judged.withColumn("spread", middle(F.transform("earlier", off)))
    return judged.where((off(F.col("vc")) > least) & (off(F.col("vc")) > times * F.col("spread"))).drop("earlier")


def sensor_anomalies(spark: SparkSession, base: str) -> DataFrame:
    """Water levels far from what their sensor showed just before, so that faults and floods stand out."""
    return unusual_levels(read_table(spark, base, "sensor_readings"))


def _runs(rows: DataFrame, key: str, gap: int, name: str) -> DataFrame:
    """Add ``name``: the ``seq`` that began the row's run, where a run of a key has no silence longer than ``gap``."""
    times = rows.groupBy(key, "ts").agg(F.min("seq").alias("first"))
    seen = prefix_aggregate(times, [key], [("last", "max", F.col("ts"))], order="ts", inclusive=False)
    begins = F.col("last").isNull() | (F.col("ts") - F.col("last") > gap)
    runs = prefix_aggregate(seen, [key], [("run", "max", F.when(begins, F.struct("ts", "first")))], order="ts")
    return rows.join(runs.select(key, "ts", F.col("run.first").alias(name)), [key, "ts"], "left")


def attack_campaigns(logins: DataFrame, within: int = 600) -> DataFrame:
    """Groups of two or more failed logins linked by a shared user or address within ``within`` seconds.

    Failures of one user, or from one address, without a longer silence form a
    run. Runs that share a failure belong together, so only runs, not pairs of
    failures, are linked and merged by union-find.
    """
    fails = logins.where("event_type = 'fail'").select("seq", "user_id", "ip", "ts")
    fails = _runs(_runs(fails, "user_id", within, "by_user"), "ip", within, "by_ip")
    user, address = F.col("by_user") * 2, F.col("by_ip") * 2 + 1  # no run of a user shares its number with one of an address
    roots = connected_components(fails.select(user.alias("a"), address.alias("b")))
    return (fails.withColumn("node", user).join(roots, "node", "left").groupBy(F.coalesce("root", "node").alias("group"))
            .agg(F.min("seq").alias("campaign"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
                 F.count("*").alias("failures"), F.countDistinct("user_id").alias("users"), F.countDistinct("ip").alias("ips"))
            .where("failures > 1").drop("group"))


def login_attack_campaigns(spark: SparkSession, base: str) -> DataFrame:
    """Failed logins grouped into attacks that spread over accounts and addresses."""
    return attack_campaigns(read_table(spark, base, "login_events"))


DAILY_WAREHOUSE_REPORT_SQL = f"""
WITH v AS ({PARSE_EVENT_LOGS_SQL}),
l AS (SELECT DISTINCT ON (file, line_no) file, line_no, string_split(value, ',') AS p FROM log_lines),
d AS (SELECT kind, p, TRY_CAST(p[1] AS BIGINT) AS k,
             CAST(to_timestamp(CASE kind WHEN 'sensor' THEN floor(ts / 1000) ELSE ts END) AT TIME ZONE 'UTC' AS DATE) AS day
      FROM v JOIN l USING (file, line_no) WHERE valid)
SELECT day, COUNT(*) FILTER (kind = 'behavior' AND p[4] = 'pv') AS page_views,
       COUNT(DISTINCT k) FILTER (kind = 'behavior' AND p[4] = 'pv') AS visitors,
       COUNT(*) FILTER (kind = 'behavior' AND p[4] = 'buy') AS buys, COUNT(*) FILTER (kind = 'click') AS ad_clicks,
       COUNT(DISTINCT k) FILTER (kind = 'order' AND p[2] = 'create') AS orders_created,
       COUNT(DISTINCT k) FILTER (kind = 'order' AND p[2] = 'pay') AS orders_paid, COUNT(*) FILTER (kind = 'receipt') AS receipts,
       COUNT(*) FILTER (kind = 'login' AND p[3] = 'fail') AS failed_logins, COUNT(*) FILTER (kind = 'sensor') AS readings
FROM d GROUP BY day
"""


def load_warehouse(lines: DataFrame, database: str, store: str) -> None:
    """Add the valid lines of landed logs to one typed table per kind in a database of the catalog.

    The tables lie in the folder ``store``. Lines that they hold already,
    known by file and line number, are left out, so a load can be repeated or
    taken up again. With a lasting metastore (``build_session(warehouse=...)``) every later session finds them by name.
    """
    spark = lines.sparkSession
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    checked = run_dir(spark, "checked-lines")
    validate_lines(lines).where("valid").write.mode("overwrite").partitionBy("kind").parquet(checked)
    valid = spark.read.schema("file string, line_no long, value string, valid boolean, kind string").parquet(checked)
    for kind in LAYOUTS:
        records, table = typed_records(valid, kind), f"{database}.{kind}_log"
        if not spark.catalog.tableExists(table):
            spark.catalog.createTable(table, path=f"{store}/{kind}", source="parquet", schema=records.schema)
        known = spark.table(table).select("file", "line_no")
        records.join(known, ["file", "line_no"], "left_anti").select(*spark.table(table).columns).write.insertInto(table)


def daily_warehouse_report(spark: SparkSession, base: str, database: str | None = None, store: str | None = None) -> DataFrame:
    """Load the landed logs into warehouse tables and report the shop's figures for each day from them.

    Give ``store``, a folder, and ``database`` to add to the tables of earlier loads; by default both are new.
    """
    store = store or run_dir(spark, "warehouse")
    database = database or f"shop_{zlib.crc32(store.encode()):08x}"
    load_warehouse(read_table(spark, base, "log_lines"), database, store)

    def daily(kind: str, **figures: Column) -> DataFrame:
        seconds = F.col("ts") / 1000 if kind == "sensor" else F.col("ts")
        return spark.table(f"{database}.{kind}_log").groupBy(utc_day(seconds).alias("day")).agg(*[f.alias(n) for n, f in figures.items()])

    number = lambda column, value: F.count(F.when(F.col(column) == value, 1))
    different = lambda key, column, value: F.countDistinct(F.when(F.col(column) == value, F.col(key)))
    parts = [daily("behavior", page_views=number("behavior", "pv"), visitors=different("user_id", "behavior", "pv"),
                   buys=number("behavior", "buy")),
             daily("click", ad_clicks=F.count("*")),
             daily("order", orders_created=different("order_id", "event_type", "create"),
                   orders_paid=different("order_id", "event_type", "pay")),
             daily("receipt", receipts=F.count("*")), daily("login", failed_logins=number("event_type", "fail")),
             daily("sensor", readings=F.count("*"))]
    days = parts[0]
    for part in parts[1:]:
        days = days.unionByName(part, allowMissingColumns=True)
    return days.groupBy("day").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in days.columns[1:]])


JOBS = {
    "ad_reach_report": ad_reach_report,
    "installed_base_daily": installed_base_daily,
    "sensor_anomalies": sensor_anomalies,
    "login_attack_campaigns": login_attack_campaigns,
    "daily_warehouse_report": daily_warehouse_report,
}
