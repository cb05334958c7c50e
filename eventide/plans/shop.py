"""Jobs over the shop logs: browsing behaviour, marketing funnel and ad clicks.

Behaviour values compare exactly (``'PV'`` or ``' pv'`` are not page views),
and every row counts, re-delivered copies and late rows included. The event
patterns work per user in (ts, seq) order; user 77777 holds a large share of
the rows, which the pattern operators spread over time segments.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators import patterns as P
from eventide.operators.ordered import prefix_aggregate
from eventide.operators.running import running_distinct_count
from eventide.operators.windows import tumbling_window
from eventide.operators.relational import rebalance
from eventide.sources.tables import read_table

PV, CART, BUY, FAV = "pv", "cart", "buy", "fav"
WITHIN = 600  # seconds: the 10-minute bound of the bounded patterns


def behavior(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "user_behavior")


def _is(value: str):
    return F.col("behavior") == F.lit(value)


# ---------------------------------------------------------------- traffic

PAGE_VIEWS_SQL = """
SELECT 'pv' AS metric, COUNT(*) AS views FROM user_behavior WHERE behavior = 'pv'
"""


def page_views(spark: SparkSession, base: str) -> DataFrame:
    """Number of page-view rows."""
    return behavior(spark, base).where(_is(PV)).agg(F.count(F.lit(1)).alias("views")) \
        .select(F.lit("pv").alias("metric"), "views")


PAGE_VIEWS_RUNNING_SQL = """
SELECT seq, COUNT(*) OVER (ORDER BY seq ROWS UNBOUNDED PRECEDING) AS views
FROM user_behavior WHERE behavior = 'pv'
"""


def page_views_running(spark: SparkSession, base: str) -> DataFrame:
    """After each page view in arrival order, the page views seen so far (one global counter)."""
    pv = behavior(spark, base).where(_is(PV)).select("seq")
    return prefix_aggregate(pv, [], [("views", "count", F.lit(1))]).select("seq", "views")


UNIQUE_VISITORS_SQL = """
SELECT 'uv' AS metric, COUNT(DISTINCT user_id) AS visitors FROM user_behavior WHERE behavior = 'pv'
"""


def unique_visitors(spark: SparkSession, base: str) -> DataFrame:
    """Exact number of distinct users with a page view."""
    return behavior(spark, base).where(_is(PV)).agg(F.count_distinct("user_id").alias("visitors")) \
        .select(F.lit("uv").alias("metric"), "visitors")


UNIQUE_VISITORS_RUNNING_SQL = """
WITH pv AS (SELECT seq, user_id FROM user_behavior WHERE behavior = 'pv'),
f AS (SELECT seq, CASE WHEN seq = MIN(seq) OVER (PARTITION BY user_id) THEN 1 ELSE 0 END AS first FROM pv)
SELECT pv.seq, pv.user_id, SUM(f.first) OVER (ORDER BY pv.seq ROWS UNBOUNDED PRECEDING) AS visitors
FROM pv JOIN f ON pv.seq = f.seq
"""


def unique_visitors_running(spark: SparkSession, base: str) -> DataFrame:
    """After each page view in arrival order, the exact distinct visitors so far."""
    pv = behavior(spark, base).where(_is(PV)).select("seq", "user_id")
    return running_distinct_count(pv, "user_id", "visitors").select("seq", "user_id", "visitors")


HOURLY_TRAFFIC_SQL = """
SELECT ts - (ts % 3600) AS window_start, COUNT(*) AS views, COUNT(DISTINCT user_id) AS visitors
FROM user_behavior WHERE behavior = 'pv' GROUP BY 1
"""


def hourly_traffic(spark: SparkSession, base: str) -> DataFrame:
    """Page views and distinct visitors per hour of event time."""
    pv = behavior(spark, base).where(_is(PV))
    out = tumbling_window(pv, [], "ts", 3600, [F.count(F.lit(1)).alias("views"),
                                               F.count_distinct("user_id").alias("visitors")], unit="s")
    return out.select("window_start", "views", "visitors")


def approx_hourly_unique_visitors(spark: SparkSession, base: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct visitors per hour (HyperLogLog++, relative standard deviation ``rsd``)."""
    pv = behavior(spark, base).where(_is(PV))
    out = tumbling_window(pv, [], "ts", 3600, [F.approx_count_distinct("user_id", rsd).alias("visitors")], unit="s")
    return out.select("window_start", "visitors")


REBALANCE_ROWS_SQL = """
SELECT seq, user_id, item_id, category_id, behavior, ts FROM user_behavior
"""


def rebalance_rows(spark: SparkSession, base: str, partitions: int | None = None) -> DataFrame:
    """Spread the behaviour rows evenly over ``partitions`` partitions, by default the session's shuffle partitions."""
    return rebalance(behavior(spark, base), partitions or int(spark.conf.get("spark.sql.shuffle.partitions")))


# ---------------------------------------------------------------- marketing funnel

CHANNEL_BEHAVIOR_COUNTS_SQL = """
SELECT channel, behavior, COUNT(*) AS count FROM marketing_events GROUP BY 1, 2
"""


def channel_behavior_counts(spark: SparkSession, base: str) -> DataFrame:
    """Marketing events per (channel, behaviour) as stored; a null channel is its own group."""
    return read_table(spark, base, "marketing_events").groupBy("channel", "behavior").count()


BEHAVIOR_COUNTS_SQL = """
SELECT behavior, COUNT(*) AS count FROM marketing_events GROUP BY 1
"""


def behavior_counts(spark: SparkSession, base: str) -> DataFrame:
    """Marketing events per behaviour over all channels."""
    return read_table(spark, base, "marketing_events").groupBy("behavior").count()


CHANNEL_BEHAVIOR_HOURLY_SQL = """
SELECT channel, behavior, ts - (ts % 3600000) AS window_start, COUNT(*) AS count
FROM marketing_events GROUP BY 1, 2, 3
"""


def channel_behavior_hourly(spark: SparkSession, base: str) -> DataFrame:
    """Marketing events per channel and behaviour in each hour (epoch ms bounds)."""
    df = read_table(spark, base, "marketing_events")
    out = tumbling_window(df, ["channel", "behavior"], "ts", 3600000, [F.count(F.lit(1)).alias("count")], unit="ms")
    return out.select("channel", "behavior", "window_start", "count")


def approx_channel_users(spark: SparkSession, base: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct users per marketing channel (HyperLogLog++)."""
    df = read_table(spark, base, "marketing_events")
    return df.groupBy("channel").agg(F.approx_count_distinct("user_id", rsd).alias("users"))


RETENTION_COHORTS_SQL = """
WITH a AS (SELECT DISTINCT user_id, ts // 86400 AS day FROM user_behavior),
c AS (SELECT day, MIN(day) OVER (PARTITION BY user_id) AS first FROM a)
SELECT DATE '1970-01-01' + CAST(first AS INTEGER) AS cohort_day, CAST(day - first AS INTEGER) AS day_number,
       COUNT(*) AS users
FROM c GROUP BY 1, 2
"""


def retention_cohorts(spark: SparkSession, base: str) -> DataFrame:
    """Users grouped by the day they first appear, and how many are active on each later day.

    The log shrinks to one row per user and day before a user's days meet, so
    a user with very many rows weighs no more than any other.
    """
    day = F.floor(F.col("ts") / 86400).cast("int").alias("day")
    active = behavior(spark, base).select("user_id", day).distinct()
    days = active.groupBy("user_id").agg(F.collect_list("day").alias("days"))
    cohorts = days.select(F.array_min("days").alias("first"), F.explode("days").alias("day"))
    return (cohorts.groupBy("first", (F.col("day") - F.col("first")).alias("day_number")).agg(F.count("*").alias("users"))
            .select(F.date_from_unix_date("first").alias("cohort_day"), "day_number", "users"))


# ---------------------------------------------------------------- ad clicks

AD_CLICKS_BY_PROVINCE_SQL = """
SELECT province, ad_id, COUNT(*) AS clicks FROM ad_clicks GROUP BY 1, 2
"""


def ad_clicks_by_province(spark: SparkSession, base: str) -> DataFrame:
    """Ad clicks per (province, ad) as stored."""
    return read_table(spark, base, "ad_clicks").groupBy("province", "ad_id").agg(F.count(F.lit(1)).alias("clicks"))


TOP_ADS_PER_PROVINCE_HOURLY_SQL = """
WITH c AS (SELECT province, ts - (ts % 3600) AS window_start, ad_id, COUNT(*) AS clicks FROM ad_clicks GROUP BY 1, 2, 3),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY province, window_start ORDER BY clicks DESC, ad_id) AS rank FROM c)
SELECT province, window_start, CAST(rank AS INTEGER) AS rank, ad_id, clicks FROM r WHERE rank <= 3
"""


def top_ads_per_province_hourly(spark: SparkSession, base: str, n: int = 3) -> DataFrame:
    """The ``n`` most-clicked ads per province and hour (ties: smaller ad id first)."""
    from pyspark.sql import Window
    df = read_table(spark, base, "ad_clicks")
    counts = tumbling_window(df, ["province", "ad_id"], "ts", 3600, [F.count(F.lit(1)).alias("clicks")], unit="s")
    w = Window.partitionBy("province", "window_start").orderBy(F.col("clicks").desc(), F.col("ad_id"))
    ranked = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
    return ranked.select("province", "window_start", F.col("rank").cast("int"), "ad_id", "clicks")


DEDUP_REDELIVERED_CLICKS_SQL = """
SELECT MIN(seq) AS seq, user_id, ad_id, province, city, ts FROM ad_clicks GROUP BY user_id, ad_id, province, city, ts
"""


def dedup_redelivered_clicks(spark: SparkSession, base: str) -> DataFrame:
    """Drop re-delivered copies of ad clicks, keeping each set's first arrival.

    Copies share every column but ``seq``; grouping treats nulls as equal and
    aggregates partially before the shuffle, so a large set of copies costs
    one row per task.
    """
    df = read_table(spark, base, "ad_clicks")
    cols = ["user_id", "ad_id", "province", "city", "ts"]
    return df.groupBy(*cols).agg(F.min("seq").alias("seq")).select("seq", *cols)


UNION_STREAMS_SQL = """
SELECT 'behavior' AS source, seq, user_id, ts FROM user_behavior
UNION ALL SELECT 'click', seq, user_id, ts FROM ad_clicks
UNION ALL SELECT 'login', seq, user_id, ts FROM login_events
"""


def union_streams(spark: SparkSession, base: str) -> DataFrame:
    """Bag union of user activity from the behaviour, click and login logs in one shape."""
    parts = [("behavior", "user_behavior"), ("click", "ad_clicks"), ("login", "login_events")]
    out = None
    for tag, name in parts:
        d = read_table(spark, base, name).select(F.lit(tag).alias("source"), "seq", "user_id", "ts")
        out = d if out is None else out.unionByName(d)
    return out


# ---------------------------------------------------------------- event patterns

PATTERN_SELECT_SQL = """
SELECT user_id, seq, ts, item_id FROM user_behavior WHERE behavior = 'cart'
"""


def pattern_select(spark: SparkSession, base: str) -> DataFrame:
    """One-stage pattern: every cart event, projected from the match."""
    return P.select_stage(behavior(spark, base), _is(CART)).select("user_id", "seq", "ts", "item_id")


PATTERN_CONDITIONS_SQL = """
SELECT user_id, seq, behavior, category_id FROM user_behavior
WHERE (behavior = 'cart' AND COALESCE(category_id > 8000, FALSE)) OR behavior = 'fav'
"""


def pattern_conditions(spark: SparkSession, base: str) -> DataFrame:
    """One-stage pattern (cart AND category above 8000) OR fav."""
    cond = (_is(CART) & F.coalesce(F.col("category_id") > 8000, F.lit(False))) | _is(FAV)
    return P.select_stage(behavior(spark, base), cond).select("user_id", "seq", "behavior", "category_id")


_ORDERED = """
WITH e AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY ts, seq) AS pos FROM user_behavior)
"""

PATTERN_NEXT_SQL = """
WITH e AS (SELECT *, LEAD(behavior) OVER w AS nb, LEAD(seq) OVER w AS ns FROM user_behavior
           WINDOW w AS (PARTITION BY user_id ORDER BY ts, seq))
SELECT user_id, seq AS cart_seq, ns AS buy_seq FROM e WHERE behavior = 'cart' AND nb = 'buy'
"""


def pattern_next(spark: SparkSession, base: str) -> DataFrame:
    """A cart immediately followed by a buy of the same user."""
    out = P.next_is(behavior(spark, base), ["user_id"], _is(CART), _is(BUY))
    return out.select("user_id", F.col("seq").alias("cart_seq"), F.col("next_seq").alias("buy_seq"))


PATTERN_NOT_NEXT_SQL = """
WITH e AS (SELECT *, LEAD(behavior) OVER w AS nb, LEAD(seq) OVER w AS ns FROM user_behavior
           WINDOW w AS (PARTITION BY user_id ORDER BY ts, seq))
SELECT user_id, seq AS cart_seq, ns AS next_seq FROM e WHERE behavior = 'cart' AND ns IS NOT NULL AND nb <> 'buy'
"""


def pattern_not_next(spark: SparkSession, base: str) -> DataFrame:
    """Carts whose very next event exists and is not a buy."""
    out = P.next_is(behavior(spark, base), ["user_id"], _is(CART), _is(BUY), negate=True)
    return out.select("user_id", F.col("seq").alias("cart_seq"), "next_seq")


PATTERN_FOLLOWED_BY_SQL = """
WITH e AS (SELECT *, MIN(CASE WHEN behavior = 'buy' THEN {'ts': ts, 'seq': seq} END)
                    OVER (PARTITION BY user_id ORDER BY ts, seq ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS nb
           FROM user_behavior)
SELECT user_id, seq AS cart_seq, nb.seq AS buy_seq FROM e WHERE behavior = 'cart' AND nb IS NOT NULL
"""


def pattern_followed_by(spark: SparkSession, base: str) -> DataFrame:
    """Each cart paired with the first later buy of the same user."""
    out = P.followed_by(behavior(spark, base), ["user_id"], _is(CART), _is(BUY))
    return out.select("user_id", F.col("seq").alias("cart_seq"), F.col("then_seq").alias("buy_seq"))


PATTERN_NOT_FOLLOWED_BY_SQL = """
WITH e AS (SELECT *,
  MIN(CASE WHEN behavior = 'buy' THEN {'ts': ts, 'seq': seq} END)
    OVER (PARTITION BY user_id ORDER BY ts, seq ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS nb,
  MIN(CASE WHEN behavior = 'fav' THEN {'ts': ts, 'seq': seq} END)
    OVER (PARTITION BY user_id ORDER BY ts, seq ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS nf
  FROM user_behavior)
SELECT user_id, seq AS cart_seq, nb.seq AS buy_seq FROM e
WHERE behavior = 'cart' AND nb IS NOT NULL AND (nf IS NULL OR nf > nb)
"""


def pattern_not_followed_by(spark: SparkSession, base: str) -> DataFrame:
    """A cart and the first later buy, with no fav between them."""
    out = P.followed_by(behavior(spark, base), ["user_id"], _is(CART), _is(BUY), forbid=_is(FAV))
    return out.select("user_id", F.col("seq").alias("cart_seq"), F.col("then_seq").alias("buy_seq"))


PATTERN_FOLLOWED_BY_ANY_SQL = """
SELECT c.user_id, c.seq AS cart_seq, b.seq AS buy_seq
FROM user_behavior c JOIN user_behavior b ON b.user_id = c.user_id
WHERE c.behavior = 'cart' AND b.behavior = 'buy' AND (b.ts > c.ts OR (b.ts = c.ts AND b.seq > c.seq))
  AND b.ts - c.ts < 600
"""


def pattern_followed_by_any(spark: SparkSession, base: str) -> DataFrame:
    """Each cart paired with every later buy of the same user within 10 minutes."""
    out = P.followed_by_any(behavior(spark, base), ["user_id"], _is(CART), _is(BUY), WITHIN)
    return out.select("user_id", F.col("first_seq").alias("cart_seq"), F.col("then_seq").alias("buy_seq"))


PATTERN_COMBINATIONS_SQL = """
SELECT a.user_id, a.seq AS first_seq, b.seq AS second_seq
FROM user_behavior a JOIN user_behavior b ON b.user_id = a.user_id
WHERE a.behavior = 'cart' AND b.behavior = 'cart' AND (b.ts > a.ts OR (b.ts = a.ts AND b.seq > a.seq))
  AND b.ts - a.ts < 600
"""


def pattern_combinations(spark: SparkSession, base: str) -> DataFrame:
    """Every ordered pair of carts of one user within 10 minutes, skipping events freely."""
    return P.combinations(behavior(spark, base), ["user_id"], _is(CART), WITHIN) \
        .select("user_id", "first_seq", "second_seq")


_CART_LIST = """
WITH c AS (SELECT user_id, seq, ts, ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY ts, seq) AS i
           FROM user_behavior WHERE behavior = 'cart')
"""

PATTERN_TIMES_SQL = _CART_LIST + """
SELECT a.user_id, a.seq AS first_seq, MAX(b.seq ORDER BY b.i) FILTER (WHERE b.i = a.i + k.n - 1) AS last_seq,
       CAST(k.n AS INTEGER) AS n, LIST(b.seq ORDER BY b.i) AS seqs
FROM c a CROSS JOIN (SELECT UNNEST([2, 3, 4]) AS n) k
JOIN c b ON b.user_id = a.user_id AND b.i BETWEEN a.i AND a.i + k.n - 1
GROUP BY a.user_id, a.seq, a.i, k.n HAVING COUNT(*) = k.n
"""


def pattern_times(spark: SparkSession, base: str) -> DataFrame:
    """Runs of two to four consecutive carts per user (other events between them skipped)."""
    return P.times(behavior(spark, base), ["user_id"], _is(CART), 2, 4)


PATTERN_TIMES_OR_MORE_SQL = _CART_LIST + """
SELECT a.user_id, a.seq AS first_seq, e.seq AS last_seq, CAST(e.i - a.i + 1 AS INTEGER) AS n,
       (SELECT LIST(m.seq ORDER BY m.i) FROM c m WHERE m.user_id = a.user_id AND m.i BETWEEN a.i AND e.i) AS seqs
FROM c a JOIN c e ON e.user_id = a.user_id AND e.i > a.i AND e.ts - a.ts < 600
"""


def pattern_times_or_more(spark: SparkSession, base: str) -> DataFrame:
    """Two or more consecutive carts per user within 10 minutes; every qualifying length."""
    return P.times_within(behavior(spark, base), ["user_id"], _is(CART), 2, WITHIN)


PATTERN_UNTIL_SQL = """
WITH c AS (SELECT user_id, seq, ts, ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY ts, seq) AS i
           FROM user_behavior WHERE behavior = 'cart'),
b AS (SELECT user_id, seq, ts FROM user_behavior WHERE behavior = 'buy')
SELECT a.user_id, a.seq AS first_seq, e.seq AS last_seq, CAST(e.i - a.i + 1 AS INTEGER) AS n,
       (SELECT LIST(m.seq ORDER BY m.i) FROM c m WHERE m.user_id = a.user_id AND m.i BETWEEN a.i AND e.i) AS seqs
FROM c a JOIN c e ON e.user_id = a.user_id AND e.i > a.i AND e.ts - a.ts < 600
WHERE NOT EXISTS (SELECT 1 FROM b WHERE b.user_id = a.user_id
                  AND (b.ts > a.ts OR (b.ts = a.ts AND b.seq > a.seq))
                  AND (b.ts < e.ts OR (b.ts = e.ts AND b.seq < e.seq)))
"""


def pattern_until(spark: SparkSession, base: str) -> DataFrame:
    """Two or more consecutive carts per user within 10 minutes, the loop ended by a buy."""
    return P.times_within(behavior(spark, base), ["user_id"], _is(CART), 2, WITHIN, stop=_is(BUY))


PATTERN_GREEDY_SQL = """
WITH e AS (SELECT *, LEAD(behavior) OVER w AS nb, LEAD(seq) OVER w AS ns FROM user_behavior
           WINDOW w AS (PARTITION BY user_id ORDER BY ts, seq)),
c AS (SELECT user_id, seq, nb, ns, ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY ts, seq) AS i
      FROM e WHERE behavior = 'cart')
SELECT a.user_id, a.seq AS first_seq, l.seq AS last_seq, CAST(l.i - a.i + 1 AS INTEGER) AS n, l.ns AS next_seq
FROM c a JOIN c l ON l.user_id = a.user_id AND l.i - a.i + 1 IN (2, 3)
WHERE (l.nb = 'buy') OR (l.nb = 'cart' AND l.i - a.i + 1 = 3)
"""


def pattern_greedy(spark: SparkSession, base: str) -> DataFrame:
    """Two or three carts, then a cart or buy as the very next event; the loop is greedy."""
    return P.greedy_loop_then(behavior(spark, base), ["user_id"], _is(CART), _is(CART) | _is(BUY), 2, 3) \
        .select("user_id", "first_seq", "last_seq", F.col("n").cast("int"), "next_seq")


PATTERN_OPTIONAL_SQL = """
WITH e AS (SELECT *, LEAD(behavior) OVER w AS nb, LEAD(seq) OVER w AS ns FROM user_behavior
           WINDOW w AS (PARTITION BY user_id ORDER BY ts, seq)),
c AS (SELECT user_id, seq, nb, ns, ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY ts, seq) AS i
      FROM e WHERE behavior = 'cart')
SELECT user_id, CAST(NULL AS BIGINT) AS cart1_seq, CAST(NULL AS BIGINT) AS cart2_seq, seq AS buy_seq
FROM user_behavior WHERE behavior = 'buy'
UNION ALL
SELECT a.user_id, a.seq, b.seq, b.ns FROM c a JOIN c b ON b.user_id = a.user_id AND b.i = a.i + 1 WHERE b.nb = 'buy'
"""


def pattern_optional(spark: SparkSession, base: str) -> DataFrame:
    """An optional pair of consecutive carts, then a buy as the very next event."""
    out = P.optional_pair_then(behavior(spark, base), ["user_id"], _is(CART), _is(BUY))
    return out.select("user_id", "cart1_seq", "cart2_seq", F.col("then_seq").alias("buy_seq"))


PATTERN_GROUP_SQL = """
WITH e AS (SELECT *, LEAD(behavior) OVER w AS nb, LEAD(seq) OVER w AS ns FROM user_behavior
           WINDOW w AS (PARTITION BY user_id ORDER BY ts, seq)),
p AS (SELECT user_id, seq, ns, ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY ts, seq) AS i
      FROM e WHERE behavior = 'cart' AND nb = 'buy')
SELECT a.user_id, a.seq AS cart1_seq, a.ns AS buy1_seq, b.seq AS cart2_seq, b.ns AS buy2_seq
FROM p a JOIN p b ON b.user_id = a.user_id AND b.i = a.i + 1
"""


def pattern_group(spark: SparkSession, base: str) -> DataFrame:
    """The group (cart, then a buy as the very next event) repeated twice per user."""
    return P.group_twice(behavior(spark, base), ["user_id"], _is(CART), _is(BUY))


HOT_ITEMS_HOURLY_SQL = """
WITH c AS (SELECT ts - (ts % 3600) AS window_start, item_id, COUNT(*) AS views
           FROM user_behavior WHERE behavior = 'pv' GROUP BY 1, 2),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY window_start ORDER BY views DESC, item_id) AS rank FROM c)
SELECT window_start, CAST(rank AS INTEGER) AS rank, item_id, views FROM r WHERE rank <= 3
"""


def hot_items_hourly(spark: SparkSession, base: str, n: int = 3) -> DataFrame:
    """The ``n`` most-viewed items in each event-time hour (ties: smaller item id first).

    Views are counted per (hour, item) with partial aggregation; the ranking
    then sees one row per item and hour, and ``row_number`` limited to ``n``
    is trimmed per task before its shuffle.
    """
    from pyspark.sql import Window
    pv = behavior(spark, base).where(_is(PV))
    counts = tumbling_window(pv, ["item_id"], "ts", 3600, [F.count(F.lit(1)).alias("views")], unit="s")
    w = Window.partitionBy("window_start").orderBy(F.col("views").desc(), F.col("item_id"))
    ranked = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
    return ranked.select("window_start", F.col("rank").cast("int"), "item_id", "views")


JOBS = {
    "page_views": page_views,
    "page_views_running": page_views_running,
    "unique_visitors": unique_visitors,
    "unique_visitors_running": unique_visitors_running,
    "hourly_traffic": hourly_traffic,
    "approx_hourly_unique_visitors": approx_hourly_unique_visitors,
    "rebalance_rows": rebalance_rows,
    "channel_behavior_counts": channel_behavior_counts,
    "behavior_counts": behavior_counts,
    "channel_behavior_hourly": channel_behavior_hourly,
    "approx_channel_users": approx_channel_users,
    "ad_clicks_by_province": ad_clicks_by_province,
    "top_ads_per_province_hourly": top_ads_per_province_hourly,
    "dedup_redelivered_clicks": dedup_redelivered_clicks,
    "union_streams": union_streams,
    "pattern_select": pattern_select,
    "pattern_conditions": pattern_conditions,
    "pattern_next": pattern_next,
    "pattern_not_next": pattern_not_next,
    "pattern_followed_by": pattern_followed_by,
    "pattern_not_followed_by": pattern_not_followed_by,
    "pattern_followed_by_any": pattern_followed_by_any,
    "pattern_combinations": pattern_combinations,
    "pattern_times": pattern_times,
    "pattern_times_or_more": pattern_times_or_more,
    "pattern_until": pattern_until,
    "pattern_greedy": pattern_greedy,
    "pattern_optional": pattern_optional,
    "pattern_group": pattern_group,
    "hot_items_hourly": hot_items_hourly,
    "retention_cohorts": retention_cohorts,
}
