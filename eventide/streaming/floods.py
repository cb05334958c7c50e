"""Click floods on a stream: users who click one ad again and again within a day."""

from __future__ import annotations

from collections.abc import Iterator
from typing import Any

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from eventide.session import run_dir
from eventide.sources.tables import SCHEMAS, stream_table
from eventide.streaming.matching import append_output, stateful_session

CLICKS = "seq long, user_id string, ad_id string, province string, city string, ts long, status string"  # ids may be null
SLOTS = 256  # a day's users and ads are dealt to
DAY_MS = 86_400_000


class ClickCounter(StatefulProcessor):
    """Clicks of one slot of users and ads on one day: which were seen, and how many; forgotten once the day is over.

    A slot holds many pairs of user and ad, which are counted together, as
    each key costs several calls to the state store. A click that differs from
    one seen before only in its arrival is a copy and gives nothing.
    """

    def __init__(self, clean: int):
        self.clean = clean

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.seen = handle.getListState("seen", "pairs array<long>, codes array<long>")  # one entry per micro-batch

    def handleInputRows(self, key: Any, rows: Iterator[pd.DataFrame], timerValues: Any) -> Iterator[pd.DataFrame]:
        before = list(self.seen.get())
        if not before:
            self.handle.registerTimer((key[0] + 1) * DAY_MS)
        pairs, codes = (pd.Series([x for entry in before for x in entry[i]], dtype="int64") for i in (0, 1))
        new = pd.concat(rows, ignore_index=True).sort_values("seq", kind="stable").drop_duplicates("code")
        new = new[~new["code"].isin(codes)]
        if len(new):
            earlier = new["pair"].map(pairs.value_counts()).fillna(0)
            blocked = new.groupby("pair").cumcount() + earlier >= self.clean
            self.seen.appendValue((new["pair"].tolist(), new["code"].tolist()))
            yield new[["seq", "user_id", "ad_id", "province", "city", "ts"]].assign(status=np.where(blocked, "blocked", "clean"))

    def handleExpiredTimer(self, key: Any, timerValues: Any, expiredTimerInfo: Any) -> Iterator[pd.DataFrame]:
        self.seen.clear()
        return iter(())

    def close(self) -> None:
        pass


CLICK_FLOOD_BLOCKS_SQL = """
WITH c AS (SELECT MIN(seq) AS seq, user_id, ad_id, ts FROM ad_clicks GROUP BY user_id, ad_id, province, city, ts),
n AS (SELECT *, CAST(to_timestamp(ts) AT TIME ZONE 'UTC' AS DATE) AS day,
             ROW_NUMBER() OVER (PARTITION BY user_id, ad_id, ts // 86400 ORDER BY seq) AS i FROM c)
SELECT user_id, ad_id, day, MIN(seq) AS blocked_from, COUNT(*) AS blocked FROM n WHERE i > 3 GROUP BY ALL
"""


def click_flood_blocks(spark: SparkSession, base: str, work_dir: str | None = None, max_files_per_trigger: int | None = None,
                       clean: int = 3) -> DataFrame:
    """Users blocked for an ad and day after ``clean`` clicks, counted on the clicks read as a stream.

    Clean clicks are delivered as a table of their own, ``status=clean``
    under ``work_dir/out``, next to the blocked ones; re-delivered copies are in neither. The
    state of a day is dropped when the watermark, a day behind the latest click, has passed its end,
    so state does not grow with the number of days; clicks that come later than that are dropped.
    """
    work = work_dir or run_dir(spark, "click-floods")
    coded = lambda *names: F.xxhash64(*[x for c in names for x in (F.col(c).isNull(), F.col(c))])  # nulls alone would not count
    clicks = (stream_table(stateful_session(spark), base, "ad_clicks", max_files_per_trigger).select(*SCHEMAS["ad_clicks"].names)
              .withColumn("pair", coded("user_id", "ad_id")).withColumn("code", coded("user_id", "ad_id", "province", "city", "ts"))
              .withColumn("user_id", F.col("user_id").cast("string")).withColumn("ad_id", F.col("ad_id").cast("string"))
              .withColumn("number", F.floor(F.col("ts") / 86_400)).withColumn("slot", F.pmod("pair", F.lit(SLOTS)))
              .withColumn("t", F.timestamp_seconds("ts")).withWatermark("t", "1 day"))
    counted = clicks.groupBy("number", "slot").transformWithStateInPandas(ClickCounter(clean), CLICKS, "append", "eventTime")
    day = F.date_from_unix_date(F.floor(F.col("ts") / 86_400).cast("int")).alias("day")
    judged = append_output(counted.select("seq", F.col("user_id").cast("long"), F.col("ad_id").cast("long"), "province", "city", "ts", day, "status"),
                           work, "status")
    return (judged.where("status = 'blocked'").groupBy("user_id", "ad_id", "day")
            .agg(F.min("seq").alias("blocked_from"), F.count("*").alias("blocked")))
