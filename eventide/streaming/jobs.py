"""Structured Streaming forms of the stateful jobs.

Every job reads its log as an append-only stream (``stream_table``), keeps its
state in Spark's checkpointed state store or in tables written per
micro-batch, and writes to a sink that is idempotent per micro-batch, so a
stop and restart from the checkpoint neither loses nor repeats rows.
``run_until_done`` drives a query over everything available, which is how the
jobs are replayed over landed logs; on a live source the same queries run
continuously.
"""

from __future__ import annotations

from eventide.plans.orders import LOGIN_FAILURE_BURSTS_SQL, ORDER_TIMEOUTS_SQL, PAYMENT_RECONCILIATION_SQL
from eventide.plans.sensors import LATE_WINDOW_WITH_SIDE_OUTPUT_SQL as LATE_WINDOW_SQL
from eventide.plans.text import WORD_COUNT_SQL
from eventide.streaming.counts import (
    aggregate_udf_stream, batch_or_stream, concurrent_jobs, resumable_running_count, running_levels_stream,
    table_aggregate_stream, word_count_any, word_count_running,
)
from eventide.plans.routing import CONTROL_ROUTING_SQL
from eventide.plans.sensors import RUNNING_TOP_N_SQL, SUSTAINED_RISE_ALERT_SQL
from eventide.streaming.floods import CLICK_FLOOD_BLOCKS_SQL, click_flood_blocks
from eventide.streaming.keyed import (
    control_routing_stream, event_time_deadline_stream, first_seen_stream, jump_alert_stream, late_rise_readings,
    running_top_n_stream, sustained_rise_alert_stream,
)
from eventide.streaming.lateness import (
    late_window_with_side_output_stream, sensor_window_counts_stream,
)
from eventide.streaming.matching import login_failure_bursts_stream, order_timeouts_stream
from eventide.streaming.over import LOGIN_RISK_STREAM_SQL, OVER_SUM_STREAM_SQL, login_risk_stream, over_sum_stream
from eventide.streaming.reconcile import payment_reconciliation_stream
from eventide.streaming.runner import run_until_done

# Stream jobs and helpers that callers reach through this module.
__all__ = ["JOBS", "aggregate_udf_stream", "table_aggregate_stream", "late_rise_readings", "word_count_any", "run_until_done", "PAYMENT_RECONCILIATION_SQL",
           "CLICK_FLOOD_BLOCKS_SQL", "LOGIN_RISK_STREAM_SQL", "OVER_SUM_STREAM_SQL"]

FIRST_SEEN_STREAM_SQL = """
SELECT id, vc, MIN(seq) AS seq, arg_min(ts, seq) AS ts FROM sensor_readings WHERE vc IS NOT NULL GROUP BY id, vc
"""

JUMP_ALERT_STREAM_SQL = """
WITH k AS (
  SELECT seq, id, vc, COALESCE(LAG(vc) OVER (PARTITION BY id ORDER BY seq), 0) AS prev_vc
  FROM sensor_readings WHERE vc IS NOT NULL)
SELECT seq, id, vc, prev_vc FROM k WHERE ABS(vc - prev_vc) > 10
"""

EVENT_TIME_DEADLINE_STREAM_SQL = """
SELECT DISTINCT id, ts + 5000 AS fire_at FROM sensor_readings
"""

RUNNING_LEVELS_STREAM_SQL = """
SELECT seq, id, vc, CAST(SUM(vc) OVER w AS BIGINT) AS running_sum, COUNT(*) OVER w AS n,
       MAX(vc) OVER w AS max_vc, AVG(vc) OVER w AS avg_vc
FROM sensor_readings WINDOW w AS (PARTITION BY id ORDER BY seq ROWS UNBOUNDED PRECEDING)
"""

WORD_COUNT_RUNNING_SQL = r"""
WITH t AS (
  SELECT seq, CASE WHEN strpos(value, ' ') = 0 THEN [value]
              WHEN regexp_replace(value, ' +$', '') = '' THEN []
              ELSE string_split(regexp_replace(value, ' +$', ''), ' ') END AS toks
  FROM text_lines),
o AS (SELECT seq, CAST(generate_subscripts(toks, 1) AS INTEGER) AS pos, UNNEST(toks) AS word FROM t)
SELECT seq, pos, word, COUNT(*) OVER (PARTITION BY word ORDER BY seq, pos ROWS UNBOUNDED PRECEDING) AS count FROM o
"""

BATCH_OR_STREAM_SQL = WORD_COUNT_SQL

CONCURRENT_JOBS_SQL = r"""
WITH t AS (
  SELECT value, CASE WHEN strpos(value, ' ') = 0 THEN [value]
              WHEN regexp_replace(value, ' +$', '') = '' THEN []
              ELSE string_split(regexp_replace(value, ' +$', ''), ' ') END AS toks
  FROM text_lines)
SELECT 'word_counts' AS job, w AS key, COUNT(*) AS value FROM (SELECT UNNEST(toks) AS w FROM t) GROUP BY w
UNION ALL
SELECT 'lines_by_tokens', CAST(len(toks) AS VARCHAR), COUNT(*) FROM t GROUP BY len(toks)
UNION ALL
SELECT 'chars', 'chars', CAST(SUM(length(value)) AS BIGINT) FROM t
"""

RESUMABLE_RUNNING_COUNT_SQL = """
SELECT id, COUNT(*) AS readings FROM sensor_readings GROUP BY id
"""

_KEPT = """
WITH m AS (SELECT *, MAX(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m FROM {t}),
kept AS (SELECT * EXCLUDE (m) FROM m WHERE m IS NULL OR ts > m - 3)
"""

ORDER_TIMEOUTS_STREAM_SQL = _KEPT.format(t="order_events") + ", " + ORDER_TIMEOUTS_SQL.strip()[5:].replace(
    "FROM order_events", "FROM kept")

LOGIN_FAILURE_BURSTS_STREAM_SQL = _KEPT.format(t="login_events") + ", " + LOGIN_FAILURE_BURSTS_SQL.strip()[5:].replace(
    "FROM login_events", "FROM kept")

# The stream form states the same result as the batch job.
LATE_WINDOW_WITH_SIDE_OUTPUT_SQL = LATE_WINDOW_SQL

RUNNING_TOP_N_STREAM_SQL = RUNNING_TOP_N_SQL
CONTROL_ROUTING_STREAM_SQL = CONTROL_ROUTING_SQL
SUSTAINED_RISE_ALERT_STREAM_SQL = SUSTAINED_RISE_ALERT_SQL

JOBS = {
    "running_top_n_stream": running_top_n_stream,
    "control_routing_stream": control_routing_stream,
    "sustained_rise_alert_stream": sustained_rise_alert_stream,
    "running_levels_stream": running_levels_stream,
    "first_seen_stream": first_seen_stream,
    "jump_alert_stream": jump_alert_stream,
    "event_time_deadline_stream": event_time_deadline_stream,
    "late_window_with_side_output": late_window_with_side_output_stream,
    "payment_reconciliation": payment_reconciliation_stream,
    "word_count_running": word_count_running,
    "batch_or_stream": batch_or_stream,
    "concurrent_jobs": concurrent_jobs,
    "resumable_running_count": resumable_running_count,
    "order_timeouts_stream": order_timeouts_stream,
    "login_failure_bursts_stream": login_failure_bursts_stream,
    "windowed_counts_stream": sensor_window_counts_stream,
    "click_flood_blocks": click_flood_blocks,
    "over_sum_stream": over_sum_stream,
    "login_risk_stream": login_risk_stream,
}
