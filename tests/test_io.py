"""Connectors: payloads, writers with recording clients, log parsing and tokens."""

import json
import os

from pyspark.sql import functions as F

from eventide.functions.tokens import split_tokens
from eventide.plans import shop
from eventide.sources import logs as L


class RecordingStore:
    """Stands in for a key-value or search client; records calls in a file per task."""

    def __init__(self, folder):
        self.folder = folder

    def _log(self, entry):
        os.makedirs(self.folder, exist_ok=True)
        with open(os.path.join(self.folder, f"{os.getpid()}.jsonl"), "a", encoding="utf-8") as fh:
            fh.write(json.dumps(entry) + "\n")

    def hset(self, name, mapping):
        self._log({"hset": name, "mapping": mapping})

    def bulk(self, body):
        self._log({"bulk": body})


def _calls(folder):
    out = []
    for f in sorted(os.listdir(folder)):
        with open(os.path.join(folder, f), encoding="utf-8") as fh:
            out.extend(json.loads(line) for line in fh)
    return out


def test_line_validation_edge_cases(spark):
    # made-up landed lines: a carriage return, a space after a comma, a letter in a number, an extra field
    rows = [("landing/sensor/dt=x/a.csv", 1, "s_1,100,5"), ("landing/sensor/dt=x/a.csv", 2, "s_1,100,5\r"),
            ("landing/sensor/dt=x/a.csv", 3, "s_1, 100,5"), ("landing/sensor/dt=x/a.csv", 4, "s_1,1O0,5"),
            ("landing/sensor/dt=x/a.csv", 5, "s_1,100,5,6"), ("landing/sensor/dt=x/a.csv", 5, "s_1,100,5,6"),
            ("landing/order/dt=x/b.csv", 1, "1,create,,-7")]
    df = spark.createDataFrame(rows, "file string, line_no long, value string").withColumn("landed_at", F.current_timestamp())
    got = {(r.file[8:13], r.line_no): (r.valid, r.n_fields, r.ts) for r in L.validate_lines(df).collect()}
    assert got[("senso", 1)] == (True, 3, 100)
    assert got[("senso", 2)][0] is False and got[("senso", 3)][0] is False and got[("senso", 4)][0] is False
    assert got[("senso", 5)] == (False, 4, None)
    assert got[("order", 1)] == (True, 4, -7)
    assert len(got) == 6


def test_tokens_follow_single_space_split(spark):
    # made-up lines covering empty, all-space, double, leading and trailing spaces and tabs
    lines = ["", "   ", "a  b", " a", "a b  ", "x\ty", "Émoji 😀"]
    df = spark.createDataFrame([(s,) for s in lines], "value string")
    got = [r.t for r in df.select(split_tokens(F.col("value")).alias("t")).collect()]
    assert got == [[""], [], ["a", "", "b"], ["", "a"], ["a", "b"], ["x\ty"], ["Émoji", "😀"]]


def test_approximate_counts_within_five_percent(spark, data_root):
    base = os.path.join(data_root, "sf0.1")
    approx = {r.window_start: r.visitors for r in shop.approx_hourly_unique_visitors(spark, base).collect()}
    exact = {r.window_start: r.visitors for r in shop.hourly_traffic(spark, base).collect()}
    assert approx.keys() == exact.keys()
    assert all(abs(approx[k] - exact[k]) <= 0.05 * exact[k] for k in exact)
    users = {r.channel: r.users for r in shop.approx_channel_users(spark, base).collect()}
    df = spark.read.parquet(f"{base}/marketing_events.parquet")
    true = {r.channel: r.n for r in df.groupBy("channel").agg(F.count_distinct("user_id").alias("n")).collect()}
    assert all(abs(users[k] - true[k]) <= 0.05 * true[k] for k in true)


def test_partition_and_rebalance(spark, data_root):
    from eventide.plans import routing
    base = os.path.join(data_root, "sf0.01")
    parts = routing.partition_by_key(spark, base, 8).rdd.glom().map(lambda rows: {r.id for r in rows}).collect()
    seen = set()
    for ids in parts:
        assert not (ids & seen)
        seen |= ids
    sizes = shop.rebalance_rows(spark, base, 8).rdd.glom().map(len).collect()
    assert len(sizes) == 8 and max(sizes) - min(sizes) <= 1


def test_table_aggregate_matches_ranked_top_two(spark, data_root):
    from eventide.functions.udfs import table_aggregate, top_two
    from eventide.operators.windows import top_n_ranked
    df = spark.read.parquet(os.path.join(data_root, "odd", "sensor_readings.parquet"))
    got = sorted(map(tuple, table_aggregate(df, "id", "vc", top_two).select("id", "vc", "rank").collect()))
    want = sorted(map(tuple, top_n_ranked(df, ["id"], "vc", 2).select("id", "vc", "rank").collect()))
    assert got == want


def test_delimited_round_trip(spark, workdir):
    from eventide.sources.files import read_csv_table, write_delimited
    # made-up readings, one with a null level
    df = spark.createDataFrame([("s_1", 5, 3), ("s_2", 6, None)], "id string, ts long, vc int")
    path = os.path.join(workdir, "out")
    write_delimited(df, path, "|")
    lines = sorted(r.value for r in spark.read.text(path).collect())
    assert lines == ["s_1|5|3", "s_2|6|"]
    back = read_csv_table(spark, path, "id string, ts long, vc int", "|")
    assert sorted(map(tuple, back.collect()), key=str) == sorted([("s_1", 5, 3), ("s_2", 6, None)], key=str)


def test_side_outputs_and_line_stream(spark, data_root, workdir):
    from eventide.plans.routing import side_output_split, write_side_outputs
    from eventide.sources.files import stream_lines
    from eventide.streaming.jobs import run_until_done
    base = os.path.join(data_root, "sf0.001")
    out = os.path.join(workdir, "routes")
    split = side_output_split(spark, base)
    write_side_outputs(split, out)
    main = spark.read.parquet(os.path.join(out, "output=main")).count()
    assert main == spark.read.parquet(os.path.join(base, "sensor_readings.parquet")).count()
    landing = os.path.join(workdir, "landing")
    os.makedirs(landing)
    with open(os.path.join(landing, "a.txt"), "w", encoding="utf-8") as fh:
        fh.write("one two\nthree\n")
    q = (stream_lines(spark, landing, 1).writeStream.format("parquet").option("path", os.path.join(workdir, "lines"))
         .option("checkpointLocation", os.path.join(workdir, "ck")).trigger(availableNow=True).start())
    run_until_done(q)
    assert sorted(r.value for r in spark.read.parquet(os.path.join(workdir, "lines")).collect()) == ["one two", "three"]


def test_drop_late_keeps_rows_ahead_of_the_watermark(spark):
    from eventide.operators.lateness import drop_late
    # arrival order: times 10, 5, 8, 7 with 2 units of allowed disorder
    df = spark.createDataFrame([(1, 10), (2, 5), (3, 8), (4, 7)], "seq long, ts long")
    assert sorted(r.seq for r in drop_late(df, "ts", 2).collect()) == [1, 3]


def test_jobs_deliver_separate_outputs(spark, data_root, workdir):
    from eventide.plans import orders, routing, sensors
    base = os.path.join(data_root, "sf0.001")
    watch = orders.order_timeouts(spark, base, os.path.join(workdir, "watch"))
    assert watch.columns == orders.WATCH_COLUMNS
    assert {"status=matched", "status=timeout"} <= set(os.listdir(os.path.join(workdir, "watch")))
    back = spark.read.parquet(os.path.join(workdir, "watch", "status=timeout")).count()
    assert back == watch.where("status = 'timeout'").count()
    alerts = sensors.sustained_rise(spark, base, os.path.join(workdir, "rise"), write_main=True)
    assert spark.read.parquet(os.path.join(workdir, "rise", "alerts")).count() == alerts.count()
    assert os.path.isdir(os.path.join(workdir, "rise", "main"))
    routing.side_output_split(spark, base, os.path.join(workdir, "split"))
    assert {"output=main", "output=side"} <= set(os.listdir(os.path.join(workdir, "split")))


def test_command_line_runner(spark, data_root, workdir, capsys):
    from eventide.__main__ import main
    assert main(["--list"]) == 0
    assert "order_timeouts" in capsys.readouterr().out.split()
    out = os.path.join(workdir, "cli")
    assert main(["word_count", os.path.join(data_root, "sf0.001"), out]) == 0
    assert spark.read.parquet(out).count() > 0
