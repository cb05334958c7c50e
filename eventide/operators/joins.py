"""Two-input operators: match-once join and as-of routing by a control stream."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.operators.ordered import Cuts, by_weight, plan_cuts, with_prev, with_prev_where

# Largest control table that is broadcast to every task.
BROADCAST_MAX_ROWS = 200_000


def side_then_seq(side: Column, seq: Column) -> Column:
    """One long that orders rows by (side, seq): side 0 before side 1, then by ``seq``.

    ``seq`` must lie in [-2^61, 2^61), which arrival offsets do. A single long
    (unlike a struct) lets the segment planner split a heavy time by it.
    """
    return side.cast("long") * F.lit(1 << 62) + seq.cast("long") + F.lit(1 << 61)


def match_once(left: DataFrame, right: DataFrame, keys: Sequence[str], ts: str = "ts", seq: str = "seq",
               left_fields: Sequence[str] = (), right_fields: Sequence[str] = ()) -> tuple[DataFrame, DataFrame]:
    """Equi-join in which a match consumes both rows, in (ts, side, seq) order per key.

    Left rows come before right rows at equal ``ts``. A row pairs with a waiting
    row of the other side; otherwise it waits, replacing a waiting row of its
    own side. Returns ``(pairs, unpaired)``: pairs carry keys and
    ``left_<seq>``, ``right_<seq>`` plus the requested fields; unpaired rows
    carry ``side`` ('left' or 'right'), keys, ``seq`` and ``ts``.

    The sides form runs; a new alternating stretch starts where a row has the
    same side as the row before it. Within a stretch, rows 1-2, 3-4, ... pair,
    i.e. a row pairs with its predecessor when its side differs from the
    stretch's first side. Both steps look only at neighbours, found with the
    segment-aware ``with_prev`` helpers, so one hot key is not a hot task.
    """
    keys = list(keys)
    lf = [F.col(c).alias(f"_l_{c}") for c in left_fields]
    rf = [F.col(c).alias(f"_r_{c}") for c in right_fields]
    nulls_l = [F.lit(None).cast(left.schema[c].dataType).alias(f"_l_{c}") for c in left_fields]
    nulls_r = [F.lit(None).cast(right.schema[c].dataType).alias(f"_r_{c}") for c in right_fields]
    a = left.select(*keys, ts, seq, F.lit(0).alias("_side"), *lf, *nulls_r)
    b = right.select(*keys, ts, seq, F.lit(1).alias("_side"), *nulls_l, *rf)
    d = a.unionByName(b).withColumn("_ord", side_then_seq(F.col("_side"), F.col(seq)))
    payload = ["_side", seq] + [f"_l_{c}" for c in left_fields] + [f"_r_{c}" for c in right_fields]

    def stretches(rows: DataFrame, pieces: Cuts) -> DataFrame:
        p = with_prev(rows, keys, payload, k=1, ts=ts, seq="_ord", prefix="_p", pieces=pieces)
        p = p.withColumn("_start", F.col("_p1").isNull() | (F.col("_p1._side") == F.col("_side")))
        return with_prev_where(p, keys, F.col("_start"), ["_side"], ts=ts, seq="_ord", name="_sp", pieces=pieces)

    s = by_weight(d, keys, lambda rows: stretches(rows, Cuts()), lambda rows: stretches(rows, plan_cuts(rows, ts, "_ord")))
    start_side = F.when(F.col("_start"), F.col("_side")).otherwise(F.col("_sp._side"))
    s = s.withColumn("_second", ~F.col("_start") & (F.col("_side") != start_side))
    second = s.where("_second")
    cur = F.struct(*[F.col(c) for c in dict.fromkeys([ts, "_ord", *payload])])
    lrow = F.when(F.col("_side") == 0, cur).otherwise(F.col("_p1"))
    rrow = F.when(F.col("_side") == 1, cur).otherwise(F.col("_p1"))
    pairs = second.select(*keys, lrow.alias("_L"), rrow.alias("_R")).select(
        *keys, F.col(f"_L.{seq}").alias(f"left_{seq}"), F.col(f"_R.{seq}").alias(f"right_{seq}"),
        *[F.col(f"_L._l_{c}").alias(c) for c in left_fields], *[F.col(f"_R._r_{c}").alias(c) for c in right_fields])
    used = second.select(F.col("_side"), F.col(seq)).unionByName(
        second.select(F.col("_p1._side").alias("_side"), F.col(f"_p1.{seq}").alias(seq)))
    unpaired = d.join(used, on=["_side", seq], how="left_anti").select(
        F.when(F.col("_side") == 0, "left").otherwise("right").alias("side"), *keys, seq, ts)
    return pairs, unpaired


def asof_route(data: DataFrame, control: DataFrame, value: str, routes: dict[str, str], default: str,
               ts: str = "ts", seq: str = "seq", name: str = "route",
               broadcast_max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Route each data row by the control value in force at its time.

    The governing control row has the greatest ``ts`` not after the data row's
    (equal ``ts``: larger ``seq``). ``routes`` maps exact control values to route
    names; anything else, and no control yet, gives ``default``.

    A control table with at most ``broadcast_max_rows`` different times is sent
    to every task as its sorted times, in which each data row finds its place by binary search,
    and as a table of the values. Larger control tables are merged with the data
    in time order (``asof_join``).
    """
    def route_of(v: Column) -> Column:
        expr = F.lit(default)
        for k, r in routes.items():
            expr = F.when(v == F.lit(k), F.lit(r)).otherwise(expr)
        return F.when(v.isNull(), F.lit(default)).otherwise(expr)

    latest = control.groupBy(ts).agg(F.max_by(value, seq).alias("_v"))
    values = latest.orderBy(ts).limit(broadcast_max_rows + 1).collect()
    if len(values) > broadcast_max_rows:
        routed = asof_join(data, latest, [], ["_v"], ts=ts, seq=seq, right_seq=None, name="_ctl")
        return routed.withColumn(name, route_of(F.col("_ctl._v"))).drop("_ctl")
    place = Cuts(tuple(r[0] for r in values)).assign(data, ts, seq, "_place")
    table = data.sparkSession.createDataFrame([(i, r["_v"]) for i, r in enumerate(values, 1)], "_place long, _v string")
    return place.join(F.broadcast(table), "_place", "left").withColumn(name, route_of(F.col("_v"))).drop("_place", "_v")


def asof_join(left: DataFrame, right: DataFrame, keys: Sequence[str], fields: Sequence[str], within: int | None = None,
              ts: str = "ts", seq: str = "seq", right_seq: Column | None = None, name: str = "last") -> DataFrame:
    """Add to each left row the last right row of its keys, as a struct ``name`` of ``ts`` and ``fields``.

    That is the row with the greatest ``ts`` not after the left row's and, with
    ``within``, less than that before it; of equal times the one with the
    greatest ``right_seq``. Without such a row the struct is null. Both sides
    are merged in time order, so every left row meets one right row, however
    many there are, and heavy keys are cut into pieces.
    """
    held = F.struct(F.col(ts), *[F.col(c) for c in fields])
    order = lambda side, column: side_then_seq(F.lit(side), column)
    a = left.withColumn("_row", F.struct(*[F.col(c) for c in left.columns])).select(
        *keys, ts, "_row", F.lit(None).cast(right.select(held).schema[0].dataType).alias("_held"), order(1, F.col(seq)).alias("_ord"))
    b = right.select(*keys, ts, F.lit(None).cast(a.schema["_row"].dataType).alias("_row"), held.alias("_held"),
                     order(0, right_seq if right_seq is not None else F.lit(0)).alias("_ord"))
    both = with_prev_where(a.unionByName(b), keys, F.col("_held").isNotNull(), ["_held"], ts=ts, seq="_ord", name="_found")
    last = F.col("_found._held")
    if within is not None:
        last = F.when(F.col(ts) - last[ts] < within, last)
    return both.where(F.col("_row").isNotNull()).select("_row.*", last.alias(name))
