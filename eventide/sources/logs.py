"""Parsing of landed raw log lines into typed records, with validation and quarantine.

Each landed file holds headerless comma-separated lines of one kind, named by
the folder after ``landing/``. A line is cut at every comma (no quoting, no
trimming) and is valid when it has exactly its layout's number of fields and
every numeric field is an optional minus sign and ASCII digits that fit the
type. All checks are column expressions over the whole log; nothing is parsed
row by row in Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Field layouts of each kind of landed log, in line order.
LAYOUTS: dict[str, list[tuple[str, str]]] = {
    "order": [("order_id", "bigint"), ("event_type", "string"), ("tx_id", "string"), ("ts", "bigint")],
    "login": [("user_id", "bigint"), ("ip", "string"), ("event_type", "string"), ("ts", "bigint")],
    "click": [("user_id", "bigint"), ("ad_id", "bigint"), ("province", "string"), ("city", "string"), ("ts", "bigint")],
    "receipt": [("tx_id", "string"), ("pay_channel", "string"), ("ts", "bigint")],
    "sensor": [("id", "string"), ("ts", "bigint"), ("vc", "int")],
    "behavior": [("user_id", "bigint"), ("item_id", "bigint"), ("category_id", "int"), ("behavior", "string"),
                 ("ts", "bigint")],
}

_NUMBER = r"^-?[0-9]+\z"


def _numeric_ok(piece: Column, typ: str) -> Column:
    return piece.rlike(_NUMBER) & piece.try_cast(typ).isNotNull()


def _kind_valid(kind: str, pieces: Column) -> Column:
    layout = LAYOUTS[kind]
    ok = F.size(pieces) == F.lit(len(layout))
    for i, (_, typ) in enumerate(layout):
        if typ != "string":
            ok = ok & F.coalesce(_numeric_ok(F.get(pieces, i), typ), F.lit(False))
    return ok


def validate_lines(logs: DataFrame) -> DataFrame:
    """One row per distinct (file, line_no), with kind, validity, field count, ts and the line.

    Files landed twice give exact copies, which are dropped with partial
    aggregation before the shuffle.
    """
    d = logs.dropDuplicates(["file", "line_no"])
    kind = F.regexp_extract(F.col("file"), r"landing/([^/]+)/", 1)
    d = d.withColumn("kind", kind).withColumn("_pieces", F.split(F.col("value"), ",", -1))
    valid = F.lit(False)
    ts = F.lit(None).cast("bigint")
    for k in LAYOUTS:
        valid = F.when(F.col("kind") == k, _kind_valid(k, F.col("_pieces"))).otherwise(valid)
        ts_idx = 1 if k == "sensor" else len(LAYOUTS[k]) - 1
        ts = F.when(F.col("kind") == k, F.get(F.col("_pieces"), ts_idx).try_cast("bigint")).otherwise(ts)
    d = d.withColumn("valid", valid).withColumn("n_fields", F.size("_pieces").cast("int"))
    d = d.withColumn("ts", F.when(F.col("valid"), ts))
    return d.drop("_pieces")


def typed_records(validated: DataFrame, kind: str) -> DataFrame:
    """Valid lines of one kind as typed records (the layout's columns plus file and line_no)."""
    d = validated.where((F.col("kind") == kind) & F.col("valid"))
    pieces = F.split(F.col("value"), ",", -1)
    cols = [F.get(pieces, i).cast(typ).alias(name) for i, (name, typ) in enumerate(LAYOUTS[kind])]
    return d.select("file", "line_no", *cols)


def quarantine(validated: DataFrame) -> DataFrame:
    """Invalid lines with their file, line number and text."""
    return validated.where(~F.col("valid")).select("file", "line_no", "kind", "value")


def ingest(validated: DataFrame, out_dir: str) -> None:
    """Write one typed table per kind and the quarantined lines under ``out_dir``.

    The validated lines are kept (memory, spilling to disk) while the seven
    outputs are written, so the landed log is read and checked once.
    """
    from pyspark import StorageLevel

    kept = validated.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        for kind in LAYOUTS:
            typed_records(kept, kind).write.mode("overwrite").parquet(f"{out_dir}/{kind}")
        quarantine(kept).write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    finally:
        kept.unpersist()
