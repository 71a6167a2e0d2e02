"""Curation of raw tables: declared schema, repeats dropped, labels normalised,
bad rows quarantined, clean rows written.

Every input row lands in exactly one of two outputs, the curated table or its
quarantine table; a rerun replaces both. Reading checks the stored schema
against the declared one and fails on a missing column or a changed type.
"""

from __future__ import annotations

import json
import os
import re

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from siftwork.functions.expressions import fold
from siftwork.sources.storage import if_written, output_dir
from siftwork.sources.tables import SCHEMAS, read_table

def split_by_outcome(rows: DataFrame, ok: Column, root: str, name: str) -> DataFrame:
    """Write ``rows`` in one pass to ``<root>/outcome=<name>`` where ``ok`` holds and to
    ``<root>/outcome=quarantine`` elsewhere, and read the first back."""
    tagged = rows.withColumn("outcome", F.when(ok, F.lit(name)).otherwise(F.lit("quarantine")))
    (tagged.write.partitionBy("outcome").mode("overwrite")
     .option("partitionOverwriteMode", "static").parquet(root))
    return read_outcome(rows.sparkSession, root, name, tagged.schema).drop("outcome")


def read_outcome(spark: SparkSession, root: str, name: str, schema) -> DataFrame:
    """One part of a table written by outcome; empty if no row had that outcome."""
    return spark.read.schema(schema).parquet(root).where(F.col("outcome") == name)


_RATINGS = ("product_rating", "service_rating", "delivery_rating")


def curate_shop_orders(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Orders with a known customer, status normalised; the rest quarantined with a reason.

    The customer ids are reduced to a distinct set before the outer join, so
    each order meets at most one key.
    """
    root = out or output_dir(spark, base, "curated_orders")
    orders = read_table(spark, base, "shop_orders")
    known = (read_table(spark, base, "customers").select(F.col("customer_id").alias("__cid"))
             .where(F.col("__cid").isNotNull()).distinct().withColumn("__known", F.lit(True)))
    j = orders.join(known, orders["customer_id"] == known["__cid"], "left")
    reason = (F.when(F.col("customer_id").isNull(), F.lit("missing customer"))
              .when(F.col("__known").isNull(), F.lit("unknown customer")))
    j = j.withColumn("reason", reason).drop("__cid", "__known").withColumn(
        "status", F.when(F.col("reason").isNull(), fold("status")).otherwise(F.col("status")))
    orders_kept = split_by_outcome(j, F.col("reason").isNull(), root, "orders")
    return orders_kept.select(*[c for c in orders.columns if c not in _RATINGS])


CURATE_SHOP_ORDERS_SQL = """
SELECT order_id, customer_id, store_id, sales_rep_id, order_date, created_at,
       upper(trim(status)) AS status, order_subtotal, order_total, order_amount, region,
       invoice_number
FROM shop_orders WHERE customer_id IN (SELECT customer_id FROM customers)
"""


def curate_payments(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Distinct payments with an amount, type and status normalised; the rest quarantined."""
    root = out or output_dir(spark, base, "curated_payments")
    p = read_table(spark, base, "payments").dropDuplicates()
    ok = F.col("amount").isNotNull()
    p = p.withColumns({c: F.when(ok, fold(c)).otherwise(F.col(c)) for c in ("payment_type", "status")})
    return split_by_outcome(p, ok, root, "payments")


CURATE_PAYMENTS_SQL = """
SELECT payment_id, account_id, customer_id, upper(trim(payment_type)) AS payment_type,
       payment_method, upper(trim(status)) AS status, payment_date, paid_at, amount
FROM (SELECT DISTINCT * FROM payments) WHERE amount IS NOT NULL
"""


_STRING = re.compile(r'"(?:[^"\\\x00-\x1f]|\\(?:["\\/bfnrt]|u[0-9a-fA-F]{4}))*"')
_SCALAR = re.compile(r"(?<![\w.+-])(?:-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"
                     r"|true|false|null)(?![\w.+-])")
# \x01 stands for a string and \x02 for any other value; neither can occur in JSON text
_NEST = re.compile(r"\{[ \t\r\n]*(?:\x01[ \t\r\n]*:[ \t\r\n]*[\x01\x02][ \t\r\n]*"
                   r"(?:,[ \t\r\n]*\x01[ \t\r\n]*:[ \t\r\n]*[\x01\x02][ \t\r\n]*)*)?\}"
                   r"|\[[ \t\r\n]*(?:[\x01\x02][ \t\r\n]*(?:,[ \t\r\n]*[\x01\x02][ \t\r\n]*)*)?\]")


def is_json_object(text: str) -> bool:
    """True when ``text`` is one JSON object, of any size and depth, keys repeated or not."""
    text = text.strip(" \t\r\n")
    if not text.startswith("{") or "\x01" in text or "\x02" in text:
        return False
    text, more = _SCALAR.sub("\x02", _STRING.sub("\x01", text)), 1
    while more:  # innermost objects and arrays first
        text, more = _NEST.subn("\x02", text)
    return text == "\x02"


@F.pandas_udf(BooleanType())
def _settle(payload: pd.Series) -> pd.Series:
    return payload.map(is_json_object, na_action="ignore").fillna(False).astype(bool)


def readable_json_object(c: str | Column) -> Column:
    """True when the text is one well-formed JSON object.

    Spark's strict parser reads the text as the first element of an array that
    ends in a zero, so anything after the object shows. The parser also refuses
    repeated keys and very large or deep values, which are well-formed; texts that
    it refuses although they begin and end like an object are settled by
    :func:`is_json_object`, and only those travel to Python.
    """
    c = F.col(c) if isinstance(c, str) else c
    parsed = F.try_parse_json(F.concat(F.lit("["), c, F.lit(",0]")))
    first = F.try_variant_get(parsed, "$[0]", "variant")
    strict = F.coalesce(F.schema_of_variant(first).startswith("OBJECT<")
                        & F.try_variant_get(parsed, "$[1]", "int").eqNullSafe(F.lit(0))
                        & F.try_variant_get(parsed, "$[2]", "variant").isNull(), F.lit(False))
    doubtful = ~strict & c.rlike(r"^[ \t\r\n]*\{") & c.rlike(r"\}[ \t\r\n]*$")
    return strict | _settle(F.when(doubtful, c))


_LOG_COLUMNS = [f.name for f in SCHEMAS["app_logs"].fields]
_CURATED_LOG_SCHEMA = ", ".join(
    f"{f.name} {f.dataType.simpleString()}" for f in SCHEMAS["app_logs"].fields
) + ", is_late boolean, outcome string, event_date date"


def _progress_path(root: str) -> str:
    return os.path.join(root, "_progress.json")


def _read_progress(spark: SparkSession, root: str) -> str | None:
    """Where the last run ended; None before the first one. Other read errors stop the run."""
    stored = if_written(lambda: spark.read.text(_progress_path(root)))
    text = stored.collect() if stored is not None else []
    return json.loads("".join(r.value for r in text)).get("received_through") if text else None


def _write_progress(spark: SparkSession, root: str, received_through: str | None) -> None:
    payload = json.dumps({"received_through": received_through})
    spark.createDataFrame([(payload,)], "value string").coalesce(1).write.mode(
        "overwrite").text(_progress_path(root))


def curate_app_logs(spark: SparkSession, base: str, out: str | None = None,
                    incremental: bool = False) -> DataFrame:
    """Distinct, readable app log rows with normalised device, event date and a late flag.

    Unreadable payloads go to a quarantine table instead, with their columns
    as stored. Both tables come from one pass (one de-duplication, one parse)
    written partitioned by outcome and event date: ``<out>/outcome=logs`` is
    the curated table and ``<out>/outcome=quarantine`` the quarantine. With
    ``incremental`` the job processes only the event days touched by rows
    received at or after the time that the last completed run reached: those whole days are recomputed
    from the full log and their partitions replaced, so repeats arriving in
    different runs still count once. The point reached is recorded only after
    the tables are written, so a run stopped midway is simply done again.
    """
    root = out or output_dir(spark, base, "curated_app_logs")
    logs = read_table(spark, base, "app_logs")
    since = _read_progress(spark, root) if incremental else None
    ranged = since is not None
    newest = logs.agg(F.max("received_at").cast("string")).first()[0]
    if ranged:
        # rows that arrive at the very time recorded last may be new
        touched = (logs.where(F.col("received_at") >= F.lit(since).cast("timestamp_ntz"))
                   .select(F.to_date("logged_at").alias("__day")).distinct())
        # one row per calendar day touched: bounded by the calendar, not the data
        logs = logs.join(F.broadcast(touched), F.to_date("logged_at") == F.col("__day"),
                         "left_semi")
    ok = readable_json_object("payload")
    rows = logs.dropDuplicates().select(
        *[F.when(ok, F.lower(F.trim("device_type"))).otherwise(F.col("device_type"))
          .alias("device_type") if c == "device_type" else F.col(c) for c in _LOG_COLUMNS],
        (F.col("received_at") > F.col("logged_at") + F.expr("INTERVAL 24 HOURS")).alias("is_late"),
        F.to_date("logged_at").alias("event_date"),
        F.when(ok, F.lit("logs")).otherwise(F.lit("quarantine")).alias("outcome"))
    # adaptive execution splits a large day over several writers and joins small ones
    writer = (rows.hint("rebalance", F.col("outcome"), F.col("event_date")).write
              .partitionBy("outcome", "event_date").mode("overwrite")
              .option("partitionOverwriteMode", "dynamic" if ranged else "static"))
    writer.parquet(root)
    _write_progress(spark, root, newest)
    return curated_app_logs(spark, root).select(*_LOG_COLUMNS, "event_date", "is_late")


def curated_app_logs(spark: SparkSession, root: str, outcome: str = "logs") -> DataFrame:
    """Read the curated app logs written at ``root`` (or, with ``outcome='quarantine'``,
    the quarantined rows)."""
    return (spark.read.schema(_CURATED_LOG_SCHEMA).option("basePath", root)
            .parquet(os.path.join(root, f"outcome={outcome}")))


CURATE_APP_LOGS_SQL = """
SELECT log_id, user_id, session_id, lower(trim(device_type)) AS device_type, event_type, campaign_id,
       logged_at, received_at, payload, CAST(logged_at AS DATE) AS event_date,
       received_at > logged_at + INTERVAL 24 HOUR AS is_late
FROM (SELECT DISTINCT * FROM app_logs)
WHERE json_valid(payload) AND json_type(CAST(payload AS JSON)) = 'OBJECT'
"""
