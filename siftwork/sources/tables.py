"""Declared schemas of the operational tables and a strict Parquet reader.

Every job reads its inputs through :func:`read_table`, which checks the file's
schema against the declaration below before anything runs. A missing column or a
column of another type is an error, so a change upstream fails loudly instead of
producing quietly wrong numbers.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_B = T.LongType()
_I = T.IntegerType()
_S = T.StringType()
_D = T.DateType()
_TS = T.TimestampNTZType()
_M = T.DecimalType(18, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "customers": _schema(
        ("customer_id", _B), ("customer_name", _S), ("first_name", _S), ("last_name", _S),
        ("email", _S), ("account_status", _S), ("region", _S), ("channel", _S),
        ("source", _S), ("signup_date", _D), ("created_at", _TS), ("last_login", _TS),
    ),
    "employees": _schema(
        ("emp_id", _B), ("emp_name", _S), ("department", _S), ("department_id", _B),
        ("job_title", _S), ("manager_id", _B), ("salary", _M), ("status", _S),
        ("hire_date", _D), ("region", _S), ("email", _S),
    ),
    "project_assignments": _schema(
        ("assignment_id", _B), ("employee_id", _B), ("department_id", _B),
        ("project_id", _B), ("role", _S), ("assigned_on", _D),
    ),
    "shop_orders": _schema(
        ("order_id", _B), ("customer_id", _B), ("store_id", _B), ("sales_rep_id", _B),
        ("order_date", _D), ("created_at", _TS), ("status", _S), ("order_subtotal", _M),
        ("order_total", _M), ("order_amount", _M), ("region", _S), ("invoice_number", _B),
        ("product_rating", _I), ("service_rating", _I), ("delivery_rating", _I),
    ),
    "sales_quotas": _schema(
        ("quota_id", _B), ("rep_id", _B), ("quarter_start", _D), ("quota_amount", _M), ("set_on", _D),
    ),
    "order_items": _schema(
        ("order_item_id", _B), ("order_id", _B), ("product_id", _B), ("quantity", _B),
        ("unit_price", _M),
    ),
    "products": _schema(
        ("product_id", _B), ("product_name", _S), ("category", _S), ("unit_price", _M),
        ("is_active", _I), ("launched_on", _D),
    ),
    "courses": _schema(
        ("course_id", _B), ("course_name", _S), ("category", _S), ("level", _S),
        ("price", _M), ("published_on", _D),
    ),
    "enrollments": _schema(
        ("enrollment_id", _B), ("course_id", _B), ("user_id", _B),
        ("discount_applied", _M), ("enrolled_at", _TS), ("status", _S),
    ),
    "payments": _schema(
        ("payment_id", _B), ("account_id", _B), ("customer_id", _B), ("payment_type", _S),
        ("payment_method", _S), ("status", _S), ("payment_date", _D), ("paid_at", _TS),
        ("amount", _M),
    ),
    "subscriptions": _schema(
        ("subscription_id", _B), ("user_id", _B), ("plan_type", _S), ("plan_name", _S),
        ("started_at", _TS), ("ended_at", _TS), ("monthly_fee", _M),
    ),
    "app_logs": _schema(
        ("log_id", _B), ("user_id", _B), ("session_id", _S), ("device_type", _S),
        ("event_type", _S), ("campaign_id", _B), ("logged_at", _TS), ("received_at", _TS),
        ("payload", _S),
    ),
    "watch_history": _schema(
        ("watch_id", _B), ("user_id", _B), ("movie_id", _B), ("watch_time_minutes", _B),
        ("watched_at", _TS), ("device_type", _S),
    ),
}

#: Tables that arrive as raw deliveries; quotas are entered by hand.
RAW_TABLES: tuple[str, ...] = tuple(t for t in SCHEMAS if t != "sales_quotas")


class SchemaMismatch(ValueError):
    """A stored table lacks a declared column or stores it with another type."""


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def check_schema(name: str, actual: T.StructType, declared: T.StructType) -> None:
    found = {f.name: f.dataType for f in actual.fields}
    problems = []
    for field in declared.fields:
        if field.name not in found:
            problems.append(f"missing column {field.name}")
        elif found[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {found[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))


_CHECKED: set[tuple[str, str, int, int]] = set()


def _version(spark: SparkSession, path: str) -> tuple[int, int] | None:
    """Modification time and length of a stored table, from its file system."""
    try:
        jvm = spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        status = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()) \
            .getFileStatus(hpath)
        return int(status.getModificationTime()), int(status.getLen())
    except Exception:
        return None


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one table with its declared schema.

    The stored schema is checked first (from the Parquet footer only), then the
    data is read with the declared schema so that column types never depend on
    inference. The check runs once per stored version of the table (path,
    modification time and length) in this process, so jobs reading the same
    unchanged table do not repeat it.
    """
    path = table_path(base_dir, name)
    declared = SCHEMAS[name]
    version = _version(spark, path)
    key = (name, path, *version) if version else None
    if key is None or key not in _CHECKED:
        check_schema(name, spark.read.parquet(path).schema, declared)
        if key is not None:
            _CHECKED.add(key)
    return spark.read.schema(declared).parquet(path)


def read_tables(spark: SparkSession, base_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, base_dir, n) for n in names]
