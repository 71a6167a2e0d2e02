"""Data-quality reports over the raw tables: repeated deliveries and broken references."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siftwork.sources.tables import RAW_TABLES, read_table

# (child table, child column, parent table, parent column) for every reference checked.
REFERENCES: tuple[tuple[str, str, str, str], ...] = (
    ("shop_orders", "customer_id", "customers", "customer_id"),
    ("payments", "customer_id", "customers", "customer_id"),
    ("subscriptions", "user_id", "customers", "customer_id"),
    ("enrollments", "user_id", "customers", "customer_id"),
    ("app_logs", "user_id", "customers", "customer_id"),
    ("watch_history", "user_id", "customers", "customer_id"),
    ("shop_orders", "sales_rep_id", "employees", "emp_id"),
    ("employees", "manager_id", "employees", "emp_id"),
    ("project_assignments", "employee_id", "employees", "emp_id"),
    ("order_items", "order_id", "shop_orders", "order_id"),
    ("order_items", "product_id", "products", "product_id"),
    ("enrollments", "course_id", "courses", "course_id"),
)


def repeat_counts(df: DataFrame, name: str) -> DataFrame:
    """One row: the table's rows, its distinct rows (NULLs equal) and the repeats.

    One pass: rows are grouped by all their columns (partially per partition
    before the shuffle), then the groups and their sizes are added up.
    """
    groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__n"))
    return groups.agg(F.sum("__n").alias("row_count"), F.count(F.lit(1)).alias("distinct_rows")
                      ).select(
        F.lit(name).alias("table_name"),
        F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count"), "distinct_rows",
        (F.coalesce("row_count", F.lit(0)) - F.col("distinct_rows")).cast("bigint").alias(
            "repeated_rows"))


def duplicate_delivery_report(spark: SparkSession, base: str) -> DataFrame:
    """For every raw table, how many rows repeat another row verbatim."""
    parts = [repeat_counts(read_table(spark, base, t), t) for t in RAW_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


DUPLICATE_DELIVERY_REPORT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS row_count, "
    f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS distinct_rows, "
    f"(SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) "
    f"AS repeated_rows" for t in RAW_TABLES)


def reference_counts(children: list[tuple[str, str, DataFrame]], parent: DataFrame,
                     parent_column: str) -> DataFrame:
    """Per reference to one parent key: child rows, NULL references, dangling references.

    The references of every child table that points at this parent are stacked
    with their (table, column) tag and matched against the parent's distinct
    keys in one join, so each parent table is read and shuffled once however
    many tables point at it.
    """
    keys = parent.select(F.col(parent_column).alias("__ref")).where(
        F.col("__ref").isNotNull()).distinct().withColumn("__found", F.lit(True))
    tag = ["child_table", "child_column"]
    refs, names = None, []
    for name, column, child in children:
        part = child.select(F.lit(name).alias(tag[0]), F.lit(column).alias(tag[1]),
                            F.col(column).alias("__ref"))
        refs = part if refs is None else refs.unionByName(part)
        names.append(F.struct(F.lit(name).alias(tag[0]), F.lit(column).alias(tag[1])))
    # one row per value, however often it is referred to
    counted = refs.groupBy(*tag, "__ref").agg(F.count(F.lit(1)).alias("__n"))
    missing = F.col("__ref").isNull()
    nulls = counted.where(missing).withColumn("__found", F.lit(None).cast("boolean"))
    matched = counted.where(~missing).join(keys, "__ref", "left").unionByName(nulls)
    total = lambda cond: F.coalesce(F.sum(F.when(cond, F.col("__n"))), F.lit(0)).cast("bigint")
    sums = matched.groupBy(*tag).agg(
        total(F.lit(True)).alias("rows_checked"), total(missing).alias("null_refs"),
        total(~missing & F.col("__found").isNull()).alias("orphan_refs"))
    # an empty child table still reports zeros
    listed = parent.sparkSession.range(1).select(F.inline(F.array(*names)))
    return listed.join(sums, tag, "left").select(
        *tag, *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                for c in ("rows_checked", "null_refs", "orphan_refs")])


def orphan_reference_report(spark: SparkSession, base: str) -> DataFrame:
    """For each reference between tables, rows pointing at nothing or at a missing row."""
    by_parent: dict[tuple[str, str], list[tuple[str, str, DataFrame]]] = {}
    for c, cc, p, pc in REFERENCES:
        by_parent.setdefault((p, pc), []).append((c, cc, read_table(spark, base, c)))
    out = None
    for (p, pc), children in by_parent.items():
        part = reference_counts(children, read_table(spark, base, p), pc)
        out = part if out is None else out.unionByName(part)
    return out


ORPHAN_REFERENCE_REPORT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS child_table, '{cc}' AS child_column, count(*) AS rows_checked, "
    f"count(*) FILTER (WHERE {cc} IS NULL) AS null_refs, "
    f"count(*) FILTER (WHERE {cc} IS NOT NULL AND {cc} NOT IN "
    f"(SELECT {pc} FROM {p} WHERE {pc} IS NOT NULL)) AS orphan_refs FROM {c}"
    for c, cc, p, pc in REFERENCES)
