"""Copies of a table laid out for one access pattern, the columnar stand-in for an index.

The copy is partitioned into folders by the low-cardinality equality columns
(so a filter on them lists only matching folders) and sorted inside each file
by the range columns (so Parquet row-group statistics let the reader skip row
groups outside the range). Range partitioning before the write spreads a hot
folder value over several tasks by its range column instead of sending it to
one task, and each task writes to few folders.

Row-group statistics on ``TIMESTAMP_NTZ`` columns are not used for skipping by
the Parquet reader, so callers sort and filter on a derived ``DATE`` column
next to the exact timestamp predicate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def write_clustered(df: DataFrame, path: str, partition_by: Sequence[str], sort_by: Sequence[str],
                    include: Sequence[str] | None = None, files_per_write: int | None = None,
                    ) -> T.StructType:
    """Write ``df`` to ``path``, replacing what is there, laid out for one access pattern.

    ``partition_by`` become folders, ``sort_by`` orders rows inside each file,
    and ``include`` (when given) narrows the copy to those payload columns plus
    the layout columns. Returns the schema to read the copy back with, so that
    folder values are never re-inferred as other types.
    """
    cols = list(dict.fromkeys([*(include or df.columns), *partition_by, *sort_by]))
    data = df.select(*cols)
    keys = [F.col(c) for c in [*partition_by, *sort_by]]
    n = files_per_write or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    laid = data.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
    (laid.write.mode("overwrite").option("partitionOverwriteMode", "static")
     .partitionBy(*partition_by).parquet(path))
    by_name = {f.name: f for f in data.schema.fields}
    ordered = [c for c in cols if c not in partition_by] + list(partition_by)
    return T.StructType([by_name[c] for c in ordered])


def read_clustered(spark, path: str, schema: T.StructType) -> DataFrame:
    """Read a laid-out copy back with its declared schema."""
    return spark.read.schema(schema).parquet(path)
