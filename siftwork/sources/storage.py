"""Where jobs keep the tables they write.

Side outputs (laid-out copies, curated tables, rollups, stream state) live under
the session's shared checkpoint folder, ``spark.checkpoint.dir``, which on a
cluster names storage that every executor can reach. Only a local session with
no such setting gets a private temporary folder.
"""

from __future__ import annotations

import os
import tempfile
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

_LOCAL_ROOTS: dict[int, str] = {}


def shared_root(spark: SparkSession) -> str:
    """The shared folder for this session's written tables and checkpoints."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        sc = spark.sparkContext
        current = sc.getCheckpointDir()
        if current:
            root = os.path.dirname(current.rstrip("/"))
        elif sc.master.startswith("local"):
            key = id(sc)
            if key not in _LOCAL_ROOTS:
                _LOCAL_ROOTS[key] = tempfile.mkdtemp(prefix="siftwork-")
            root = _LOCAL_ROOTS[key]
        else:
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder on shared storage; "
                "jobs write their tables and checkpoints there")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(os.path.join(root, "rdd"))
    return root


def table_dir(spark: SparkSession, *parts: str) -> str:
    """A stable location for a written table, below the shared root."""
    return os.path.join(shared_root(spark), "siftwork", *parts)


def if_written(read: Callable[[], DataFrame]) -> DataFrame | None:
    """The stored table that ``read`` opens, or None if nothing is at its path yet. Any other
    error is raised, so that a table that cannot be read is never taken for a missing one."""
    try:
        return read()
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def source_key(base_dir: str) -> str:
    """A folder name identifying one source folder, so that tables built from
    different sources never share a location. A local path is made absolute; an
    address with a scheme (``s3a://...``) already is."""
    import hashlib

    tail = os.path.basename(os.path.normpath(base_dir)) or "root"
    safe = "".join(ch if ch.isalnum() or ch in "._-" else "_" for ch in tail)
    place = base_dir.rstrip("/") if "://" in base_dir else os.path.abspath(base_dir)
    digest = hashlib.sha1(place.encode()).hexdigest()[:10]
    return f"{safe}-{digest}"


def output_dir(spark: SparkSession, base_dir: str, name: str) -> str:
    """Default location of the table ``name`` built from the tables in ``base_dir``."""
    return table_dir(spark, "tables", source_key(base_dir), name)
