"""Equal-sized shards by histogram sort."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from siftwork.llm.common import cut_points, hash_key, read, settled, without

#: Bytes that a record takes in a shard besides its text.
RECORD_BYTES = 16
#: Rows numbered by one window partition.
SLOT_ROWS = 50_000


def shard_by_bytes(docs: DataFrame, shards: int, tolerance: float = 0.002) -> DataFrame:
    """Deal documents into ``shards`` shards of nearly equal size in bytes.

    Rows are ordered by a key made of hashes of their text and ``doc_id``. The bytes
    below candidate keys are counted exactly, and the candidates refined, until each
    border between shards is within ``tolerance`` of a shard's size. Then the rows are
    exchanged once. Copies of a text lie next to each other in that order, so they
    share a shard unless a border must fall among them; a group of copies larger than
    a shard is spread over several.

    Returns the columns of ``docs`` with ``size`` (UTF-8 bytes of the text and
    16 for the record), ``shard`` (from 0) and ``slot`` (from 0 without gaps in each
    shard). Input columns of those names are replaced. A null text has no bytes, null
    ids are ordinary values, repeated rows get a slot each, and an empty table stays
    empty.
    """
    docs = without(docs, "size", "shard", "slot", "__key", "__part", "__before")
    rows = docs.select(
        "*", (F.coalesce(F.octet_length("text"), F.lit(0)) + RECORD_BYTES).cast("long").alias("size"),
        hash_key(F.coalesce("text", F.lit("")), F.col("doc_id")).alias("__key"))
    keyed = settled(rows.select(F.lit(0).alias("group"), F.col("__key").alias("key"),
                                F.col("size").alias("weight")))
    total, count = keyed.agg(F.coalesce(F.sum("weight"), F.lit(0)), F.count("*")).first()
    borders = cut_points(keyed, {0: [total * i / shards for i in range(1, shards)]},
                         tolerance * total / shards)[0] if count else []
    shard = F.lit(0)
    if borders:
        shard = F.size(F.filter(F.array(*map(F.lit, borders)), lambda b: b <= F.col("__key")))

    parts = count // (shards * SLOT_ROWS) + 1
    rows = rows.select("*", shard.cast("int").alias("shard"),
                       F.pmod(F.xxhash64("doc_id", "__key"), F.lit(parts)).alias("__part"))
    earlier = Window.partitionBy("shard").orderBy("__part").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = rows.groupBy("shard", "__part").count().select(
        "shard", "__part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("__before"))
    within = Window.partitionBy("shard", "__part").orderBy("__key", "doc_id")
    return (rows.join(offsets, ["shard", "__part"])
            .withColumn("slot", F.col("__before") + F.row_number().over(within) - 1)
            .select(*[F.col(f"`{c}`") for c in docs.columns], "size", "shard", "slot"))


def document_shards(spark: SparkSession, base: str) -> DataFrame:
    """Shards 0 to 39 of equal bytes for all ``documents``, with a checksum of each text."""
    docs = read(spark, base, "documents").select(
        "doc_id", "text", F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"))
    return shard_by_bytes(docs, 40).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
