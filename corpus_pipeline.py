"""From raw documents to sampled training pieces, in five stages.

Each stage takes (spark, documents, folder of the tables) and returns documents again; the last
one returns their pieces. :func:`run` writes each result to the shared folder and starts
the next stage from there.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siftwork.llm import jaccard, language, mixing, pieces, repeats
from siftwork.llm.common import read
from siftwork.sources.storage import table_dir

#: A text of some length whose likeliest language has a lower probability is in none of the known
#: languages. With four of them, 99.9 % of clean texts reached this score, and most texts of random
#: letters did not.
LEAST_SCORE = 0.52
#: Texts with fewer characters are too short to be rejected by their score.
SHORT = 40


def keep_known_languages(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop texts without letters or in no known language, and fill in missing languages. Null
    texts have no letters. Repeated rows are judged alike."""
    model = language.fit(docs)
    named = language.identify(docs, model)
    sure = (F.col("score") >= LEAST_SCORE) | (F.length("text") < SHORT)
    return named.where((F.col("lang_pred") != language.UNKNOWN) & sure).withColumn(
        "lang", F.coalesce("lang", "lang_pred")).select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Of near-duplicate documents, keep the one with the smallest id.

    Documents are told apart by id and text, so different texts with one id stay, and of
    repeated rows one does. Null texts and texts without words are like no other text.
    """
    keyed = docs.withColumn("__row", F.xxhash64("doc_id", "text"))
    groups = jaccard.near_duplicates(keyed.select(F.col("__row").alias("doc_id"), "text"))
    ids = keyed.select("__row", "doc_id").distinct()
    kept = ids.join(groups.select(F.col("doc_id").alias("__row"), "component_id").distinct(), "__row").groupBy(
        "component_id").agg(F.min_by("__row", F.struct(F.col("doc_id").isNull(), "doc_id", "__row")).alias("__row"))
    return keyed.join(kept, "__row").dropDuplicates(["__row"]).select(docs.columns)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Cut passages that an earlier document has. Documents of which nothing is left go."""
    cut = repeats.remove_repeats(docs, rejoin=False).where("n_removed < n_words or n_removed = 0")
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(
        docs.columns)


def mix(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Repeat documents of small sources until each source has its tempered share. The rows are in
    the order of their blocks, each of which is a permutation."""
    return mixing.mix_sources(docs).orderBy("block", "block_order").select(docs.columns)


def write_in_pieces(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Two distinct segmentations of each text, in place of the text. A document that the mixture
    repeats is segmented anew each time."""
    numbered = docs.withColumn("__place", F.monotonically_increasing_id())
    return pieces.encode_samples(numbered, key="__place").drop("text", "__place")


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("repeated_passages", remove_repeated_passages),
    ("source_mix", mix),
    ("pieces", write_in_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``."""
    docs, place = read(spark, sf_dir, "documents"), table_dir(spark, "corpus", uuid.uuid4().hex)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{place}/{name}")
        docs = spark.read.parquet(f"{place}/{name}")
    return docs
