"""Customers entered more than once, mapped to one person each."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from siftwork.operators.components import components, settled
from siftwork.sources.tables import read_table


def one_edit_keys(text: str) -> Column:
    """The text, and at each position n the text without its n-th character. Texts that differ by one
    inserted, removed or replaced character share such a key, at the same position or at position 0 of one."""
    c = F.col(text)
    shorter = F.transform(F.sequence(F.lit(1), F.greatest(F.length(c), F.lit(1))), lambda i: F.concat(
        F.substring(c, F.lit(1), i - 1), F.substring(c, i + 1, F.length(c))))
    return F.concat(F.array(c), shorter)


def _near(a: str, b: str) -> Column:
    return F.levenshtein(F.col(a), F.col(b), 1) >= 0


def _near_pairs(texts: DataFrame, text: str, id: str) -> DataFrame:
    """Pairs of ids ``a`` < ``b`` whose texts, all different, differ by one edit, and a few whose keys have equal hashes.

    There are many keys and few are shared, so only their hashes are shuffled, once, and a window
    pairs those that meet. A key is shared by no more texts than there are ways to add one character.
    """
    keys = texts.select(id, F.posexplode(one_edit_keys(text)).alias("at", "key")).select(
        F.struct(F.col(id).alias("id"), "at").alias("y"), F.xxhash64("key").alias("key"))
    earlier = Window.partitionBy("key").orderBy("y").rowsBetween(Window.unboundedPreceding, -1)
    met = keys.withColumn("others", F.collect_list("y").over(earlier)).select("y", F.explode("others").alias("x"))
    return met.where("x.id < y.id AND (x.at = y.at OR x.at = 0 OR y.at = 0)").select(
        F.col("x.id").alias("a"), F.col("y.id").alias("b")).distinct()


def customer_identities(spark: SparkSession, base: str) -> DataFrame:
    """Map every customer to the smallest ``customer_id`` of the same person.

    Customers match if their emails are equal, or if emails and names each differ by one edit at
    most, ignoring case and surrounding spaces; chains of matches make one person. Customers
    with equal emails are merged first, so only different emails are compared, and only those that
    share a key of :func:`one_edit_keys`. Names of two near emails are matched by the same keys.
    """
    rows = read_table(spark, base, "customers").select(
        "customer_id", F.lower(F.trim("customer_name")).alias("name"), F.lower(F.trim("email")).alias("email"))
    mailed = rows.where("email <> ''")
    emails = mailed.groupBy("email").agg(F.min("customer_id").alias("first"))
    near = settled(_near_pairs(emails, "email", "first").join(emails.toDF("email_a", "a"), "a")
                   .join(emails.toDF("email_b", "b"), "b").where(_near("email_a", "email_b")))
    names = mailed.select("email", "name").distinct()
    left, right = (near.join(names.toDF(f"email_{x}", f"name_{x}"), f"email_{x}").select(
        "a", "b", f"name_{x}", F.explode(one_edit_keys(f"name_{x}")).alias("key")) for x in "ab")
    # the keys are many times larger than the names they are made of, too large to broadcast
    links = left.hint("merge").join(right, ["a", "b", "key"]).where(_near("name_a", "name_b")).select("a", "b").distinct()
    person = F.coalesce("component_id", "first", "customer_id").alias("person_id")
    people = rows.join(emails, "email", "left").join(
        components(links).withColumnRenamed("id", "first"), "first", "left").select("customer_id", person)
    sizes = people.groupBy("person_id").agg(F.count(F.lit(1)).alias("account_count"))
    return people.join(sizes, "person_id").select("customer_id", "person_id", "account_count")


CUSTOMER_IDENTITIES_SQL = """
WITH RECURSIVE c AS (SELECT customer_id AS id, lower(trim(customer_name)) AS name,
                            nullif(lower(trim(email)), '') AS email FROM customers),
match AS (SELECT a.id AS a, b.id AS b FROM c a JOIN c b ON a.email = b.email OR (
            abs(length(a.email) - length(b.email)) <= 1 AND levenshtein(a.email, b.email) <= 1
            AND levenshtein(a.name, b.name) <= 1)),
reach AS (SELECT id AS a, id AS b FROM c
          UNION SELECT r.a, m.b FROM reach r JOIN match m ON r.b = m.a)
SELECT a AS customer_id, min(b) AS person_id, count(*) AS account_count FROM reach GROUP BY a
"""
