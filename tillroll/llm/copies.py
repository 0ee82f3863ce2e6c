"""Documents with equal texts, found by comparing whole texts."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.stages import ascii_lower, look_up, written

#: Parts in which copies of a text are merged before the parts are.
SALTS = 64


def _sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def _texts(docs: DataFrame, id_column: str, text_column: str, digest: Callable[[Column], Column]) -> DataFrame:
    rows = docs.select(F.col(id_column).alias("id"), ascii_lower(F.coalesce(F.col(text_column), F.lit(""))).alias("text"))
    return rows.withColumn("digest", digest(F.col("text")))


def find_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", digest: Callable[[Column], Column] = _sha256) -> DataFrame:
    """Finds the group of equal texts that each document belongs to.

    Texts are equal if they are identical once A-Z are lower-cased; null counts
    as empty. Every task first merges its own copies, the remaining ones are
    merged in salted groups of a digest, and the winners of these over all, so no
    task reads every copy of a common text. Each step compares whole texts;
    digests only lead to the groups. Should different texts share a digest, the
    texts themselves take its place.

    Returns a row for each row: its id, ``keep_id``, the largest id of the group,
    ``group_size``, ``kept``, whether the row has that id, and ``digest``. Null
    ids come after all others; rows that repeat the id that stays are all marked
    as kept.
    """
    texts = _texts(docs, id_column, text_column, digest)
    salted = texts.withColumn("salt", F.spark_partition_id() % SALTS).groupBy("digest", "salt", "text").agg(F.max("id").alias("id"), F.count("*").alias("n"))
    winners = salted.repartition("digest").groupBy("digest", "text").agg(F.max("id").alias("id"), F.sum("n").alias("n"))
    groups = winners.groupBy("digest").agg(F.max("id").alias("keep_id"), F.sum("n").alias("group_size"), F.count("*").alias("texts"))
    groups = written(groups.where("group_size > 1"))
    if not groups.where("texts > 1").isEmpty():
        return find_copies(docs, id_column, text_column, lambda text: text).withColumn("digest", digest(F.col("digest")))
    found = look_up(texts.select("id", "digest"), groups, "digest", "group_size", F.xxhash64("id"))
    alone = F.col("fact").isNull()
    keep = F.when(alone, F.col("id")).otherwise(F.col("fact.keep_id"))
    return found.select(
        F.col("id").alias(id_column), keep.alias("keep_id"), F.coalesce("fact.group_size", F.lit(1)).cast("long").alias("group_size"),
        F.col("id").eqNullSafe(keep).alias("kept"), "digest",
    )


def drop_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents that stay when each group of equal texts keeps the one with
    the largest id, once if its row is repeated."""
    found = find_copies(docs, id_column, text_column)
    key = lambda digest: F.struct(F.col(id_column).alias("id"), digest.alias("digest")).alias("key")
    kept = found.where("kept").select(key(F.col("digest"))).distinct()
    rows = docs.select(F.struct("*").alias("doc"), key(_sha256(ascii_lower(F.coalesce(F.col(text_column), F.lit(""))))))
    return rows.join(kept, "key").dropDuplicates(["key"]).select("doc.*")
