"""Shared plumbing of the corpus operators: written intermediate tables, row
keys and connected components."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.session import checkpoint_dir


def written(df: DataFrame) -> DataFrame:
    """The rows as a Parquet table in the session's shared checkpoint folder.

    Later steps read the table instead of computing the rows again, also after
    an executor was lost. The folder's own clean-up removes the files.
    """
    path = f"{checkpoint_dir(df.sparkSession)}/{uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def row_key(id_column: str, text_column: str) -> Column:
    """A join key for a document that also holds if ids are null or repeated.

    Rows with the same id and text share a key, so they get the same result.
    """
    return F.struct(F.col(id_column).alias("id"), F.xxhash64(text_column).alias("text"))


def ascii_lower(text: Column) -> Column:
    """The text with A-Z lower-cased and all else as it is."""
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    only_ascii = F.length(text) == F.octet_length(text)  # there the fast function does the same
    return F.when(only_ascii, F.lower(text)).otherwise(F.translate(text, letters, letters.lower()))


def look_up(rows: DataFrame, facts: DataFrame, key: str, count: str, spread: Column) -> DataFrame:
    """Adds ``fact``, the other columns of ``facts`` for the row's ``key``, or null.

    ``facts`` has one row for each key, and ``count`` says how many rows carry it.
    Fewer than a thousand keys can each hold over a thousandth of the rows; their
    facts are sent to every task, and ``spread``, a hash of the row, deals
    their rows out evenly. So no task reads all rows of a common key.
    """
    total = facts.agg(F.sum(count)).first()[0] or 0
    packed = facts.select(key, F.struct(*(c for c in facts.columns if c != key)).alias("fact"), (F.col(count) * 1000 > total).alias("common"))
    common = packed.where("common").select(key, F.col("fact").alias("near"))
    others = packed.where("not common").select(key, "fact", F.lit(0).cast("long").alias("part"))
    part = F.when(F.col("near").isNull(), 0).otherwise(1 + F.pmod(spread, F.lit(99_991)))
    placed = rows.join(F.broadcast(common), key, "left").withColumn("part", part.cast("long"))
    return placed.join(others, [key, "part"], "left").select(*rows.columns, F.coalesce("near", "fact").alias("fact"))


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node reaches: columns ``node``, ``root``.

    ``edges`` has columns ``a`` and ``b``. Alternates two steps until nothing
    changes: every node hands its smallest neighbour first to its larger
    neighbours, then to its smaller ones. Paths halve, so few rounds do.
    """
    checkpoint_dir(edges.sparkSession)
    edges = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    state = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a")
        edges = small.where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b")).union(least).distinct().checkpoint()
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = now
