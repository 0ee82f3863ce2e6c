"""Shares of tokens after mixing, and odd rows."""

import warnings

import pytest
from pyspark.sql import functions as F

from tillroll.llm.mixing import mix, text_form

def dimensions():
    return {name: F.col(name) for name in ("source", "lang", "topic")}


def test_shares_meet_the_targets(spark):
    docs = spark.range(60_000).select(
        F.col("id").alias("doc_id"), F.repeat(F.lit("word "), (F.col("id") % 7 + 1).cast("int")).alias("text"), F.when(F.col("id") % 10 < 7, "big").otherwise("small").alias("source"),
        F.when(F.hash("id") % 3 == 0, "de").when(F.hash("id") % 3 == 1, None).otherwise("en").alias("lang"), (F.xxhash64("id") % 4).alias("topic"), F.lit(1).alias("weight"),
    )
    targets = {"source": {"big": 0.4, "small": 0.6}, "lang": 0.0, "topic": 0.5}
    drawn = mix(docs, dimensions(), targets, keep=0.25).withColumn("n", F.size(F.split(F.trim("text"), " "))).cache()
    total = drawn.agg(F.sum("n")).first()[0]
    share = lambda c: {r[0]: r[1] / total for r in drawn.groupBy(c).agg(F.sum("n")).collect()}
    assert abs(share("source")["big"] - 0.4) < 0.02
    assert all(abs(x - 1 / 3) < 0.02 for x in share("lang").values()) and len(share("lang")) == 3
    assert abs(total / docs.agg(F.sum(F.size(F.split(F.trim("text"), " ")))).first()[0] - 0.25) < 0.02 and "weight" in drawn.columns
    assert drawn.count() == mix(docs.repartition(7), dimensions(), targets, keep=0.25).count()


def test_odd_rows(spark):
    rows = [(1, "a b", None, "en", "x"), (1, "a b", None, "en", "x"), (None, "a b", "s", "en", "x"), (2, None, "s", "en", "x"), (3, " ", "s", "en", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, topic string")
    assert mix(docs, dimensions(), {"source": 1.0, "lang": 1.0, "topic": 1.0}, keep=1.0).count() == 3
    assert mix(docs, dimensions(), {"source": {"s": 1.0}, "lang": 1.0, "topic": 1.0}, keep=1.0).count() == 1
    assert mix(docs.limit(0), dimensions(), {"source": 0.5, "lang": 0.5, "topic": 0.5}).count() == 0
    assert {r[0] for r in docs.select(text_form()).collect()} == {"empty", "listing"}


def test_targets_that_exclude_each_other_are_reported(spark):
    """Source and language always go together here, so their shares can't differ."""
    docs = spark.createDataFrame([(i, "a b", "s" if i % 2 else "t", "en" if i % 2 else "de") for i in range(40)], "doc_id long, text string, source string, lang string")
    both = {name: F.col(name) for name in ("source", "lang")}
    with pytest.warns(UserWarning, match="after 2 rounds"):
        mix(docs, both, {"source": {"s": 0.9, "t": 0.1}, "lang": {"en": 0.1, "de": 0.9}}, max_rounds=2)
    with warnings.catch_warnings():
        warnings.filterwarnings("error", message="token shares")
        mix(docs, both, {"source": {"s": 0.9, "t": 0.1}, "lang": {"en": 0.9, "de": 0.1}}, max_rounds=2)
