"""Benchmark passages in training documents, found by winnowed fingerprints."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.stages import row_key

#: Words of a shared span that counts, and of the hashed sequences within it.
#: Of any SPAN - GRAM + 1 neighbouring sequences the smallest hash is kept, so
#: every shared span has a fingerprint in common.
SPAN, GRAM = 13, 7
#: Words handled in one row. Texts are cut into short overlapping segments, as
#: the rows of fingerprints each carry the words of their segment.
SEGMENT = 64

_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: The low bits of a fingerprint hold its position within the segment.
_POSITION = (1 << 8) - 1


def _lower(text: str) -> Column:
    return F.translate(F.col(text), ascii_uppercase, ascii_lowercase)


def _segments(rows: DataFrame) -> DataFrame:
    """Columns ``text`` turned into ``words``, with ``base``, the number of
    words before the segment. Neighbours overlap by one word less than a span.

    Here and below, arrays that are never empty are exploded by the outer
    form: for the other one, Spark would compute them twice to filter first.
    """
    words = rows.withColumn("words", F.array_remove(F.split(_lower("text"), _SEPARATORS, -1), "")).drop("text")
    starts = F.sequence(F.lit(0), F.greatest(F.size("words") - 1, F.lit(0)), F.lit(SEGMENT))
    segment = lambda at: F.struct(at.alias("base"), F.slice("words", at + 1, SEGMENT + SPAN - 1).alias("words"))
    kept = [c for c in rows.columns if c != "text"]
    return words.select(*kept, F.transform(starts, segment).alias("segments")).select(*kept, F.inline_outer("segments"))


def _fingerprinted(segments: DataFrame) -> DataFrame:
    """A row for each fingerprint: ``at``, its first word, and ``print``."""
    gram = lambda i: F.xxhash64(F.slice("words", i, GRAM)).bitwiseAND(F.lit(~_POSITION)).bitwiseOR(i.cast("long"))
    least = lambda i: F.array_min(F.slice("grams", i, SPAN - GRAM + 1))
    hashed = segments.where(F.size("words") >= SPAN).withColumn("grams", F.transform(F.sequence(F.lit(1), F.greatest(F.size("words") - GRAM + 1, F.lit(1))), gram))
    kept = hashed.withColumn("kept", F.array_distinct(F.transform(F.sequence(F.lit(1), F.greatest(F.size("grams") - SPAN + GRAM, F.lit(1))), least))).drop("grams")
    rows = kept.withColumn("print", F.explode_outer("kept")).drop("kept")
    return rows.withColumn("at", F.col("print").bitwiseAND(F.lit(_POSITION)).cast("int")).withColumn("print", F.col("print").bitwiseAND(F.lit(~_POSITION)))


def _span_hits(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Shared spans around common fingerprints, ``start`` and ``length`` in words."""
    items = _fingerprinted(items).select("item", "print", F.col("at").alias("item_at"), F.col("words").alias("item_words"))
    reach = SPAN - GRAM
    pairs = _fingerprinted(docs).join(items, "print").withColumn("back", F.least("at", "item_at", F.lit(reach + 1)) - 1)
    part = lambda words, at: F.slice(words, F.col(at) - F.col("back"), F.col("back") + SPAN)
    pairs = pairs.select("key", "base", "item", "at", "back", F.zip_with(part("words", "at"), part("item_words", "item_at"), lambda a, b: F.coalesce(a == b, F.lit(False))).alias("same"))
    before, after = F.reverse(F.slice("same", 1, F.col("back"))), F.slice("same", F.col("back") + 1, SPAN)
    run = lambda flags: F.when(F.array_position(flags, False) > 0, F.array_position(flags, False).cast("int") - 1).otherwise(F.size(flags))
    found = pairs.select("key", "base", "item", "at", run(before).alias("left"), run(after).alias("right")).where(f"left + right >= {SPAN}")
    return found.select("key", "item", F.expr("base + at - left").alias("start"), F.expr("left + right").alias("length"))


def _short_hits(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Occurrences of whole items that are shorter than a span, looked up by
    their longest word."""
    longest = F.array_max(F.transform("words", lambda w, i: F.struct(F.length(w).alias("size"), (-i).alias("i"), w.alias("word"))))
    items = items.where((F.size("words") < SPAN) & (F.col("base") == 0)).select("item", F.col("words").alias("item_words"), longest.alias("anchor"))
    items = items.select("item", "item_words", F.col("anchor.word").alias("word"), (-F.col("anchor.i")).alias("offset"))
    rows = docs.select("key", "base", "words", F.posexplode_outer("words").alias("at", "word")).join(items, "word").where("at >= offset")
    same = F.slice("words", F.greatest(F.col("at") - F.col("offset"), F.lit(0)) + 1, F.size("item_words")) == F.col("item_words")
    return rows.where(same).select("key", "item", F.expr("base + at - offset + 1").alias("start"), F.size("item_words").alias("length"))


def _measured(docs: DataFrame, benchmark: DataFrame, id_column: str, text_column: str, item_column: str) -> DataFrame:
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), row_key(id_column, text_column).alias("key"))
    segments = _segments(rows.select("key", "text"))
    items = _segments(benchmark.select(F.col(item_column).cast("string").alias("item"), F.col("text")))
    hits = _span_hits(segments, items).union(_short_hits(segments, items))
    word = F.explode(F.expr("sequence(start, start + length - 1)"))
    hits = hits.select("key", "item", word.alias("word")).groupBy("key").agg(F.size(F.collect_set("word")).alias("n_hit"), F.sort_array(F.collect_set("item")).alias("items"))
    counted = rows.select("id", "key", F.coalesce(F.regexp_count(_lower("text"), F.lit(_WORD)), F.lit(0)).cast("long").alias("n_words"))
    return counted.join(hits, "key", "left").withColumn("n_hit", F.coalesce("n_hit", F.lit(0)).cast("long"))


def find_contamination(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text", item_column: str = "item_id") -> DataFrame:
    """How much of each document occurs in the items of a benchmark.

    Words are runs of ASCII letters and digits and of all other characters
    beyond ASCII; A-Z are lower-cased. A word is hit if it lies in 13
    neighbouring words that also follow each other in an item, or in the
    whole of a shorter item. No such span is missed.

    Returns a row for each document: its id, ``n_words``, ``n_hit`` and
    ``items``, the ids of the items found in it as sorted strings. Null texts
    have no words. Rows with the same id and text get the same result. Null
    and empty items match nothing, and an item without an id counts for
    ``n_hit`` only.

    The fingerprints of the benchmark are joined with those of the documents;
    Spark broadcasts them as long as they are small.
    """
    found = _measured(docs, benchmark, id_column, text_column, item_column)
    return found.select(F.col("id").alias(id_column), "n_words", "n_hit", F.coalesce("items", F.array().cast("array<string>")).alias("items"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, share: float = 0.05, id_column: str = "doc_id", text_column: str = "text", item_column: str = "item_id") -> DataFrame:
    """The documents of which less than ``share`` of the words are hit, as
    ``find_contamination`` counts them. Texts without words stay."""
    found = _measured(docs, benchmark, id_column, text_column, item_column)
    bad = found.where((F.col("n_hit") > 0) & (F.col("n_hit") >= share * F.col("n_words"))).select("key").distinct()
    rows = docs.select(F.struct("*").alias("doc"), row_key(id_column, text_column).alias("key"))
    return rows.join(bad, "key", "left_anti").select("doc.*")
