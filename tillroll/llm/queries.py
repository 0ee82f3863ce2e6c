"""The corpus operators applied to the tables in a folder. Every query takes
``(spark, data_dir)`` and reads its tables whole."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import contamination, copies, jaccard_join, language, mixing, quality, repeats, toxicity, url_filter, vector_search
from tillroll.llm.url_filter import Rule

#: Hosts and paths with a fixed verdict.
URL_RULES = (
    Rule("allow", "org", "/"), Rule("block", "example.org", "/es/"), Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"), Rule("block", "com", "/de/"),
)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def held_out(id_column: str = "doc_id") -> Column:
    """Marks the quarter of the documents that no model learns from."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string")) % 4 == 2, F.lit(False))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document with the size of its shingle set and its component."""
    return jaccard_join.near_duplicates(_table(spark, data_dir, "documents"))


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's toxicity, learned from the labels outside the held-out quarter."""
    docs = _table(spark, data_dir, "documents")
    known = _table(spark, data_dir, "labels").where(~held_out()).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    weights = toxicity.learn_weights(docs.select("doc_id", "text").join(toxicity.sampled(known), "doc_id"))
    scored = toxicity.score(docs.select("doc_id", "text"), weights)
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's words that also occur in benchmark items; one with a
    twentieth or more of its words hit is contaminated."""
    found = contamination.find_contamination(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        ((F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))).alias("contaminated"),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten largest inner products of every hundredth vector with the others,
    components taken in steps of 1/1024."""
    finite = F.expr("not exists(embedding, x -> x is null or isnan(x) or abs(x) = double('infinity'))")
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * 1024))
    vectors = _table(spark, data_dir, "embeddings").where(finite).select("vec_id", steps.alias("vector"))
    return vector_search.top_products(vectors, F.col("vec_id") % 100 == 0)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's quality, with its source as host and its language as path,
    learned from the labels outside the held-out quarter."""
    labels = _table(spark, data_dir, "labels").where(~held_out())
    return quality.judge_quality(_table(spark, data_dir, "documents"), labels, F.col("source"), F.col("lang"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's language, learned outside the held-out quarter."""
    docs = _table(spark, data_dir, "documents")
    profiles = language.learn_profiles(docs.where(F.col("doc_id").isNotNull() & ~held_out()))
    return language.identify(docs.select("doc_id", "text"), profiles).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def judged_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each page's URL with its host, path, rule and verdict."""
    pages = _table(spark, data_dir, "pages").select("page_id", "url")
    return url_filter.filter_urls(pages, URL_RULES).select("page_id", "host", "path", "rule", "verdict", "ratio")


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents without lines and long passages that an earlier one has, with
    the removed spans and ``n_removed``, the number of characters in them."""
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, span: n + span["end"] - span["start"])
    return _measured(repeats.drop_repeated_lines(_table(spark, data_dir, "documents"))).withColumn("n_removed", removed)


def _measured(docs: DataFrame) -> DataFrame:
    """The documents with ``n_chars`` of what is left of them."""
    return docs.withColumn("n_chars", F.when(F.size("removed") > 0, F.length("text")).otherwise(F.col("n_chars")).cast("long"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A sample of the documents in which large sources, languages and topics
    weigh less: shares of tokens are raised to 0.7."""
    return mix_evenly(_table(spark, data_dir, "documents"))


def mix_evenly(docs: DataFrame) -> DataFrame:
    dimensions = {"source": F.col("source"), "language": F.col("lang"), "topic": mixing.text_form()}
    return mixing.mix(docs, dimensions, dict.fromkeys(dimensions, 0.7))


def documents_without_repeated_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents without runs of lines that an earlier one has."""
    return _measured(repeats.drop_repeated_chunks(_table(spark, data_dir, "documents")))


def equal_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document with the one that stays of those with its text."""
    found = copies.find_copies(_table(spark, data_dir, "documents"))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))
