"""A pipeline from raw documents to a training mix.

Each stage takes ``(spark, docs, data_dir)`` and returns the documents that go
on. ``run`` applies them in order and writes the documents after each one, so a
stage can be repeated without those before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import contamination, jaccard_join, language, queries, repeats
from tillroll.llm.stages import written


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Fills in missing languages, and drops documents whose language cannot be
    told: those without letters."""
    found = language.identify(docs, language.learn_profiles(docs)).where("lang_pred <> 'und'")
    return found.withColumn("lang", F.coalesce("lang", "lang_pred")).select(*docs.columns)


def unrepeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Removes runs of lines that an earlier document has, and documents of
    which nothing is left."""
    cleaned = repeats.drop_repeated_chunks(docs).where(r"text rlike '\\S'")
    return cleaned.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return jaccard_join.first_of_each_group(docs)


def uncontaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that hold benchmark passages."""
    return contamination.drop_contaminated(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def mixed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Samples the documents so that large sources, languages and topics weigh less."""
    return queries.mix_evenly(docs)


STAGES = [
    ("language identification", known_language),
    ("repeated lines", unrepeated_lines),
    ("near duplicates", one_of_each_group),
    ("benchmark contamination", uncontaminated),
    ("source mixing", mixed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents under ``data_dir`` after all stages."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = written(stage(spark, docs, data_dir))
    return docs
