"""Language profiles on held-out texts and odd rows."""

from pyspark.sql import functions as F

from tests.conftest import data_dir
from tillroll.llm.language import identify, learn_profiles


def test_held_out_accuracy(spark):
    docs = spark.read.parquet(data_dir("sf0.01") + "/documents.parquet").withColumn("held", F.crc32(F.col("doc_id").cast("string")) % 4 == 2)
    found = identify(docs.where("held"), learn_profiles(docs.where("not held")))
    right, least, n = found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.min("score"), F.count("*")).first()
    assert n > 200 and right > 0.98 and least > 0


def test_odd_rows(spark):
    learned = spark.createDataFrame([("the cat sat on the mat", "en"), ("die Katze saß dort", "de"), (None, "fr"), ("no label", None)], "text string, lang string")
    profiles = learn_profiles(learned)
    assert list(profiles) == ["de", "en"]
    docs = spark.createDataFrame([(None, 1, "a"), ("", 2, "a"), ("12 !?", 3, "a"), ("THE CAT", None, None), ("Katze " * 300_000, 5, "a")], "text string, score int, found string")
    rows = identify(docs, profiles).collect()
    assert [r.lang_pred for r in rows] == ["und", "und", "und", "en", "de"] and all(0 <= r.score <= 1 for r in rows)
    assert rows[0].asDict().keys() == {"text", "found", "lang_pred", "score"}
    assert identify(docs.limit(0), profiles).count() == 0
    assert identify(docs, learn_profiles(learned.limit(0))).where("lang_pred <> 'und'").count() == 0
