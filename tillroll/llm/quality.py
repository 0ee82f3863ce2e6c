"""Document quality from a text's form and from the record of its site."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.stages import written

#: Steps into which each trait, a share from 0 to 1, is divided.
STEPS = 20


def traits(text: str) -> dict[str, Column]:
    """Shares that tell prose from tables, noise and shouting."""
    length = F.greatest(F.length(text), F.lit(1))
    letters = F.length(F.regexp_replace(text, r"\P{L}+", ""))
    words = F.split(F.lower(F.trim(text)), r"\s+")
    return {
        "letters": letters / length,
        "capitals": F.length(F.regexp_replace(text, r"\P{Lu}+", "")) / F.greatest(letters, F.lit(1)),
        "symbols": F.length(F.regexp_replace(text, r"[\p{L}\p{N}\s.,;:'\"()?-]+", "")) / length,
        "variety": F.size(F.array_distinct(words)) / F.greatest(F.size(words), F.lit(1)),
        "words": F.least(F.log2(F.size(words) + F.lit(1)) / 20, F.lit(1.0)),
    }


def _logit(p: Column) -> Column:
    return F.log(p / (1 - p))


def judge_quality(
    docs: DataFrame, labels: DataFrame, host: Column, path: Column, id_column: str = "doc_id", text_column: str = "text",
    label_column: str = "quality", strength: float = 20.0, least: float = 0.5,
) -> DataFrame:
    """Scores each document and says whether to keep it.

    The evidence of the text is a naive Bayes classifier over its traits. The
    prior is the record of the place that it comes from: the share of good
    documents among the labelled ones of its path, drawn towards that of the
    host, which is drawn towards that of all. ``strength`` is the number of
    documents that the wider share counts for, so sparse sites follow it.

    ``labels`` has an id and 1 for good or 0 for bad; null labels are skipped,
    and the largest counts if an id has several. Returns a row for each
    document: its id, ``site_score``, ``score`` (both from 0 to 1) and ``keep``,
    whether the score is ``least`` or more. A null text counts as an empty one.
    Without labels every score is 0.5.
    """
    text = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"), host.cast("string").alias("host"), path.cast("string").alias("path"))
    steps = F.array(*(F.round(x * STEPS).cast("int") for x in traits("text").values()))
    rows = written(text.select("id", F.struct(F.coalesce("host", F.lit("")).alias("host")).alias("host"), F.struct(F.coalesce("host", F.lit("")).alias("host"), F.coalesce("path", F.lit("")).alias("path")).alias("path"), steps.alias("steps")))
    known = labels.select(F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("good")).dropna().groupBy("id").agg(F.max("good").alias("good"))
    known = written(rows.join(known, "id"))

    good, bad = (known.agg(F.coalesce(F.sum("good"), F.lit(0)), F.count("*") - F.coalesce(F.sum("good"), F.lit(0))).first())
    prior = (good + 1) / (good + bad + 2)
    seen = known.select("good", F.posexplode("steps").alias("trait", "step")).groupBy("trait", "step").agg(F.sum("good").alias("good"), F.sum(1 - F.col("good")).alias("bad"))
    share = lambda n, total: (F.col(n) + 0.5) / (total + 0.5 * STEPS)
    evidence = {(r.trait, r.step): r.weight for r in seen.select("trait", "step", F.log(share("good", good) / share("bad", bad)).alias("weight")).collect()}
    count = len(traits("text"))
    weights = F.lit([[float(evidence.get((t, s), 0.0)) for s in range(STEPS + 1)] for t in range(count)])
    total = sum((F.get(weights[t], F.col("steps")[t]) for t in range(count)), F.lit(0.0))

    record = lambda by: known.groupBy(by).agg(F.sum("good").alias(f"{by}_good"), F.count("*").alias(f"{by}_n"))
    placed = rows.join(record("host"), "host", "left").join(record("path"), "path", "left").na.fill(0, ["host_good", "host_n", "path_good", "path_n"])
    shrunk = lambda by, towards: (F.col(f"{by}_good") + strength * towards) / (F.col(f"{by}_n") + strength)
    placed = placed.withColumn("site_score", shrunk("path", shrunk("host", F.lit(prior))))
    score = 1 / (1 + F.exp(-(total + _logit(F.col("site_score")))))
    return placed.select(F.col("id").alias(id_column), "site_score", score.alias("score")).withColumn("keep", F.col("score") >= least)
