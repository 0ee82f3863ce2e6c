"""Sampling a corpus to target shares of tokens by iterative proportional fitting."""

from __future__ import annotations

import warnings
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.stages import row_key, written


def text_form(text: str = "text") -> Column:
    """A coarse topic for corpora without one: how a text is laid out."""
    length = F.length(text)
    letters = F.length(F.regexp_replace(text, r"\P{L}+", ""))
    breaks = length - F.length(F.replace(text, F.lit("\n"), F.lit("")))
    return (
        F.when(F.coalesce(letters, F.lit(0)) == 0, "empty").when(letters < 0.65 * length, "symbols")
        .when(length < 40 * (breaks + 1), "listing").when(length > 5000, "long").otherwise("prose")
    )


def _targets(cells: DataFrame, name: str, target: Mapping[str, float] | float) -> DataFrame:
    """The wanted share of tokens of each value that has tokens."""
    found = cells.groupBy(F.col(name).alias("value")).agg(F.sum("tokens").alias("tokens"))
    if isinstance(target, Mapping):
        shares = [F.when(F.col("value") == value, float(share)) for value, share in target.items()]
        found = found.withColumn("share", F.coalesce(*shares, F.lit(0.0)))
    else:
        found = found.withColumn("share", F.col("tokens") ** float(target))
    total = found.agg(F.sum("share").alias("total"))
    return written(found.join(total).select("value", (F.col("share") / F.col("total")).alias("share")))


def mix(
    docs: DataFrame, dimensions: Mapping[str, Column], targets: Mapping[str, Mapping[str, float] | float], id_column: str = "doc_id",
    text_column: str = "text", keep: float = 0.5, seed: int = 0, tolerance: float = 0.001, max_rounds: int = 50,
) -> DataFrame:
    """Samples documents so that the tokens have given shares in each dimension.

    ``dimensions`` names an expression over the documents for each dimension,
    such as source, language and topic. A target is a share for each value
    (others get none), or an exponent: the shares are then those of the corpus
    raised to it, so 0 makes all equal and 1 leaves them.

    Tokens are counted for each combination of values. The combinations'
    weights are scaled to one dimension's targets after the other until all
    shares are within ``tolerance``, or for ``max_rounds`` rounds if the
    targets exclude each other; a warning then names the largest gap. A document is drawn with a probability in
    proportion to its combination's weight per token, so that the share
    ``keep`` of all tokens is expected. Combinations that would need more
    tokens than they have are kept whole and fall short of their targets; a
    smaller ``keep`` leaves fewer of them.

    Returns the documents drawn, with ``probability``. The draw depends only on
    id, text and seed, so repeated rows share it. Null is a value like others.
    Texts without words carry no tokens and are left out.
    """
    tokens = F.regexp_count(F.col(text_column), F.lit(r"\S++"))
    names = [f"d{i}" for i in range(len(dimensions))]
    values = F.struct(*(F.coalesce(F.concat(F.lit("="), c.cast("string")), F.lit("")).alias(n) for n, c in zip(names, dimensions.values(), strict=True)))
    # Not by the number of tokens, which the draw then need not count again.
    worded = docs.where(F.col(text_column).rlike(r"\S"))
    rows = worded.select(F.struct("*").alias("doc"), row_key(id_column, text_column).alias("key"), tokens.alias("tokens"), values.alias("cell"))
    cells = written(rows.groupBy("cell").agg(F.sum("tokens").alias("tokens")).select("cell.*", "tokens"))
    wanted = {}
    for name, dimension in zip(names, dimensions, strict=True):
        target = targets[dimension]
        wanted[name] = _targets(cells, name, {f"={k}": v for k, v in target.items()} if isinstance(target, Mapping) else target)
    weights = cells.withColumn("weight", F.col("tokens").cast("double"))
    for _ in range(max_rounds):
        gaps = []
        for name in names:
            sums = weights.groupBy(name).agg(F.sum("weight").alias("sum"))
            scale = sums.join(wanted[name].withColumnRenamed("value", name), name).select(name, "share", F.when(F.col("sum") > 0, F.col("share") / F.col("sum")).otherwise(0.0).alias("scale"), F.abs(F.col("share") - F.col("sum")).alias(f"gap_{name}"))
            weights = weights.join(scale, name).withColumn("weight", F.col("weight") * F.col("scale")).drop("scale", "share")
            gaps.append(f"gap_{name}")
        weights = written(weights)
        worst = weights.agg(F.max(F.greatest(*gaps, F.lit(0.0)))).first()[0]
        weights = weights.drop(*gaps)
        if worst is None or worst <= tolerance:
            break
    else:
        warnings.warn(f"token shares still change by up to {worst:.4f} after {max_rounds} rounds: the targets exclude each other", stacklevel=2)
    rate = F.col("weight") / F.col("tokens")
    scale = keep * (weights.agg(F.sum("tokens")).first()[0] or 0)
    for _ in range(max_rounds):  # each round spreads what the combinations that are kept whole cannot give
        whole = scale * rate >= 1
        full, rest, total = weights.agg(F.sum(F.when(whole, F.col("tokens"))), F.sum(F.when(~whole, F.col("weight"))), F.sum("tokens")).first()
        wanted_scale = (keep * total - (full or 0)) / rest if rest else scale
        if wanted_scale <= scale * (1 + tolerance):
            break
        scale = wanted_scale
    chance = weights.select(F.struct(*names).alias("cell"), F.least(scale * rate, F.lit(1.0)).alias("probability"))
    draw = F.pmod(F.xxhash64("key", F.lit(seed)), F.lit(1 << 53)) / float(1 << 53)
    drawn = rows.join(chance, "cell").where(draw < F.col("probability"))
    return drawn.select(*(F.col("doc")[c].alias(c) for c in docs.columns if c != "probability"), "probability")
