"""URL filtering by host and path rules, and by character language models of
the URLs that the rules accept and reject."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Longest context in characters, and counters for each context length.
ORDER, SLOTS = 5, 1 << 16
#: Weight of the shorter context's estimate, in characters seen.
SMOOTHING = 2.0


class Rule(NamedTuple):
    """Allows or blocks a host with its subdomains, for paths with a prefix."""

    verdict: str
    host: str
    path: str


def url_host(url: str) -> Column:
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: str) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _grams(url: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Counters of each character's contexts, alone and with the character;
    a row for each context length from 0."""
    text = np.frombuffer(b"\0" * ORDER + (url or "").encode("utf-8", "surrogatepass") + b"\0", np.uint8).astype(np.uint64)
    n = len(text) - ORDER
    here, context, rows = text[ORDER:], np.ones(n, np.uint64), []
    for k in range(ORDER + 1):
        if k:
            context = context * np.uint64(0x100000001B3) + text[ORDER - k : ORDER - k + n] + np.uint64(1)
        slot = lambda h, k=k: ((h * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(48)).astype(np.int64) + k * SLOTS
        rows.append((slot(context), slot(context * np.uint64(0xBF58476D1CE4E5B9) + here)))
    return np.stack([x[0] for x in rows]), np.stack([x[1] for x in rows])


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros((2, 2, (ORDER + 1) * SLOTS), np.int64)
    for batch in batches:
        for url, accepted in zip(batch.column("url").to_pylist(), batch.column("accepted").to_pylist(), strict=True):
            for kind, slots in enumerate(_grams(url)):
                np.add.at(counts[int(accepted), kind], slots.reshape(-1), 1)
    flat = counts.reshape(-1)
    at = np.flatnonzero(flat)
    yield pa.record_batch([pa.array(at), pa.array(flat[at])], ["slot", "n"])


class UrlModel:
    """Smoothed variable-order Markov models of accepted and rejected URLs."""

    def __init__(self, counts: np.ndarray) -> None:
        self.counts = counts

    def ratio(self, url: str | None) -> float:
        """Mean log-likelihood difference of a character; positive speaks for accepted."""
        context, joint = _grams(url)
        total = []
        for alone, both in self.counts:
            p = np.full(context.shape[1], 1 / 256)
            for k in range(ORDER + 1):  # a context that was never seen leaves the shorter one's estimate
                p = (both[joint[k]] + SMOOTHING * p) / (np.maximum(alone[context[k]], both[joint[k]]) + SMOOTHING)
            total.append(np.log(p).mean())
        return float(total[1] - total[0])


def learn_model(urls: DataFrame) -> UrlModel:
    """From columns ``url`` and ``accepted``. The counters have a fixed number."""
    found = urls.select("url", "accepted").dropna().mapInArrow(_count, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(4 * (ORDER + 1) * SLOTS, np.float32)
    counts[found["slot"].to_numpy()] = found["n"].to_numpy()
    return UrlModel(counts.reshape(2, 2, -1))


def filter_urls(pages: DataFrame, rules: Sequence[Rule], url_column: str = "url", false_blocks: float = 0.02) -> DataFrame:
    """Judges each URL by the longest rule that fits, else by its characters.

    The host is what follows the first ``://``, in lower case; a null URL or one
    without it has an empty host and path. URLs that a rule decides teach the
    language models, one for each verdict. Four fifths of them are counted; on
    the rest, the threshold is set so that ``false_blocks`` of the accepted ones
    would fall below it, but never above 0. If the rules accept or reject no
    URL at all, everything else is allowed.

    Adds ``host``, ``path``, ``rule`` (null if none fits), ``ratio`` (null if a
    rule decides) and ``verdict``; columns of these names are replaced.
    """
    host, path = url_host(url_column), url_path(url_column)
    fits = [(F.endswith(F.concat(F.lit("."), host), F.lit("." + r.host)) & F.startswith(path, F.lit(r.path)), r) for r in sorted(rules, key=lambda r: -len(r.host + r.path))]
    pick = lambda value: F.coalesce(*(F.when(fit, value(r)) for fit, r in fits), F.lit(None).cast("string"))
    ruled = pages.withColumns({"host": host, "path": path, "rule": pick(lambda r: r.host + r.path), "verdict": pick(lambda r: r.verdict)})
    seeds = ruled.where("verdict is not null").select(F.col(url_column).alias("url"), (F.col("verdict") == "allow").alias("accepted"))
    held = F.pmod(F.xxhash64("url"), F.lit(5)) == 0
    model = pages.sparkSession.sparkContext.broadcast(learn_model(seeds.where(~held)))

    @F.arrow_udf("double")
    def ratio(urls: pa.Array) -> pa.Array:
        return pa.array([model.value.ratio(x.as_py()) for x in urls], pa.float64())

    limit = seeds.where(held & F.col("accepted")).select(ratio("url").alias("x")).agg(F.percentile_approx("x", false_blocks)).first()[0]
    known = model.value.counts.any(axis=(1, 2)).all()
    limit = min(0.0, limit or 0.0) if known else float("-inf")
    judged = ruled.withColumn("ratio", F.when(F.col("verdict").isNull(), ratio(url_column)))
    return judged.withColumn("verdict", F.coalesce("verdict", F.when(F.col("ratio") < limit, "block").otherwise("allow")))
