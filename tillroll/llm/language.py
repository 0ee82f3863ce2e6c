"""Language identification with hyperdimensional letter profiles."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Components of a profile.
SIZE = 1024
#: Characters taken at a time, which bounds the memory that one text needs.
_PIECE = 1 << 20


@lru_cache(maxsize=50_000)
def _letter(code: int) -> np.ndarray:
    """The fixed random vector of -1 and 1 of a letter; code 0 is the gap between words."""
    return np.random.default_rng(code).integers(0, 2, SIZE, np.int8) * 2 - 1


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


def _profile(text: str) -> np.ndarray:
    """The bundle of a text's three-letter sequences; zero if it has no letter.

    A sequence is bound by multiplying its letters' vectors, the first rotated
    by two places and the second by one, so that order counts.
    """
    total = np.zeros(SIZE)
    for start in range(0, len(text), _PIECE):
        codes = np.frombuffer(text[start : start + _PIECE].lower().encode("utf-32-le", "surrogatepass"), np.uint32)
        codes = np.concatenate(([0], np.where(_letters()[codes], codes, 0), [0])).astype(np.int64)
        codes = codes[np.append(True, (codes[1:] != 0) | (codes[:-1] != 0))]
        if len(codes) < 3:
            continue
        grams = np.sort(codes[:-2] << 42 | codes[1:-1] << 21 | codes[2:])
        first = np.flatnonzero(np.diff(grams, prepend=-1))
        grams, counts = grams[first], np.diff(first, append=len(grams))
        known = np.flatnonzero(np.bincount(codes))
        vectors = np.stack([_letter(int(c)) for c in known])
        place = np.searchsorted(known, (grams >> 42, grams >> 21 & 0x1FFFFF, grams & 0x1FFFFF))
        for at in range(0, len(grams), 4096):
            a, b, c = place[:, at : at + 4096]
            bound = np.roll(vectors, 2, 1)[a] * np.roll(vectors, 1, 1)[b] * vectors[c]
            total += counts[at : at + 4096].astype(np.float32) @ bound.astype(np.float32)
    return total


def _bundles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[str, np.ndarray] = {}
    for batch in batches:
        texts: dict[str, list[str]] = {}
        for text, language in zip(batch.column("text").to_pylist(), batch.column("lang").to_pylist(), strict=True):
            texts.setdefault(language, []).append(text)
        for language, found in texts.items():
            totals[language] = totals.get(language, 0) + _profile("\n".join(found))
    yield pa.record_batch([pa.array(totals, pa.string()), pa.array(list(totals.values()), pa.list_(pa.float64()))], ["lang", "profile"])


def learn_profiles(labelled: DataFrame, text_column: str = "text", language_column: str = "lang", max_languages: int = 10_000) -> dict[str, np.ndarray]:
    """A unit vector for each language, from all texts with a language.

    Rows without a text or a language are skipped. More than
    ``max_languages`` different languages raise an error, as the profiles are
    held in memory.
    """
    rows = labelled.select(F.col(text_column).alias("text"), F.col(language_column).cast("string").alias("lang")).dropna()
    sums = rows.mapInArrow(_bundles, "lang string, profile array<double>").select("lang", F.posexplode("profile"))
    sums = sums.groupBy("lang", "pos").agg(F.sum("col").alias("total")).groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("pos", "total"))).alias("x"))
    found = {r.lang: np.array(r.total) for r in sums.select("lang", "x.total").limit(max_languages + 1).collect()}
    if len(found) > max_languages:
        raise ValueError(f"more than {max_languages} languages")
    return {k: v / np.linalg.norm(v) for k, v in sorted(found.items()) if v.any()}


def identify(docs: DataFrame, profiles: dict[str, np.ndarray], text_column: str = "text") -> DataFrame:
    """Adds ``lang_pred`` and ``score`` to each document, over its whole text.

    The language is the one whose profile has the largest cosine with the
    text's, and the score is that cosine, 0 at least. Without a text, a
    letter or any profile the language is ``und`` with a score of 0. Equal
    cosines go to the first language by name. Columns of these names are
    replaced.
    """
    names = list(profiles)
    table = docs.sparkSession.sparkContext.broadcast(np.stack(list(profiles.values())) if names else None)

    def judge(text: str | None) -> tuple[str, float]:
        profile = _profile(text or "")
        if not names or not profile.any():
            return "und", 0.0
        cosines = table.value @ profile / np.linalg.norm(profile)
        return names[int(cosines.argmax())], float(min(1.0, max(0.0, cosines.max())))

    @F.arrow_udf("struct<lang_pred:string,score:double>")
    def judged(texts: pa.Array) -> pa.Array:
        found = [judge(x.as_py()) for x in texts]
        return pa.StructArray.from_arrays([pa.array([x[i] for x in found], kind) for i, kind in enumerate((pa.string(), pa.float64()))], ["lang_pred", "score"])

    judged = judged.asNondeterministic()  # else a filter on its result has each text judged twice
    marked = docs.select(F.struct("*").alias("doc"), judged(text_column).alias("found"))
    kept = [F.col("doc")[c].alias(c) for c in docs.columns if c not in ("lang_pred", "score")]
    return marked.select(*kept, "found.lang_pred", "found.score")
