"""Removal of passages that repeat across a corpus: lines, runs of lines and long runs
of words by digest, and content-defined chunks of several lines by their bytes."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructType
from xxhash import xxh3_64_digest, xxh3_64_intdigest, xxh3_128_digest, xxh3_128_hexdigest

from tillroll.llm.stages import look_up, row_key, written

_LINE = re.compile(r"[^\n]+")
_WORD = re.compile(r"\S+")
#: Bits of the filter that finds units with a repeated digest.
_FILTER = 1 << 25
#: One bit for each of eight boundary hashes, which take two bits of a line's digest each.
_BOUNDARIES = 0x1111_1111
#: An odd factor for hashes of word runs, and its inverse modulo 2**64.
_FACTOR = 0x9E37_79B9_7F4A_7C15
_INVERSE = pow(_FACTOR, -1, 1 << 64)
_SPANS = ArrayType(StructType().add("start", LongType()).add("end", LongType()))
#: A passage: its first character, the one after its last, and its digest.
Unit = tuple[int, int, str]


def passages(text: str, min_words: int) -> list[Unit]:
    """The shortest runs of lines with ``min_words`` words, from each line on and
    up to each line. Case, white space and lines without words don't count.

    A line of that many words is a run of its own. Every longer run consists of
    these, so it repeats only if all of them do.
    """
    found, ends = [], [0]
    for line in _LINE.finditer(text):
        if words := line.group().lower().split():
            found.append((line.start(), line.end(), xxh3_128_digest(" ".join(words).encode("utf-8", "surrogatepass"))))
            ends.append(ends[-1] + len(words))
    runs, first, last = set(), 0, 0
    for i in range(len(found)):
        while last < len(found) and ends[last] - ends[i] < min_words:
            last += 1
        if ends[last] - ends[i] >= min_words:
            runs.add((i, max(last, i + 1)))
        while first < i and ends[i + 1] - ends[first + 1] >= min_words:
            first += 1
        if ends[i + 1] - ends[first] >= min_words:
            runs.add((first, i + 1))
    return [(found[i][0], found[j - 1][1], xxh3_128_hexdigest(b"".join(x[2] for x in found[i:j]))) for i, j in sorted(runs)]


def _each_window(choose: np.ufunc, values: np.ndarray, size: int) -> np.ndarray:
    """The least or greatest (``choose``) of every ``size`` neighbouring values."""
    found, covered = values, 1
    while covered < size:
        step = min(covered, size - covered)
        found, covered = choose(found[:-step], found[step:]), covered + step
    return found


def word_runs(text: str, min_words: int) -> tuple[np.ndarray, int, np.ndarray, np.ndarray]:
    """Runs of words that only their content selects: of every few neighbouring runs the
    one with the smallest hash. Equal passages of ``min_words`` words have one in
    common at least, wherever their lines break. They cover such a passage but for less
    than a third of ``min_words`` at either end.

    Gives the words' hashes without regard to case, the length of a run, and each run's
    first word and hash.
    """
    words = np.fromiter(map(xxh3_64_intdigest, text.lower().split()), np.uint64)
    near = min_words // 3 + 1
    size = min_words - near + 1
    if len(words) < min_words:
        return words, size, np.empty(0, np.int64), np.empty(0, np.uint64)
    powers, inverses = (np.cumprod(np.full(len(words), x, np.uint64)) for x in (_FACTOR, _INVERSE))
    sums = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(words * powers, out=sums[1:])
    hashes = (sums[size:] - sums[:-size]) * inverses[: len(words) - size + 1]
    hashes = (hashes ^ hashes >> np.uint64(32)) * np.uint64(_FACTOR)
    least = np.zeros(len(hashes) + near - 1, np.uint64)
    least[near - 1 : len(hashes)] = _each_window(np.minimum, hashes, near)
    chosen = np.flatnonzero(_each_window(np.maximum, least, near) == hashes)
    return words, size, chosen, hashes[chosen]


def repeated_runs(text: str, min_words: int, bits: np.ndarray) -> list[Unit]:
    """The ``word_runs`` whose hash is in the filter ``bits``."""
    words, size, chosen, hashes = word_runs(text, min_words)
    slots = hashes % np.uint64(_FILTER)
    chosen = chosen[(bits[slots // 32] >> (slots % 32).astype(np.uint32) & 1).astype(bool)].tolist()
    at = [x.span() for x in _WORD.finditer(text)] if chosen else []
    return [(at[i][0], at[i + size - 1][1], xxh3_128_hexdigest(words[i : i + size].tobytes())) for i in chosen]


def chunks(text: str, min_words: int) -> Iterator[tuple[int, int, int, list[str]]]:
    """Runs of lines between boundaries that only their content decides.

    Each of several hashes makes three lines in four a boundary. A chunk leads from
    a boundary line to the next one under the same hash at which it has two
    lines and ``min_words`` words, both included. So no foreign line beside a
    repeated passage changes the chunks within it. Empty lines don't count.

    Gives each chunk's first character, the one after its last, a digest of 64
    bits and its lines.
    """
    found = [(x.start(), x.end(), x.group()) for x in _LINE.finditer(text)]
    words = list(accumulate((len(x[2].split()) for x in found), initial=0))
    if len(found) < 2 or words[-1] < min_words:
        return
    digests = [xxh3_64_digest(x[2].encode("utf-8", "surrogatepass")) for x in found]
    bits = [int.from_bytes(x) for x in digests]
    marks = [(x | x >> 1) & _BOUNDARIES for x in bits]  # a bit for each hash
    last = 0
    for i, left in enumerate(marks):
        last = max(last, i + 1)
        while last < len(found) and words[last + 1] - words[i] < min_words:
            last += 1
        for j in range(last, len(found)):
            if left & marks[j]:
                yield found[i][0], found[j][1], xxh3_64_intdigest(b"".join(digests[i : j + 1])), [x[2] for x in found[i : j + 1]]
                left &= ~marks[j]
            if not left:
                break


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A few documents at a time, so that little is held besides them."""
    for batch in batches:
        for start in range(0, batch.num_rows, 50):
            yield batch.slice(start, 50)


def _units(docs: DataFrame, split: Callable[[str], list[Unit]]) -> DataFrame:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _parts(batches):
            yield _rows(part.column("key"), [split(x.as_py() or "") for x in part.column("text")], start=pa.int64(), end=pa.int64(), digest=pa.string())

    return written(docs.select("key", "text").mapInArrow(cut, f"key {_key_type(docs)}, start long, end long, digest string"))


def _key_type(docs: DataFrame) -> str:
    return docs.schema["key"].dataType.simpleString()


def _rows(keys: pa.Array, found: list[list[tuple]], **kinds: pa.DataType) -> pa.RecordBatch:
    """A row for each unit of each document, with the document's key."""
    at = pa.array(np.repeat(np.arange(len(found)), [len(x) for x in found]))
    return pa.record_batch([keys.take(at), *(pa.array([u[i] for x in found for u in x], t) for i, t in enumerate(kinds.values()))], ["key", *kinds])


def _repeated(docs: DataFrame, hashes: Callable[[str], Iterable[int]]) -> Broadcast[np.ndarray]:
    """A filter of fixed size with the hashes that occur more than once.

    It lets some others through, the more the fuller it is; these match no other text.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _parts(batches):
            found = [x for text in part.column("text") for x in hashes(text.as_py() or "")]
            yield pa.record_batch([pa.array(np.array(found, np.uint64).view(np.int64))], ["digest"])

    repeated = docs.select("text").mapInArrow(count, "digest long").groupBy("digest").count().where("count > 1")
    slot = F.pmod("digest", F.lit(_FILTER)).alias("slot")
    words = repeated.select(slot).groupBy(F.expr("slot div 32").alias("word")).agg(F.bit_or(F.expr("shiftleft(1L, int(slot % 32))")).alias("bits")).toArrow()
    table = np.zeros(_FILTER // 32, np.uint32)
    table[words["word"].to_numpy()] = words["bits"].to_numpy()
    return docs.sparkSession.sparkContext.broadcast(table)


def _repeated_chunks(docs: DataFrame, min_words: int) -> DataFrame:
    """The chunks whose digest repeats, with their texts."""
    bits = _repeated(docs, lambda text: (x[2] for x in chunks(text, min_words)))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _parts(batches):
            found = []
            for text in part.column("text"):
                units = []
                for start, end, digest, lines in chunks(text.as_py() or "", min_words):
                    at = digest % _FILTER
                    if bits.value[at // 32] >> (at % 32) & 1:
                        body = "\n".join(lines)
                        units.append((start, end, xxh3_128_hexdigest(body.encode("utf-8", "surrogatepass")), body))
                found.append(units)
            yield _rows(part.column("key"), found, start=pa.int64(), end=pa.int64(), digest=pa.string(), body=pa.string())

    return written(docs.select("key", "text").mapInArrow(cut, f"key {_key_type(docs)}, start long, end long, digest string, body string"))


def _later(units: DataFrame) -> DataFrame:
    """All but the first of the units that agree in ``digest``, the first being the
    one in the document with the smallest id, and there the leftmost. Units
    that share lines with their first stay too, and so do those with a ``body`` if
    different ones share the digest."""
    place = F.struct("key", "start", "end")
    same = F.min("body") == F.max("body") if "body" in units.columns else F.lit(True)
    first = units.groupBy("digest").agg(F.min(place).alias("first"), F.max(place).alias("last"), F.count("*").alias("n"), same.alias("same"))
    first = written(first.where("same and first <> last").select("digest", "first", "n"))
    found = look_up(units.select("key", "start", "end", "digest"), first, "digest", "n", F.xxhash64("key", "start"))
    return found.where("fact is not null and (key <> fact.first.key or start >= fact.first.end)")


@F.arrow_udf(_SPANS)
def _joined(spans: pa.Array) -> pa.Array:
    """Sorted spans, with those that overlap made one."""
    flat, at = spans.flatten(), 0
    starts, ends = flat.field("start").to_pylist(), flat.field("end").to_pylist()
    first, last, offsets = [], [], [0]
    for n in pc.list_value_length(spans).to_pylist():
        for i in range(at, at + n):
            if i > at and starts[i] < last[-1]:
                last[-1] = max(last[-1], ends[i])
            else:
                first.append(starts[i])
                last.append(ends[i])
        at += n
        offsets.append(len(first))
    merged = pa.StructArray.from_arrays([pa.array(first, pa.int64()), pa.array(last, pa.int64())], fields=list(spans.type.value_type))
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), merged, type=spans.type)


@F.arrow_udf(StringType())
def _without(text: pa.Array, spans: pa.Array) -> pa.Array:
    out = []
    for one, row in zip(text, spans, strict=True):
        old, cuts, at, kept = one.as_py(), row.as_py(), 0, []
        for cut in cuts or ():
            kept.append(old[at : cut["start"]])
            before = old[cut["start"] - 1] if cut["start"] else "\n"
            at = cut["end"] + (old[cut["end"] : cut["end"] + 1] == before)  # one of two line ends or spaces is enough
        out.append(old if not cuts else ("".join(kept) + old[at:]).removesuffix("\n"))
    return pa.array(out, pa.string())


_without = _without.asNondeterministic()  # else a filter on its result has each text cut twice


def _cleaned(docs: DataFrame, drop: DataFrame, text_column: str) -> DataFrame:
    spans = drop.select("key", F.struct("start", "end").alias("span")).distinct().groupBy("key").agg(_joined(F.sort_array(F.collect_list("span"))).alias("spans"))
    cut = F.when(F.col("spans").isNotNull(), F.col("text"))  # other texts needn't go through Python
    both = docs.join(spans, "key", "left").withColumn("clean", F.when(F.col("spans").isNull(), F.col("text")).otherwise(_without(cut, "spans")))
    kept = [F.col("clean").alias(c) if c == text_column else F.col("doc")[c].alias(c) for c in docs.schema["doc"].dataType.names if c != "removed"]
    return both.select(*kept, F.coalesce("spans", F.array().cast(_SPANS)).alias("removed"))


def _keyed(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    return docs.select(F.struct("*").alias("doc"), F.col(text_column).alias("text"), row_key(id_column, text_column).alias("key"))


def drop_repeated_lines(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", min_words: int = 25, min_passage: int = 50) -> DataFrame:
    """Keeps the first of all equal lines of a corpus and removes the others.

    Lines are compared without regard to case and white space. Those of fewer
    than ``min_words`` words go only as part of a run of neighbouring lines
    that together have as many and stand in the same order earlier; alone they
    repeat by chance or are part of a document's form. The first line is the
    one in the document with the smallest id (null before all), and there the
    leftmost.

    Passages of ``min_passage`` words go also where they begin or end within a line
    or their lines break elsewhere. A third of ``min_passage`` can stay at either
    end of those, and some passages of two thirds as many words go too (see
    ``word_runs``).

    Returns the documents with their remaining text and ``removed``, the
    removed spans as character offsets into the original text; a column of that
    name is replaced. Null texts stay null. Rows with the same id and text count
    as one document and keep the same lines.
    """
    docs = _keyed(docs, id_column, text_column)
    bits = _repeated(docs, lambda text: word_runs(text, min_passage)[3])
    return _cleaned(docs, _later(_units(docs, lambda text: passages(text, min_words) + repeated_runs(text, min_passage, bits.value))), text_column)


def drop_repeated_chunks(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", min_words: int = 25) -> DataFrame:
    """Keeps the first of all equal passages of several lines and removes the others.

    A passage has two lines or more and ``min_words`` words or more; shorter ones
    repeat by chance. It is found if ``chunks`` cuts a chunk from it, which fails
    for about one passage of two lines in 750, and for hardly any longer one. Chunks with equal digests are compared byte by byte before any is removed.
    Order, result and odd rows are as for ``drop_repeated_lines``.
    """
    docs = _keyed(docs, id_column, text_column)
    return _cleaned(docs, _later(_repeated_chunks(docs, min_words)), text_column)
