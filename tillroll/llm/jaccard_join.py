"""Near-duplicate documents by an exact similarity join on word shingles."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_digest

from tillroll.llm.shingles import SLOTS, may_be_similar, parity, shingle_hashes, shingle_set, signatures, short_parity, similar, slots
from tillroll.llm.stages import connected_components, look_up, row_key, written

#: Parts in which the frequency sketch is added up.
_BLOCKS = 256
#: Sets of more shingles than this also get a parity over 2**12 buckets, as one over
#: 2**9 tells little about them.
_LARGE = 400
#: Different orders in which the members of a group meet their neighbours.
_ORDERS = 16
#: How often sets that are still apart meet new neighbours before they are compared in full.
_MEETINGS = 1
#: How many of a set's earlier signatures are looked at to tell whether a pair was
#: already found under one of them.
_EARLIER = 8


def _count_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(SLOTS, np.uint32)
    for batch in batches:
        for text in batch.column("text"):
            found = np.sort(slots(shingle_hashes(text.as_py())))
            starts = np.flatnonzero(np.diff(found, prepend=-1))
            counts[found[starts]] += np.diff(starts, append=len(found)).astype(np.uint32)
    if counts.any():
        parts = [x.astype(np.min_scalar_type(x.max())).tobytes() for x in counts.reshape(_BLOCKS, -1)]
        yield pa.record_batch([pa.array(range(_BLOCKS), pa.int32()), pa.array(parts, pa.binary())], ["block", "counts"])


def _frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    width, totals = SLOTS // _BLOCKS, {}
    for batch in batches:
        for block, counts in zip(batch.column("block").to_pylist(), batch.column("counts").to_pylist(), strict=True):
            part = np.frombuffer(counts, np.dtype(f"u{len(counts) // width}"))
            totals[block] = totals.get(block, 0) + part.astype(np.int64)
    if totals:
        hot = [np.packbits(x > x.mean() + 4 * x.mean() ** 0.5 + 4).tobytes() for x in totals.values()]
        yield pa.record_batch([pa.array(totals, pa.int32()), pa.array(hot, pa.binary())], ["block", "hot"])


def frequent_slots(texts: DataFrame) -> np.ndarray:
    """Which buckets of a hashed count of all shingles stand out.

    Every text is counted. The result has a fixed size: one flag a bucket.
    """
    sums = texts.mapInArrow(_count_slots, "block int, counts binary").repartition("block")
    out = np.zeros((_BLOCKS, SLOTS // _BLOCKS), bool)
    for block, hot in sums.mapInArrow(_frequent, "block int, hot binary").collect():
        out[block] = np.unpackbits(np.frombuffer(hot, np.uint8)).astype(bool)
    return out.reshape(-1)


def _indexer(hot):
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part, rows = batch.slice(start, 500), []
                for text in part.column("text"):
                    tokens = shingle_set(text.as_py())
                    key = int.from_bytes(xxh3_64_digest(tokens.tobytes()), signed=True)
                    again = key in seen
                    seen.add(key)
                    facts = (None,) * 4 if again else (
                        parity(tokens), short_parity(tokens), short_parity(tokens, 12) if len(tokens) > _LARGE else None, signatures(tokens, hot.value).view(np.int64))
                    rows.append((key, len(tokens), *facts))
                if len(seen) > 200_000:  # bounds memory; a repeat is only indexed again
                    seen.clear()
                kinds = (pa.int64(), pa.int64(), pa.binary(), *[pa.list_(pa.int64())] * 3)
                columns = [pa.array(x, t) for x, t in zip(zip(*rows, strict=True), kinds, strict=True)]
                yield pa.record_batch([part.column("key"), *columns], ["key", "set", "n", "parity", "short", "wide", "signatures"])

    return index


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From rows sorted by signature, those whose signature has several sets,
    each with the set before it.

    A partition's first and last row stay in any case, as their signature may
    go on in the next partition.
    """

    def rows(signature, member, before, linked, keep):
        columns = [pa.array(signature[keep]), pa.array(member[keep]), pa.array(before[keep], mask=~linked[keep])]
        return pa.record_batch(columns, ["signature", "set", "before"])

    last = None
    for batch in batches:
        signature, member = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
        if not len(signature):
            continue
        if last:
            signature, member = np.append(last[0], signature), np.append(last[1], member)
        fresh = np.append(True, (signature[1:] != signature[:-1]) | (member[1:] != member[:-1]))
        signature, member = signature[fresh], member[fresh]
        linked, before = np.append(False, signature[1:] == signature[:-1]), np.append(0, member[:-1])
        keep = linked | np.append(linked[1:], False)
        if last:
            before[0], linked[0], keep[0] = last[2][0], last[3][0], keep[0] or last[4][0]
        else:
            keep[0] = True
        yield rows(*(x[:-1] for x in (signature, member, before, linked, keep)))
        last = [x[-1:] for x in (signature, member, before, linked, keep)]
    if last:
        yield rows(*last[:4], np.array([True]))


def _close(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sides = (batch.column(x).to_pylist() for x in ("n_a", "parity_a", "n_b", "parity_b"))
        keep = [may_be_similar(*x) for x in zip(*sides, strict=True)]
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _verified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = zip(batch.column("text_a"), batch.column("text_b"), strict=True)
        keep = [similar(shingle_set(a.as_py()), shingle_set(b.as_py())) for a, b in texts]
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _sides(pairs: DataFrame, facts: DataFrame) -> DataFrame:
    """The pairs with the facts about either set, as name_a and name_b."""
    for side in ("a", "b"):
        pairs = pairs.join(facts.select(F.col("set").alias(side), *(F.col(c).alias(f"{c}_{side}") for c in facts.columns if c != "set")), side)
    return pairs


def _meet(members: DataFrame, order: Column) -> DataFrame:
    """The sets of each signature in the given order, each with the one before it."""
    ranged = members.select("signature", "set", order.alias("order")).repartitionByRange("signature", "order")
    return written(ranged.sortWithinPartitions("signature", "order").drop("order").mapInArrow(_neighbours, "signature long, set long, before long"))


def _pairs(met: DataFrame) -> DataFrame:
    return met.where("before is not null").select(F.least("set", "before").alias("a"), F.greatest("set", "before").alias("b")).distinct()


def _apart(members: DataFrame, links: DataFrame) -> DataFrame:
    """The members, with their ``root``, of signatures whose sets are not all linked.

    The only two sets of a signature have been compared when they first met, so
    they are left out, unless they lay in different partitions then.
    """
    roots = connected_components(links).withColumnRenamed("node", "set")
    placed = members.select("signature", "set", "before").join(roots, "set", "left").withColumn("root", F.coalesce("root", "set"))
    counts = placed.groupBy("signature").agg(F.min("root").alias("low"), F.max("root").alias("high"), F.count("*").alias("n"), F.count("before").alias("met"))
    return written(placed.join(counts.where("low < high and (n > 2 or met = 0)").select("signature"), "signature"))


def _links(pairs: DataFrame, sets: DataFrame, texts: DataFrame, few: bool = False) -> DataFrame:
    """Those of the candidate pairs that are similar: first by a bound from
    their parities, then by comparing their whole texts. If these may be ``few``,
    Spark decides by their size whether to shuffle all texts for them."""
    near = written(_sides(pairs, sets.select("set", "n", "parity")).mapInArrow(_close, "a long, b long"))
    # The list of all needed texts grows with the corpus, so it is never broadcast.
    needed = written(near.select(F.explode(F.array("a", "b")).alias("set")).distinct().join(sets.select("set", "key"), "set"))
    found = texts.join(needed if few else needed.hint("merge"), "key").dropDuplicates(["set"]).select("set", "text")
    return written(_sides(near, found).mapInArrow(_verified, "a long, b long"))


def _grouped(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """For each document its key, the size ``n`` of its set, and ``root``, which
    linked documents share; null without shingles."""
    docs = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), row_key(id_column, text_column).alias("key"))
    hot = docs.sparkSession.sparkContext.broadcast(frequent_slots(docs.select("text")))
    key_type = docs.schema["key"].dataType.simpleString()
    index = written(docs.select("key", "text").mapInArrow(_indexer(hot), f"key {key_type}, set long, n long, parity binary, short array<long>, wide array<long>, signatures array<long>"))
    sets = index.where("parity is not null and n > 0").groupBy("set").agg(F.min_by(F.struct("n", "parity", "key"), "key").alias("x")).select("set", "x.*")

    members = index.select(F.explode("signatures").alias("signature"), "set")
    met = _meet(members, F.xxhash64("set", F.pmod("signature", F.lit(_ORDERS))))
    first = _pairs(met)
    links = _links(first, sets, docs)
    apart = _apart(met, links)
    for meeting in range(_MEETINGS):
        if apart.isEmpty():
            break
        roots = apart.select("set", "root").distinct()
        new = _sides(_pairs(_meet(apart, F.xxhash64("set", "signature", F.lit(meeting)))), roots).where("root_a <> root_b").select("a", "b")
        links = links.union(_links(new, sets, docs, few=True))
        apart = _apart(apart, links)

    shapes = index.where("parity is not null").select("set", "n", "short", "wide").join(apart.select("set").distinct(), "set").dropDuplicates(["set"])
    # Most sets of a signature are linked by now. Only the rest, not of its largest root, is compared with all.
    largest = apart.groupBy("signature", "root").count().groupBy("signature").agg(F.max(F.struct("count", "root"))["root"].alias("largest"))
    apart = apart.join(largest, "signature").select("signature", "set", "root", (F.col("root") == F.col("largest")).alias("inner"))
    earlier = F.collect_list("signature").over(Window.partitionBy("set").orderBy("signature").rowsBetween(-_EARLIER, -1))
    apart = written(apart.withColumn("earlier", earlier).join(shapes, "set"))
    other = apart.select("signature", *(F.col(c).alias(f"other_{c}") for c in ("set", "root", "n", "short", "wide", "earlier", "inner")))
    differ = sum((F.bit_count(F.col("short")[i].bitwiseXOR(F.col("other_short")[i])) for i in range(8)), F.lit(0))
    total = F.col("n") + F.col("other_n")
    wide = F.aggregate(F.zip_with("wide", "other_wide", lambda a, b: F.bit_count(a.bitwiseXOR(b))), F.lit(0), lambda a, b: a + b)
    open_pair = (F.col("other_inner") | (F.col("set") < F.col("other_set"))) & (F.col("root") != F.col("other_root")) & (9 * F.least("n", "other_n") >= 4 * total) & (9 * differ <= total) & (F.coalesce(9 * wide, F.lit(0)) <= total)
    # Two sets share many signatures. Their first common one always brings the pair; most others see an earlier one.
    unseen = ~F.arrays_overlap("earlier", "other_earlier")
    rest = apart.where("not inner").join(other, "signature").where(open_pair & unseen).select(F.least("set", "other_set").alias("a"), F.greatest("set", "other_set").alias("b")).distinct()
    links = links.union(_links(rest.join(first, ["a", "b"], "left_anti"), sets, docs, few=True))

    roots = connected_components(links).withColumnRenamed("node", "set")
    roots = written(roots.join(index.groupBy("set").agg(F.count("*").alias("copies")), "set"))
    found = look_up(index.select("key", "set", "n"), roots, "set", "copies", F.xxhash64("key"))
    return found.select("key", "n", F.when(F.col("n") > 0, F.coalesce("fact.root", "set")).alias("root"))


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Groups documents that are linked by near-equal texts.

    A document's set holds its distinct runs of five words (ASCII letters
    lower-cased, words split at ASCII white space), or its only run if it is
    shorter. Two documents are linked if their sets have a Jaccard similarity
    of 0.8 or more. The result is exact: no linked pair is missed.

    Signatures are single shingles, or pairs of those that many texts share.
    Documents with equal sets count as one from the start. The sets under a
    signature are compared with a few neighbours each, which joins most large
    groups. Those still apart meet new neighbours once more; after that,
    only sets that remain apart are compared in full.

    Returns a row for each document: its id, ``n_shingles``, and
    ``component_id``, the smallest id that it reaches by links, its own
    included. Null, empty and blank texts have no shingles and link to
    nothing. Rows with a null id take part; a component whose ids are all null
    has a null ``component_id``. Repeated rows are all returned.
    """
    placed = _grouped(docs, id_column, text_column).select("key.id", "n", "root")
    least = placed.where("root is not null").groupBy("root").agg(F.min("id").alias("component_id"), F.count("*").alias("copies"))
    found = look_up(placed, written(least.where("copies > 1")), "root", "copies", F.xxhash64("id"))
    component = F.when(F.col("fact").isNull(), F.col("id")).otherwise(F.col("fact.component_id"))
    return found.select(F.col("id").alias(id_column), F.col("n").alias("n_shingles"), component.alias("component_id"))


def first_of_each_group(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The document with the smallest id of each group of ``near_duplicates``
    (null before all), once if its row is repeated. Texts without words stay."""
    placed = _grouped(docs, id_column, text_column)
    kept = placed.where("root is not null").groupBy("root").agg(F.min("key").alias("key")).select("key").union(placed.where("root is null").select("key").distinct())
    rows = docs.select(F.struct("*").alias("doc"), row_key(id_column, text_column).alias("key"))
    return rows.join(kept, "key").dropDuplicates(["key"]).select("doc.*")
