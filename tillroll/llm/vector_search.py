"""Exact search for the largest inner products by sorted lists."""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.stages import written

#: Vectors with common lists, queries that read these together, and the number
#: of blocks that one task searches for them.
BLOCK, QUERIES, RUN = 4096, 2048, 4
#: Parts in which a list is read.
_STEPS = 8


class Block:
    """Vectors with two lists for each component, by falling and by rising value.

    A query reads the first kind for its positive components and the second for
    its negative ones. With the rising values negated, no weight is negative.
    """

    def __init__(self, rows: np.ndarray, ids: np.ndarray, vectors: np.ndarray) -> None:
        self.rows, self.ids, self.vectors = rows, ids, vectors
        lists = np.hstack([-vectors, vectors]).T.astype(np.float32)
        self.order = np.argsort(lists, axis=1)
        self.sorted = -np.take_along_axis(lists, self.order, 1)

    def candidates(self, queries: np.ndarray, floor: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray]]:
        """For each query, the few vectors that may be among its k best.

        Reads all lists from their start, a part at a time. A vector's score
        lies between two bounds: in the lists where it has not been met, it has
        at least their last value and at most the one just read. ``floor`` is
        the k-th best score known before, or minus infinity; then the lower
        bounds give one. Vectors whose upper bound is below it are out.
        """
        n, lists = len(self.ids), np.arange(len(self.order))[:, None]
        weights = np.hstack([np.maximum(queries, 0), np.maximum(-queries, 0)]).astype(np.float32)
        rounding = 1 + 3e-7 * (len(lists) + 4) * (weights @ np.abs(self.sorted[:, [0, -1]]).max(1))
        met, active, step = np.tile(self.sorted[:, -1], (n, 1)), np.arange(len(queries)), -(-n // _STEPS)
        for depth in range(step, n + step, step):
            part = slice(depth - step, depth)
            met[self.order[:, part], lists] = self.sorted[:, part]
            upper = weights[active] @ np.maximum(met, self.sorted[:, min(depth, n) - 1]).T
            unknown = np.isneginf(floor[active])
            limit = floor[active] - rounding[active]
            if unknown.any() and n > k + 1:  # one more than k, as the query itself may be among them
                lower = weights[active[unknown]] @ met.T
                limit[unknown] = np.partition(lower, n - k - 1, axis=1)[:, n - k - 1] - rounding[active[unknown]]
            open_ = upper >= limit[:, None]
            done = (open_.sum(1) <= max(4 * k, n // 32)) | (depth >= n)
            for i in np.flatnonzero(done):
                yield int(active[i]), np.flatnonzero(open_[i])
            active = active[~done]
            if not len(active):
                return


def _searcher(k: int):
    def matrix(batch: pa.RecordBatch, name: str, row: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        rows, ids, flat = (batch.column(f"{name}_{x}")[row].values.to_numpy() for x in ("rows", "ids", "values"))
        return rows, ids, flat.reshape(len(ids), -1)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        names: dict[int, int] = {}
        none = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in batches:
            for row in range(batch.num_rows):
                block, (asking, query_ids, queries) = Block(*matrix(batch, "block", row)), matrix(batch, "query", row)
                names.update(zip(asking.tolist(), query_ids.tolist(), strict=True))
                before = [best.get(i, none) for i in asking.tolist()]
                floor = np.array([scores[-1] if len(scores) == k else -np.inf for _, scores in before])
                for i, at in block.candidates(queries, floor, k):
                    at = at[block.rows[at] != asking[i]]
                    ids, scores = np.append(before[i][0], block.ids[at]), np.append(before[i][1], block.vectors[at] @ queries[i])
                    order = np.lexsort((ids, -scores))[:k]
                    best[int(asking[i])] = ids[order], scores[order]
        counts = [len(ids) for ids, _ in best.values()]
        if sum(counts):
            columns = [np.repeat(list(best), counts), np.repeat([names[x] for x in best], counts), *(np.concatenate([x[i] for x in best.values()]) for i in (0, 1))]
            yield pa.record_batch([pa.array(x, pa.int64()) for x in columns], ["query", "query_id", "vec_id", "score"])

    return search


def top_products(vectors: DataFrame, is_query: Column, k: int = 10, id_column: str = "vec_id", vector_column: str = "vector") -> DataFrame:
    """The k largest inner products of each query with all other rows' vectors.

    Vectors are arrays of whole numbers; their products must fit 64 bits. Only
    vectors of one length are compared. Those that are null, empty or hold a
    null take no part, nor do rows without an id. Rows that share an id are
    different vectors, and each of them that asks gets its own k rows. The
    result is exact, and equal scores go to the smaller id. Every query is
    compared with every other vector, in blocks of both.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``.
    """
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<long>").alias("v"), is_query.alias("asks"))
    rows = rows.where("id is not null and size(v) > 0 and not exists(v, x -> x is null)")
    rows = written(rows.withColumn("row", F.monotonically_increasing_id()))
    total, queries = rows.agg(F.count("*"), F.count_if("asks")).first()

    def packed(rows: DataFrame, name: str, groups: int) -> DataFrame:
        group = rows.groupBy(F.size("v").alias("size"), F.pmod(F.xxhash64("row"), F.lit(groups)).alias("group"))
        members = group.agg(F.collect_list(F.struct("row", "id", "v")).alias("rows"))
        return members.select("size", "group", F.col("rows.row").alias(f"{name}_rows"), F.col("rows.id").alias(f"{name}_ids"), F.flatten("rows.v").alias(f"{name}_values"))

    # Every run of blocks meets every part of the queries.
    blocks, parts = max(1, ceil(total / BLOCK)), max(1, ceil(queries / QUERIES))
    runs = ceil(blocks / RUN)
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    searched = packed(rows, "block", blocks).withColumn("run", F.col("group") % runs).drop("group").withColumn("part", every(parts))
    asked = packed(rows.where("asks"), "query", parts).withColumnRenamed("group", "part").withColumn("run", every(runs))
    pairs = searched.join(asked, ["size", "part", "run"]).drop("size", "part", "run")
    found = pairs.mapInArrow(_searcher(k), "query long, query_id long, vec_id long, score long")
    order = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
