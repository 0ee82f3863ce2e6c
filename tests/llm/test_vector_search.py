"""Search by sorted lists against all products."""

import random

from pyspark.sql import functions as F

from tillroll.llm import vector_search
from tillroll.llm.vector_search import top_products


def test_equals_all_products(spark, monkeypatch):
    for name, size in {"BLOCK": 300, "QUERIES": 50, "RUN": 2}.items():  # several blocks and parts, also for few rows
        monkeypatch.setattr(vector_search, name, size)
    rng = random.Random(1)
    rows = [(i, [rng.randint(-50, 50) + 40 * (i % 3) for _ in range(8)]) for i in range(1500)]
    rows += [(2000 + i, [1] * 8) for i in range(400)] + [(3000, [0] * 8), (3010, None), (3011, [1, None]), (3012, []), (None, [1] * 8), (3020, [5, 5]), (3021, [2, 3]), rows[7], rows[10], (0, [99] * 8)]
    found = top_products(spark.createDataFrame([(i, v, 1) for i, v in rows], "vec_id long, vector array<long>, score int"), F.col("vec_id") % 10 == 0, k=5)
    vectors = [(i, v) for i, v in rows if i is not None and v and None not in v]
    expected = []
    for at, (q, vector) in enumerate(vectors):
        if q % 10:
            continue
        scores = sorted((-sum(a * b for a, b in zip(v, vector)), i) for n, (i, v) in enumerate(vectors) if n != at and len(v) == len(vector))
        expected += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:5], 1)]
    assert sorted(tuple(r) for r in found.collect()) == sorted(expected)


def test_empty_table(spark):
    assert top_products(spark.createDataFrame([], "vec_id long, vector array<long>"), F.col("vec_id") % 10 == 0).count() == 0
