"""Proofs against a tree built in plain Python."""

from hashlib import sha256

from pyspark.sql import functions as F

from tillroll.llm.hash_tree import fold, prove_rows


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def climb(nodes):
    """The root over the nodes, and for each the digests beside its way up."""
    beside, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        runs = [nodes[i : i + 16] for i in range(0, len(nodes), 16)]
        for i, place in enumerate(at):
            beside[i].append("".join(runs[place // 16][: place % 16] + runs[place // 16][place % 16 + 1 :]))
        nodes, at = [digest(*run) for run in runs], [place // 16 for place in at]
    return nodes[0], beside


def expected(rows):
    groups = {}
    for row in rows:
        groups.setdefault(row[1], []).append(row)
    order = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {}
    for source in order:
        members = sorted(groups[source], key=lambda r: (r[0] is not None, r[0] or 0, leaf(r)))
        trees[source] = (members, *climb([leaf(r) for r in members]))
    root, above = climb([trees[s][1] for s in order])
    return sorted(repr((r[0], leaf(r), subroot, root, "".join(path + above[i]))) for i, s in enumerate(order) for members, subroot, paths in [trees[s]] for r, path in zip(members, paths, strict=True))


def found(spark, rows):
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, source string, text string, digest int").repartition(5)
    proofs = prove_rows(docs, ("doc_id", "source", "text"), keep={"digest": F.lit("not a leaf")}).cache()
    assert proofs.where((fold(F.col("leaf"), F.col("proof")) != F.col("root")) | (fold(F.col("digest"), F.col("proof")) == F.col("root"))).count() == 0
    return sorted(repr((r.doc_id, r.leaf, r.subroot, r.root, "".join(x.left + x.right for x in r.proof))) for r in proofs.collect())


def test_equals_a_tree_in_python(spark):
    rows = [(i, "hot", f"text {i}") for i in range(700)] + [(1000 + i, f"s{i % 40}", "é" * i) for i in range(100)]
    rows += [(1, None, None), (2, None, ""), (None, None, "x"), (None, "alone", "x" * 300_000), (5, "é", "y"), (5, "é", "y"), (5, "é", "z"), (7, "", "")]
    assert found(spark, rows) == expected(rows)


def test_small_trees(spark):
    for rows in ([(1, None, "a")], [(1, "a", "a"), (2, "b", "a")], [(i, "a", "a") for i in range(17)], [(i, "a", "a") for i in range(16)]):
        assert found(spark, rows) == expected(rows)
    empty = spark.createDataFrame([], "doc_id long, source string, text string")
    assert prove_rows(empty, ("doc_id", "text")).count() == 0
