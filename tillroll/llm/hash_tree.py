"""A hash tree over the rows of a dataset, with a proof for each row.

Whoever holds the root can check a single row against it: the row's digest is
combined with the digests beside its way to the root, and only the untampered
row leads there.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.stages import look_up, written

#: Neighbours that share a parent.
WIDTH = 16
#: The tree over the roots of all groups.
_TOP = -1


def row_digest(*values: Column) -> Column:
    """SHA-256 of the values, each led by its length in bytes; null is ``-``."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def fold(digest: Column, proof: Column) -> Column:
    """The root that a row's digest leads to by its proof."""
    return F.aggregate(proof, digest, lambda node, run: F.sha2(F.concat(run["left"], node, run["right"]), 256))


def _numbered(rows: DataFrame, group: str, *order: str) -> DataFrame:
    """Adds ``tree``, a number for the row's group that ascends with it, ``pos``,
    its place there from 0, and ``size``, the group's rows. The rows are sorted
    over all tasks, so a group of any size is spread over them."""
    ranged = rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
    placed = written(ranged.withColumn("at", F.monotonically_increasing_id())).withColumn("part", F.shiftright("at", 33))
    parts = placed.groupBy(group, "part").agg(F.min("at").alias("start"), F.count("*").alias("n"))
    whole = Window.partitionBy(group)
    parts = parts.select(
        group, "part", (F.sum("n").over(whole.orderBy("part")) - F.col("n") - F.col("start")).alias("shift"),
        F.min("start").over(whole).alias("tree"), F.sum("n").over(whole).alias("size"),
    )
    return placed.join(parts, [group, "part"]).withColumn("pos", F.col("at") + F.col("shift")).drop("at", "part", "shift")


def _levels(nodes: DataFrame) -> list[DataFrame]:
    """The runs of each level above ``nodes``, up to the roots of all trees.

    Nodes have ``tree``, ``pos``, ``size`` (nodes of their level and tree),
    ``digest`` and ``node``, what their parent keeps of them."""
    largest, levels = nodes.agg(F.max("size")).first()[0] or 0, []
    while largest > 1:
        member = F.struct("pos", "digest", "node")
        runs = nodes.where("size > 1").groupBy("tree", F.expr(f"pos div {WIDTH}").alias("pos")).agg(
            F.array_sort(F.collect_list(member)).alias("members"), F.ceil(F.max("size") / WIDTH).alias("size"))
        node = F.struct("tree", F.lit(len(levels) + 1).alias("level"), "pos").alias("node")
        levels.append(written(runs.select("tree", "pos", "size", "members", node, F.sha2(F.array_join("members.digest", ""), 256).alias("digest"))))
        nodes, largest = levels[-1], -(-largest // WIDTH)
    return levels


def _beside(members: Column, at: Column) -> Column:
    """The digests before and after one member of a run."""
    digests = members["digest"]
    return F.struct(
        F.array_join(F.slice(digests, F.lit(1), at), "").alias("left"),
        F.array_join(F.slice(digests, at + 2, F.lit(WIDTH)), "").alias("right"),
    )


def _paths(levels: Sequence[DataFrame], roots: DataFrame, depth: int) -> DataFrame:
    """For each node above the rows, what lies beside its way to the root.

    Every node starts with its parent and the digests beside it. Then each takes
    over its ancestor's ancestor and appends the ancestor's digests to its own,
    so the distance doubles until all have reached the root.
    """
    none = F.array().cast("array<struct<left:string,right:string>>")
    paths = roots.select("node", F.lit(None).cast(roots.schema["node"].dataType).alias("up"), none.alias("path"))
    for level in levels:
        members = level.select(F.col("node").alias("up"), "members", F.posexplode("members").alias("at", "member"))
        paths = paths.union(members.select("member.node", "up", F.array(_beside(F.col("members"), F.col("at"))).alias("path")))
    paths, reach = written(paths), 1
    while reach < depth:
        # Only nodes this high can be anyone's ancestor at the present distance.
        far = paths.where((F.col("node.level") > reach) | (F.col("node.tree") == _TOP))
        far = far.select(F.col("node").alias("up"), F.col("up").alias("next"), F.col("path").alias("rest"))
        joined = paths.join(far, "up").select("node", F.col("next").alias("up"), F.concat("path", "rest").alias("path"))
        paths, reach = written(joined.union(paths.where("up is null"))), 2 * reach
    return paths.select("node", "path")


def prove_rows(docs: DataFrame, fields: Sequence[str], id_column: str = "doc_id", group_column: str = "source", keep: Mapping[str, Column] | None = None) -> DataFrame:
    """Builds the tree over all rows and returns each row with its proof.

    A row's leaf is ``row_digest`` of its ``fields``. In each group (null is one)
    the leaves ascend by id, and runs of up to 16 neighbours become their digest
    until one is left, the group's ``subroot``. The subroots, in the groups'
    order, lead to ``root`` in the same way.

    Returns the id, ``leaf``, ``subroot``, ``root``, ``proof`` (for each step the
    digests ``left`` and ``right`` of the way) and the expressions in ``keep``,
    such as a digest to be checked. Null ids come first. Rows with the same id
    ascend by leaf, and equal rows are leaves of their own. No rows give none.
    """
    extra = F.struct(F.lit(None).alias("none"), *(c.alias(n) for n, c in (keep or {}).items())).alias("extra")
    rows = docs.select(F.struct(F.col(group_column).alias("name")).alias("group"), F.col(id_column).alias("id"), row_digest(*map(F.col, fields)).alias("digest"), extra)
    leaves = _numbered(rows, "group", "id", "digest").withColumn("node", F.struct("id", "extra"))
    levels = _levels(leaves)
    lone = leaves.where("size = 1").withColumn("members", F.array(F.struct("pos", "digest", "node")))
    lone = lone.withColumn("node", F.struct("tree", F.lit(0).alias("level"), "pos"))

    columns = [F.col("tree").alias("place"), F.lit(_TOP).cast("long").alias("top"), "digest", "node"]
    tops = lone.select(*columns)
    for level in levels:
        tops = tops.union(level.where("size = 1").select(*columns))
    tops = _numbered(tops, "top", "place").drop("tree").withColumnRenamed("top", "tree")
    above = _levels(tops)
    roots = above[-1] if above else tops
    top = roots.select("digest").first()
    paths = _paths(levels[1:] + above, roots, len(levels) + len(above))

    runs = lone.select("node", "members", F.lit(True).alias("alone"))
    if levels:
        runs = runs.union(levels[0].select("node", "members", F.lit(False)))
    subroots = written(tops.select(F.col("node.tree").alias("tree"), F.col("digest").alias("subroot")).join(leaves.groupBy("tree").count(), "tree"))
    runs = look_up(runs.join(paths, "node").withColumn("tree", F.col("node.tree")), subroots, "tree", "count", F.col("node.pos"))
    found = runs.select("members", "alone", "path", "fact.subroot", F.posexplode("members").alias("at", "member"))
    proof = F.when(F.col("alone"), F.col("path")).otherwise(F.concat(F.array(_beside(F.col("members"), F.col("at"))), F.col("path")))
    return found.select(
        F.col("member.node.id").alias(id_column), F.col("member.digest").alias("leaf"), "subroot", F.lit(top and top.digest).cast("string").alias("root"), proof.alias("proof"),
        *(F.col(f"member.node.extra.{n}").alias(n) for n in keep or {}),
    )
