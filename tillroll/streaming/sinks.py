"""Idempotent table sinks for streaming micro-batches.

A micro-batch may be executed again after a failure, so applying it again must
leave the same table. ``BatchTable`` adds each batch's rows, to be summed up on
read: its cost follows the batch. ``upsert_by_key``
replaces rows of a table that holds one row per key. Such tables
are partitioned by a fixed function of the key, never by a session setting, so
a key is found in the same partition by every writer. A batch reads, merges and
overwrites only the partitions it touches (dynamic partition overwrite). With
ranges of growing ids these are the recent ones; keys spread over all hash
buckets touch them all.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from uuid import uuid4

from pyspark.sql import Column, DataFrame, DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillroll.sources.tables import TableStore, finished_folders, hadoop_path

#: Consecutive ids kept in one partition of an upserted table.
IDS_PER_PARTITION = 4_000_000
#: Hash buckets of an upserted table whose keys are not numbers.
HASH_BUCKETS = 16
#: Marks merged segments by name. It sorts after the hexadecimal names of batches, so
#: readers prefer a batch that was merged on its own.
MERGED = "merged-"


def id_range(column: str) -> tuple[str, Column]:
    """Partitions of consecutive ids; rows without an id share one of their own."""
    return "bucket", F.coalesce(F.floor(F.col(column) / IDS_PER_PARTITION), F.lit(-1)).cast("bigint")


def hash_bucket(keys: Sequence[str], buckets: int = HASH_BUCKETS) -> tuple[str, Column]:
    """Partitions by hash. ``buckets`` belongs to the table: it must stay the
    same for as long as the table is written to."""
    return "bucket", F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(buckets)).cast("bigint")


def touched_partitions(df: DataFrame, column: str) -> list:
    """The distinct partition values present in ``df``. The list is bounded
    by the number of partitions of the target table (table metadata, not
    data), and used as a literal filter so the scan reads only those
    partition folders."""
    return [r[0] for r in df.select(column).distinct().collect()]


def upsert_by_key(store: TableStore, table: str, updates: DataFrame, keys: Sequence[str],
                  partition: tuple[str, Column] | None = None,
                  combine: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame | None:
    """Replace the rows of ``table`` whose ``keys`` appear in ``updates`` with
    the ``updates`` rows, and add the rest. ``updates`` must hold one row per
    key (streaming update mode emits exactly that: the new running value of
    every changed group).

    The table is partitioned by ``partition`` (a name and an expression
    that depends only on the keys), by default hash buckets of the keys.
    Every writer of a table must give the same. Keys are matched null-safely. With ``combine``, the rows of the touched partitions and
    the updates are instead passed together to ``combine``, which must
    return one row per key (for merges that keep, say, the latest value).
    Returns the full new content of the rewritten partitions
    (None when ``updates`` is empty).
    """
    cols = updates.columns
    part_name, part_expr = partition or hash_bucket(keys)
    incoming = updates.withColumn(part_name, part_expr)
    touched = touched_partitions(incoming, part_name)
    if not touched:
        return None
    if not store.exists(table):
        first = incoming if combine is None else combine(updates).withColumn(part_name, part_expr)
        return store.replace(table, first, partition_by=[part_name])
    existing = store.read(table)
    prior = existing.where(F.col(part_name).isin(touched)).select(*cols, part_name)
    if combine is not None:
        both = prior.drop(part_name).unionByName(updates, allowMissingColumns=True)
        merged = combine(both).withColumn(part_name, part_expr)
        store.replace_partitions(table, merged, [part_name])
        return store.read(table).where(F.col(part_name).isin(touched))
    new_keys = incoming.select(*[F.col(k).alias(f"_new_{k}") for k in keys])
    match = [prior[k].eqNullSafe(new_keys[f"_new_{k}"]) for k in keys]
    kept = prior.join(new_keys, match, "left_anti")
    merged = kept.unionByName(incoming)
    store.replace_partitions(table, merged, [part_name])
    return store.read(table).where(F.col(part_name).isin(touched))


class BatchTable:
    """Rows that a stream adds, batch by batch, each of which counts once.

    Every batch is written as a segment of its own. After every ``fan_in`` finished
    batches these are merged into one segment, after every ``fan_in`` of such segments
    those are, and so on, so readers open few files however many batches there
    were. A segment is named after its batches. Readers take the longest completed
    segments that follow each other from the first batch on, so a batch is
    never read twice: not if it runs again, nor while or after it is merged.

    ``merge`` makes fewer rows of those of a segment; it also learns whether the
    segment begins with the first batch. With ``part``, a name and an
    expression, merged segments are divided by its values, with up to ``ROWS_PER_FILE``
    rows a file; batches are written as they come. Rows without a value are left out.

    A stream's first batch (0) starts the table anew, so a stream with a new checkpoint
    never adds to the rows of an older one. Merged segments are removed one merge
    later, when their readers are done, if this object wrote them. Those of
    an interrupted run stay unread until a retention rule removes them.
    """

    ROWS_PER_FILE = 1_000_000

    def __init__(self, store: TableStore, name: str, schema: str | StructType, merge: Callable[[DataFrame, bool], DataFrame] | None = None,
                 part: tuple[str, Column] | None = None, fan_in: int = 10):
        self.spark, self.folder, self.schema = store.spark, f"{store.root}/{name}", schema
        self.merge, self.part, self.fan_in = merge, part, fan_in
        self._own: set[str] = set()
        self._merged: list[str] = []

    def segments(self) -> list[tuple[int, int, str]]:
        """First batch, last batch and folder of the segments that readers take."""
        found = [(*map(int, name.split("-")[:3]), name) for name in finished_folders(self.spark, self.folder)]
        newest, cover, start = max((g for g, *_ in found), default=0), [], 0
        while here := [(last, name) for g, first, last, name in found if g == newest and first == start]:
            last, name = max(here)
            cover.append((start, last, f"{self.folder}/{name}"))
            start = last + 1
        return cover

    def _read(self, folders: Sequence[str]) -> DataFrame:
        reader = self.spark.read.schema(self.schema).option("recursiveFileLookup", True)  # parts are folders
        return reader.parquet(*folders) if folders else self.spark.createDataFrame([], self.schema)

    def _divided(self, rows: DataFrame) -> DataFrameWriter:
        name, value = self.part
        rows = rows.withColumn(name, value)
        files = rows.groupBy(name).agg(F.ceil(F.count(F.lit(1)) / self.ROWS_PER_FILE).alias("_files"))
        # One row for each part. Without the hint Spark shuffles all rows for this join, too.
        rows = rows.join(F.broadcast(files), name).withColumn("_file", F.pmod(F.xxhash64(*rows.columns), F.col("_files")))
        return rows.repartition(name, "_file").drop("_files", "_file").write.partitionBy(name)

    def _write(self, rows: DataFrame, generation: int, first: int, last: int, kind: str = "") -> None:
        folder = f"{self.folder}/{generation:06d}-{first:09d}-{last:09d}-{kind}{uuid4().hex[:8]}"
        writer = self._divided(rows) if self.part and kind == MERGED else rows.write
        writer.parquet(folder)
        self._own.add(folder)

    def _generation(self) -> int:
        done = finished_folders(self.spark, self.folder)
        return int(done[-1].split("-")[0]) if done else -1

    def add(self, rows: DataFrame, batch_id: int) -> None:
        """Write a micro-batch, then merge the finished ones before it if it is time."""
        generation = self._generation()
        rows = rows.where(self.part[1].isNotNull()) if self.part else rows
        self._write(rows, generation if batch_id else generation + 1, batch_id, batch_id)
        span = 1
        while batch_id and batch_id % (span * self.fan_in) == 0:
            span *= self.fan_in
        if span > 1:
            self.compact(batch_id - span, batch_id - 1)

    def compact(self, first: int = 0, last: int | None = None) -> None:
        """Merge the segments of batches ``first`` to ``last`` into one. To merge the
        newest batch too, wait until its stream has ended."""
        chosen = [x for x in self.segments() if x[0] >= first and (last is None or x[1] <= last)]
        undivided = self.part and any(MERGED not in folder.split("/")[-1] for *_, folder in chosen)
        if len(chosen) < 2 and not undivided:
            return
        rows = self._read([folder for *_, folder in chosen])
        rows = self.merge(rows, first == 0) if self.merge else rows
        self._write(rows, self._generation(), chosen[0][0], chosen[-1][1], MERGED)
        for folder in self._merged:
            path, files = hadoop_path(self.spark, folder)
            files.delete(path, True)
        self._merged = [folder for *_, folder in chosen if folder in self._own]
        self._own.difference_update(self._merged)

    def read(self) -> DataFrame:
        """The rows of all batches so far, each as often as it was added."""
        rows = self._read([folder for *_, folder in self.segments()])
        return self.merge(rows, True) if self.merge else rows
