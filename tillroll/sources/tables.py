"""Reading the operational tables and writing result tables."""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Callable, Mapping
from functools import cached_property
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tillroll.session import table_root
from tillroll.sources.schemas import TABLES


#: What a data folder's name begins with if it is a namespace of the catalog instead.
CATALOG = "catalog:"


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` under ``data_dir`` (``<dir>/<name>.parquet``,
    a file or a folder of files)."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one operational table with its declared schema.

    ``data_dir`` is a folder, or ``catalog:`` and the namespace in which the
    tables are published; without a namespace the default one is searched."""
    if data_dir.startswith(CATALOG):
        namespace = data_dir.removeprefix(CATALOG)
        return conform(spark.table(f"{namespace}.{name}" if namespace else name), TABLES[name])
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))


class Tables:
    """The operational tables under one folder, each read on first use.

    Every attribute is a lazy DataFrame; nothing is scanned until an action
    runs, and Spark prunes columns and pushes filters into each scan.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def _read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    @cached_property
    def menu(self) -> DataFrame:
        return self._read("menu")

    @cached_property
    def purchases(self) -> DataFrame:
        return self._read("purchases")

    @cached_property
    def members(self) -> DataFrame:
        return self._read("members")

    @cached_property
    def customer_orders(self) -> DataFrame:
        return self._read("customer_orders")

    @cached_property
    def runner_orders(self) -> DataFrame:
        return self._read("runner_orders")

    @cached_property
    def runners(self) -> DataFrame:
        return self._read("runners")

    @cached_property
    def rating_feed(self) -> DataFrame:
        return self._read("rating_feed")

    @cached_property
    def pizza_names(self) -> DataFrame:
        return self._read("pizza_names")

    @cached_property
    def pizza_recipes(self) -> DataFrame:
        return self._read("pizza_recipes")

    @cached_property
    def pizza_toppings(self) -> DataFrame:
        return self._read("pizza_toppings")


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select ``schema``'s columns from ``df`` in order, cast to its types."""
    return df.select([df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def hadoop_path(spark: SparkSession, path: str):
    """A path and the file system that it lies on."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found, found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def finished_folders(spark: SparkSession, path: str) -> list[str]:
    """The names, in order, of the folders in ``path`` whose writing was completed."""
    pattern, files = hadoop_path(spark, f"{path}/*/_SUCCESS")
    return sorted(f.getPath().getParent().getName() for f in files.globStatus(pattern) or ())


def mark_finished(spark: SparkSession, path: str) -> None:
    """Marks a folder as completely written, as Spark does for a single table."""
    marker, files = hadoop_path(spark, f"{path}/_SUCCESS")
    files.create(marker, True).close()


class TableStore:
    """Result tables kept as Parquet folders under one shared root.

    Every ``replace`` writes a new version into a folder of its own, and readers
    take the newest version that was completed. So a table can be read while it is
    replaced, a write that breaks off leaves the last version in place, and a
    table may be computed from itself. Older versions stay for those who still read
    them; a retention rule of the root removes them.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or table_root(spark)).rstrip("/")

    @classmethod
    def for_dataset(cls, spark: SparkSession, data_dir: str) -> "TableStore":
        """The store for results derived from the tables in ``data_dir``: a
        namespace of its own under the table root, so results of different
        inputs never mix."""
        source = data_dir if "://" in data_dir or data_dir.startswith(CATALOG) else os.path.abspath(data_dir)
        tag = hashlib.sha1(source.rstrip("/").encode()).hexdigest()[:10]
        base = re.sub(r"[^\w.-]", "_", source.rstrip("/").split("/")[-1]) or "data"
        return cls(spark, f"{table_root(spark)}/{base}-{tag}")

    def _new_version(self, name: str) -> str:
        done = finished_folders(self.spark, f"{self.root}/{name}")
        number = int(done[-1].split("-")[0]) + 1 if done else 0
        return f"{self.root}/{name}/{number:08d}-{uuid4().hex[:8]}"

    def exists(self, name: str) -> bool:
        return bool(finished_folders(self.spark, f"{self.root}/{name}"))

    def path(self, name: str) -> str:
        """The folder of the newest version of table ``name``."""
        done = finished_folders(self.spark, f"{self.root}/{name}")
        if not done:
            raise FileNotFoundError(f"no table {name} in {self.root}")
        return f"{self.root}/{name}/{done[-1]}"

    def read(self, name: str, schema: T.StructType | str | None = None) -> DataFrame:
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(self.path(name))

    def replace(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> DataFrame:
        """Write ``df`` as the whole of table ``name`` and return it read back."""
        if partition_by:
            # One file per partition value rather than one per task and value.
            df = df.repartition(*partition_by)
        writer = df.write.partitionBy(*partition_by) if partition_by else df.write
        writer.parquet(self._new_version(name))
        return self.read(name, df.schema)

    def replace_partitions(self, name: str, df: DataFrame, partition_by: list[str], gather: bool = True) -> None:
        """Overwrite only the partitions of ``name`` that ``df`` holds rows for.

        ``df`` may read the same table: the old files are removed only when all
        new ones are written. ``gather`` writes each partition as one file; leave it
        out for partitions that one task can't hold."""
        df = df.repartition(*partition_by) if gather else df
        (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(*partition_by).parquet(self.path(name)))

    def append(self, name: str, df: DataFrame) -> None:
        df.write.mode("append").parquet(self.path(name))

    def release(self, name: str, tables: Mapping[str, DataFrame | Callable[["TableStore"], DataFrame]],
                check: Callable[["TableStore"], None]) -> "TableStore":
        """Replace a set of tables all at once.

        The tables are written to a new folder first, in order; one given as a function
        can read those before it. ``check`` gets them as a store
        and raises an error to hold them back. Only then do ``released``
        readers see them, all together; until then, and if the run breaks off, they
        keep the last complete set."""
        staged = TableStore(self.spark, self._new_version(name))
        for table, df in tables.items():
            staged.replace(table, df(staged) if callable(df) else df)
        check(staged)
        mark_finished(self.spark, staged.root)
        return staged

    def released(self, name: str) -> "TableStore":
        """The tables of the newest complete set."""
        return TableStore(self.spark, self.path(name))
