"""Tables by name: publishing them in namespaces of the session's catalog.

The catalog only points to a table's newest version in a ``TableStore``, so
publishing again moves a name from one complete version to the next. Reports read
published tables with ``catalog:<namespace>`` in place of a folder.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.sources.tables import TableStore

#: The namespace of every operational table.
NAMESPACES = {
    "loyalty": ("menu", "purchases", "members"),
    "delivery": ("customer_orders", "runner_orders", "runners", "rating_feed", "pizza_names", "pizza_recipes", "pizza_toppings"),
}


def publish(store: TableStore, namespace: str, tables: Mapping[str, DataFrame]) -> None:
    """Write the tables and give them their names in ``namespace``.

    A name that exists with the same columns moves to the new version in one step."""
    spark = store.spark
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{namespace}`")
    for name, df in tables.items():
        written = store.replace(f"{namespace}/{name}", df)
        location, qualified = store.path(f"{namespace}/{name}"), f"`{namespace}`.`{name}`"
        known = spark.catalog.tableExists(f"{namespace}.{name}")
        if known and spark.table(qualified).schema == written.schema:
            spark.sql(f"ALTER TABLE {qualified} SET LOCATION '{location}'")
            spark.catalog.refreshTable(qualified)
            continue
        if known:
            spark.sql(f"DROP TABLE {qualified}")
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in written.schema)
        spark.sql(f"CREATE TABLE {qualified} ({columns}) USING parquet LOCATION '{location}'")


@contextmanager
def default_namespace(spark: SparkSession, namespace: str) -> Iterator[None]:
    """Bare table names are those of ``namespace`` inside this block."""
    before = spark.catalog.currentDatabase()
    spark.catalog.setCurrentDatabase(namespace)
    try:
        yield
    finally:
        spark.catalog.setCurrentDatabase(before)


def describe_columns(spark: SparkSession, namespace: str, tables: Sequence[str]) -> DataFrame:
    """One row for each column of published tables: its place, type, and the rows
    of the table and those filled in this column. Each table is read once."""
    found = []
    with default_namespace(spark, namespace):
        for name in tables:
            table = spark.table(name)
            counts = table.agg(F.count(F.lit(1)).alias("table_rows"), *(F.count(F.col(f"`{c}`")).alias(f"filled_{i}") for i, c in enumerate(table.columns)))
            columns = F.array(*(
                F.struct(F.lit(i + 1).alias("position"), F.lit(c).alias("column_name"), F.lit(t).alias("data_type"), "table_rows", F.col(f"filled_{i}").alias("filled"))
                for i, (c, t) in enumerate(table.dtypes)))
            found.append(counts.select(F.lit(namespace).alias("namespace"), F.lit(name).alias("table_name"), F.inline(columns)))
    return reduce(DataFrame.union, found)
