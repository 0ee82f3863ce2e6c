"""tillroll: order, loyalty and delivery analytics as Spark DataFrame jobs.

The library is organised in layers:

* ``tillroll.sources``   declared schemas, table readers and the table store
  that writes result tables.
* ``tillroll.functions`` column expressions that clean the raw operational
  texts (sentinels, numbers with units, id lists, timestamps, calendars).
* ``tillroll.operators`` reusable relational building blocks: ties-aware
  ranking, as-of and interval joins.
* ``tillroll.plans``     the business reports, each a pure
  ``DataFrame -> DataFrame`` function.
* ``tillroll.streaming`` incremental versions of the reports that keep their
  state in written tables and streaming checkpoints.
* ``tillroll.jobs``      entry points taking ``(spark, data_dir)`` that read
  the tables, run one report and return its rows.
"""

__version__ = "0.1.0"
