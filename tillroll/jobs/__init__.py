"""Runnable jobs: each takes ``(spark, data_dir)``, reads the operational
tables under ``data_dir`` with their declared schemas, runs one report and
returns its rows as a lazy DataFrame (jobs that write tables return the
table read back). Some also take parameters of their report by name."""
