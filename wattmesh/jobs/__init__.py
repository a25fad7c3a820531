"""Ready-to-run jobs over a folder of register tables (``<name>.parquet`` each).

Every job takes ``(spark, tables_dir)`` plus keyword parameters with documented
defaults and returns a DataFrame; jobs that load data also write their state (stage,
current tables, summary, ledger) under a fresh folder in ``spark.checkpoint.dir``.
"""
