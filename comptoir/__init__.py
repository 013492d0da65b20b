"""comptoir — retail analytics jobs for multi-branch shops, written for Spark.

Every job is a function ``job(spark, data_dir, **params) -> DataFrame`` that reads
the shop tables (parquet, one folder per table under ``data_dir``) and returns a
lazily planned DataFrame.  Jobs are grouped by subject under :mod:`comptoir.plans`;
reusable building blocks (fact extracts, running sums, ordered folds) live in
:mod:`comptoir.operators`, column helpers in :mod:`comptoir.functions`, table access
in :mod:`comptoir.sources` and the continuous versions in :mod:`comptoir.streaming`.
"""

DEFAULT_AS_OF = "2025-01-01 00:00:00"
