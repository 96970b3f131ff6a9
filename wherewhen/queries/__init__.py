"""Predefined queries over a data folder. Each takes `(spark, data_dir)` and returns a DataFrame.

A data folder contains the tables `incidents`, `reports_old`, `reports_new`, `workbooks`, `menu_requests`,
`scenarios` and `trial_centres`, each stored as `<name>.parquet`. Queries that write files take an optional
`out_dir`, which defaults to a new folder under `spark.checkpoint.dir`.

The `*_sql` modules provide equivalent DuckDB SQL, used as a reference to validate the query results.
"""
