"""End-to-end jobs over a folder of tables.

Each job takes ``(spark, tables_dir)``: ``tables_dir`` holds one Parquet
file per table (``leaf_files``, ``sheet_rows``, ``cultivars``,
``feature_rows``, ``train_runs``, ``epoch_log``, ``score_log``,
``frame_feed``). Where a job's result can be stated in SQL, the SQL sits
beside it as a ``*_SQL`` constant over views named after those tables.
"""
