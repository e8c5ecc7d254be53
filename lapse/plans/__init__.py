"""Jobs and reports bound to the stored tables.

Each public function takes a ``SparkSession`` and the folder that holds the
tables (``player_days``, ``player_snapshots``, ``day_lines``,
``sample_lines``, one Parquet file each) and returns a DataFrame. Where a
report has an exact definition, a DuckDB query over the same tables sits next
to it as a module constant, and the tests compare the two.
"""
