"""End-to-end jobs. Each public function takes ``(spark, tables_dir)`` and returns a DataFrame.

``tables_dir`` is the folder holding the input tables as ``<name>.parquet``.
"""
