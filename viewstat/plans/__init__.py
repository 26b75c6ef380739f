"""End-to-end jobs: each reads the tables it needs and returns a DataFrame.

Every ``run_*`` function takes ``(spark, data_dir)`` where ``data_dir`` holds
the tables as ``<name>.parquet``.
"""
