"""Named jobs and queries.  Each public ``(spark, base_dir)`` function reads the
landed logs under ``base_dir`` and returns a DataFrame; the DataFrame-level
building blocks next to them take and return DataFrames."""
