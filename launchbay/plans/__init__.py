"""Jobs: each reads the input tables from a folder and returns its result as a DataFrame.

Every job takes ``(spark, base_dir)``, where ``base_dir`` holds one Parquet
file per input table (``<base_dir>/<table>.parquet``).
"""
