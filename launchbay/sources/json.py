"""Launch JSON files: multi-line arrays with a declared schema, and JSON Lines landing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def read_json(spark: SparkSession, path: str, schema: T.StructType | None = None,
              multiline: bool = True) -> DataFrame:
    """Read JSON launch files, one row per array element (or per line with ``multiline=False``).

    With a declared schema nothing is inferred and unknown keys are ignored;
    ``[]`` gives no rows.  Without one the schema is inferred from the data:
    integers as BIGINT, fractions as DOUBLE, objects as structs with sorted
    fields, and conflicting or always-null values as STRING.  Multi-line files
    cannot be split, so land large inputs as JSON Lines (``multiline=False``).
    """
    reader = spark.read.option("multiLine", "true" if multiline else "false").options(
        mode="FAILFAST", maxStringLen=(1 << 31) - 1)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)
