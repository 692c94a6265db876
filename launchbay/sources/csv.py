"""The published launch CSV: writing, reading back, and publishing one file.

Quoting rules, the same both ways: a header line; a field holding a comma,
quote or line break is quoted with inner quotes doubled; nothing is trimmed;
NULL and the empty string are both written as an empty field, which reads
back as NULL.  Spark's defaults differ (backslash escapes, trimming), so every
option is set explicitly.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from launchbay.schemas import FLIGHT_TEXT
from launchbay.sources import files

WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": "",
    "encoding": "UTF-8",
}

READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "mode": "FAILFAST",
    "encoding": "UTF-8",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as CSV part files into folder ``path``, replacing earlier output."""
    df.write.mode("overwrite").options(**WRITE_OPTIONS).csv(path)


def has_long_records(spark: SparkSession, path: str) -> bool:
    """Whether a record may go over several lines: some line then has an odd number of quotes, or only white space."""
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    part = (quotes % 2 == 1) | ~F.col("value").rlike(r"[^\x00-\x20]")
    return bool(spark.read.text(path).agg(F.bool_or(part)).first()[0])


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = FLIGHT_TEXT) -> DataFrame:
    """Read CSV written by ``write_csv``.  A missing path fails.

    With ``schema=None`` the types are inferred (an extra pass over the data).
    Many tasks share a file where every record is one line; a file with line
    breaks inside of fields can't be split.
    """
    reader = spark.read.options(**READ_OPTIONS).option("multiLine", has_long_records(spark, path))
    if schema is None:
        reader = reader.option("inferSchema", "true")
    else:
        reader = reader.schema(schema)
    return reader.csv(path)


def export_csv_folder(df: DataFrame, target: str, num_files: int = 8) -> str:
    """Publish ``df`` as a folder of at most ``num_files`` CSV files of about equal size.

    The files are written aside first; only a complete folder takes the place
    of the earlier one, which is kept beside it.  No rows give one file with
    the header.
    """
    spark = df.sparkSession
    staging = f"{target.rstrip('/')}.staging-{uuid.uuid4().hex}"
    write_csv(df.repartition(num_files), staging)
    if files.exists(spark, target):
        files.rename(spark, target, f"{target.rstrip('/')}.previous-{uuid.uuid4().hex}")
    files.rename(spark, staging, target)
    return target


def export_csv(df: DataFrame, target_file: str, staging_root: str | None = None) -> str:
    """Publish ``df`` as exactly one CSV file at ``target_file``.

    The rows are gathered into one partition only for the final write (the
    upstream plan keeps its parallelism), written to a staging folder, and the
    single part file is renamed onto the target, atomically replacing an
    earlier file.  The staging folder is removed afterwards.
    """
    spark = df.sparkSession
    staging = (staging_root or target_file.rstrip("/") + ".staging") + f"-{uuid.uuid4().hex}"
    try:
        write_csv(df.repartition(1), staging)
        parts = files.list_files(spark, staging, ".csv")
        if len(parts) != 1:
            raise OSError(f"expected one CSV part file in {staging}, found {len(parts)}")
        files.replace_file(spark, parts[0], target_file)
    finally:
        if files.exists(spark, staging):
            files.remove_own(spark, staging)
    return target_file
