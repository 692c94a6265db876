"""Publishing launch text: the flattening job and CSV round trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from launchbay.operators.matching import repaired_lines
from launchbay.operators.transform import to_text
from launchbay.sources import csv
from launchbay.session import read_table, run_dir

PUBLISHED_NAME = "launches.csv"


def transform_launches_to_csv(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Flatten raw launch documents to four filled text columns and publish them as one CSV.

    The file is published at ``<out_dir>/launches.csv`` (a fresh folder in the
    shared work area by default).  Returns the flattened rows.
    """
    out_dir = out_dir or run_dir(spark, "publish")
    text = to_text(read_table(spark, base_dir, "launch_docs"))
    csv.export_csv(text, f"{out_dir}/{PUBLISHED_NAME}", staging_root=f"{out_dir}/_staging")
    return text


def csv_round_trip(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write launch lines as CSV (twice, the second replacing the first) and read them back."""
    out_dir = out_dir or run_dir(spark, "csv")
    lines = read_table(spark, base_dir, "flight_text")
    csv.write_csv(lines, out_dir)
    csv.write_csv(lines, out_dir)
    return csv.read_csv(spark, out_dir)


def export_csv_single_file(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish launch lines as one CSV file under a fixed name, replacing an earlier file; read it back."""
    out_dir = out_dir or run_dir(spark, "export")
    lines = read_table(spark, base_dir, "flight_text")
    target = f"{out_dir}/{PUBLISHED_NAME}"
    csv.export_csv(lines, target, staging_root=f"{out_dir}/_staging")
    csv.export_csv(lines, target, staging_root=f"{out_dir}/_staging")
    return csv.read_csv(spark, target)


def export_csv_many_files(spark: SparkSession, base_dir: str, out_dir: str | None = None, num_files: int = 8) -> DataFrame:
    """Publish launch lines as a folder of several CSV files; read it back with the file of each row."""
    target = f"{out_dir or run_dir(spark, 'export')}/launches"
    csv.export_csv_folder(read_table(spark, base_dir, "flight_text"), target, num_files)
    return csv.read_csv(spark, target).withColumn("file", F.element_at(F.split(F.input_file_name(), "/"), -1))


def repair_published_csv(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fill missing dates and outcomes of the published lines from the launch documents, and publish all lines again.

    Returns the lines that changed, with what was filled.
    """
    out_dir = out_dir or run_dir(spark, "repair")
    repaired_lines(read_table(spark, base_dir, "flight_text"), read_table(spark, base_dir, "launch_docs")).write.parquet(f"{out_dir}/lines")
    lines = spark.read.parquet(f"{out_dir}/lines")
    csv.export_csv_folder(lines.drop("repaired"), f"{out_dir}/launches")
    return lines.where(F.size("repaired") > 0)
