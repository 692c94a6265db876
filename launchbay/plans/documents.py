"""Jobs over the raw weekly launch snapshots (``launch_docs``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from launchbay.config import CURRENT_TABLE, FLIGHTS_NAMESPACE
from launchbay.operators.snapshots import latest_per_id, merge_snapshot, snapshot_changes, split_documents
from launchbay.operators.transform import validate_docs
from launchbay.schemas import CURRENT_DDL
from launchbay.session import read_table, run_dir
from launchbay.sources import tables
from launchbay.sources.versions import publish_together, version_rows


def upsert_latest_launches(spark: SparkSession, base_dir: str, table: str = CURRENT_TABLE) -> DataFrame:
    """Merge the snapshots into the table of current launches and return its rows afterwards.

    The newest snapshot of a launch wins, NULLs included.  Run one merge into
    a table at a time.
    """
    tables.ensure_table(spark, table, CURRENT_DDL)
    merged = merge_snapshot(spark.table(table), read_table(spark, base_dir, "launch_docs"))
    return spark.read.parquet(tables.switch_rows(merged, table))


def validate_launch_docs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw launch documents that would fail the typed load, one row per reason."""
    return validate_docs(read_table(spark, base_dir, "launch_docs"))


def launch_history_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Snapshots in which a launch's date, outcome or webcast changed, to audit slipping launches."""
    return snapshot_changes(read_table(spark, base_dir, "launch_docs"))


def relational_launch_tables(spark: SparkSession, base_dir: str, namespace: str = FLIGHTS_NAMESPACE,
                             location: str | None = None) -> DataFrame:
    """Split the current launch documents into the tables launches, payloads, crew and failures, replaced together.

    The first run stores them under ``location``, by default a new folder in
    the shared work area.  Returns the rows of the last three in one form, read back from the tables.
    """
    newest = split_documents(latest_per_id(read_table(spark, base_dir, "launch_docs")))
    version = publish_together(newest, namespace, "launch_tables", location or run_dir(spark, "launch_tables"))
    parts = {name: version_rows(spark, namespace, name, version) for name in ("payloads", "crew", "failures")}
    none = {"member": "string", "time": "int", "altitude": "int", "reason": "string"}
    rows = [part.select("id", F.lit(relation).alias("relation"), "position",
                        *(F.col(c) if c in part.columns else F.lit(None).cast(t).alias(c) for c, t in none.items()))
            for relation, part in zip(("payload", "crew", "failure"), parts.values(), strict=True)]
    return rows[0].unionByName(rows[1]).unionByName(rows[2])
