"""Several tables that change together.

Each table has a ``version`` column and is only ever appended to.  A version
counts from the moment its name is in the table of published versions, one
small append that is made when all tables have their rows.  Readers use views
that show the newest published version, so they see all tables change at once;
a run that dies earlier leaves rows that nobody sees.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def publish_together(tables: dict[str, DataFrame], namespace: str, group: str, location: str) -> str:
    """Make ``tables`` the newest version of the views ``<namespace>.<name>``; returns the version.

    The first run creates what is stored, under ``location``.
    """
    spark = next(iter(tables.values())).sparkSession
    version, published = uuid.uuid4().hex, f"{namespace}.{group}_versions"
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {namespace}")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {published} (version STRING, published_at TIMESTAMP) USING parquet LOCATION '{location}/{group}'")
    for name, rows in tables.items():
        stored = f"{namespace}.{name}_stored"
        spark.sql(f"CREATE TABLE IF NOT EXISTS {stored} ({rows.schema.toDDL()}, version STRING) USING parquet "
                  f"PARTITIONED BY (version) LOCATION '{location}/{name}'")
        rows.withColumn("version", F.lit(version)).write.mode("append").partitionBy("version").saveAsTable(stored)
        spark.sql(f"CREATE VIEW IF NOT EXISTS {namespace}.{name} AS SELECT {', '.join(f'`{c}`' for c in rows.columns)} FROM {stored} "
                  f"WHERE version = (SELECT max_by(version, published_at) FROM {published})")
    spark.range(1).select(F.lit(version).alias("version"), F.current_timestamp().alias("published_at")).write.mode(
        "append").saveAsTable(published)
    return version


def version_rows(spark: SparkSession, namespace: str, name: str, version: str) -> DataFrame:
    """One table's rows as of a version."""
    return spark.table(f"{namespace}.{name}_stored").where(F.col("version") == version).drop("version")
