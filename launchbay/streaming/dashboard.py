"""Launch counts for the dashboard, kept current from the stream of fetch results.

What is known of each launch is a table with one row per id, and the counts
are summed from it.  Every micro-batch merges its records into both and writes
them to its own ``batch_id`` folder.  Merging keeps the newest record of a
launch, so records may arrive in any order and any number of times, and a
batch that is repeated after a failure changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from launchbay.functions.dates import date_text_parts
from launchbay.sources import files, responses
from launchbay.streaming.runner import run_available

KNOWN = ("id string, seen struct<requested_at: timestamp_ntz, response_id: bigint, position: int>, "
         "launch struct<date_utc: string, success: boolean>")


def newest_records(fetched: DataFrame, endpoints: DataFrame) -> DataFrame:
    """The newest record of every launch in the responses of active endpoints, and when it was seen."""
    answers = responses.of_active_endpoints(fetched, endpoints)
    fields = responses.record_fields(responses.raw_records(responses.classify(answers))).where("id IS NOT NULL")
    timed = fields.join(answers.select("response_id", "requested_at").distinct(), "response_id")
    return newest(timed.select("id", F.struct("requested_at", "response_id", "position").alias("seen"),
                               F.struct("date_utc", "success").alias("launch")))


def newest(known: DataFrame) -> DataFrame:
    return known.groupBy("id").agg(F.max("seen").alias("seen"), F.max_by("launch", "seen").alias("launch"))


def outcome(success: Column) -> Column:
    return F.when(success, "success").when(~success, "failure").otherwise("unknown")


def launch_counts(known: DataFrame) -> DataFrame:
    """``year``, ``outcome`` and ``launches``; a launch without a valid date has no year."""
    return known.groupBy(date_text_parts(F.col("launch.date_utc"))["year"].alias("year"), outcome(F.col("launch.success")).alias("outcome")).agg(
        F.count("*").alias("launches"))


def keep_counts(stream: DataFrame, endpoints: DataFrame, out_dir: str, checkpoint: str) -> StreamingQuery:
    """Bring the counts up to date with the responses that are there now; ``current_counts`` reads them at any time."""
    spark = stream.sparkSession

    def merge(batch: DataFrame, batch_id: int) -> None:
        known = newest_records(batch, endpoints)
        if batch_id:
            known = newest(known.unionByName(spark.read.schema(KNOWN).parquet(f"{out_dir}/launches/{batch_id - 1}")))
        known.write.mode("overwrite").parquet(f"{out_dir}/launches/{batch_id}")
        launch_counts(spark.read.schema(KNOWN).parquet(f"{out_dir}/launches/{batch_id}")).write.mode("overwrite").parquet(
            f"{out_dir}/counts/{batch_id}")

    return run_available(stream.writeStream.foreachBatch(merge), checkpoint)


def current_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """The counts after the last complete batch."""
    done = [int(name) for name in files.list_folders(spark, f"{out_dir}/counts") if files.exists(spark, f"{out_dir}/counts/{name}/_SUCCESS")]
    return spark.read.parquet(f"{out_dir}/counts/{max(done)}")
