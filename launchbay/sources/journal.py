"""Moving a batch's files into tables so that a killed driver leaves no half-loaded batch.

Before its first move a load writes down all of them in one file beside the
table's data.  If the driver dies, the next load finds that journal and
carries out the moves that are left.  A journal also names its batch by
the rows' content, so the rerun of a killed load knows that its rows are in,
even if other loads ran in between.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from launchbay.sources import files

# How journals end: moves left, carried out, taken back, or finished for a load that was killed.
OPEN, DONE, UNDONE, RESCUED = ".open", ".done", ".undone", ".rescued"


def batch_name(rows: DataFrame) -> str:
    """Row count and hash total of a batch, the same for the same rows in any order."""
    total = F.sum(F.xxhash64(*rows.columns).cast("decimal(38,0)"))
    n, hashes = rows.agg(F.count("*"), total).first()
    return f"{n}:{hashes or 0}"


def start(spark: SparkSession, folder: str, batch: str, moves: list[tuple[str, str]]) -> str:
    """Write down the moves ``(source, target)`` of a batch; returns the journal's path."""
    path = f"{folder}/{uuid.uuid4().hex}{OPEN}"
    files.write_text(spark, path, json.dumps({"batch": batch, "moves": moves}))
    return path


def close(spark: SparkSession, path: str, end: str) -> None:
    """Give a journal another end; another run may have done so already."""
    if files.exists(spark, path):
        files.rename(spark, path, path.rsplit(".", 1)[0] + end)


def carry_out(spark: SparkSession, path: str, end: str = DONE) -> None:
    """Do the moves of a journal that are left, and close it."""
    for source, target in json.loads(files.read_text(spark, path))["moves"]:
        if files.exists(spark, source):
            files.rename(spark, source, target)
    close(spark, path, end)


def undo(spark: SparkSession, path: str) -> None:
    """Take the files of a journal out of the tables again."""
    for source, target in json.loads(files.read_text(spark, path))["moves"]:
        if files.exists(spark, target):
            files.rename(spark, target, source)
    close(spark, path, UNDONE)


def finish_earlier(spark: SparkSession, folder: str) -> None:
    """Finish the loads that a killed driver left open."""
    for path in files.list_files(spark, folder, OPEN):
        carry_out(spark, path, RESCUED)


def is_rerun(spark: SparkSession, folder: str, batch: str) -> bool:
    """Whether this batch was loaded by a run that was killed; that answers for one rerun."""
    for path in files.list_files(spark, folder, RESCUED):
        if json.loads(files.read_text(spark, path))["batch"] == batch:
            close(spark, path, DONE)
            return True
    return False


def keep_rescued(spark: SparkSession, folder: str, target: str) -> None:
    """Copy the journals that still answer for a rerun to the table's new folder."""
    for path in files.list_files(spark, folder, RESCUED):
        files.write_text(spark, f"{target}/{path.rsplit('/', 1)[-1]}", files.read_text(spark, path))
