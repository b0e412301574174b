"""Delivered feed files.

A file table holds one row per delivery (delivery_id, path, delivered_at,
length, content).  The same path is delivered again when the feed rewrites a
file, so "the file at time T" is the latest delivery of its path not after T.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import PySparkNotImplementedError
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paddock.functions import keys

PROGRAMME_FILES = "programme_files"
RUNNER_FILES = "runner_files"
FILE_TABLES = (PROGRAMME_FILES, RUNNER_FILES)

FILE_COLUMNS = ["path", "delivered_at", "length", "content"]


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one Parquet table of the feed folder.

    Feed times are UTC instants; when a file stores them as zone-less
    timestamps they are read as instants (the session zone is UTC).
    """
    df = spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
    instants = {f.name: F.col(f.name).cast("timestamp") for f in df.schema.fields
                if isinstance(f.dataType, T.TimestampNTZType)}
    return df.withColumns(instants) if instants else df


def read_files(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a file table (deliveries with their content), spread for parsing."""
    return spread(read_table(spark, folder, name))


def spread(df: DataFrame) -> DataFrame:
    """Give a thin input at least one partition per core before expensive parsing.

    A file table stored in a few large row groups would otherwise be parsed
    by a few tasks.  On a large input the scan already yields more splits
    than cores and nothing is shuffled.
    """
    try:
        cores = df.sparkSession.sparkContext.defaultParallelism
        splits = df.rdd.getNumPartitions()
    except (AttributeError, PySparkNotImplementedError):
        return df  # a remote session does not expose its scheduler; leave the scan as it is
    if splits < cores:
        # Hashing the unique delivery id spreads rows evenly and deterministically
        # (a round-robin split would first sort every row to stay repeatable).
        return df.repartition(cores, "delivery_id")
    return df


def _as_of(files: DataFrame, as_of) -> DataFrame:
    if as_of is None:
        return files
    return files.where(F.col("delivered_at") <= F.lit(as_of).cast("timestamp"))


def latest_per_path(files: DataFrame) -> DataFrame:
    """Per path, the delivery with the latest delivered_at; ties go to the larger delivery_id.

    A ranking window with "= 1" lets Spark cut each group to one row before
    the shuffle (partial window group limit), so a path re-polled millions of
    times costs one row per map task, not one task holding all its copies.
    """
    order = Window.partitionBy("path").orderBy(F.col("delivered_at").desc(), F.col("delivery_id").desc())
    return files.withColumn("_pick", F.row_number().over(order)).where("_pick = 1").drop("_pick")


def visible_files(files: DataFrame, as_of=None) -> DataFrame:
    """The files a loader sees at time ``as_of`` (no limit when None): one delivery per path."""
    return latest_per_path(_as_of(files, as_of))


def is_json_name(path: Column) -> Column:
    return keys.base_name(path).endswith(".json")


def scan_all_files(files: DataFrame, as_of=None) -> DataFrame:
    """Every visible ``*.json`` file of a table, as a full-history loader lists it."""
    return visible_files(files.where(is_json_name(F.col("path"))), as_of).select(*FILE_COLUMNS)


def day_name_filter(day) -> Column:
    """Base name starts with the day as yyyyMMdd and '_' and ends with '.json' (case-sensitive)."""
    if isinstance(day, str):
        day = dt.date.fromisoformat(day)
    prefix = day.strftime("%Y%m%d") + "_"
    name = keys.base_name(F.col("path"))
    return name.startswith(prefix) & name.endswith(".json")


def among_deliveries(files: DataFrame, condition: Column) -> DataFrame:
    """The deliveries that meet a condition on their path, read without the content of all others.

    Parquet cannot skip data by a condition on a part of the path.  A first
    scan of ids and paths finds the range of delivery ids that holds the
    wanted ones; that range is pushed down to the scan that reads content.
    """
    ids = files.where(condition).agg(F.min("delivery_id"), F.max("delivery_id")).first()
    if ids[0] is None:
        return files.where(F.lit(False))
    return files.where(F.col("delivery_id").between(ids[0], ids[1]) & condition)


def day_deliveries(files: DataFrame, day, as_of=None) -> DataFrame:
    """Every delivery of one day's files not after ``as_of``."""
    return among_deliveries(_as_of(files, as_of), day_name_filter(day))


def scan_day_files(files: DataFrame, day, as_of=None) -> DataFrame:
    """The files of one day visible at ``as_of``; no match gives zero rows.

    The name filter runs before the per-path pick, so only that day's
    deliveries are shuffled.
    """
    return latest_per_path(day_deliveries(files, day, as_of)).select(*FILE_COLUMNS)


def file_metadata(files: DataFrame) -> DataFrame:
    """Date, kind, meeting and race number read from each delivery's base name."""
    meeting, race = keys.runner_file_numbers(F.col("path"))
    return files.select(
        "delivery_id",
        keys.file_date(F.col("path")).alias("file_date"),
        keys.file_kind(F.col("path")).alias("kind"),
        meeting.alias("meeting"),
        race.alias("race"),
    )


def content_fingerprint(files: DataFrame) -> DataFrame:
    """SHA-256 of each delivery's bytes exactly as stored."""
    return files.select("delivery_id", "path", F.sha2(F.col("content"), 256).alias("file_hash"))


# DuckDB SQL stating the same results over the file tables, as independent checks.
_BASE_NAME_SQL = "regexp_extract(path, '[^/]*$')"
_NAME_DATE_SQL = (f"CASE WHEN regexp_matches({_BASE_NAME_SQL}, '^[0-9]{{8}}_') "
                  f"THEN CAST(try_strptime(substr({_BASE_NAME_SQL}, 1, 8), '%Y%m%d') AS DATE) END")

CONTENT_FINGERPRINT_SQL = """
SELECT delivery_id, path, sha256(content) AS file_hash FROM programme_files
UNION ALL
SELECT delivery_id, path, sha256(content) AS file_hash FROM runner_files
"""

FILE_METADATA_SQL = " UNION ALL ".join(f"""
SELECT delivery_id, {_NAME_DATE_SQL} AS file_date,
       CASE WHEN regexp_full_match(lower({_BASE_NAME_SQL}), '[0-9]{{8}}_course\\.json') THEN 'course'
            WHEN regexp_full_match(lower({_BASE_NAME_SQL}), '[0-9]{{8}}_participant_.*\\.json') THEN 'participant'
       END AS kind,
       CASE WHEN regexp_full_match(lower({_BASE_NAME_SQL}), '[0-9]{{8}}_participant_r[0-9]+_c[0-9]+\\.json')
            THEN TRY_CAST(regexp_extract(lower({_BASE_NAME_SQL}), '_r([0-9]+)_c', 1) AS INTEGER) END AS meeting,
       CASE WHEN regexp_full_match(lower({_BASE_NAME_SQL}), '[0-9]{{8}}_participant_r[0-9]+_c[0-9]+\\.json')
            THEN TRY_CAST(regexp_extract(lower({_BASE_NAME_SQL}), '_c([0-9]+)\\.json$', 1) AS INTEGER) END AS race
FROM {table}""" for table in FILE_TABLES)

SCAN_ALL_FILES_SQL = f"""
SELECT path, delivered_at, length, content FROM runner_files
WHERE suffix({_BASE_NAME_SQL}, '.json')
QUALIFY row_number() OVER (PARTITION BY path ORDER BY delivered_at DESC, delivery_id DESC) = 1
"""

SCAN_DAY_FILES_SQL = f"""
WITH latest_day AS (SELECT strftime(max({_NAME_DATE_SQL}), '%Y%m%d') AS d FROM runner_files)
SELECT path, delivered_at, length, content FROM runner_files, latest_day
WHERE starts_with({_BASE_NAME_SQL}, d || '_') AND suffix({_BASE_NAME_SQL}, '.json')
QUALIFY row_number() OVER (PARTITION BY path ORDER BY delivered_at DESC, delivery_id DESC) = 1
"""
