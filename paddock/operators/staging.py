"""Staging: unnest landed documents and type them, schema-on-read.

Input is a raw table (one row per path, ``json_data`` holding the landed
payload, see paddock.sources.documents.raw_rows).  Each document is parsed
once into a variant; typed columns are read from it by path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock import schemas
from paddock.functions import jsondoc, keys
from paddock.functions.dates import parse_yyyymmdd

# Lineage carried from the raw row onto every staged row.
LINEAGE = ["raw_id", "source_file", "file_hash", "ingested_at", "landed_at"]


def landed_document(raw: DataFrame):
    """The landed payload as a variant: the parsed ``body`` when the raw rows carry it,
    else a parse of the stored ``json_data`` text."""
    return F.col("body") if "body" in raw.columns else F.parse_json("json_data")


def _lineage(raw: DataFrame) -> list:
    return [F.col("id").alias("raw_id"), "source_file", "file_hash", "ingested_at",
            F.col("updated_at").alias("landed_at")]


def explode_races(raw_programmes: DataFrame) -> DataFrame:
    """One row per race of every landed programme, with its meeting, as variants.

    Races of all meetings are listed in one array, so ``position_in_file``
    (0-based order of the race in its file) comes from a single posexplode
    without any window or shuffle.  Missing, null or empty arrays give no rows.
    """
    doc = landed_document(raw_programmes)
    pairs = F.flatten(F.transform(
        jsondoc.array_at(doc, "$.programme.reunions"),
        lambda meeting: F.transform(jsondoc.array_at(meeting, "$.courses"),
                                    lambda race: F.struct(meeting.alias("meeting"), race.alias("race")))))
    exploded = raw_programmes.select(*_lineage(raw_programmes), F.posexplode(pairs).alias("position_in_file", "pair"))
    return exploded.select(
        *LINEAGE,
        keys.file_date(F.col("source_file")).alias("file_date"),
        F.col("position_in_file").cast("int").alias("position_in_file"),
        F.col("pair.meeting").alias("meeting"),
        F.col("pair.race").alias("race_doc"),
    )


def flatten_programme(raw_programmes: DataFrame) -> DataFrame:
    """One row per race: the meeting (without its races) and the race as JSON text."""
    races = explode_races(raw_programmes)
    return races.select(
        "source_file", "file_date", "position_in_file",
        jsondoc.object_json_without(F.col("meeting"), ["courses"]).alias("reunion_json"),
        F.to_json("race_doc").alias("race_json"),
    )


STAGED_RACE_COLUMNS = (["source_file", "date_str"] + [c for c, _, _ in schemas.MEETING_FIELDS]
                       + [c for c, _, _ in schemas.RACE_FIELDS] + [c for c, _ in schemas.RACE_JSON_PARTS]
                       + ["race_id", "race_json"])


def staged_races(raw_programmes: DataFrame) -> DataFrame:
    """Typed races with lineage columns (``raw_id``, ``landed_at``, ``position_in_file`` ...)."""
    races = explode_races(raw_programmes)
    date_str = keys.name_date_text(F.col("source_file"))
    typed = races.select(
        *LINEAGE, "file_date", "position_in_file",
        date_str.alias("date_str"),
        *jsondoc.fields("meeting", schemas.MEETING_FIELDS),
        *jsondoc.fields("race_doc", schemas.RACE_FIELDS),
        *[jsondoc.json_text(F.variant_get(F.col("race_doc"), path, "variant")).alias(c)
          for c, path in schemas.RACE_JSON_PARTS],
        F.to_json("race_doc").alias("race_json"),
    )
    return typed.withColumn(
        "race_id", keys.race_key(parse_yyyymmdd(F.col("date_str")), F.col("numReunion"), F.col("numOrdre")))


def stage_races(raw_programmes: DataFrame) -> DataFrame:
    """The staged race table with exactly its published columns."""
    return staged_races(raw_programmes).select(*STAGED_RACE_COLUMNS)


def explode_runners(raw_runners: DataFrame) -> DataFrame:
    """One row per participants[] element of every landed runner file."""
    doc = landed_document(raw_runners)
    exploded = raw_runners.select(*_lineage(raw_runners),
                                  F.posexplode(jsondoc.array_at(doc, "$.participants")).alias("position_in_file", "runner_doc"))
    return exploded.withColumn("position_in_file", F.col("position_in_file").cast("int"))


def flatten_runners(raw_runners: DataFrame) -> DataFrame:
    """One row per runner element, as JSON text."""
    return explode_runners(raw_runners).select("source_file", "position_in_file",
                                               F.to_json("runner_doc").alias("runner_json"))


STAGED_RUNNER_COLUMNS = (["source_file", "file_date", "meeting", "race_number", "race_id", "runner_id"]
                         + [c for c, _, _ in schemas.RUNNER_FIELDS] + ["runner_json"])


def staged_runners(raw_runners: DataFrame) -> DataFrame:
    """Typed runners with lineage; date, meeting and race number come from the file name only."""
    runners = explode_runners(raw_runners)
    meeting, race = keys.runner_file_numbers(F.col("source_file"))
    typed = runners.select(
        *LINEAGE, "position_in_file",
        keys.file_date(F.col("source_file")).alias("file_date"),
        meeting.alias("meeting"), race.alias("race_number"),
        *jsondoc.fields("runner_doc", schemas.RUNNER_FIELDS),
        F.to_json("runner_doc").alias("runner_json"),
    )
    race_id = keys.race_key(F.col("file_date"), F.col("meeting"), F.col("race_number"))
    return typed.withColumns({"race_id": race_id, "runner_id": keys.runner_key(race_id, F.col("numPartant"))})


def stage_runners(raw_runners: DataFrame) -> DataFrame:
    """The staged runner table with exactly its published columns."""
    return staged_runners(raw_runners).select(*STAGED_RUNNER_COLUMNS)


def natural_keys(staged_race_rows: DataFrame, staged_runner_rows: DataFrame) -> DataFrame:
    """Race and runner keys of every staged race and runner, tagged by kind."""
    races = staged_race_rows.select(F.lit("race").alias("kind"), "source_file", "race_id",
                                    F.lit(None).cast("string").alias("runner_id"))
    runners = staged_runner_rows.select(F.lit("runner").alias("kind"), "source_file", "race_id", "runner_id")
    return races.unionByName(runners)
