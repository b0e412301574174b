"""Natural keys of races and runners, and the file-name fields they come from."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from paddock.functions.dates import parse_yyyymmdd

# Lower-cased base names of the two kinds of feed files.
PROGRAMME_NAME = r"^([0-9]{8})_course\.json$"
RUNNER_NAME = r"^([0-9]{8})_participant_.*\.json$"
RUNNER_NAME_NUMBERED = r"^([0-9]{8})_participant_r([0-9]+)_c([0-9]+)\.json$"


def base_name(path: Column) -> Column:
    """Text after the last '/', so folder names never matter."""
    return F.substring_index(path, "/", -1)


def lower_base_name(path: Column) -> Column:
    return F.lower(base_name(path))


def name_date_text(path: Column) -> Column:
    """The eight digits that start the base name when followed by '_', else NULL."""
    return F.nullif(F.regexp_extract(base_name(path), r"^([0-9]{8})_", 1), F.lit(""))


def file_date(path: Column) -> Column:
    """The file date read from the base name as yyyyMMdd; NULL if absent or impossible."""
    return parse_yyyymmdd(name_date_text(path))


def file_kind(path: Column) -> Column:
    """'course' for a programme file, 'participant' for a runner file, else NULL."""
    name = lower_base_name(path)
    return (F.when(name.rlike(PROGRAMME_NAME), F.lit("course"))
            .when(name.rlike(RUNNER_NAME), F.lit("participant")))


def runner_file_numbers(path: Column) -> tuple[Column, Column]:
    """Meeting and race numbers of a runner file name date_participant_rN_cM.json."""
    name = lower_base_name(path)
    meeting = F.nullif(F.regexp_extract(name, RUNNER_NAME_NUMBERED, 2), F.lit("")).try_cast("int")
    race = F.nullif(F.regexp_extract(name, RUNNER_NAME_NUMBERED, 3), F.lit("")).try_cast("int")
    return meeting, race


def race_key(day: Column, meeting: Column, race: Column) -> Column:
    """yyyy-MM-dd_R{meeting}C{race}; NULL parts are skipped, not propagated."""
    return F.concat_ws("", F.date_format(day, "yyyy-MM-dd"), F.lit("_R"), meeting.cast("string"),
                       F.lit("C"), race.cast("string"))


def race_key_date(race_id: Column) -> Column:
    """The date a race key starts with; NULL without one."""
    return F.try_to_date(F.substring(race_id, 1, 10), "yyyy-MM-dd")


def runner_key(race_id: Column, number: Column) -> Column:
    """The race key followed by _P{runner number}; a NULL number is skipped."""
    return F.concat_ws("", race_id, F.lit("_P"), number.cast("string"))
