"""Date helpers: request date strings, file-name dates and race-day calendars."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Time zone of the racing calendar: a race's day is its start date in Paris.
RACE_TIME_ZONE = "Europe/Paris"

# First day of the feed's history, used when a backfill request gives no valid start.
HISTORY_START = dt.date(2013, 3, 9)


def parse_ddmmyyyy(text: Column) -> Column:
    """The date written as exactly eight digits ddMMyyyy, else NULL.

    Blank, 'None', 'null', unpadded, other layouts and impossible dates all
    give NULL.  Parsing and re-formatting must give back the same string.
    """
    parsed = F.try_to_date(text, "ddMMyyyy")
    exact = text.rlike(r"^[0-9]{8}$") & (F.date_format(parsed, "ddMMyyyy") == text)
    return F.when(exact, parsed)


def is_valid_ddmmyyyy(text: Column) -> Column:
    """True exactly when the string is a real date written ddMMyyyy; NULL input gives False."""
    return F.coalesce(parse_ddmmyyyy(text).isNotNull(), F.lit(False))


def parse_yyyymmdd(text: Column) -> Column:
    """An eight-digit yyyyMMdd string as a date; NULL when absent or not a real date."""
    parsed = F.try_to_date(text, "yyyyMMdd")
    return F.when(text.rlike(r"^[0-9]{8}$") & (F.date_format(parsed, "yyyyMMdd") == text), parsed)


def start_instant(epoch_millis: Column) -> Column:
    """The UTC instant that many milliseconds after the epoch."""
    return F.timestamp_millis(epoch_millis)


def race_day(instant: Column) -> Column:
    """Calendar date of an instant in Paris (summer time included).

    The session zone is UTC (see paddock.session), so shifting the instant to
    Paris wall-clock time and taking its date gives the Paris calendar day.
    """
    return F.to_date(F.from_utc_timestamp(instant, RACE_TIME_ZONE))


def spellings(day: Column) -> dict[str, Column]:
    """Both spellings the feed uses for a day."""
    return {"ddmmyyyy": F.date_format(day, "ddMMyyyy"), "yyyymmdd": F.date_format(day, "yyyyMMdd")}
