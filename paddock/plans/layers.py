"""The warehouse layers built lazily from one feed folder.

``FeedLayers`` composes the operators into the full chain

    file tables -> raw rows -> staged -> clean -> fact / dimensions -> statistics

Every attribute is a lazy DataFrame; nothing runs until an action.  Each
layer is defined once, so all queries share one definition of, say, the
clean runner table.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock import schemas
from paddock.functions import keys
from paddock.functions.dates import parse_yyyymmdd
from paddock.operators import cleaning, marts, scoring, staging
from paddock.session import configure, materialize
from paddock.sources import documents, files


class FeedLayers:
    """All warehouse layers over the deliveries of a feed folder visible at ``as_of``.

    With ``as_of``, a file whose last delivery by then is damaged counts as missing.

    With ``file_dates`` only files named after those days are read: every
    key (race, runner) encodes the date of the file it comes from, so the
    clean rows of those dates are exactly what the full build would give,
    and the expensive parsing runs on that slice only.

    With ``facts_only`` the clean tables have no other columns than the fact and
    the statistics read, so texts that only a clean table publishes are never written.
    """

    def __init__(self, spark: SparkSession, folder: str, as_of=None, file_dates=None, reuse: bool = False, facts_only: bool = False):
        self.spark = configure(spark)
        self.folder = folder
        self.as_of = as_of
        self.file_dates = list(file_dates) if file_dates is not None else None
        self.reuse = reuse
        self.facts_only = facts_only

    def _published(self, df: DataFrame, columns: list[str], fact_columns: list[str]) -> DataFrame:
        """The columns of a clean table; with ``reuse``, computed once into the checkpoint folder for its many readers.

        Columns are chosen before the table is stored: none is computed that nobody can read.
        """
        chosen = df.select(*[c for c in columns if not self.facts_only or c in fact_columns])
        return materialize(chosen) if self.reuse else chosen

    def table(self, name: str) -> DataFrame:
        if name in files.FILE_TABLES:
            return files.read_files(self.spark, self.folder, name)
        return files.read_table(self.spark, self.folder, name)

    def deliveries(self, name: str) -> DataFrame:
        df = self.table(name)
        if self.as_of is not None:
            df = df.where(F.col("delivered_at") <= F.lit(self.as_of).cast("timestamp"))
        if self.file_dates is not None:
            df = files.among_deliveries(df, keys.file_date(F.col("path")).isin(self.file_dates))
        return df

    def on_race_day(self, day) -> FeedLayers:
        """The same layers over only those file dates whose programmes announce races on a day.

        Races that start after midnight are in the file of the day before.
        Only programmes are parsed to find the dates.
        """
        dates = self.clean_races.where(F.col("race_date") == F.lit(day)).select(
            parse_yyyymmdd(F.col("date_str")).alias("file_date")).distinct()
        return FeedLayers(self.spark, self.folder, self.as_of, [r["file_date"] for r in dates.collect()], self.reuse,
                          self.facts_only)

    # raw
    def _raw(self, name: str) -> DataFrame:
        return documents.raw_rows(self.deliveries(name), keep_body=True, visible_only=self.as_of is not None)

    @cached_property
    def raw_programmes(self) -> DataFrame:
        return self._raw(files.PROGRAMME_FILES)

    @cached_property
    def raw_runners(self) -> DataFrame:
        return self._raw(files.RUNNER_FILES)

    # staged
    @cached_property
    def staged_races(self) -> DataFrame:
        return staging.staged_races(self.raw_programmes)

    @cached_property
    def staged_runners(self) -> DataFrame:
        return staging.staged_runners(self.raw_runners)

    # clean
    @cached_property
    def clean_races_full(self) -> DataFrame:
        return cleaning.clean_races_with_lineage(self.staged_races)

    @cached_property
    def clean_races(self) -> DataFrame:
        return self._published(self.clean_races_full, schemas.CLEAN_RACES.fieldNames(), ["race_id", *marts.RACE_SIDE])

    @cached_property
    def clean_runners_full(self) -> DataFrame:
        return cleaning.clean_runners_with_lineage(self.staged_runners)

    @cached_property
    def clean_runners(self) -> DataFrame:
        return self._published(self.clean_runners_full, schemas.CLEAN_RUNNERS.fieldNames(), schemas.FACT_RUNS.fieldNames())

    # marts
    @cached_property
    def dim_race(self) -> DataFrame:
        return marts.dim_race(self.clean_races)

    @cached_property
    def dim_horse(self) -> DataFrame:
        return marts.dim_horse(self.clean_runners)

    @cached_property
    def runs_with_race(self) -> DataFrame:
        return marts.runs_with_race(self.clean_runners, self.clean_races)

    @cached_property
    def fact_runs(self) -> DataFrame:
        return marts.fact_from_runs(self.runs_with_race)

    @cached_property
    def fact_with_race(self) -> DataFrame:
        """Equal to joining the fact to the race dimension (which holds every clean race)."""
        return marts.fact_with_race_from_runs(self.runs_with_race)

    @cached_property
    def driver_stats(self) -> DataFrame:
        return marts.driver_stats(self.fact_with_race)

    @cached_property
    def trainer_stats(self) -> DataFrame:
        return marts.trainer_stats(self.fact_with_race)

    @cached_property
    def race_profile_stats(self) -> DataFrame:
        return marts.race_profile_stats(self.fact_with_race)

    # scoring
    @cached_property
    def feature_table(self) -> DataFrame:
        return scoring.feature_table_from_runs(self.runs_with_race)

    @cached_property
    def labelled_features(self) -> DataFrame:
        """Feature rows with the finish position and flags kept, for training."""
        return scoring.feature_table_from_runs(self.runs_with_race, keep_outcome=True)

    def ranker(self, model_run: str):
        return scoring.load_ranker(self.table("model_features"), self.table("ranker_nodes"), model_run)

    def model_runs(self) -> list[str]:
        return scoring.model_runs(self.table("model_features"))
