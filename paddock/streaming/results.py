"""Settling races while their runner files arrive.

A race is settled by the first delivery that names a finisher, or by running out of
time two days after its file date.  What is known of an open race is kept in keyed
state; a timer frees it at the race's deadline.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from paddock.functions import jsondoc, keys
from paddock.operators.history import named_deliveries
from paddock.session import configure
from paddock.sources import documents
from paddock.streaming.feed import FILE_SCHEMA

DAYS_OPEN = 2
# Deliveries may be read this much out of order.
LATENESS = "1 hour"
OUTCOMES = "race_id string, first_seen_at timestamp, result_at timestamp, arrival array<int>, settled boolean"


def arrivals(deliveries: DataFrame) -> DataFrame:
    """Good deliveries made before their race's deadline, with the finishers' numbers in order of arrival (NULL if none)."""
    deadline = F.date_add(keys.file_date(F.col("path")), DAYS_OPEN).cast("timestamp")
    timely = named_deliveries(deliveries).withColumn("deadline", deadline).where("delivered_at < deadline")
    parsed = documents.parse_deliveries(timely)
    runners = F.transform(jsondoc.array_at(F.col("body"), "$.participants"), lambda r: F.struct(
        F.variant_get(r, "$.ordreArrivee", "string").cast("int").alias("place"),
        F.variant_get(r, "$.numPartant", "string").cast("int").alias("number")))
    finishers = F.sort_array(F.filter(runners, lambda r: (r["place"] >= 1) & r["number"].isNotNull()))
    return documents.only_good(parsed.withColumn("finishers", finishers), [
        F.col("file_race_id").alias("race_id"), "delivered_at", "deadline", "path", "delivery_id",
        F.when(F.size("finishers") > 0, F.transform("finishers", lambda r: r["number"])).alias("arrival")])


class RaceSettler(StatefulProcessor):
    """Reports each race when it is first seen, and once more when it is settled."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.race = handle.getValueState("race", "first_seen_at timestamp, settled boolean")

    @staticmethod
    def _row(race_id, first, when=None, arrival=None, settled=False) -> pd.DataFrame:
        return pd.DataFrame({"race_id": [race_id], "first_seen_at": [first], "result_at": [when], "arrival": [arrival], "settled": [settled]})

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        found = pd.concat(list(rows)).sort_values(["delivered_at", "path", "delivery_id"], ascending=[True, False, False])
        known = self.race.get() if self.race.exists() else None
        if known is not None and known[1]:
            return
        first = found["delivered_at"].iloc[0] if known is None else known[0]
        if known is None:
            self.handle.registerTimer(int(found["deadline"].iloc[0].timestamp() * 1000))
        results = found[found["arrival"].notna()]
        if len(results):
            yield self._row(key[0], first, results["delivered_at"].iloc[0], list(results["arrival"].iloc[0]), True)
        elif known is None:
            yield self._row(key[0], first)
        self.race.update((first, bool(len(results))))

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        first, settled = self.race.get()
        self.race.clear()
        if not settled:
            yield self._row(key[0], first, settled=True)

    def close(self) -> None:
        pass


def start_settling(spark: SparkSession, source: str, output: str, checkpoint: str, trigger: dict | None = None,
                   max_files_per_trigger: int | None = None):
    """Start settling the races whose runner files land under ``source`` (a folder or glob of Parquet files).

    A stopped stream goes on where it stopped when started again with the same
    ``output`` and ``checkpoint``.
    """
    configure(spark)
    spark.conf.set("spark.sql.streaming.stateStore.providerClass",
                   "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    reader = spark.readStream.schema(FILE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    settled = (arrivals(reader.parquet(source)).withWatermark("delivered_at", LATENESS).groupBy("race_id")
               .transformWithStateInPandas(RaceSettler(), OUTCOMES, "Append", "eventTime"))
    return (settled.writeStream.format("parquet").outputMode("append").option("path", output)
            .option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})).start())


def settled_races(spark: SparkSession, output: str) -> DataFrame:
    """One row per race seen by the stream; races that are still open have no result yet."""
    return spark.read.schema(OUTCOMES).parquet(output).groupBy("race_id").agg(
        F.max_by(F.struct("first_seen_at", "result_at", "arrival"), "settled").alias("r")).select("race_id", "r.*")
