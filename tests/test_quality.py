"""Quality checks on small made-up tables with known failures."""

from __future__ import annotations

from pyspark.sql import functions as F

from paddock import schemas
from paddock.operators import quality
from paddock.plans.layers import FeedLayers
from tests.conftest import at, write_file_table


def test_counts(spark):
    races = spark.createDataFrame([("R1", "f"), ("R2", None), ("R2", "g"), (None, "h")], "race_id string, source_file string")
    runners = spark.createDataFrame([("R1",), ("R9",), ("R9",), (None,)], "race_id string")
    nulls = {r["column_name"]: r["failures"] for r in quality.null_counts("t", races, ["race_id", "source_file"]).collect()}
    assert nulls == {"race_id": 1, "source_file": 1}
    assert quality.repeated_values("t", races, "race_id").first()["failures"] == 1
    assert quality.missing_parents("c", runners, "race_id", races, "race_id").first()["failures"] == 2


def test_contract_checks_and_layer_stop(spark):
    good = spark.createDataFrame([], schemas.CLEAN_RACES)
    changed = good.withColumn("distance", F.col("distance").cast("bigint"))
    rows = {(r["table_name"], r["check"]): r for r in quality.enforce_contract(spark, {
        "clean_races": (good, schemas.CLEAN_RACES, "race_id"),
        "other": (changed, schemas.CLEAN_RACES, "race_id")}).collect()}
    assert rows[("clean_races", "columns")]["passed"] and not rows[("other", "columns")]["passed"]
    built = []

    def later():
        built.append("mart")
        return {}

    bad = spark.createDataFrame([("x",), ("x",)], "id string")
    report = quality.quality_report(spark, [
        ("raw", lambda: {"raw_runner": bad.withColumn("id", F.lit(1))}, None),
        ("clean", later, None)]).collect()
    assert built == [] and {r["layer"] for r in report} == {"raw"}
    assert any(not r["passed"] for r in report)


def test_staged_tables_checks(spark, tmp_folder):
    # Two made-up files announce the same race; one runner has no name and no number.
    race = {"programme": {"reunions": [{"numOfficiel": 1, "courses": [{"numReunion": 1, "numOrdre": 1}]}]}}
    write_file_table(tmp_folder, "programme_files", [
        ("/a/20240101_course.json", at("2024-01-01"), race), ("/b/20240101_course.json", at("2024-01-01"), race)])
    write_file_table(tmp_folder, "runner_files", [
        ("/a/20240101_participant_r1_c1.json", at("2024-01-01"), {"participants": [{"nom": "", "numPartant": 1}, {}]})])
    layers = FeedLayers(spark, tmp_folder)
    rows = quality.check_staged_tables(layers.staged_races, layers.staged_runners).collect()
    assert len(rows) == 22
    assert {(r["table_name"], r["check"], r["column_name"]): r["failures"] for r in rows if not r["passed"]} == {
        ("stage_races", "unique", "race_id"): 1, ("stage_runners", "not_null", "nom"): 1,
        ("stage_runners", "not_null", "numPartant"): 1}
