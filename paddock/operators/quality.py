"""Data-quality checks between layers.

Each check returns rows (table_name, check, column_name, failures).  Null
counts of one table are computed in a single pass; uniqueness and
relationships each need one aggregation or anti-join.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CHECK_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()), T.StructField("check", T.StringType()),
    T.StructField("column_name", T.StringType()), T.StructField("failures", T.LongType())])

# Columns that must never be NULL, per built table.
NOT_NULL = {
    "clean_races": ["race_id", "source_file", "date_str", "race_date", "discipline", "distance"],
    "clean_runners": ["runner_id", "source_file", "ingested_at", "numPartant", "horse_id", "nom", "meeting",
                      "race_number"],
    "dim_race": ["race_id", "source_file", "date_str", "race_date", "discipline", "distance"],
    "dim_horse": ["horse_id", "source_file"],
    "fact_runs": ["runner_id", "horse_id", "numPartant", "nombreCourses", "is_winner", "is_top_3"],
    "driver_stats": ["driver", "nb_participations", "nb_victoires", "nb_top_3"],
    "trainer_stats": ["entraineur", "nb_participations", "nb_victoires", "nb_top_3"],
    "race_profile_stats": ["conditions_course", "discipline", "distance", "nb_participations"],
}

# Not-null columns of the raw tables, checked by the loading jobs.
RAW_NOT_NULL = {
    "raw_programme": ["id", "source_file", "file_hash", "json_data", "ingested_at"],
    "raw_runner": ["id", "source_file", "file_hash", "json_data", "ingested_at"],
}

# Not-null columns of the staged tables, lineage from the raw row included.
STAGED_NOT_NULL = {
    "stage_races": ["id", "source_file", "file_hash", "ingested_at", "race_id", "date_str", "reunion_numOfficiel",
                    "numReunion", "numOrdre"],
    "stage_runners": ["id", "source_file", "file_hash", "ingested_at", "race_id", "file_date", "meeting", "race_number",
                      "runner_id", "nom", "numPartant"],
}
STAGED_UNIQUE = {"stage_races": "race_id", "stage_runners": "runner_id"}

# Columns whose non-NULL values must not repeat.
UNIQUE = {
    "clean_races": "race_id", "clean_runners": "runner_id", "dim_race": "race_id", "dim_horse": "horse_id",
    "driver_stats": "driver", "trainer_stats": "entraineur", "raw_programme": "id", "raw_runner": "id",
}

# (child table, child column, parent table, parent column).
RELATIONSHIPS = [
    ("clean_runners", "race_id", "clean_races", "race_id"),
    ("fact_runs", "race_id", "dim_race", "race_id"),
    ("fact_runs", "horse_id", "dim_horse", "horse_id"),
]


def _rows(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, CHECK_SCHEMA)


def null_counts(table_name: str, df: DataFrame, columns: list[str]) -> DataFrame:
    """One row per declared column with its NULL count, from one aggregation over the table."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    stacked = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("failures"))
                                  for c in columns]))
    return counts.select(stacked.alias("s")).select(
        F.lit(table_name).alias("table_name"), F.lit("not_null").alias("check"), "s.column_name",
        F.col("s.failures").cast("long").alias("failures"))


def repeated_values(table_name: str, df: DataFrame, column: str, check: str = "unique") -> DataFrame:
    """Number of distinct non-NULL values occurring more than once."""
    repeats = (df.where(F.col(column).isNotNull()).groupBy(column).count().where("count > 1")
               .agg(F.count(F.lit(1)).alias("failures")))
    return repeats.select(F.lit(table_name).alias("table_name"), F.lit(check).alias("check"),
                          F.lit(column).alias("column_name"), F.col("failures").cast("long"))


def missing_parents(child_name: str, child: DataFrame, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """Child rows with a non-NULL key that no parent row has."""
    keys = parent.select(F.col(parent_column).alias(column)).where(F.col(column).isNotNull()).distinct()
    orphans = child.select(column).where(F.col(column).isNotNull()).join(keys, column, "left_anti")
    return orphans.agg(F.count(F.lit(1)).cast("long").alias("failures")).select(
        F.lit(child_name).alias("table_name"), F.lit("relationships").alias("check"),
        F.lit(column).alias("column_name"), "failures")


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def check_not_null(tables: dict[str, DataFrame]) -> DataFrame:
    return union_all([null_counts(n, df, NOT_NULL[n]) for n, df in tables.items() if n in NOT_NULL]) \
        .select("table_name", "column_name", "failures")


def check_staged_tables(staged_races: DataFrame, staged_runners: DataFrame) -> DataFrame:
    """Not-null and unique checks of the staged tables, before anything is built from them."""
    tables = {"stage_races": staged_races.withColumnRenamed("raw_id", "id"),
              "stage_runners": staged_runners.withColumnRenamed("raw_id", "id")}
    checks = [null_counts(name, df, STAGED_NOT_NULL[name]) for name, df in tables.items()]
    checks += [repeated_values(name, df, STAGED_UNIQUE[name]) for name, df in tables.items()]
    return union_all(checks).withColumn("passed", F.col("failures") == 0)


def check_unique(tables: dict[str, DataFrame]) -> DataFrame:
    return union_all([repeated_values(n, df, UNIQUE[n]) for n, df in tables.items() if n in UNIQUE]) \
        .select("table_name", "column_name", "failures")


def check_relationships(tables: dict[str, DataFrame]) -> DataFrame:
    frames = [missing_parents(c, tables[c], cc, tables[p], pc) for c, cc, p, pc in RELATIONSHIPS
              if c in tables and p in tables]
    return union_all(frames).select("table_name", "column_name", "failures")


def schema_difference(expected: T.StructType, actual: T.StructType) -> tuple[list[str], list[str]]:
    """Names the actual schema lacks and adds; a changed type lists the name in both."""
    want = {f.name: f.dataType for f in expected.fields}
    have = {f.name: f.dataType for f in actual.fields}
    missing = sorted(n for n in want if n not in have or have[n] != want[n])
    extra = sorted(n for n in have if n not in want or have[n] != want[n])
    return missing, extra


def contract_checks(spark: SparkSession, table_name: str, df: DataFrame, contract: T.StructType,
                    key: str) -> DataFrame:
    """Column contract, NULL keys and repeated keys of one table, as check rows."""
    same = [(f.name, f.dataType) for f in df.schema.fields] == [(f.name, f.dataType) for f in contract.fields]
    columns_row = _rows(spark, [(table_name, "columns", "*", 0 if same else 1)])
    key_nulls = df.agg(F.count_if(F.col(key).isNull()).cast("long").alias("failures")).select(
        F.lit(table_name).alias("table_name"), F.lit("primary_key_null").alias("check"),
        F.lit(key).alias("column_name"), "failures")
    repeats = repeated_values(table_name, df, key, "primary_key_repeated")
    return union_all([columns_row, key_nulls, repeats])


def enforce_contract(spark: SparkSession, tables: dict[str, tuple[DataFrame, T.StructType, str]]) -> DataFrame:
    """One row per (table, check) with ``passed``; callers must not write a failing table."""
    frames = [contract_checks(spark, name, df, contract, key) for name, (df, contract, key) in tables.items()]
    return union_all(frames).select("table_name", "check", "failures", (F.col("failures") == 0).alias("passed"))


class QualityError(RuntimeError):
    """Raised when a layer's checks fail; later layers must not be built."""


REPORT_SCHEMA = T.StructType([
    T.StructField("layer", T.StringType()), T.StructField("table_name", T.StringType()),
    T.StructField("check", T.StringType()), T.StructField("column_name", T.StringType()),
    T.StructField("failures", T.LongType()), T.StructField("passed", T.BooleanType())])


def layer_checks(spark: SparkSession, layer: str, tables: dict[str, DataFrame], contracts=None,
                 not_null: dict | None = None) -> DataFrame:
    """All declared checks of one layer's tables as (table_name, check, column_name, failures)."""
    not_null = NOT_NULL if not_null is None else not_null
    frames = [null_counts(n, df, not_null[n]) for n, df in tables.items() if n in not_null]
    frames += [repeated_values(n, df, UNIQUE[n]) for n, df in tables.items() if n in UNIQUE]
    frames += [missing_parents(c, tables[c], cc, tables[p], pc) for c, cc, p, pc in RELATIONSHIPS
               if c in tables and p in tables]
    for name, (contract, key) in (contracts or {}).items():
        if name in tables:
            frames.append(contract_checks(spark, name, tables[name], contract, key))
    return union_all(frames)


def run_layer(spark: SparkSession, layer: str, tables: dict[str, DataFrame], contracts=None,
              not_null: dict | None = None) -> list:
    """Evaluate one layer's checks; the result is a handful of rows."""
    rows = layer_checks(spark, layer, tables, contracts, not_null).collect()
    return [(layer, r["table_name"], r["check"], r["column_name"], int(r["failures"]), int(r["failures"]) == 0)
            for r in rows]


def quality_report(spark: SparkSession, layers: list[tuple[str, callable, dict]]) -> DataFrame:
    """Run each layer's checks in order; once a layer fails, later layers are not built.

    ``layers`` holds (layer name, function building that layer's tables,
    contracts).  Building is deferred so a failing layer stops the rest.
    """
    rows: list[tuple] = []
    for layer, build, contracts in layers:
        layer_rows = run_layer(spark, layer, build(), contracts)
        rows += layer_rows
        if any(not r[5] for r in layer_rows):
            break
    return spark.createDataFrame(rows, REPORT_SCHEMA)


def reject_schema_change(spark: SparkSession, target: T.StructType, batch: DataFrame) -> DataFrame:
    """Whether a batch may be merged into a table: same column names and types, order ignored."""
    missing, extra = schema_difference(target, batch.schema)
    schema = "accepted boolean, missing_columns array<string>, extra_columns array<string>"
    return spark.createDataFrame([(not missing and not extra, missing, extra)], schema)


class SchemaChangeError(RuntimeError):
    """Raised when an incremental batch's columns differ from the target table's."""


def require_same_columns(target: T.StructType, batch: DataFrame) -> None:
    missing, extra = schema_difference(target, batch.schema)
    if missing or extra:
        raise SchemaChangeError(f"batch refused: missing {missing}, extra {extra}")
